"""Estimates of missing values: which keys get one, and how close they are."""

from __future__ import annotations

import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.builders import facts
from yearpanel.operators.estimates import reported_values
from yearpanel.plans.estimates import write_estimates


def test_every_gap_gets_an_estimate_and_nothing_else(spark, scratch):
    rows = [("A", 2000 + y, "AAA", 10.0 + 2 * y, "North") for y in range(6) if y != 3]
    rows += [("A", 2001, "BBB", 7.0, "South"), ("A", 2001, "BBB", 7.0, "South"), ("A", 2002, "BBB", math.nan, "South")]
    rows += [("A", 1990, "WLD", 1.0, None), ("A", 1990, "WLE", 1.0, "nan"), ("B", 2000, "AAA", 0.0, "North"), ("C", 2000, "AAA", None, "North")]
    found, errors = write_estimates(facts(spark, rows), scratch)
    got = {(r.indicator_id, r.country_code, r.year): r.estimate for r in found.collect()}
    assert set(got) == {("A", "AAA", 2003)} | {("A", "BBB", y) for y in (2000, 2002, 2003, 2004, 2005)}
    assert got["A", "AAA", 2003] == pytest.approx(16.0)
    assert got["A", "BBB", 2005] == pytest.approx(7.0)
    assert [(r.indicator_id, r.held_out) for r in errors.collect()] == [("A", 5)]


def test_no_facts_give_no_estimates(spark, scratch):
    found, errors = write_estimates(facts(spark, []), scratch)
    assert found.count() == errors.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_estimates_beat_the_nearest_year(spark, data_dir, scratch, folder):
    stored = spark.read.parquet(f"{data_dir}/{folder}/indicator_facts.parquet")
    held_out = F.pmod(F.xxhash64("indicator_id", "country_code", "year"), F.lit(10)) == 0
    kept = {}
    for r in reported_values(stored.where(~held_out)).collect():
        kept.setdefault((r.indicator_id, r.country_code), {})[r.year] = r.value
    found, _ = write_estimates(stored.where(~held_out), scratch)
    removed = reported_values(stored.where(held_out)).where("value != 0").drop("x")
    ours, nearest = [], []
    for r in removed.join(found, ["indicator_id", "country_code", "year"]).collect():
        series = kept[r.indicator_id, r.country_code]
        closest = series[min(series, key=lambda year: (abs(year - r.year), year))]
        ours.append(abs(r.estimate - r.value) / abs(r.value))
        nearest.append(abs(closest - r.value) / abs(r.value))
    assert len(ours) > 1000
    assert median(ours) < 0.95 * median(nearest)
