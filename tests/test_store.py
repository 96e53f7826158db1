"""Keyed loads on the Parquet fact store."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import facts
from tests.support import plan_text
from yearpanel.plans.store import FactTable, KeyViolation, UnknownLoadMode, replace_partitions
from yearpanel.session import Workspace

START = [("I", 2019, "A", 1.0, "R"), ("I", 2020, "A", 2.0, "R"), ("I", 2020, "B", 3.0, "R"), ("J", 2020, "A", 7.0, "R")]
BATCH = [("I", 2020, "A", 9.0, "R"), ("I", 2021, "C", 5.0, "R")]


def _table(spark):
    ws = Workspace(spark)
    return FactTable(spark, ws.path("facts"), ws).create(facts(spark, START))


def _rows(table):
    return sorted((r.indicator_id, r.year, r.country_code, r.value) for r in table.read().collect())


def test_upsert_replaces_and_adds(spark):
    t = _table(spark)
    t.upsert(facts(spark, BATCH))
    assert _rows(t) == [("I", 2019, "A", 1.0), ("I", 2020, "A", 9.0), ("I", 2020, "B", 3.0), ("I", 2021, "C", 5.0), ("J", 2020, "A", 7.0)]


def test_upsert_is_idempotent_and_replaces_with_null(spark):
    t = _table(spark)
    t.upsert(facts(spark, [("I", 2020, "A", None, None)]))
    once = _rows(t)
    t.upsert(facts(spark, [("I", 2020, "A", None, None)]))
    assert _rows(t) == once
    row = t.read().where("indicator_id = 'I' AND year = 2020 AND country_code = 'A'").first()
    assert row.value is None and row.region is None


def test_overwrite_replaces_the_indicator_only(spark):
    t = _table(spark)
    t.overwrite(facts(spark, BATCH))
    assert _rows(t) == [("I", 2020, "A", 9.0), ("I", 2021, "C", 5.0), ("J", 2020, "A", 7.0)]


def test_insert_rejects_stored_key_and_leaves_table(spark):
    t = _table(spark)
    before = _rows(t)
    with pytest.raises(KeyViolation):
        t.insert(facts(spark, BATCH))
    assert _rows(t) == before
    t.insert(facts(spark, [("I", 2021, "C", 5.0, "R")]))
    assert len(_rows(t)) == 5


@pytest.mark.parametrize("mode", ["insert", "upsert", "overwrite"])
def test_bad_keys_fail_and_change_nothing(spark, mode):
    t = _table(spark)
    before = _rows(t)
    repeated = facts(spark, [("I", 2022, "D", 1.0, "R"), ("I", 2022, "D", 2.0, "R")])
    null_key = facts(spark, [("I", None, "D", 1.0, "R")])
    for batch in (repeated, null_key):
        with pytest.raises(KeyViolation):
            t.load(batch, mode)
        assert _rows(t) == before


@pytest.mark.parametrize("mode", ["insert", "upsert", "overwrite"])
def test_empty_batch_changes_nothing(spark, mode):
    t = _table(spark)
    before = _rows(t)
    assert t.load(facts(spark, []), mode) == 0
    assert _rows(t) == before


def test_unknown_mode_rejected_even_when_empty(spark):
    t = _table(spark)
    with pytest.raises(UnknownLoadMode):
        t.load(facts(spark, []), "merge")


def test_upsert_rewrites_only_touched_partitions(spark):
    t = _table(spark)
    t.upsert(facts(spark, BATCH))
    plan = plan_text(t.read().where(F.col("indicator_id") == "J"))
    assert "PartitionFilters: [isnotnull(indicator_id" in plan


def test_old_rows_survive_a_failed_final_write(spark, monkeypatch):
    t = _table(spark)
    before = _rows(t)

    def broken(df, name):
        return df.withColumn("value", F.when(F.col("year") < 2021, F.col("value")).otherwise(F.raise_error(F.lit("no room"))))

    monkeypatch.setattr(t, "_stage", broken)
    for mode in ("upsert", "overwrite", "insert"):
        with pytest.raises(Exception, match="no room"):
            t.load(facts(spark, [("I", 2021, "C", 5.0, "R")]), mode)
        assert _rows(t) == before


@pytest.mark.parametrize("mode", ["insert", "upsert", "overwrite"])
def test_loads_over_a_base_copy_only_what_they_touch(spark, mode):
    ws = Workspace(spark)
    base = facts(spark, START)
    over, plain = FactTable(spark, ws.path("over"), ws, base=base), _table(spark)
    assert _rows(over) == _rows(plain)
    for batch in ([("I", 2021, "C", 5.0, "R")], [("I", 2022, "C", 6.0, "R"), ("K", 2020, "A", 1.0, "R")]):
        over.load(facts(spark, batch), mode)
        plain.load(facts(spark, batch), mode)
        assert _rows(over) == _rows(plain)
    assert {r[0] for r in spark.read.parquet(over.path).select("indicator_id").distinct().collect()} == {"I", "K"}


def test_open_existing_table_sees_its_rows(spark):
    t = _table(spark)
    again = FactTable.open(spark, t.path, t.workspace)
    assert again.exists() and _rows(again) == _rows(t)
    missing = FactTable.open(spark, t.workspace.path("nothing"), t.workspace)
    assert not missing.exists() and missing.read().count() == 0


KEY = st.tuples(st.sampled_from(["I", "J", "K"]), st.integers(2019, 2021), st.sampled_from(["A", "B", "C"]))
VALUE = st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))


@settings(max_examples=6, deadline=None)
@given(st.dictionaries(KEY, VALUE, max_size=8), st.dictionaries(KEY, VALUE, max_size=6))
def test_upsert_equals_dictionary_merge_and_is_idempotent(spark, stored, batch):
    ws = Workspace(spark)
    def rows(d):
        return [(i, y, c, v, "R") for (i, y, c), v in d.items()]

    table = FactTable(spark, ws.path("facts"), ws).create(facts(spark, rows(stored)))
    table.upsert(facts(spark, rows(batch)))
    merged = {**stored, **batch}
    expected = sorted((i, y, c, v) for (i, y, c), v in merged.items())
    assert _rows(table) == expected
    table.upsert(facts(spark, rows(batch)))
    assert _rows(table) == expected


def test_a_large_partition_is_written_by_several_tasks(spark, scratch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = facts(spark, [("GDP", year, f"C{i}", float(i), "North") for year in range(2000, 2020) for i in range(200)])
    spark.conf.set(setting, "4k")
    try:
        replace_partitions(rows.repartition(8), scratch, "indicator_id", ["GDP"])
    finally:
        spark.conf.unset(setting)
    written = spark.read.parquet(scratch)
    assert len(written.inputFiles()) > 1
    assert written.count() == 4000
