"""Cleaning raw observations: the loader's golden case and edge cases."""

from __future__ import annotations

import math

from tests.builders import LABEL, economies, obs
from yearpanel.operators import clean
from yearpanel.sources.classification import read_classification_csv

# A made-up classification file with the traits of the real one: byte-order
# mark, quoted commas, non-ASCII names, blank rows and aggregates.
CSV = (
    "\ufeffEconomy,Code,Region,Income group,Lending category\n"
    '"Korea, Rep.",KOR,East Asia & Pacific,High income,\n'
    "Singapore,SGP,East Asia & Pacific,High income,\n"
    "New Zealand,NZL,East Asia & Pacific,High income,\n"
    "Curaçao,CUW,Latin America & Caribbean,High income,\n"
    ",,,,\n"
    "World,WLD,,,\n"
    ",,,,\n"
)


def _write_csv(folder):
    path = f"{folder}/classification.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV)
    return path


def test_classification_csv_selected_by_name(spark, scratch):
    dim = read_classification_csv(spark, _write_csv(scratch))
    assert dim.columns == ["code", "region"]
    rows = {r.code: r.region for r in dim.collect() if r.code}
    assert rows["KOR"] == "East Asia & Pacific"
    assert rows["CUW"] == "Latin America & Caribbean"
    assert rows["WLD"] is None


def test_golden_two_rows(spark, scratch):
    raw = obs(
        spark,
        [
            {"code": "SGP", "cid": "SG", "name": "Singapore", "date": "2023", "value": 3.472},
            {"code": "NZL", "cid": "NZ", "name": "New Zealand", "date": "2023", "value": 3.737},
        ],
    )
    dim = read_classification_csv(spark, _write_csv(scratch))
    out = clean.clean_enrich(raw, dim).rows
    assert out.columns == [
        "year", "country_code", "country_name", "indicator_id", "indicator_value", "value", "region",
    ]
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(
        [
            (2023, "SGP", "Singapore", "SL.UEM.TOTL.ZS", LABEL, 3.472, "East Asia & Pacific"),
            (2023, "NZL", "New Zealand", "SL.UEM.TOTL.ZS", LABEL, 3.737, "East Asia & Pacific"),
        ]
    )
    assert dict(out.dtypes)["year"] == "int"


def test_missing_values_and_codes(spark):
    raw = obs(
        spark,
        [
            {"code": "AAA", "value": None},
            {"code": "AAA", "value": float("nan"), "date": "2022"},
            {"code": "AAA", "date": None},
            {"code": "AAA", "value": 0.0, "date": "2021"},
            {"code": "AAA", "value": -2.5, "date": "2020"},
            {"code": "ZZZ", "value": 5.0},
            {"code": "", "value": 5.0},
            {"code": None, "value": 5.0},
            {"code": "WLD", "value": 9.0},
        ],
    )
    dim = economies(spark, [("AAA", "North"), ("WLD", None), (None, None), (None, None)])
    out = clean.clean_enrich(raw, dim).rows.collect()
    got = sorted((r.country_code, r.year, r.value, r.region) for r in out)
    assert got == [("AAA", 2020, -2.5, "North"), ("AAA", 2021, 0.0, "North"), ("WLD", 2023, 9.0, None)]


def test_non_year_date_rejects_whole_landing(spark):
    raw = obs(
        spark,
        [
            {"fetch_id": 1, "date": "2021"},
            {"fetch_id": 1, "date": "2021Q3"},
            {"fetch_id": 2, "date": "2021"},
            {"fetch_id": 3, "date": "2021Q3", "value": None},
        ],
    )
    dim = economies(spark, [("AAA", "North")])
    result = clean.clean_enrich(raw, dim, keep=("fetch_id",))
    assert [r.fetch_id for r in result.rows.collect()] == [2]
    assert [tuple(r) for r in result.rejected.collect()] == [(1, "2021Q3")]


def test_repeated_classification_rows_do_not_multiply(spark):
    raw = obs(spark, [{"code": "AAA"}, {"code": "AAA"}])
    dim = economies(spark, [("AAA", "North"), ("AAA", "North")])
    assert clean.clean_enrich(raw, dim).rows.count() == 2


def test_watchlist_matches_exact_names(spark):
    raw = obs(
        spark,
        [
            {"name": "Endra"},
            {"name": "ENDRA"},
            {"name": "Endra "},
            {"name": "Läubmély"},
            {"name": "Other"},
        ],
    )
    names = spark.createDataFrame([("Endra",), ("Läubmély",)], "country_name string")
    got = sorted(r.country_name for r in clean.clean_watchlist(raw, names).rows.collect())
    assert got == ["Endra", "Läubmély"]


def test_drop_missing_keeps_empty_year_and_zero(spark):
    raw = obs(spark, [{"date": ""}, {"value": 0.0}, {"value": float("nan")}])
    out = clean.drop_missing(clean.rename_columns(raw)).collect()
    assert len(out) == 2
    assert not any(math.isnan(r.value) for r in out)
