"""Ranked tables: ties, gaps, negatives, aggregates and pooled regional means."""

from __future__ import annotations

from tests.builders import facts
from yearpanel.operators import ranking

ROWS = [
    ("I", 2020, "AAA", 10.0, "North"),
    ("I", 2020, "BBB", 10.0, "North"),
    ("I", 2020, "CCC", 4.0, "South"),
    ("I", 2020, "DDD", 16.0, "South"),
    ("I", 2020, "ALL", 40.0, None),
    ("I", 2021, "AAA", 16.0, "North"),
    ("I", 2021, "CCC", -2.0, "South"),
    ("I", 2021, "ALL", 14.0, "nan"),
]

EXPECTED = {
    (2020, "AAA"): (10.0, 12.0, 2, 1),
    (2020, "BBB"): (10.0, 12.0, 2, 1),
    (2020, "CCC"): (10.0, 6.0, 4, 2),
    (2020, "DDD"): (10.0, 6.0, 1, 1),
    (2021, "AAA"): (7.0, 12.0, 1, 1),
    (2021, "CCC"): (7.0, 6.0, 2, 1),
}


def test_ranked_rows_edge_case(spark):
    out = ranking.ranked_rows(facts(spark, ROWS)).collect()
    got = {(r.year, r.country_code): (r.avg_by_year, r.avg_by_region, r.rank_by_year, r.rank_by_region) for r in out}
    assert got == EXPECTED


def test_null_value_ranks_first_and_means_skip_it(spark):
    rows = [("I", 2020, "AAA", None, "North"), ("I", 2020, "BBB", 3.0, "North"), ("I", 2020, "CCC", 5.0, "North")]
    out = {r.country_code: r for r in ranking.ranked_rows(facts(spark, rows)).collect()}
    assert out["AAA"].rank_by_year == 1
    assert out["CCC"].rank_by_year == 2
    assert out["BBB"].avg_by_year == 4.0


def test_named_table_columns_and_order(spark):
    cat = spark.createDataFrame([("I", "gdp")], "indicator_id string, table_name string")
    table = ranking.order_output(ranking.ranked_table(facts(spark, ROWS), cat, "gdp"))
    assert table.columns == [
        "year", "country_code", "country_name", "region", "gdp", "avg_gdp_by_year",
        "avg_gdp_by_region", "rank_gdp_by_year", "rank_gdp_by_region",
    ]
    assert dict(table.dtypes)["rank_gdp_by_year"] == "bigint"
    keys = [(r.year, r.country_code) for r in table.collect()]
    assert keys == sorted(EXPECTED)


def test_indicators_are_ranked_apart(spark):
    rows = ROWS + [(j, y, c, v * 100, r) for (_, y, c, v, r) in ROWS for j in ["J"]]
    out = ranking.ranked_rows(facts(spark, rows)).where("indicator_id = 'I'").collect()
    got = {(r.year, r.country_code): (r.avg_by_year, r.avg_by_region, r.rank_by_year, r.rank_by_region) for r in out}
    assert got == EXPECTED


def test_sql_definition_matches_builder(spark):
    f = facts(spark, ROWS)
    f.createOrReplaceTempView("facts")
    spark.createDataFrame([("I", "gdp")], "indicator_id string, table_name string").createOrReplaceTempView("catalogue")
    via_sql = [tuple(r) for r in spark.sql(ranking.ranked_table_sql("gdp")).collect()]
    cat = spark.table("catalogue")
    via_builder = [tuple(r) for r in ranking.order_output(ranking.ranked_table(f, cat, "gdp")).collect()]
    assert via_sql == via_builder


def test_sql_file_definition_overrides_builder(spark, scratch):
    from yearpanel.plans.ranked import materialize_definition

    f = facts(spark, ROWS)
    cat = spark.createDataFrame([("I", "gdp")], "indicator_id string, table_name string")
    with open(f"{scratch}/gdp_ranked.sql", "w", encoding="utf-8") as out:
        out.write(ranking.ranked_table_sql("gdp"))
    via_file = materialize_definition(spark, f, cat, "gdp", f"{scratch}/a", definitions=scratch)
    via_builder = materialize_definition(spark, f, cat, "gdp", f"{scratch}/b")
    assert [tuple(r) for r in via_file.collect()] == [tuple(r) for r in via_builder.collect()]
