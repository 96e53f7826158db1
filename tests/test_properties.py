"""Property checks on small random panels, against brute-force Python."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import facts
from tests.support import assert_same_rows, plan_text
from yearpanel.operators import clean, ranking
from yearpanel.operators import reports as report_ops
from yearpanel.plans import ranked
from yearpanel.sources.tables import PanelTables

REGIONS = ["North", "South", None, "nan"]
VALUES = st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.0, 2.0, 7.25, 1e12, float("nan")]))
ROW = st.tuples(st.sampled_from(["I", "J"]), st.integers(2019, 2021), st.sampled_from(REGIONS), VALUES)


def _greater(a, b):
    """a > b in ranking order: null above everything, NaN above numbers."""
    if a is None:
        return b is not None
    if b is None:
        return False
    if math.isnan(a):
        return not math.isnan(b)
    if math.isnan(b):
        return False
    return a > b


def _mean(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return None
    return sum(vals) / len(vals)


def _brute(rows):
    out = []
    for ind, year, code, value, region in rows:
        if region in (None, "nan"):
            continue
        peers = [r for r in rows if r[4] not in (None, "nan") and r[0] == ind]
        same_year = [r for r in peers if r[1] == year]
        same_region_year = [r for r in same_year if r[4] == region]
        same_region = [r for r in peers if r[4] == region]
        out.append((
            ind, year, code, value,
            _mean([r[3] for r in same_year]),
            _mean([r[3] for r in same_region]),
            1 + sum(_greater(r[3], value) for r in same_year),
            1 + sum(_greater(r[3], value) for r in same_region_year),
        ))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=14))
def test_ranked_rows_match_brute_force(spark, rows):
    keyed = [(ind, y, f"C{i:02d}", v, r) for i, (ind, y, r, v) in enumerate(rows)]
    got = ranking.ranked_rows(facts(spark, keyed)).select(
        "indicator_id", "year", "country_code", "value", "avg_by_year", "avg_by_region",
        "rank_by_year", "rank_by_region",
    )
    assert_same_rows(got.collect(), _brute(keyed))


def test_results_ignore_partition_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = ranked.ranked_all_indicators(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = ranked.ranked_all_indicators(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(one, many)


def test_region_join_broadcasts_the_classification(spark, data_dir):
    t = PanelTables(spark, f"{data_dir}/sf0.01")
    plan = plan_text(clean.clean_enrich(t.observations, t.economies).rows)
    assert "BroadcastHashJoin Inner" in plan
    assert "SortMergeJoin" not in plan


def test_ranking_shares_one_exchange_for_year_windows(spark, data_dir):
    t = PanelTables(spark, f"{data_dir}/sf0.01")
    plan = plan_text(ranking.ranked_rows(t.facts))
    year_exchanges = [ln for ln in plan.splitlines() if "hashpartitioning(indicator_id" in ln and "year" in ln]
    assert len(year_exchanges) == 1
    assert "Window" in plan and "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    t = PanelTables(spark, f"{data_dir}/sf0.01")
    plan = plan_text(report_ops.coverage_by_indicator_year(t.observations, t.economies))
    assert "unit:string" not in plan and "obs_status" not in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, -3.0, 1.5, 1.5, 2.0, 9.0, float("nan")]),
                          st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=40),
       st.sampled_from([1, 3, 8]))
def test_global_rank_matches_brute_force(spark, values, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.rk for r in ranking.global_rank_desc(df, "v", "rk", buckets=buckets).collect()}
    expected = {
        i: (None if v is None else 1 + sum(_greater(w, v) for w in values if w is not None))
        for i, v in enumerate(values)
    }
    assert got == expected


READ_ONLY = [
    "clean_enrich", "clean_watchlist", "region_join", "filter_countries", "cast_year", "extract_full",
    "latest_landing_per_key", "value_revisions", "duplicate_landing_audit", "unmatched_country_codes",
    "batch_key_check", "coverage_by_indicator_year", "data_freshness_by_indicator", "next_extract_ranges",
    "indicator_panel_wide", "year_gaps", "yoy_change_all", "exports_change_by_year",
    "industrial_change_by_country", "employment_extremes_by_region", "fastest_cpi_growth",
    "regional_yearly_summary", "run_outcome_summary", "run_durations", "next_run_id",
    "page_cutoff", "paged_source", "page_quarantine", "page_decode", "regional_rank_movers", "stale_series",
]


def test_no_query_plans_a_cross_join(spark, data_dir):
    from yearpanel.plans import reports as named

    root = f"{data_dir}/sf0.001"
    for name in READ_ONLY:
        plan = plan_text(getattr(named, name)(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
