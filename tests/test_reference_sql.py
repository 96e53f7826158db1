"""Each named query equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, duckdb_rows
from yearpanel.plans import corrections, rank_log, ranked, refresh, releases, reports
from yearpanel.plans.sql import reference_sql

QUERIES = {
    "top10_economies_by_gdp": ranked.top10_economies_by_gdp,
    "exports_change_by_year": reports.exports_change_by_year,
    "industrial_change_by_country": reports.industrial_change_by_country,
    "employment_extremes_by_region": reports.employment_extremes_by_region,
    "fastest_cpi_growth": reports.fastest_cpi_growth,
    "indicator_correlation": reports.indicator_correlation,
    "indicator_panel_wide": reports.indicator_panel_wide,
    "yoy_change_all": reports.yoy_change_all,
    "coverage_by_indicator_year": reports.coverage_by_indicator_year,
    "year_gaps": reports.year_gaps,
    "run_outcome_summary": reports.run_outcome_summary,
    "run_durations": reports.run_durations,
    "data_freshness_by_indicator": reports.data_freshness_by_indicator,
    "next_extract_ranges": reports.next_extract_ranges,
    "indicator_label_history": reports.indicator_label_history,
    "rename_columns": reports.rename_columns,
    "drop_missing": reports.drop_missing,
    "cast_year": reports.cast_year,
    "filter_countries": reports.filter_countries,
    "region_join": reports.region_join,
    "drop_join_key": reports.drop_join_key,
    "exclude_aggregates": ranked.exclude_aggregates,
    "measure_projection": ranked.measure_projection,
    "clean_enrich": reports.clean_enrich,
    "clean_watchlist": reports.clean_watchlist,
    "ranked_all_indicators": ranked.ranked_all_indicators,
    "regional_yearly_summary": reports.regional_yearly_summary,
    "latest_landing_per_key": reports.latest_landing_per_key,
    "value_revisions": reports.value_revisions,
    "page_quarantine": refresh.quarantine_pages,
    "batch_key_check": reports.batch_key_check,
    "unmatched_country_codes": reports.unmatched_country_codes,
    "duplicate_landing_audit": reports.duplicate_landing_audit,
    "materialize_sql": ranked.materialize_unemployment,
    "high_watermark": reports.high_watermark,
    "distinct_years": reports.distinct_years,
    "next_run_id": reports.next_run_id,
    "paged_source": reports.paged_source,
    "page_cutoff": reports.page_cutoff,
    "classification_scan": reports.classification_scan,
    "table_scan": reports.table_scan,
    "sql_query": reports.sql_query,
    "extract_full": reports.extract_full,
    "extract_incremental": reports.extract_incremental,
    "avg_by_year": ranked.avg_by_year,
    "avg_by_region": ranked.avg_by_region,
    "rank_by_year": ranked.rank_by_year,
    "rank_by_region": ranked.rank_by_region,
    "order_output": ranked.order_output,
    "unemployment_ranked": ranked.unemployment_ranked,
    "cpi_ranked": ranked.cpi_ranked,
    "gdp_ranked": ranked.gdp_ranked,
    "exports_ranked": ranked.exports_ranked,
    "industrial_ranked": ranked.industrial_ranked,
    "load_upsert": refresh.load_upsert,
    "load_overwrite": refresh.load_overwrite,
    "load_insert": refresh.load_insert,
    "refresh_indicator_full": refresh.refresh_indicator_full,
    "refresh_indicator_incremental": refresh.refresh_indicator_incremental,
    "refresh_watchlist": refresh.refresh_watchlist,
    "refresh_catalogue": refresh.refresh_catalogue,
    "load_dispatch": refresh.load_dispatch,
    "incremental_catch_up": refresh.incremental_catch_up,
    "regional_rank_movers": reports.regional_rank_movers,
    "stale_series": reports.stale_series,
    "value_history": corrections.value_history,
    "ranked_as_of": corrections.ranked_as_of,
    "backfill_revisions": corrections.backfill_revisions,
    "retry_failed_runs": corrections.retry_failed_runs,
    "annualise_quarterly": corrections.annualise_quarterly,
    "publish_release": releases.publish_release,
    "rank_change_log": rank_log.rank_change_log,
}

SQL = reference_sql()
ORDERED_MARK = "ORDER BY year, country_code"


def test_every_reference_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    sql = SQL[name]
    actual = QUERIES[name](spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert actual.columns == cols
    assert_same_rows(actual.collect(), expected, ordered=ORDERED_MARK in sql)
