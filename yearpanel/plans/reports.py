"""Named read-only queries over the landed tables.

Every function takes a session and the folder holding the panel tables and
returns a lazy DataFrame; nothing runs until the caller asks for rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions import is_usable_value
from yearpanel.operators import audits, clean, correlation, landings, ranking, reports, runs
from yearpanel.session import Workspace
from yearpanel.sources import classification, pages
from yearpanel.sources.sql import run_sql
from yearpanel.sources.tables import PanelTables

CONFIGURED_RANGE = "2019:2021"
#: Rejected (landing, date) pairs up to which they are broadcast.
BROADCAST_REJECTED = 1_000_000


def _eligible(t: PanelTables, name: str) -> DataFrame:
    """Ranked-eligible stored facts of the catalogue's ``name``."""
    return ranking.exclude_aggregates(ranking.facts_of(t.facts, t.catalogue, name))


# -- cleaning steps ---------------------------------------------------------

def with_report(spark: SparkSession, found, name: str, path: str | None) -> DataFrame:
    """The accepted rows, after writing what was rejected to a new table at ``path`` (default:
    a table of that name in a workspace of its own)."""
    found.rejected.write.parquet(path or Workspace(spark).path(name))
    return found.rows


def written(spark: SparkSession, name: str, path: str | None = None):
    """Writes rejected landings to a new table, as :func:`with_report` does, and hands them
    back from there, for broadcast when they are few."""

    def write(rejected: DataFrame) -> DataFrame:
        target = path or Workspace(spark).path(name)
        rejected.write.parquet(target)
        found = spark.read.parquet(target)
        return F.broadcast(found) if found.count() <= BROADCAST_REJECTED else found

    return write


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """The six needed raw fields under the fact table's names."""
    return clean.rename_columns(PanelTables(spark, root).observations)


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Renamed observations without rows missing a year or a value."""
    return clean.drop_missing(clean.rename_columns(PanelTables(spark, root).observations))


def cast_year(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Usable observations with an integer year; landings holding a non-year
    date are rejected whole and listed with that date in the table ``report``."""
    obs = PanelTables(spark, root).observations
    usable = clean.drop_missing(clean.rename_columns(obs, keep=("fetch_id",)))
    settle = written(spark, "rejected_landings", report)
    return clean.reject_non_year_landings(usable, settle=settle).rows.drop("fetch_id")


def filter_countries(spark: SparkSession, root: str) -> DataFrame:
    """Observations of the ``exports_watch`` countries, by exact name."""
    t = PanelTables(spark, root)
    return clean.filter_countries(t.observations, clean.watchlist_names(t.watchlist))


def region_join(spark: SparkSession, root: str) -> DataFrame:
    """Observations with the classification's code and region attached."""
    t = PanelTables(spark, root)
    return clean.region_join(t.observations, t.economies)


def drop_join_key(spark: SparkSession, root: str) -> DataFrame:
    """The region join without the classification's code column."""
    t = PanelTables(spark, root)
    return clean.drop_join_key(clean.region_join(t.observations, t.economies))


def clean_enrich(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Raw observations cleaned into fact rows with their region. Landings holding a
    non-year date are left out and listed with that date in the table ``report``."""
    t = PanelTables(spark, root)
    settle = written(spark, "rejected_landings", report)
    return clean.clean_enrich(t.observations, t.economies, settle=settle).rows


def clean_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist countries' observations cleaned into fact rows (no region)."""
    t = PanelTables(spark, root)
    return clean.clean_watchlist(t.observations, clean.watchlist_names(t.watchlist)).rows


def classification_scan(spark: SparkSession, root: str) -> DataFrame:
    """Code and region of every classification row, by column name."""
    return classification.classification_scan(PanelTables(spark, root).economies)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the stored fact table."""
    return PanelTables(spark, root).facts.select(
        "year", "country_code", "country_name", "indicator_id", "indicator_value", "value", "region"
    )


def sql_query(spark: SparkSession, root: str) -> DataFrame:
    """Caller SQL with a bound parameter: fact rows per region of one indicator."""
    t = PanelTables(spark, root)
    return run_sql(
        spark,
        "SELECT region, count(*) AS n FROM indicator_facts WHERE indicator_id = :ind GROUP BY region",
        views={"indicator_facts": t.facts},
        args={"ind": "NA.GDP.CUR.USD"},
    )


# -- extraction ---------------------------------------------------------------

def extract_full(spark: SparkSession, root: str) -> DataFrame:
    """Source-view records of ``gdp`` for the configured range."""
    t = PanelTables(spark, root)
    lo, hi = landings.parse_range(CONFIGURED_RANGE)
    return landings.extract_range(t.observations, ranking.indicator_named(t.catalogue, "gdp"), lo, hi)


def extract_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Source-view records of ``gdp`` for the year after its stored mark, or
    the configured range when nothing is stored.

    The mark is one aggregate read on the driver (a single number).
    """
    t = PanelTables(spark, root)
    ind = ranking.indicator_named(t.catalogue, "gdp")
    mark = ranking.facts_of(t.facts, t.catalogue, "gdp").agg(F.max("year")).first()[0]
    lo, hi = (mark + 1, mark + 1) if mark is not None else landings.parse_range(CONFIGURED_RANGE)
    return landings.extract_range(t.observations, ind, lo, hi)


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator, the largest stored year (the mark incremental runs start after)."""
    return reports.high_watermark(PanelTables(spark, root).facts)


def distinct_years(spark: SparkSession, root: str) -> DataFrame:
    """The distinct raw date texts of all landed observations, before cleaning."""
    return audits.distinct_years(PanelTables(spark, root).observations)


def next_extract_ranges(spark: SparkSession, root: str) -> DataFrame:
    """For each active indicator: the next incremental range and how many
    usable source-view rows it already has."""
    t = PanelTables(spark, root)
    lo0, hi0 = landings.parse_range(CONFIGURED_RANGE)
    marks = t.facts.groupBy("indicator_id").agg(F.max("year").alias("_mark"))
    ranges = (
        t.catalogue.where(F.col("active"))
        .select("indicator_id")
        .join(marks, "indicator_id", "left")
        .select(
            "indicator_id",
            F.coalesce(F.col("_mark") + 1, F.lit(lo0)).alias("_lo"),
            F.coalesce(F.col("_mark") + 1, F.lit(hi0)).alias("_hi"),
        )
    )
    # One row per active indicator: bounded by the catalogue.
    wanted = landings.of_ranges(t.observations, [tuple(r) for r in ranges.collect()])
    view = landings.source_view(wanted, columns=["value"])
    available = (
        view.where(is_usable_value("value"))
        .groupBy(F.col("indicator.id").alias("indicator_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = ranges.join(available, "indicator_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select(
        "indicator_id",
        F.concat_ws(":", F.col("_lo").cast("string"), F.col("_hi").cast("string")).alias("date_range"),
        n.alias("available"),
        (n == 0).alias("stalled"),
    )


# -- pages ------------------------------------------------------------------------

def page_decode(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """One row per record of every landed page, whatever its status. Pages whose body isn't
    valid JSON are listed in the table ``report``."""
    return with_report(spark, pages.page_decode(PanelTables(spark, root).api_pages), "malformed_pages", report)


def record_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Records of all landed pages with nested fields as columns of their own, named
    ``parent.child``."""
    return pages.flatten_records(pages.page_decode(PanelTables(spark, root).api_pages).rows)


def page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Each request's pages before its first failed, malformed or end-of-data page."""
    return pages.page_cutoff(PanelTables(spark, root).api_pages)


def page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages that cannot be used, with the reason (status or malformed)."""
    return pages.page_quarantine(PanelTables(spark, root).api_pages)


def paged_source(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Each request's pages in order up to the end of data. Requests with a bad page before
    it are left out and listed with the page and reason in the table ``report``."""
    return with_report(spark, pages.paged_source(PanelTables(spark, root).api_pages), "failed_requests", report)


# -- analyst reports ---------------------------------------------------------------

def exports_change_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Change and percent change of each country's export index between consecutive stored years."""
    return reports.exports_change_by_year(_eligible(PanelTables(spark, root), "exports"))


def industrial_change_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Industrial growth in each country's first and last stored year and the change between them."""
    return reports.industrial_change_by_country(_eligible(PanelTables(spark, root), "industrial"))


def employment_extremes_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per year and region, the countries with the lowest and highest unemployment."""
    return reports.employment_extremes_by_region(_eligible(PanelTables(spark, root), "unemployment"))


def fastest_cpi_growth(spark: SparkSession, root: str) -> DataFrame:
    """Consumer price growth from each country's first to last stored year, ranked largest first."""
    return reports.fastest_cpi_growth(_eligible(PanelTables(spark, root), "cpi"))


def indicator_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of stored indicators over the country-years both report."""
    return correlation.indicator_correlation(PanelTables(spark, root).facts)


def indicator_panel_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per country and year with the five monitored indicators side by side."""
    t = PanelTables(spark, root)
    return reports.indicator_panel_wide(t.facts, t.catalogue)


def yoy_change_all(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of every stored series where the previous year is stored."""
    return reports.yoy_change_all(PanelTables(spark, root).facts)


def coverage_by_indicator_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of classified economies reporting a value, per indicator and year, in the source view."""
    t = PanelTables(spark, root)
    return reports.coverage_by_indicator_year(t.observations, t.economies)


def year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Years missing inside each stored indicator-country series (they stall incremental runs)."""
    return reports.year_gaps(PanelTables(spark, root).facts)


def regional_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator, region and year: countries, reporting countries, mean, minimum and maximum."""
    return reports.regional_yearly_summary(PanelTables(spark, root).facts)


def approx_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile per indicator and year over ranked-eligible facts."""
    return reports.approx_quantiles_by_year(PanelTables(spark, root).facts)


def approx_distinct_reporters(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct reporting country codes per indicator, over all landings."""
    return reports.approx_distinct_reporters(PanelTables(spark, root).observations)


def data_freshness_by_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue indicator: last landing, newest source year, newest stored year and the lag."""
    t = PanelTables(spark, root)
    return reports.data_freshness_by_indicator(t.catalogue, t.observations, t.facts)


# -- audits -------------------------------------------------------------------------

def indicator_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Each indicator's text labels as landed, with counts and first and last landing times."""
    return audits.indicator_label_history(PanelTables(spark, root).observations)


def latest_landing_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The source view: per indicator, country code and date, the latest landing's record."""
    return audits.latest_landing_per_key(PanelTables(spark, root).observations)


def value_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose value changed between landings, with the first and latest value."""
    return audits.value_revisions(PanelTables(spark, root).observations)


def duplicate_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landings written more than once, with their total and distinct row counts."""
    return audits.duplicate_landing_audit(PanelTables(spark, root).observations)


def unmatched_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country codes of observations that the classification lacks (they drop in the region join)."""
    t = PanelTables(spark, root)
    return audits.unmatched_country_codes(t.observations, t.economies)


def batch_key_check(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Fact keys occurring more than once within one landing's cleaned rows. Landings holding
    a non-year date are left out and listed with that date in the table ``report``."""
    t = PanelTables(spark, root)
    return audits.batch_key_check(t.observations, t.economies, settle=written(spark, "rejected_landings", report))


# -- ledger reports --------------------------------------------------------------

def run_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline: runs succeeded, failed and unfinished, and ledger rows written twice."""
    return runs.run_outcome_summary(PanelTables(spark, root).ledger)


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, outcome and duration of every finished run in the ledger."""
    return runs.run_durations(PanelTables(spark, root).ledger)


def next_run_id(spark: SparkSession, root: str, new_name: str = "monitor_new") -> DataFrame:
    """Next run id for every pipeline name in the ledger and for ``new_name``."""
    from yearpanel.plans.ledger import next_run_ids

    ledger = PanelTables(spark, root).ledger
    names = ledger.select("pipeline_name").unionByName(
        spark.createDataFrame([(new_name,)], "pipeline_name string")
    )
    return next_run_ids(ledger, names)


def regional_rank_movers(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of every country's rank within its region."""
    return reports.regional_rank_movers(ranking.ranked_rows(PanelTables(spark, root).facts))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    """Series that stopped before their indicator's newest stored year."""
    return reports.stale_series(PanelTables(spark, root).facts)
