"""Analyst reports over the stored facts.

Each report is a pure DataFrame transform. Windows are partitioned by a series
(indicator and country, or indicator and year), whose size is bounded by the
number of years or of classified economies, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import is_digit_text, is_ranked_region, is_usable_value, text_year
from yearpanel.operators.landings import source_view
from yearpanel.operators.ranking import global_rank_desc

MONITORED = ("unemployment", "cpi", "gdp", "exports", "industrial")


def _with_previous(df: DataFrame, series: list, value: str = "value") -> DataFrame:
    """Rows whose series also has a row for ``year - 1``, with that row's value
    as ``prev_value``. A gap in the years gives no row."""
    w = Window.partitionBy(*series).orderBy("year")
    return (
        df.select("*", F.lag("year").over(w).alias("_prev_year"), F.lag(value).over(w).alias("prev_value"))
        .where(F.col("_prev_year") == F.col("year") - 1)
        .drop("_prev_year")
    )


def yoy_change_all(facts: DataFrame) -> DataFrame:
    """Year-on-year change of every stored series where the previous year is
    stored (aggregates included)."""
    base = facts.select("indicator_id", "country_code", "year", "value")
    prev = _with_previous(base, ["indicator_id", "country_code"])
    return prev.select(
        "indicator_id", "country_code", "year", "value", "prev_value",
        (F.col("value") - F.col("prev_value")).alias("change"),
    )


def exports_change_by_year(eligible: DataFrame) -> DataFrame:
    """Change and percent change of each country's export index across
    consecutive stored years. Percent change is null when the previous value
    is 0."""
    base = eligible.select("country_code", "year", "value")
    prev = _with_previous(base, ["country_code"])
    change = F.col("value") - F.col("prev_value")
    return prev.select(
        "country_code", "year", F.col("value").alias("exports"),
        F.col("prev_value").alias("prev_exports"), change.alias("change"),
        F.when(F.col("prev_value") != 0, F.lit(100.0) * change / F.col("prev_value")).alias("pct_change"),
    )


def first_and_last(eligible: DataFrame) -> DataFrame:
    """Per country: row count, first and last year with a value, and the
    values in those years (rows with a null value do not count)."""
    rows = eligible.where(F.col("value").isNotNull())
    return rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max_by("value", "year").alias("last_value"),
    )


def industrial_change_by_country(eligible: DataFrame) -> DataFrame:
    """Industrial growth in each country's first and last stored year and the
    change between them (0 for a single year)."""
    fl = first_and_last(eligible)
    return fl.select(
        "country_code", "years", "first_year", "last_year", "first_value", "last_value",
        F.when(F.col("first_year") == F.col("last_year"), F.lit(0.0))
        .otherwise(F.col("last_value") - F.col("first_value"))
        .alias("change"),
    )


def fastest_cpi_growth(eligible: DataFrame) -> DataFrame:
    """Consumer price growth between each country's first and last stored year,
    ranked largest first across all countries (a distributed rank, see
    :func:`yearpanel.operators.ranking.global_rank_desc`)."""
    fl = first_and_last(eligible)
    growth = F.when(
        (F.col("first_value") != 0) & (F.col("first_year") != F.col("last_year")),
        F.col("last_value") / F.col("first_value") - 1,
    )
    g = fl.select(
        "country_code", "first_year", "last_year",
        F.col("first_value").alias("first_cpi"), F.col("last_value").alias("last_cpi"),
        growth.alias("growth"),
    )
    return global_rank_desc(g, "growth", "growth_rank").select(
        "country_code", "first_year", "last_year", "first_cpi", "last_cpi", "growth", "growth_rank"
    )


def employment_extremes_by_region(eligible: DataFrame) -> DataFrame:
    """Per year and region, the countries with the lowest and highest
    unemployment (the highest and lowest employment). Ties go to the smallest
    code. One partial aggregation; no join back."""
    rows = eligible.where(F.col("value").isNotNull())
    v, code = F.col("value"), F.col("country_code")
    lowest = F.min(F.struct(v.alias("v"), code.alias("c")))
    # NaN orders above every number; negate the rest so the minimum is the
    # largest value, and the code still breaks ties upward.
    highest = F.min(
        F.struct(
            F.when(F.isnan(v), 0).otherwise(1).alias("k"),
            (-v).alias("nv"),
            code.alias("c"),
            v.alias("v"),
        )
    )
    agg = rows.groupBy("year", "region").agg(lowest.alias("lo"), highest.alias("hi"))
    return agg.select(
        "year", "region",
        F.col("lo.c").alias("lowest_unemployment_code"), F.col("lo.v").alias("lowest_unemployment"),
        F.col("hi.c").alias("highest_unemployment_code"), F.col("hi.v").alias("highest_unemployment"),
    )


def indicator_panel_wide(facts: DataFrame, catalogue: DataFrame, names=MONITORED) -> DataFrame:
    """One row per country and year with the named indicators side by side
    (aggregates included). The pivot values are fixed, so no extra job is
    needed to discover them."""
    cat = catalogue.where(F.col("table_name").isin(list(names))).select("indicator_id", "table_name")
    tagged = facts.join(cat, "indicator_id")
    wide = tagged.groupBy("country_code", "year").pivot("table_name", list(names)).agg(F.first("value"))
    return wide.select("country_code", "year", *[F.col(n).cast("double").alias(n) for n in names])


def regional_yearly_summary(facts: DataFrame) -> DataFrame:
    """Per indicator, region and year: countries, reporting countries, and
    mean, minimum and maximum value."""
    return (
        facts.where(is_ranked_region("region"))
        .groupBy("indicator_id", "region", "year")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            F.count("value").alias("reporting"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def approx_quantiles_by_year(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per indicator and year, from
    mergeable quantile sketches (rank error at most n / accuracy)."""
    rows = facts.where(is_ranked_region("region") & is_usable_value("value"))
    agg = rows.groupBy("indicator_id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("indicator_id", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_reporters(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting country codes per indicator, over all
    landings, from mergeable HyperLogLog++ sketches."""
    reporting = is_usable_value("value") & F.col("countryiso3code").isNotNull() & (
        F.col("countryiso3code") != ""
    )
    return observations.groupBy(F.col("indicator.id").alias("indicator_id")).agg(
        F.approx_count_distinct(F.when(reporting, F.col("countryiso3code")), rsd).alias("reporters")
    )


def year_gaps(facts: DataFrame) -> DataFrame:
    """Years missing strictly inside each stored (indicator, country) series.

    One aggregation per series collects its distinct years (at most one per
    calendar year) and the gaps come from ``array_except`` -- no join.
    """
    s = facts.groupBy("indicator_id", "country_code").agg(
        F.min("year").alias("lo"), F.max("year").alias("hi"), F.collect_set("year").alias("years")
    )
    inner = F.when(
        F.col("hi") - F.col("lo") >= 2, F.sequence(F.col("lo") + 1, F.col("hi") - 1)
    ).otherwise(F.array().cast("array<int>"))
    return s.select(
        "indicator_id", "country_code",
        F.explode(F.array_except(inner, F.col("years"))).alias("missing_year"),
    )


def high_watermark(facts: DataFrame, column: str = "year") -> DataFrame:
    """Per indicator, the largest stored value of the incremental column,
    aggregates and null values included."""
    return facts.groupBy("indicator_id").agg(F.max(column).alias("incremental_value"))


def coverage_by_indicator_year(observations: DataFrame, classification: DataFrame) -> DataFrame:
    """Share of classified economies that report a value per indicator and
    year, in the current source view."""
    # The date is part of the view's key, so filtering it first is exact and
    # keeps non-year rows out of the shuffle.
    view = source_view(observations.where(is_digit_text("date")), columns=["value"])
    rows = view.select(
        F.col("indicator.id").alias("indicator_id"),
        text_year("date").alias("year"),
        "countryiso3code",
        is_usable_value("value").alias("_usable"),
    ).where(F.col("year").isNotNull())
    classified = (
        classification.where(F.col("code").isNotNull() & F.col("region").isNotNull())
        .select(F.col("code").alias("_code"))
        .distinct()
    )
    economies = classified.select(F.count(F.lit(1))).scalar()
    joined = rows.join(classified, rows["countryiso3code"] == classified["_code"], "left")
    agg = joined.groupBy("indicator_id", "year").agg(
        F.count_distinct(F.when(F.col("_code").isNotNull() & F.col("_usable"), F.col("_code"))).alias(
            "reporting"
        )
    )
    return agg.select(
        "indicator_id", "year", "reporting", economies.cast("long").alias("economies"),
        F.try_divide(F.col("reporting").cast("double"), economies.cast("double")).alias("share"),
    )


def data_freshness_by_indicator(
    catalogue: DataFrame, observations: DataFrame, facts: DataFrame
) -> DataFrame:
    """Per catalogue indicator: last landing, newest source year with a value,
    newest stored year and the lag between them."""
    src = observations.groupBy(F.col("indicator.id").alias("indicator_id")).agg(
        F.max("landed_at").alias("last_landed_at"),
        F.max(F.when(is_usable_value("value"), text_year("date"))).alias("latest_source_year"),
    )
    stored = facts.groupBy("indicator_id").agg(F.max("year").alias("stored_year"))
    out = (
        catalogue.select("indicator_id", "table_name", "active")
        .join(src, "indicator_id", "left")
        .join(stored, "indicator_id", "left")
    )
    return out.select(
        "indicator_id", "table_name", "active", "last_landed_at", "latest_source_year",
        "stored_year", (F.col("latest_source_year") - F.col("stored_year")).alias("lag_years"),
    )


def regional_rank_movers(ranked: DataFrame) -> DataFrame:
    """Change of each country's rank within its region from the previous
    stored year (same indicator and region); positive means it moved up.
    ``ranked`` holds rows of :func:`yearpanel.operators.ranking.ranked_rows`."""
    base = ranked.select("indicator_id", "country_code", "region", "year", "rank_by_region")
    w = Window.partitionBy("indicator_id", "country_code").orderBy("year")
    prev = base.select(
        "*",
        F.lag("year").over(w).alias("_prev_year"),
        F.lag("region").over(w).alias("_prev_region"),
        F.lag("rank_by_region").over(w).alias("prev_rank_by_region"),
    ).where((F.col("_prev_year") == F.col("year") - 1) & (F.col("_prev_region") == F.col("region")))
    return prev.select(
        "indicator_id", "country_code", "region", "year", "rank_by_region", "prev_rank_by_region",
        (F.col("prev_rank_by_region") - F.col("rank_by_region")).alias("rank_change"),
    )


def stale_series(facts: DataFrame) -> DataFrame:
    """Ranked-eligible series whose last stored year is behind the newest
    stored year of their indicator: countries that stopped reporting."""
    eligible = facts.where(is_ranked_region("region"))
    series = eligible.groupBy("indicator_id", "country_code").agg(F.max("year").alias("last_year"))
    newest = eligible.groupBy("indicator_id").agg(F.max("year").alias("indicator_last_year"))
    joined = series.join(newest, "indicator_id")
    return joined.where(F.col("last_year") < F.col("indicator_last_year")).select(
        "indicator_id", "country_code", "last_year", "indicator_last_year",
        (F.col("indicator_last_year") - F.col("last_year")).alias("years_behind"),
    )
