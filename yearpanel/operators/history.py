"""The source through time: versions of every value, and rankings as of past times.

Landings keep what the feed answered and when. From them follows which value held for
every (indicator, country code, date) at any time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import is_ranked_region, is_usable_value, whole_year
from yearpanel.operators import ranking
from yearpanel.operators.landings import LANDING_ORDER
from yearpanel.sources.classification import region_lookup

SERIES = ("indicator_id", "countryiso3code", "date")
# What tells landings of the same moment apart, in the order of the observations' columns.
# Columns after the value can't change which value comes first or last.
_TIES = ("label", "country", "value")


def _keyed(observations: DataFrame) -> DataFrame:
    """Observations with a code and a date, under the names of ``SERIES``."""
    rows = observations.where(F.col("countryiso3code").isNotNull() & F.col("date").isNotNull())
    return rows.select(
        F.col("indicator.id").alias("indicator_id"), "countryiso3code", "date",
        *LANDING_ORDER, F.col("indicator.value").alias("label"), "country", "value",
    )


def value_history(observations: DataFrame) -> DataFrame:
    """One row per version of every source value: ``version`` (from 1), ``value``, the
    ``fetch_id`` that brought it, and the time it held, from ``valid_from`` up to but not
    including ``valid_to`` (null for the last).

    A landing opens a version when its value differs from the one before; null equals null
    and NaN equals NaN. The state at time T is the last version with ``valid_from`` up to T.

    A key polled very often has no task of its own: landings are compared within calendar
    months first, which leaves each month's changes, and then across months.
    """
    order = [F.asc_nulls_first(c) for c in (*LANDING_ORDER, *_TIES)]
    keyed = _keyed(observations).withColumn("month", F.trunc("landed_at", "month"))

    def changes(rows: DataFrame, *by: str) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order)
        first = F.lag(F.lit(1)).over(window).isNull()
        marked = rows.withColumn("opens", first | ~F.lag("value").over(window).eqNullSafe(F.col("value")))
        return marked.where("opens").drop("opens")

    opening = changes(changes(keyed, *SERIES, "month"), *SERIES)
    series = Window.partitionBy(*SERIES).orderBy(*order)
    return opening.select(
        *SERIES, F.row_number().over(series).alias("version"), "value", "fetch_id",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(series).alias("valid_to"),
    )


def latest_rows(observations: DataFrame, *by: Column, parts: int | None = None) -> DataFrame:
    """Per series, and further columns if given, the latest landed ``row``: when and how it
    landed, its names and its value. With ``parts``, series are dealt into so many parts
    first, which bounds a task's memory over many landings."""
    group = [*SERIES, *by]
    keyed = _keyed(observations)
    if parts:
        keyed = keyed.repartition(parts, *SERIES)
    return keyed.groupBy(*group).agg(F.max(F.struct(*LANDING_ORDER, *_TIES)).alias("row"))


def source_as_of(observations: DataFrame, times: list[datetime]) -> DataFrame:
    """The source view as it stood at each of the times: per ``as_of`` and series the latest
    row landed by then. All times are answered in one pass over the landings, with one
    aggregate each."""
    keyed = _keyed(observations).where(F.col("landed_at") <= F.lit(max(times)))
    row = F.struct(*LANDING_ORDER, *_TIES)
    latest = [F.max(F.when(F.col("landed_at") <= F.lit(t), row)).alias(f"_{i}") for i, t in enumerate(times)]
    states = F.array(*[F.struct(F.lit(t).alias("as_of"), F.col(f"_{i}").alias("row")) for i, t in enumerate(times)])
    each = keyed.groupBy(*SERIES).agg(*latest).select(*SERIES, F.explode(states).alias("state"))
    return each.where("state.row is not null").select("state.as_of", *SERIES, "state.row.*")


def ranked_as_of(observations: DataFrame, classification: DataFrame, times: list[datetime]) -> DataFrame:
    """Ranked rows of every indicator as the source stood at each of the times. Landings
    after a time never change its rows."""
    state = source_as_of(observations, times).withColumn("year", whole_year("date"))
    usable = state.where(F.col("year").isNotNull() & is_usable_value("value"))
    regions = region_lookup(classification).where(is_ranked_region("region"))
    eligible = usable.join(regions, usable["countryiso3code"] == regions["code"]).select(
        "as_of", "indicator_id", "year", F.col("countryiso3code").alias("country_code"),
        F.col("country.value").alias("country_name"), "region", "value",
    )
    group = ("as_of", "indicator_id")
    ranked = ranking.with_region_means(ranking.with_year_windows(eligible, group), eligible, group)
    return ranked.select(
        "as_of", "indicator_id", "year", "country_code", "country_name", "region", "value",
        "avg_by_year", "avg_by_region", "rank_by_year", "rank_by_region",
    )
