"""Changes of ranks over time, worked out for many months in one pass."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import is_ranked_region, is_usable_value, whole_year
from yearpanel.operators.history import SERIES, latest_rows
from yearpanel.session import parts_for
from yearpanel.sources.classification import region_lookup

#: Stands for the state before the first month at hand.
BEFORE = date(1000, 1, 1)
GROUP = ("indicator_id", "year")


def rank_changes(before: DataFrame, landed: DataFrame, classification: DataFrame) -> DataFrame:
    """Every change of a country's ranks in the months (UTC) of newly landed observations.

    ``before`` holds the latest row of every series until then (:func:`latest_rows`). One row
    per ``month`` and (indicator_id, year, country_code) that appears, gets another rank, or
    disappears (null ranks). Only years in which a value changed are ranked, and only for
    the months in which one did.

    Landings are reduced to one row per series and month before they meet, so the largest
    group is one year's countries times the months of changes. Years are dealt into parts by
    the number of landings, since the months multiply the rows only afterwards.
    """
    parts = parts_for(landed)
    monthly = latest_rows(landed, F.to_date(F.trunc("landed_at", "month")).alias("month"), parts=parts)
    rows = monthly.unionByName(before.withColumn("month", F.lit(BEFORE))).withColumn("year", whole_year("date"))
    regions = region_lookup(classification).where(is_ranked_region("region"))
    known = rows.where("year is not null").join(regions, rows["countryiso3code"] == regions["code"])

    series = Window.partitionBy(*GROUP, "countryiso3code").orderBy("month")
    latest = F.max("row").over(series.rowsBetween(Window.unboundedPreceding, 0))
    states = known.select(*GROUP, "countryiso3code", "region", "month", latest["value"].alias("value"))
    states = states.withColumn("value", F.when(is_usable_value("value"), F.col("value")))
    changed = states.withColumn("old", F.lag("value").over(series)).where("not value <=> old").drop("old")

    months = F.collect_set("month").over(Window.partitionBy(*GROUP))
    spans = changed.repartition(parts, *GROUP).select("*", months.alias("months"), F.lead("month").over(series).alias("until"))
    held = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    each = spans.withColumn("month", F.explode(held)).drop("months", "until")

    def rank(*by: str):
        order = Window.partitionBy(*GROUP, "month", *by).orderBy(F.desc_nulls_last("value"))
        return F.when(F.col("value").isNotNull(), F.rank().over(order).cast("long"))

    ranked = each.select("*", rank().alias("rank_by_year"), rank("region").alias("rank_by_region"))
    ranks = F.struct("rank_by_year", "rank_by_region")
    nothing = F.struct(*[F.lit(None).cast("long").alias(c) for c in ("rank_by_year", "rank_by_region")])
    moved = ranked.withColumn("moved", ~F.coalesce(F.lag(ranks).over(series), nothing).eqNullSafe(ranks))
    return moved.where(F.col("moved") & (F.col("month") > F.lit(BEFORE))).select(
        "month", "indicator_id", "year", F.col("countryiso3code").alias("country_code"), "rank_by_year", "rank_by_region"
    )
