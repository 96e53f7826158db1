"""Views over landed observations.

Landings overlap: one (indicator, country code, date) recurs across landings,
often with a revised value. The *source view* keeps, per key, the record of the
latest landing, which is what the feed would answer today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.functions import first_four_year

LANDING_ORDER = ("landed_at", "fetch_id")
#: Indicators up to which a list of their year ranges is broadcast.
BROADCAST_RANGES = 100_000
# Observation columns that cleaning reads, besides the view's key and order.
CLEANING_COLUMNS = ["indicator", "country", "value"]


def latest_by_key(df: DataFrame, keys: list, order: tuple = LANDING_ORDER) -> DataFrame:
    """Per key, the row that is largest by ``order`` (later fields break ties).

    Implemented as one ``max`` over a struct whose leading fields are the order
    columns, so Spark combines map-side before the shuffle and no key's rows
    are ever gathered in one place. Remaining columns break exact ties, so the
    result is deterministic. The struct leaves out the key, which the groups hold.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order and c not in keys]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    grouped = df.groupBy(*keys).agg(winner)
    return grouped.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in cols])


def source_view(observations: DataFrame, columns: list | None = None, parts: int | None = None) -> DataFrame:
    """Per (indicator id, country code, date), both code and date non-null, the
    observation of the latest landing (ties to the larger fetch id); a null or
    NaN value in the winner stands.

    ``columns`` limits the carried columns to what the caller needs (the key
    and order columns are always kept); the aggregation buffer then holds
    only those, which keeps the shuffle narrow. Unless they name ``indicator``, that
    column has the id but not the long label.

    With ``parts`` (see :func:`yearpanel.session.parts_for`) the rows are dealt by key into
    so many parts before they are compared, which bounds a task's memory over many landings.
    """
    keyed = observations.where(F.col("countryiso3code").isNotNull() & F.col("date").isNotNull())
    if columns is not None:
        keep = ["fetch_id", "landed_at", "indicator", "countryiso3code", "date"]
        keyed = keyed.select(*keep, *[c for c in columns if c not in keep])
    label = [F.col("indicator").alias("value")] if columns is None or "indicator" in columns else []
    carried = F.col("indicator.value") if label else F.lit(None).cast("string")
    keyed = keyed.withColumns({"_ind": F.col("indicator.id"), "indicator": carried})
    keys = ["_ind", "countryiso3code", "date"]
    latest = latest_by_key(keyed.repartition(parts, *keys) if parts else keyed, keys)
    return latest.withColumn("indicator", F.struct(F.col("_ind").alias("id"), *label)).drop("_ind")


def of_ranges(observations: DataFrame, ranges: list) -> DataFrame:
    """Observations of the listed ``(indicator id, first year, last year)``, one entry per
    indicator. The overall span is filtered first; the list is broadcast while it is short."""
    year = first_four_year("date")
    listed = observations.sparkSession.createDataFrame(ranges, "_rid string, _lo int, _hi int")
    span = year.between(min((r[1] for r in ranges), default=0), max((r[2] for r in ranges), default=0))
    return observations.where(span).join(
        F.broadcast(listed) if len(ranges) <= BROADCAST_RANGES else listed,
        (observations["indicator"]["id"] == F.col("_rid")) & year.between(F.col("_lo"), F.col("_hi")),
        "left_semi",
    )


def of_indicator(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Observations of the indicators listed in ``indicators.indicator_id``.

    ``indicators`` is a handful of catalogue rows; the semi join keeps the
    observation columns only.
    """
    ids = indicators.select(F.col("indicator_id").alias("_sel_id")).distinct()
    return observations.join(
        ids, observations["indicator"]["id"] == ids["_sel_id"], "left_semi"
    )


def in_year_range(date: Column | str, lo: int, hi: int) -> Column:
    """The date's first four characters form a year in ``[lo, hi]``."""
    y = first_four_year(date)
    return (y >= F.lit(lo)) & (y <= F.lit(hi))


def extract_range(
    observations: DataFrame, indicators: DataFrame, lo: int, hi: int, columns: list | None = None
) -> DataFrame:
    """Source-view records of the given indicators for years ``lo`` to ``hi``.

    Filtering on indicator and date before the view is exact, since both are
    part of the view's key; it keeps other indicators and years out of the
    shuffle.
    """
    rows = of_indicator(observations, indicators).where(in_year_range("date", lo, hi))
    return source_view(rows, columns)


def parse_range(date_range: str) -> tuple[int, int]:
    """``"2019:2021"`` -> ``(2019, 2021)``, both ends included."""
    lo, _, hi = date_range.partition(":")
    return int(lo), int(hi or lo)


def format_range(lo: int, hi: int) -> str:
    return f"{lo}:{hi}"
