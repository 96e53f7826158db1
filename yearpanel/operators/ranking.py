"""Ranked tables: yearly and regional means and ranks of one measure.

For each indicator, only rows with a real region take part (aggregates such as
world totals are excluded). Per row:

* mean over the same year (all countries of that year, unweighted);
* mean over the same region with **all years pooled**;
* rank within the year, largest value first, ties sharing a rank with a gap
  after (1, 2, 2, 4), a null value ranking first;
* the same rank within the year and region.

Plan shape: the yearly mean and both ranks share one hash exchange on
(indicator, year); the (indicator, year, region) window reuses it because that
partitioning already clusters it. The pooled regional mean is a partial
``groupBy`` (a few rows per indicator) joined back, which avoids shuffling
every row a second time. Window partitions are bounded: one (indicator, year)
holds at most one row per classified economy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions import is_ranked_region

RANKED_BASE = ("year", "country_code", "country_name", "region")


def exclude_aggregates(facts: DataFrame) -> DataFrame:
    """Facts whose region is neither null nor the text ``nan``."""
    return facts.where(is_ranked_region("region"))


def indicator_named(catalogue: DataFrame, table_name: str) -> DataFrame:
    """The catalogue row(s) of one table name, active or not."""
    return catalogue.where(F.col("table_name") == F.lit(table_name)).select(
        "indicator_id", "table_name"
    )


def facts_of(facts: DataFrame, catalogue: DataFrame, table_name: str) -> DataFrame:
    """Stored facts of the indicator that the catalogue names ``table_name``."""
    ids = indicator_named(catalogue, table_name).select(F.col("indicator_id").alias("_id"))
    return facts.join(ids, facts["indicator_id"] == ids["_id"], "left_semi")


def measure_projection(eligible: DataFrame, name: str) -> DataFrame:
    """Identifying columns plus the value named after the indicator."""
    return eligible.select(*RANKED_BASE, F.col("value").alias(name))


def _desc_nulls_first(c: str):
    return F.col(c).desc_nulls_first()


def with_year_windows(eligible: DataFrame, group: tuple = ("indicator_id",), value: str = "value") -> DataFrame:
    """Add ``avg_by_year``, ``rank_by_year`` and ``rank_by_region``."""
    by_year = Window.partitionBy(*group, "year")
    ranked_year = by_year.orderBy(_desc_nulls_first(value))
    ranked_region = Window.partitionBy(*group, "year", "region").orderBy(_desc_nulls_first(value))
    return eligible.select(
        "*",
        F.avg(value).over(by_year).alias("avg_by_year"),
        F.rank().over(ranked_year).cast("long").alias("rank_by_year"),
        F.rank().over(ranked_region).cast("long").alias("rank_by_region"),
    )


def region_means(eligible: DataFrame, group: tuple = ("indicator_id",), value: str = "value") -> DataFrame:
    """Mean per (indicator, region) over all years; nulls skipped."""
    return eligible.groupBy(*group, "region").agg(F.avg(value).alias("avg_by_region"))


def with_region_means(df: DataFrame, eligible: DataFrame, group: tuple = ("indicator_id",), value: str = "value") -> DataFrame:
    means = region_means(eligible, group, value)
    return df.join(means, [*group, "region"], "left")


def avg_by_year(facts: DataFrame) -> DataFrame:
    """Per ranked-eligible row, the mean over its indicator and year."""
    eligible = exclude_aggregates(facts)
    w = Window.partitionBy("indicator_id", "year")
    return eligible.select(
        "indicator_id", "year", "country_code", "region", "value",
        F.avg("value").over(w).alias("avg_by_year"),
    )


def avg_by_region(facts: DataFrame) -> DataFrame:
    """Per ranked-eligible row, the mean over its indicator and region, all
    years pooled."""
    eligible = exclude_aggregates(facts).select(
        "indicator_id", "year", "country_code", "region", "value"
    )
    return with_region_means(eligible, eligible).select(
        "indicator_id", "year", "country_code", "region", "value", "avg_by_region"
    )


def rank_by_year(facts: DataFrame) -> DataFrame:
    """Rank within indicator and year, largest first, nulls first, gaps after ties."""
    eligible = exclude_aggregates(facts)
    w = Window.partitionBy("indicator_id", "year").orderBy(_desc_nulls_first("value"))
    return eligible.select(
        "indicator_id", "year", "country_code", "region", "value",
        F.rank().over(w).cast("long").alias("rank_by_year"),
    )


def rank_by_region(facts: DataFrame) -> DataFrame:
    """Rank within indicator, year and region, largest first, nulls first."""
    eligible = exclude_aggregates(facts)
    w = Window.partitionBy("indicator_id", "year", "region").orderBy(_desc_nulls_first("value"))
    return eligible.select(
        "indicator_id", "year", "country_code", "region", "value",
        F.rank().over(w).cast("long").alias("rank_by_region"),
    )


def ranked_rows(facts: DataFrame) -> DataFrame:
    """All four statistics for every indicator in ``facts``, each indicator on
    its own. Columns: indicator_id, year, country_code, country_name, region,
    value, avg_by_year, avg_by_region, rank_by_year, rank_by_region."""
    eligible = exclude_aggregates(facts).select(
        "indicator_id", "year", "country_code", "country_name", "region", "value"
    )
    with_year = with_year_windows(eligible)
    full = with_region_means(with_year, eligible)
    return full.select(
        "indicator_id", "year", "country_code", "country_name", "region", "value",
        "avg_by_year", "avg_by_region", "rank_by_year", "rank_by_region",
    )


def name_ranked(rows: DataFrame, name: str) -> DataFrame:
    """Rename generic ranked columns after the indicator's table name."""
    return rows.select(
        *RANKED_BASE,
        F.col("value").alias(name),
        F.col("avg_by_year").alias(f"avg_{name}_by_year"),
        F.col("avg_by_region").alias(f"avg_{name}_by_region"),
        F.col("rank_by_year").alias(f"rank_{name}_by_year"),
        F.col("rank_by_region").alias(f"rank_{name}_by_region"),
    )


def ranked_table(facts: DataFrame, catalogue: DataFrame, name: str) -> DataFrame:
    """The ranked table of the catalogue's ``name`` (unordered; see
    :func:`order_output`)."""
    return name_ranked(ranked_rows(facts_of(facts, catalogue, name)), name)


def order_output(df: DataFrame) -> DataFrame:
    """Ascending year, then country code (binary, i.e. code-point order)."""
    return df.orderBy("year", "country_code")


def ranked_all_indicators(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ranked rows of every stored indicator, with its catalogue table name
    (null when the catalogue lacks it)."""
    names = catalogue.select("indicator_id", "table_name")
    rows = ranked_rows(facts)
    return rows.join(names, "indicator_id", "left").select(
        "indicator_id", "table_name", "year", "country_code", "country_name", "region",
        "value", "avg_by_year", "avg_by_region", "rank_by_year", "rank_by_region",
    )


def ranked_table_sql(name: str, source: str = "facts") -> str:
    """The ranking definition of one named indicator as Spark SQL over a
    ``facts`` view (fact columns) and a ``catalogue`` view.

    Equivalent to :func:`ranked_table`; offered for users who keep ranking
    definitions as SQL text.
    """
    return f"""
SELECT year, country_code, country_name, region,
       value AS `{name}`,
       avg(value) OVER (PARTITION BY year) AS `avg_{name}_by_year`,
       avg(value) OVER (PARTITION BY region) AS `avg_{name}_by_region`,
       CAST(rank() OVER (PARTITION BY year ORDER BY value DESC NULLS FIRST) AS BIGINT) AS `rank_{name}_by_year`,
       CAST(rank() OVER (PARTITION BY year, region ORDER BY value DESC NULLS FIRST) AS BIGINT) AS `rank_{name}_by_region`
FROM {source}
WHERE region <> 'nan'
  AND indicator_id IN (SELECT indicator_id FROM catalogue WHERE table_name = '{name}')
ORDER BY year, country_code
"""


def global_rank_desc(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """``1 + number of rows with a greater value`` over the whole frame
    (ties share a rank, gaps follow; NaN counts as the greatest number; null
    values get a null rank), without a single-partition window.

    Values are cut into ranges by approximate quantiles (one small aggregate;
    the cut points are read on the driver); equal values always fall in the
    same range. Each range is ranked on its own (a window
    partitioned by range) and offset by the row counts of the ranges above
    it, which form a table of at most ``buckets`` rows.
    """
    v = F.col(value)
    ranked_part = df.where(v.isNotNull())
    finite = ranked_part.where(~F.isnan(v))
    probs = [i / buckets for i in range(1, buckets)]
    # At most buckets - 1 cut points, read once on the driver.
    cuts = finite.agg(F.percentile_approx(v, probs, 10000)).first()[0] if probs else None
    cut_array = F.array(*[F.lit(float(c)) for c in (cuts or [])]).cast("array<double>")
    # Range index: NaN above every number; otherwise how many cuts are <= v.
    bucket = F.when(F.isnan(v), F.lit(buckets)).otherwise(F.size(F.filter(cut_array, lambda c: c <= v)))
    tagged = ranked_part.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most buckets + 1 rows: a window over them is bounded by construction.
    above = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(v.desc())
    ranked = (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.rank().over(within) + F.col("_offset")).cast("long"))
        .drop("_bucket", "_offset")
    )
    missing = df.where(v.isNull()).withColumn(out, F.lit(None).cast("long"))
    return ranked.unionByName(missing)
