"""The country classification: code to region.

The classification is a small, fixed-size dimension (a few hundred economies
and aggregates). Aggregates such as world totals have a code and no region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def classification_scan(economies: DataFrame) -> DataFrame:
    """The code and region columns of the classification, chosen by name.

    Every row is kept as stored, including rows empty in every column; nothing
    is trimmed.
    """
    return economies.select(F.col("code"), F.col("region"))


def read_classification_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed classification CSV and keep ``Code`` and ``Region`` by name.

    All columns are read as text and selected by header name: a two-column
    schema would bind by position and read the wrong columns. Quoted commas and
    non-ASCII names are handled by the CSV reader.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    renamed = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
    return renamed.select(F.col("Code").alias("code"), F.col("Region").alias("region"))


def region_lookup(classification: DataFrame) -> DataFrame:
    """One row per non-empty code with its region (null for aggregates).

    Repeated classification rows are copies of each other; grouping by code
    keeps the join from multiplying observation rows. The result stays small
    (bounded by the classification), so the planner's size check broadcasts it.
    """
    return (
        classification.where(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("code")
        .agg(F.min("region").alias("region"))
    )
