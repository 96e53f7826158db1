"""Caller-supplied SQL over the panel's tables.

Values are bound as named parameters (``:name``), never pasted into the text,
so a value cannot change the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    text: str,
    views: dict[str, DataFrame] | None = None,
    args: dict | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` with ``args``
    bound to its named parameters. Returns the (lazy) result."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def execute_sql(spark: SparkSession, text: str, args: dict | None = None) -> None:
    """Run a statement for its effect (DDL or an insert), which Spark executes
    as soon as it is submitted; no rows are brought back."""
    spark.sql(text, args=args or {})
