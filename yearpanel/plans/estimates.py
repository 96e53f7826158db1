"""Estimates of unreported values, in tables of their own apart from the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel.operators import estimates
from yearpanel.session import Workspace
from yearpanel.sources.tables import PanelTables


def write_estimates(facts: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the tables ``estimates`` and ``estimate_errors`` under ``root``, replacing
    earlier ones, and return both. The errors are those on held-out values, per indicator."""
    spark = facts.sparkSession
    values = estimates.reported_values(facts)
    sums = estimates.series_sums(values)
    estimates.held_out_errors(values, sums).write.mode("overwrite").parquet(f"{root}/estimate_errors")
    errors = spark.read.parquet(f"{root}/estimate_errors")
    estimates.estimate_missing(values, sums, errors).write.mode("overwrite").parquet(f"{root}/estimates")
    return spark.read.parquet(f"{root}/estimates"), errors


def estimate_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Estimate what economies have not reported, between the first and last stored year of
    each indicator."""
    return write_estimates(PanelTables(spark, root).facts, Workspace(spark).path("estimates"))[0]
