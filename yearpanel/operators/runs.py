"""Reports over the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLOSING = ("success", "fail")


def _count_true(c):
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def run_durations(ledger: DataFrame) -> DataFrame:
    """Every finished run: earliest start, earliest closing row, its status and
    the seconds between them (fractions kept)."""
    is_start = F.col("status") == "start"
    is_close = F.col("status").isin(*CLOSING)
    runs = ledger.groupBy("pipeline_name", "run_id").agg(
        F.min(F.when(is_start, F.col("timestamp"))).alias("started_at"),
        F.min(F.when(is_close, F.struct("timestamp", "status"))).alias("_close"),
    )
    done = runs.where(F.col("started_at").isNotNull() & F.col("_close").isNotNull())
    ended = F.col("_close.timestamp")
    seconds = (F.unix_micros(ended) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000.0)
    return done.select(
        "pipeline_name", "run_id", "started_at", ended.alias("ended_at"),
        F.col("_close.status").alias("status"), seconds.alias("seconds"),
    )


def run_outcome_summary(ledger: DataFrame) -> DataFrame:
    """Per pipeline name: runs, succeeded, failed, unfinished, rows written
    more than once, and the first and last timestamp."""
    per_row = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_run = per_row.groupBy("pipeline_name", "run_id").agg(
        F.max(F.col("status") == "start").alias("_start"),
        F.max(F.col("status") == "success").alias("_success"),
        F.max(F.col("status") == "fail").alias("_fail"),
        (F.sum("_n") - F.count(F.lit(1))).alias("_repeated"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return per_run.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        _count_true(F.col("_success")).alias("succeeded"),
        _count_true(F.col("_fail")).alias("failed"),
        _count_true(F.col("_start") & ~F.col("_success") & ~F.col("_fail")).alias("unfinished"),
        F.sum("_repeated").cast("long").alias("repeated_rows"),
        F.min("_first").alias("first_at"),
        F.max("_last").alias("last_at"),
    )
