"""The run ledger: an append-only table of run events.

A run writes a ``start`` row, then a ``success`` or ``fail`` row with the same
run id, its settings as JSON text and its log text. Run ids count from 1 per
pipeline name. Rows are only ever appended.
"""

from __future__ import annotations

import json
import traceback
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.schemas import LEDGER, LEDGER_COLUMNS


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def next_run_ids(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """Per name in ``names.pipeline_name``: one more than its largest run id,
    or 1 when the ledger has no row for it."""
    top = ledger.groupBy("pipeline_name").agg(F.max("run_id").alias("_top"))
    wanted = names.select("pipeline_name").distinct()
    return wanted.join(top, "pipeline_name", "left").select(
        "pipeline_name", (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int").alias("next_run_id")
    )


@dataclass
class RunOutcome:
    pipeline_name: str
    run_id: int
    status: str
    logs: str | None
    result: object = None
    error: BaseException | None = None
    rows: list = field(default_factory=list)

    def raise_error(self) -> None:
        """Raises the error of a failed run."""
        if self.error is not None:
            raise self.error


class RunLedger:
    """An append-only ledger table at ``path``. Rows of an earlier ledger, ``base``, count
    as part of it but stay where they are."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: Callable[[], datetime] = utc_now,
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.clock = clock
        self.base = base
        self._exists = False

    @classmethod
    def open(cls, spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now) -> "RunLedger":
        """A handle on the ledger at ``path``, which may already hold rows."""
        from yearpanel.plans.store import _has_parquet

        ledger = cls(spark, path, clock)
        ledger._exists = _has_parquet(spark, path)
        return ledger

    def read(self) -> DataFrame:
        before = self.base.select(*LEDGER_COLUMNS) if self.base is not None else None
        if not self._exists:
            return before if before is not None else self.spark.createDataFrame([], LEDGER)
        own = self.spark.read.schema(LEDGER).parquet(self.path).select(*LEDGER_COLUMNS)
        return before.unionByName(own) if before is not None else own

    def append(self, rows: list) -> None:
        self.spark.createDataFrame(rows, LEDGER).write.mode("append").parquet(self.path)
        self._exists = True

    def next_run_id(self, pipeline_name: str) -> int:
        top = (
            self.read()
            .where(F.col("pipeline_name") == F.lit(pipeline_name))
            .agg(F.max("run_id"))
            .first()[0]
        )
        return (top or 0) + 1

    def run(self, pipeline_name: str, config: dict, work: Callable[[], object]) -> RunOutcome:
        """Record one run of ``work``: a start row, then success or fail.

        An exception from ``work`` is recorded with its traceback and returned
        in the outcome rather than raised, so one failing run does not stop a
        caller running several.
        """
        run_id = self.next_run_id(pipeline_name)
        config_text = json.dumps(config, sort_keys=True, default=str)
        start = (pipeline_name, run_id, self.clock(), "start", config_text, None)
        self.append([start])
        try:
            result = work()
            status, logs, error = "success", _describe(result), None
        except Exception as exc:
            result = None
            status, logs, error = "fail", "".join(traceback.format_exception(exc)), exc
        end_time = max(self.clock(), start[2])
        close = (pipeline_name, run_id, end_time, status, config_text, logs)
        self.append([close])
        return RunOutcome(pipeline_name, run_id, status, logs, result, error, [start, close])


def _describe(result) -> str:
    if result is None:
        return "completed"
    if isinstance(result, dict):
        return "; ".join(f"{k}={v}" for k, v in result.items())
    return str(result)
