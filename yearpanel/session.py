"""Session and workspace helpers.

Jobs that write tables (loads, ranked tables, the ledger, streams) write under a
workspace folder. On a cluster that folder lives in the shared checkpoint folder
named by ``spark.checkpoint.dir``; only a local session without that setting gets
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task groups at most, when keys are spread evenly.
ROWS_PER_PART = 500_000


def build_session(app_name: str = "yearpanel", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the panel jobs assume: UTC session time and
    adaptive execution (runtime join selection, partition coalescing and skew
    splitting)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def parts_for(table: DataFrame, rows: int = ROWS_PER_PART) -> int:
    """Into how many parts to deal a table, so that each has about ``rows`` rows at most.

    Grouping by keys that mostly occur once gains nothing from combining rows before the
    shuffle, yet holds a whole input split in memory for it. Such rows are first dealt by
    key into parts of this number, whose size doesn't depend on that of the table. For a
    landed table the count reads file footers only.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither is set and the session is local, a fresh temporary folder is
    created and set as the checkpoint folder; a cluster session without the
    setting is an error, since a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="yearpanel-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


class Workspace:
    """A folder of tables written by one run of a job.

    Each run takes a fresh sub-folder, so reruns and concurrent runs never
    touch each other's files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        base = (root or checkpoint_root(spark)).rstrip("/")
        self.spark = spark
        self.root = f"{base}/yearpanel-run-{uuid.uuid4().hex}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def staging(self, name: str) -> str:
        """A fresh folder for a staged write; never reused."""
        return self.path("_staging", f"{name}-{uuid.uuid4().hex}")
