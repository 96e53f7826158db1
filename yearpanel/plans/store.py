"""Keyed fact tables on Parquet, and materialised tables.

A fact table is a Parquet dataset partitioned by ``indicator_id``, keyed by
(indicator_id, year, country_code). Parquet enforces no keys, so every load
checks the batch first and writes nothing when the check fails.

* ``insert``    appends; a null, repeated or already stored key fails the batch.
* ``upsert``    replaces matched rows whole (every non-key column, even by
  null), adds new keys and leaves other rows alone.
* ``overwrite`` replaces all stored rows of the batch's indicators.

Writes go through a staging copy in the run's workspace, then replace only
the touched ``indicator_id`` partitions (dynamic partition overwrite). The
staging copy cuts the lineage to the table being replaced. Spark removes old
partitions only after all tasks of the final write have succeeded, so a failed write
leaves the old rows. Should the job stop while the new files are moved into place,
the staged batch holds the complete new partitions. The commit is per partition; one
writer per table is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.schemas import FACT, FACT_KEY
from yearpanel.session import Workspace

LOAD_MODES = ("insert", "upsert", "overwrite")


def _has_parquet(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class KeyViolation(ValueError):
    """A batch breaks the table's key; nothing was written."""


class UnknownLoadMode(ValueError):
    """A load mode other than insert, upsert or overwrite."""


def validate_mode(mode: str) -> str:
    if mode not in LOAD_MODES:
        raise UnknownLoadMode(f"unknown load mode {mode!r}; expected one of {', '.join(LOAD_MODES)}")
    return mode


def key_problems(batch: DataFrame, keys: tuple = FACT_KEY) -> DataFrame:
    """Keys of the batch that are null in any part or occur more than once.

    One partial aggregation by key; the result is empty for a valid batch.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        batch.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | null_key)
    )


class FactTable:
    """A keyed Parquet table partitioned by one column (default ``indicator_id``).

    With a ``base`` the table starts out as that frame, which is only read: a partition
    is copied when a load first touches it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        workspace: Workspace,
        schema=FACT,
        keys: tuple = FACT_KEY,
        partition_col: str = "indicator_id",
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.workspace = workspace
        self.schema = schema
        self.columns = tuple(f.name for f in schema.fields)
        self.keys = keys
        self.partition_col = partition_col
        self.base = base
        self._moved: set = set()
        self._exists = False

    @classmethod
    def open(cls, spark: SparkSession, path: str, workspace: Workspace, **kwargs) -> "FactTable":
        """A handle on the table at ``path``, which may already hold rows."""
        table = cls(spark, path, workspace, **kwargs)
        table._exists = _has_parquet(spark, path)
        if table._exists and table.base is not None:
            own = spark.read.schema(table.schema).parquet(path)
            table._moved = {r[0] for r in own.select(table.partition_col).distinct().collect()}
        return table

    # -- reading ---------------------------------------------------------
    def exists(self) -> bool:
        return self._exists

    def read(self) -> DataFrame:
        """All rows, columns in table order. A missing table reads as empty."""
        own = None
        if self._exists:
            own = self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        if self.base is None:
            return own if own is not None else self.spark.createDataFrame([], self.schema)
        rest = self.base.select(*self.columns)
        if self._moved:
            moved = F.coalesce(F.col(self.partition_col).isin(list(self._moved)), F.lit(False))
            rest = rest.where(~moved)
        return rest.unionByName(own) if own is not None else rest

    # -- writing ---------------------------------------------------------
    def _write(self, df: DataFrame, mode: str, touched) -> None:
        """Write rows clustered by the partition column, one file per
        partition value and more for a large one; ``overwrite`` replaces only the partitions present,
        which are those ``touched``."""
        (
            df.select(*self.columns)
            .hint("rebalance", self.partition_col)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col)
            .parquet(self.path)
        )
        self._exists = True
        self._moved |= set(touched)

    def create(self, rows: DataFrame | None = None) -> "FactTable":
        """Create the table (empty, or holding ``rows``), replacing any old one."""
        data = rows if rows is not None else self.spark.createDataFrame([], self.schema)
        (
            data.select(*self.columns)
            .hint("rebalance", self.partition_col)
            .write.mode("overwrite")
            .partitionBy(self.partition_col)
            .parquet(self.path)
        )
        self._exists = True
        return self

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back."""
        path = self.workspace.staging(name)
        df.select(*self.columns).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path).select(*self.columns)

    def _profile(self, batch: DataFrame) -> dict:
        """One pass over the batch: rows and key problems per partition value.

        A partition value has a problem when its row count exceeds its count
        of distinct complete keys, i.e. a key repeats or has a null part. The
        result has one row per partition value present (a handful).
        """
        rest = [k for k in self.keys if k != self.partition_col]
        stats = batch.groupBy(self.partition_col).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*[F.col(k) for k in rest]).alias("keys"),
        )
        return {r[self.partition_col]: (r["rows"], r["keys"]) for r in stats.collect()}

    def _check(self, profile: dict) -> None:
        bad = [p for p, (rows, keys) in profile.items() if p is None or rows != keys]
        if bad:
            raise KeyViolation(f"batch has null or repeated keys in {self.partition_col} {bad[:5]}")

    def insert(self, batch: DataFrame) -> int:
        """Append the batch; any null, repeated or stored key fails it whole.

        Returns the number of rows appended (0 for an empty batch, which
        writes nothing).
        """
        batch = batch.select(*self.columns)
        profile = self._profile(batch)
        if not profile:
            return 0
        self._check(profile)
        stored = self.read().where(F.col(self.partition_col).isin(list(profile)))
        clash = batch.join(stored.select(*self.keys), list(self.keys), "left_semi")
        if not clash.isEmpty():
            sample = [r.asDict() for r in clash.select(*self.keys).limit(5).collect()]
            raise KeyViolation(f"batch keys already stored, e.g. {sample}")
        if self.base is None:
            self._write(self._stage(batch, "insert"), "append", profile)
        else:
            self._write(self._stage(stored.unionByName(batch), "insert"), "overwrite", profile)
        return sum(rows for rows, _ in profile.values())

    def upsert(self, batch: DataFrame) -> int:
        """Replace matched rows whole, add new keys, keep all other rows.

        Only the partitions the batch touches are rewritten. Applying the same
        batch twice gives the same table. Returns the number of batch rows.
        """
        batch = batch.select(*self.columns)
        profile = self._profile(batch)
        if not profile:
            return 0
        self._check(profile)
        stored = self.read().where(F.col(self.partition_col).isin(list(profile)))
        kept = stored.join(batch.select(*self.keys), list(self.keys), "left_anti")
        staged = self._stage(kept.unionByName(batch), "upsert")
        self._write(staged, "overwrite", profile)
        return sum(rows for rows, _ in profile.values())

    def overwrite(self, batch: DataFrame) -> int:
        """Replace every stored row of the batch's indicators by the batch.

        The batch is validated and staged before anything is removed; other
        indicators are untouched. An empty batch changes nothing.
        """
        batch = batch.select(*self.columns)
        profile = self._profile(batch)
        if not profile:
            return 0
        self._check(profile)
        self._write(self._stage(batch, "overwrite"), "overwrite", profile)
        return sum(rows for rows, _ in profile.values())

    def load(self, batch: DataFrame, mode: str) -> int:
        """Dispatch by mode name; an unknown mode is rejected before anything
        else, even for an empty batch."""
        validate_mode(mode)
        return getattr(self, mode)(batch)


# Characters Spark escapes as %XX in partition folder names.
_PARTITION_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')


def _partition_folder(path: str, column: str, value: str) -> str:
    escaped = "".join(
        f"%{ord(ch):02X}" if ch in _PARTITION_ESCAPES or ord(ch) < 0x20 else ch for ch in value
    )
    return f"{path}/{column}={escaped}"


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Make the partitions ``values`` of the table at ``path`` hold exactly the
    rows of ``df``: partitions with rows are replaced by a dynamic-overwrite
    write; partitions left without rows are overwritten with an empty frame,
    so no stale rows survive. Other partitions are untouched. Rows are clustered by
    ``column``, a large partition being shared out among tasks."""
    present = {r[0] for r in df.select(column).distinct().collect()}
    (
        df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(column).parquet(path)
    )
    empty = df.drop(column).limit(0)
    for value in values:
        if value not in present:
            empty.write.mode("overwrite").parquet(_partition_folder(path, column, value))


def copy_facts(spark: SparkSession, source: DataFrame, path: str, workspace: Workspace) -> FactTable:
    """A writable fact table that starts out as ``source``. Only the indicators that loads
    touch are copied to ``path``."""
    return FactTable(spark, path, workspace, base=source)


def materialize(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole with ``df`` (never appends).

    Rows are range-partitioned on the ordering of ``df`` if it has one; the
    write replaces the folder in one job.
    """
    df.write.mode("overwrite").parquet(path)
