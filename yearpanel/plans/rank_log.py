"""Ranked tables kept current as observations land, with a log of every change of rank."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions import is_usable_value, whole_year
from yearpanel.operators import ranking
from yearpanel.operators.clean import drop_join_key, region_join
from yearpanel.operators.history import SERIES, latest_rows
from yearpanel.operators.rank_changes import rank_changes
from yearpanel.plans.store import replace_partitions
from yearpanel.session import Workspace, parts_for
from yearpanel.sources.tables import PanelTables

LATEST = (
    "countryiso3code string, date string, row struct<landed_at: timestamp, fetch_id: bigint, label: string, "
    "country: struct<id: string, value: string>, value: double>, indicator_id string"
)


class RankLog:
    """Three tables under one folder: the ``latest`` row of every series, the ``ranked``
    rows of all indicators, and the ``log``, one folder per batch.

    A batch is whatever landed since the last one, be it a day or a history of years; the
    log has the changes of each of its months. It costs the size of the batch and of the
    latest rows of its indicators, not of all landings. Batches come in the order of
    landing and end with a month. A batch that was stopped can be applied again under its
    name: its changes are written first, and the state they start from last.
    """

    def __init__(self, spark: SparkSession, root: str, classification: DataFrame):
        self.spark = spark
        self.classification = classification
        self.latest_path, self.ranked_path, self.log_path = (f"{root}/{name}" for name in ("latest", "ranked", "log"))
        self.workspace = Workspace(spark)

    def _latest(self) -> DataFrame:
        try:
            return self.spark.read.schema(LATEST).parquet(self.latest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LATEST)

    def apply(self, landed: DataFrame, batch: str) -> None:
        """Bring log and ranked tables up to date with newly landed observations."""
        # at most one row per indicator
        touched = [r[0] for r in landed.select("indicator.id").distinct().collect() if r[0] is not None]
        if not touched:
            return
        before = self._latest().where(F.col("indicator_id").isin(touched)).select(*SERIES, "row")
        rank_changes(before, landed, self.classification).write.mode("overwrite").parquet(f"{self.log_path}/batch={batch}")

        staged = self.workspace.staging("latest")
        both = before.unionByName(latest_rows(landed, parts=parts_for(landed))).groupBy(*SERIES).agg(F.max("row").alias("row"))
        both.where("indicator_id is not null").write.parquet(staged)
        latest = self.spark.read.parquet(staged)
        usable = latest.select(
            "indicator_id", whole_year("date").alias("year"), F.col("countryiso3code").alias("country_code"),
            F.col("row.country.value").alias("country_name"), "row.value",
        ).where(F.col("year").isNotNull() & is_usable_value("value"))
        facts = drop_join_key(region_join(usable, self.classification, code_col="country_code"))
        replace_partitions(ranking.ranked_rows(facts), self.ranked_path, "indicator_id", touched)
        replace_partitions(latest, self.latest_path, "indicator_id", touched)

    def changes(self) -> DataFrame:
        """The whole log."""
        return self.spark.read.parquet(self.log_path).drop("batch")

    def ranked(self) -> DataFrame:
        """The ranked rows of all indicators as of the last batch."""
        return self.spark.read.parquet(self.ranked_path)


def rank_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Log every change of a country's rank since observations began to land."""
    t = PanelTables(spark, root)
    log = RankLog(spark, Workspace(spark).path("ranks"), t.economies)
    log.apply(t.observations, "history")
    return log.changes()
