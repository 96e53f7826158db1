"""Access to the landed panel tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL_TABLES = (
    "observations",
    "api_pages",
    "economies",
    "watchlist",
    "indicator_catalogue",
    "indicator_facts",
    "run_ledger",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class PanelTables:
    """The landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def observations(self) -> DataFrame:
        return self.read("observations")

    @property
    def api_pages(self) -> DataFrame:
        return self.read("api_pages")

    @property
    def economies(self) -> DataFrame:
        return self.read("economies")

    @property
    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    @property
    def catalogue(self) -> DataFrame:
        return self.read("indicator_catalogue")

    @property
    def facts(self) -> DataFrame:
        return self.read("indicator_facts")

    @property
    def ledger(self) -> DataFrame:
        return self.read("run_ledger")

    def register_views(self, names=PANEL_TABLES) -> None:
        """Register the tables as temporary views for SQL."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)
