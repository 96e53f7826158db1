"""Numbered releases of the facts and ranked tables of all indicators.

Readers of plain tables can meet one indicator's new rows beside another's old ones, or a
ranked table that doesn't fit its facts. A release is seen whole or not at all:

* ``facts`` and ``ranked`` hold one folder per publication and indicator, which is never
  changed once written. A release rewrites only the indicators it touches.
* ``releases`` says which publication holds each indicator of a release. Every publication
  adds one file to it, as its last step, and the newest file is what readers follow. A
  publication that stops anywhere before leaves unlisted folders behind and nothing else.

Going back to an earlier release adds another such file. One publisher at a time is assumed;
readers need no coordination.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import ranking
from yearpanel.plans.corrections import source_facts
from yearpanel.plans.store import KeyViolation, key_problems
from yearpanel.schemas import FACT, FACT_COLUMNS, FACT_KEY
from yearpanel.session import Workspace
from yearpanel.sources.tables import PanelTables

LISTING = "step int, release int, indicator_id string, publication string"


class NoSuchRelease(LookupError):
    """The release was never published."""


class Releases:
    """The releases kept under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.facts_path, self.ranked_path, self.listing_path = (f"{root}/{name}" for name in ("facts", "ranked", "releases"))

    def listing(self) -> DataFrame:
        """One row per published step and indicator; empty before the first release."""
        try:
            return self.spark.read.schema(LISTING).parquet(self.listing_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LISTING)

    def current(self) -> int | None:
        """The number of the release that readers see, or None."""
        last = self.listing().agg(F.max(F.struct("step", "release"))).first()[0]
        return last.release if last else None

    def _members(self, release: int | None) -> list:
        """Indicator and publication of each part of a release: at most one row per indicator."""
        number = self.current() if release is None else release
        rows = self.listing().where(F.col("release") == number).select("indicator_id", "publication").distinct().collect()
        if number is None or not rows:
            raise NoSuchRelease(f"release {release if release is not None else '(current)'}")
        return [(r.indicator_id, r.publication) for r in rows if r.indicator_id is not None]

    def _read(self, path: str, schema, members: list) -> DataFrame:
        listed = self.spark.createDataFrame(members, "_id string, _publication string")
        stored = self.spark.read.schema(schema).parquet(path)
        # Both columns are folders, so other publications are not read.
        wanted = F.col("publication").isin(sorted({p for _, p in members}))
        same = (F.col("indicator_id") == F.col("_id")) & (F.col("publication") == F.col("_publication"))
        return stored.where(wanted).join(listed, same, "left_semi").drop("publication")

    def facts(self, release: int | None = None) -> DataFrame:
        """The facts of a release, the current one if none is named."""
        return self._facts_of(self._members(release))

    def _facts_of(self, members: list) -> DataFrame:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT.fields)
        return self._read(self.facts_path, f"{schema}, publication string", members).select(*FACT_COLUMNS)

    def ranked(self, release: int | None = None) -> DataFrame:
        """The ranked rows that belong to the facts of a release."""
        schema = (
            "indicator_id string, year int, country_code string, country_name string, region string, value double, "
            "avg_by_year double, avg_by_region double, rank_by_year bigint, rank_by_region bigint, publication string"
        )
        return self._read(self.ranked_path, schema, self._members(release))

    def _list(self, release: int, members: list) -> None:
        step = (self.listing().agg(F.max("step")).first()[0] or 0) + 1
        rows = [(step, release, i, p) for i, p in members] or [(step, release, None, None)]
        self.spark.createDataFrame(rows, LISTING).coalesce(1).write.mode("append").parquet(self.listing_path)

    def publish(self, batch: DataFrame, mode: str = "upsert") -> int:
        """Publish the current facts changed by a batch of fact rows as the next release,
        and return its number.

        ``upsert`` replaces rows of the same key whole and adds new ones; ``overwrite``
        replaces all rows of the batch's indicators. Null or repeated keys fail the
        publication before anything is written.
        """
        if mode not in ("upsert", "overwrite"):
            raise ValueError(f"unknown mode {mode!r}")
        batch = batch.select(*FACT_COLUMNS)
        if not key_problems(batch).isEmpty():
            raise KeyViolation("batch has null or repeated keys")
        touched = {r[0] for r in batch.select("indicator_id").distinct().collect()}
        before = self._members(None) if self.current() is not None else []
        old = [(i, p) for i, p in before if i in touched]
        rows = batch
        if old and mode == "upsert":
            rows = self._facts_of(old).join(batch.select(*FACT_KEY), list(FACT_KEY), "left_anti").unionByName(batch)
        name = uuid.uuid4().hex
        self._write(rows, self.facts_path, name)
        written = self._facts_of([(i, name) for i in touched])
        self._write(ranking.ranked_rows(written), self.ranked_path, name)
        release = (self.listing().agg(F.max("release")).first()[0] or 0) + 1
        self._list(release, [m for m in before if m[0] not in touched] + [(i, name) for i in sorted(touched)])
        return release

    def _write(self, rows: DataFrame, path: str, publication: str) -> None:
        named = rows.withColumn("publication", F.lit(publication)).hint("rebalance", "indicator_id")
        named.write.mode("append").partitionBy("publication", "indicator_id").parquet(path)

    def make_current(self, release: int) -> None:
        """Let readers see an earlier release again. Later ones stay readable by number."""
        self._list(release, self._members(release))

    def contents(self, release: int, before: int | None = None) -> DataFrame:
        """Per indicator of a release: its facts, ranked rows and last year, and how many
        facts are new or have another value than in the release ``before`` (all, if None)."""
        facts = self.facts(release)
        changed = F.lit(True)
        if before is not None:
            old = self.facts(before).select(*FACT_KEY, F.struct("value").alias("old"))
            facts = facts.join(old, list(FACT_KEY), "left")
            changed = F.col("old").isNull() | ~F.col("old.value").eqNullSafe(F.col("value"))
        counts = facts.groupBy("indicator_id").agg(
            F.count("*").alias("fact_rows"), F.max("year").alias("last_year"), F.count_if(changed).alias("changed_rows")
        )
        ranked = self.ranked(release).groupBy("indicator_id").agg(F.count("*").alias("_n"))
        return counts.join(ranked, "indicator_id", "left").select(
            F.lit(release).alias("release"), "indicator_id", "fact_rows",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("ranked_rows"), "last_year", "changed_rows",
        )


def publish_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored facts, then the same brought up to date with the source, and list
    what both releases hold."""
    t = PanelTables(spark, root)
    space = Workspace(spark)
    releases = Releases(spark, space.path("published"))
    first = releases.publish(t.facts)
    source_facts(t.observations, t.economies).write.parquet(space.path("source"))
    second = releases.publish(spark.read.parquet(space.path("source")))
    return releases.contents(first).unionByName(releases.contents(second, first))
