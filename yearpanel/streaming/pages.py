"""Streaming page decoding and continuous fact refresh.

Pages are read with the file source and a declared schema, so a stream can
start on an empty folder. Progress lives in a checkpoint: a stopped stream
resumes with the files it has not processed yet.

Every micro-batch is written by ``foreachBatch`` into folders named after the
batch id, with overwrite. A batch that is replayed after a failure rewrites
its own folders, so no page is applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions import is_digit_text, is_usable_value, text_year
from yearpanel.operators import ranking
from yearpanel.operators.landings import latest_by_key
from yearpanel.plans.store import replace_partitions
from yearpanel.schemas import API_PAGE, FACT, FACT_COLUMNS, FACT_KEY
from yearpanel.sources.classification import region_lookup
from yearpanel.sources.pages import PAGE_COLUMNS, Decoded, body_hash, decode_usable_pages

PAGE_ORDER = ("fetched_at", "fetch_id", "page", "item")
WINNER_SCHEMA = (
    "fetched_at timestamp, fetch_id bigint, page int, item int, year int, country_code string, "
    "country_name string, indicator_id string, indicator_value string, value double, region string"
)
WINNER_TYPES = dict(part.strip().split(" ") for part in WINNER_SCHEMA.split(","))


def page_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages under ``folder`` as a stream."""
    return spark.readStream.schema(API_PAGE).parquet(folder)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A landed page table as a stream, be it one file or a folder of part files.
    Raises an error when there is no such table.

    The file source takes a plain path for a folder. A pattern makes it look at what
    is there, and this one matches just the path.
    """
    spark.read.parquet(path)
    return page_stream(spark, f"{path[:-1]}[{path[-1]}]")


def distinct_pages(stream: DataFrame) -> DataFrame:
    """Drop page rows identical to one seen before, in this batch or any
    earlier one. The state holds the narrow page columns and a SHA-256 of the
    body, not the body itself."""
    return stream.withColumn("_h", body_hash()).dropDuplicates([*PAGE_COLUMNS, "_h"]).drop("_h")


def _table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


class PageDecodeStream:
    """Decode pages as they land into a raw observation table.

    Usable pages (status 200, valid JSON) give one row per record; other pages
    go to a quarantine table with a reason.
    """

    def __init__(self, spark: SparkSession, out_dir: str, checkpoint: str):
        self.spark = spark
        self.raw = f"{out_dir}/raw_observations"
        self.quarantine = f"{out_dir}/page_quarantine"
        self.checkpoint = checkpoint

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_usable_pages(batch, keep=True)
        decoded.rows.write.mode("overwrite").parquet(_batch_folder(self.raw, batch_id))
        decoded.rejected.write.mode("overwrite").parquet(_batch_folder(self.quarantine, batch_id))
        decoded.release()

    def _writer(self, pages: DataFrame):
        return (
            distinct_pages(pages)
            .writeStream.foreachBatch(self._write)
            .option("checkpointLocation", self.checkpoint)
        )

    def run(self, pages: DataFrame) -> None:
        """Process everything available, then stop (restartable)."""
        self._writer(pages).trigger(availableNow=True).start().awaitTermination()

    def start(self, pages: DataFrame, interval: str = "1 minute"):
        """Keep decoding as pages land, one micro-batch per ``interval``;
        returns the running query."""
        return self._writer(pages).trigger(processingTime=interval).start()

    def rows(self) -> DataFrame:
        df = self.spark.read.parquet(self.raw)
        return df.drop("batch_id")


class ContinuousRefresh:
    """Keep a fact table current from landed pages read as a stream.

    State kept in tables (all under ``out_dir``):

    * ``candidates`` -- every usable record seen, by batch (the landing history);
    * ``rejected``   -- requests holding a non-year date, by batch;
    * ``winners``    -- per fact key, the cleaned record of the latest page
      (fetched_at, then fetch id, then page, then item), partitioned by
      indicator;
    * ``facts``      -- the stored rows with winners in place of matched keys,
      partitioned by indicator;
    * ``ranked``     -- ranked rows of every touched indicator, by table name.

    Call :meth:`initialize` once for a new ``out_dir``; a restart constructs
    the job again over the same folders and calls :meth:`run` or
    :meth:`start`. Each micro-batch rewrites only the indicators it touches, so its cost is
    bounded by those indicators' fact partitions plus the batch. A request
    rejected in a later batch than some of its pages retracts its earlier
    winners: only those keys are recomputed from the history. The end state
    equals the same work done as one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        stored_facts: DataFrame,
        classification: DataFrame,
        catalogue: DataFrame,
        out_dir: str,
        checkpoint: str,
    ):
        self.spark = spark
        self.classification = classification
        self.catalogue = catalogue
        self.root = out_dir
        self.checkpoint = checkpoint
        self.base_path = f"{out_dir}/base_facts"
        self.facts_path = f"{out_dir}/facts"
        self.winners_path = f"{out_dir}/winners"
        self.candidates_path = f"{out_dir}/candidates"
        self.rejected_path = f"{out_dir}/rejected"
        self.quarantine_path = f"{out_dir}/page_quarantine"
        self.ranked_path = f"{out_dir}/ranked_by_name"
        self._stored = stored_facts
        self._has_winners = False

    # -- setup -----------------------------------------------------------------
    def initialize(self, snapshot: bool = True) -> None:
        """Start the fact table from the stored facts.

        With ``snapshot`` the stored facts are first copied as the base that
        retractions restore from; pass ``False`` when the stored facts are a
        read-only table that will not change while the stream runs.
        """
        base = self._stored.select(*FACT_COLUMNS)
        if snapshot:
            base.write.mode("overwrite").partitionBy("indicator_id").parquet(self.base_path)
            base = self._facts_at(self.base_path)
        base.hint("rebalance", "indicator_id").write.mode("overwrite").partitionBy("indicator_id").parquet(
            self.facts_path
        )

    def _base(self) -> DataFrame:
        """The stored rows retractions restore from: the snapshot when one was
        taken, else the stored facts as given."""
        try:
            return self._facts_at(self.base_path)
        except AnalysisException:
            return self._stored.select(*FACT_COLUMNS)

    def _facts_at(self, path: str) -> DataFrame:
        """Fact rows of a written table, which may hold none and then has no schema itself."""
        return self.spark.read.schema(FACT).parquet(path).select(*FACT_COLUMNS)

    # -- per batch -------------------------------------------------------------
    def _candidates(self, batch: DataFrame) -> tuple[Decoded, DataFrame]:
        """Usable records. Pages with records that name no indicator are set aside too."""
        decoded = decode_usable_pages(batch, keep=True)
        nameless = decoded.rows.where(F.col("indicator.id").isNull()).select("fetch_id", "page").distinct()
        pages = decoded.cached.join(nameless, ["fetch_id", "page"], "left_semi").select(
            *PAGE_COLUMNS, F.lit("record without indicator").alias("reason")
        )
        decoded.rejected = decoded.rejected.unionByName(pages)
        usable = F.col("date").isNotNull() & is_usable_value("value") & F.col("indicator.id").isNotNull()
        return decoded, decoded.rows.where(usable).select(
            *PAGE_ORDER,
            F.col("date"),
            F.col("countryiso3code").alias("country_code"),
            F.col("country.value").alias("country_name"),
            F.col("indicator.id").alias("indicator_id"),
            F.col("indicator.value").alias("indicator_value"),
            F.col("value"),
        )

    def _clean(self, candidates: DataFrame, rejected: DataFrame) -> DataFrame:
        """Candidates of accepted requests, typed and joined to their region."""
        ok = candidates.join(rejected, "fetch_id", "left_anti").withColumn("year", text_year("date"))
        lookup = region_lookup(self.classification)
        joined = ok.join(lookup, ok["country_code"] == lookup["code"], "inner")
        return joined.select(*PAGE_ORDER, *FACT_COLUMNS)

    def _best(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, list(FACT_KEY), order=PAGE_ORDER)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        decoded, cand = self._candidates(batch)
        decoded.rejected.write.mode("overwrite").parquet(_batch_folder(self.quarantine_path, batch_id))
        cand.write.mode("overwrite").parquet(_batch_folder(self.candidates_path, batch_id))
        decoded.release()
        cand = spark.read.parquet(_batch_folder(self.candidates_path, batch_id))
        bad = cand.where(~is_digit_text("date") | text_year("date").isNull()).select("fetch_id").distinct()
        bad.write.mode("overwrite").parquet(_batch_folder(self.rejected_path, batch_id))
        rejected = spark.read.parquet(self.rejected_path).select("fetch_id").distinct()

        fresh = self._clean(cand, rejected)
        self._has_winners = self._has_winners or _table_exists(spark, self.winners_path)
        winners_all = (
            spark.read.parquet(self.winners_path)
            if self._has_winners
            else spark.createDataFrame([], WINNER_SCHEMA)
        ).select(*PAGE_ORDER, *FACT_COLUMNS)
        # Every indicator of the batch is rebuilt, those of rejected requests included: when
        # a stopped batch is replayed, its retractions may be in the winners already
        # but not in the facts.
        touched = {r[0] for r in cand.select("indicator_id").distinct().collect()}
        if not touched:
            return
        # The batch's rejected requests may have brought other indicators in earlier batches.
        bad = spark.read.parquet(_batch_folder(self.rejected_path, batch_id))
        if not bad.isEmpty():
            seen = spark.read.parquet(self.candidates_path).join(bad, "fetch_id", "left_semi")
            touched |= {r[0] for r in seen.select("indicator_id").distinct().collect()}
        touched = sorted(touched)
        old = winners_all.where(F.col("indicator_id").isin(touched))
        # Winners taken from a request that is now rejected must be retracted. They are in
        # the partitions at hand.
        retracted = old.join(rejected, "fetch_id", "left_semi").select(*FACT_KEY).cache()
        has_retraction = self._has_winners and not retracted.isEmpty()
        if has_retraction:
            history = spark.read.parquet(self.candidates_path).drop("batch_id")
            history = history.where(F.col("indicator_id").isin(touched))
            redo = self._clean(history, rejected).join(retracted, list(FACT_KEY), "left_semi")
            old = old.join(retracted, list(FACT_KEY), "left_anti").unionByName(self._best(redo))
        retracted.unpersist()
        # One marker row (null key, null fetch id) per touched indicator keeps
        # its partition present, so a retraction that removes every winner of
        # an indicator still replaces that partition. Readers skip markers.
        markers = spark.createDataFrame([(i,) for i in touched], "indicator_id string").select(
            *[F.lit(None).cast(WINNER_TYPES[c]).alias(c) for c in PAGE_ORDER],
            *[(F.col("indicator_id") if c == "indicator_id" else F.lit(None).cast(WINNER_TYPES[c]).alias(c))
              for c in FACT_COLUMNS],
        )
        winners = self._best(old.unionByName(fresh).unionByName(markers))
        if self._has_winners:
            # The new winners are computed from the table they replace: stage
            # them first so a failed write cannot lose the old ones.
            staged_w = f"{self.root}/_staging/winners/batch_id={batch_id}"
            winners.write.mode("overwrite").parquet(staged_w)
            winners = spark.read.parquet(staged_w)
        (
            winners.hint("rebalance", "indicator_id").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("indicator_id").parquet(self.winners_path)
        )
        self._has_winners = True
        winners = (
            spark.read.parquet(self.winners_path)
            .select(*PAGE_ORDER, *FACT_COLUMNS)
            .where(F.col("indicator_id").isin(touched) & F.col("fetch_id").isNotNull())
        )

        # The facts table is rebuilt from the base snapshot and the winners,
        # neither of which is the table being replaced, so no staging copy.
        base = self._base().where(F.col("indicator_id").isin(touched))
        facts = base.join(winners.select(*FACT_KEY), list(FACT_KEY), "left_anti").unionByName(
            winners.select(*FACT_COLUMNS)
        )
        replace_partitions(facts, self.facts_path, "indicator_id", touched)
        facts = self.facts().where(F.col("indicator_id").isin(touched))
        ranked = ranking.ranked_all_indicators(facts, self.catalogue)
        names = [
            r[0]
            for r in self.catalogue.where(F.col("indicator_id").isin(touched)).select("table_name").collect()
            if r[0] is not None
        ]
        replace_partitions(ranked, self.ranked_path, "table_name", names)

    def _writer(self, pages: DataFrame):
        return pages.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.checkpoint)

    def run(self, pages: DataFrame) -> None:
        """Apply everything available, then stop (restartable)."""
        self._writer(pages).trigger(availableNow=True).start().awaitTermination()

    def start(self, pages: DataFrame, interval: str = "1 minute"):
        """Keep the facts current as pages land, one micro-batch per
        ``interval``; returns the running query."""
        return self._writer(pages).trigger(processingTime=interval).start()

    def facts(self) -> DataFrame:
        return self._facts_at(self.facts_path)


def refreshed_facts_batch(
    pages: DataFrame, stored_facts: DataFrame, classification: DataFrame
) -> DataFrame:
    """The same refresh as one batch: usable pages decoded, rejected requests
    dropped, the latest page's record per key upserted into the stored facts.
    Used to check the stream and for one-off backfills."""
    decoded = decode_usable_pages(pages.distinct())
    rows = decoded.rows.where(F.col("date").isNotNull() & is_usable_value("value"))
    bad = rows.where(~is_digit_text("date") | text_year("date").isNull()).select("fetch_id").distinct()
    ok = rows.join(bad, "fetch_id", "left_anti")
    lookup = region_lookup(classification)
    typed = ok.join(lookup, ok["countryiso3code"] == lookup["code"], "inner").select(
        *PAGE_ORDER,
        text_year("date").alias("year"),
        F.col("countryiso3code").alias("country_code"),
        F.col("country.value").alias("country_name"),
        F.col("indicator.id").alias("indicator_id"),
        F.col("indicator.value").alias("indicator_value"),
        "value", "region",
    )
    winners = latest_by_key(typed, list(FACT_KEY), order=PAGE_ORDER).select(*FACT_COLUMNS)
    stored = stored_facts.select(*FACT_COLUMNS)
    kept = stored.join(winners.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return kept.unionByName(winners).select(*FACT_COLUMNS)
