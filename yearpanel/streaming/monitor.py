"""Polling the feed year after year, as a stream of requests.

What to ask next depends on what the feed answered last. So the requests themselves are
the stream: a poll that loads rows writes the request for the following year, and the
stream ends when no poll does. Its checkpoint knows which requests are done.

Each micro-batch is one round of polls, at most one per indicator. Its answers are landed
before they are used. A round that was stopped starts again from them, without asking
the feed twice, and writes the same rows to the same places.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions import is_usable_value, text_year
from yearpanel.operators.landings import parse_range
from yearpanel.plans.ledger import utc_now
from yearpanel.plans.refresh import CONFIGURED_RANGE, Panel
from yearpanel.plans.store import _has_parquet
from yearpanel.schemas import FACT_COLUMNS, LEDGER, LEDGER_COLUMNS
from yearpanel.sources.classification import region_lookup
from yearpanel.sources.pages import parse_pages

REQUEST = "indicator_id string, first int, last int, loaded boolean"
OUTCOME = "indicator_id string, first int, last int, rows_loaded bigint, error string"

#: Answers to (indicator, date range) pairs: ``indicator, date_range, page, attempt, status, body``.
Answers = Callable[[Sequence[tuple[str, str]]], DataFrame]


def recorded_answers(responses: DataFrame) -> Answers:
    """Answers from a table of recorded ones."""

    def answers(asked: Sequence[tuple[str, str]]) -> DataFrame:
        wanted = responses.sparkSession.createDataFrame(list(asked), "indicator string, date_range string")
        ranges = sorted({date_range for _, date_range in asked})
        return responses.where(F.col("date_range").isin(ranges)).join(wanted, ["indicator", "date_range"], "left_semi")

    return answers


def live_answers(spark: SparkSession, **options: str) -> Answers:
    """Answers from the feed itself, read by the ``paged_feed`` source with these options.
    The source repeats failed attempts on its own."""

    def answers(asked: Sequence[tuple[str, str]]) -> DataFrame:
        requests = json.dumps([list(pair) for pair in asked])
        pages = spark.read.format("paged_feed").options(**options).option("requests", requests).load()
        return pages.select("indicator", "date_range", "page", F.lit(1).alias("attempt"), "status", "body")

    return answers


def first_answers(answers: DataFrame) -> DataFrame:
    """Of each page the first attempt that brought a JSON array: ``indicator, date_range,
    page, is_end, records``."""
    good = (F.col("status") == 200) & F.col("valid") & F.col("body").rlike(r"^\s*\[")
    return (
        parse_pages(answers).where(good & (F.col("page") >= 1))
        .groupBy("indicator", "date_range", "page")
        .agg(F.min_by(F.struct("is_end", "records"), "attempt").alias("answer"))
        .select("indicator", "date_range", "page", "answer.*")
    )


def pages_to_end(pages: DataFrame) -> DataFrame:
    """Pages up to the ``end`` of their request's data, that page included."""
    end = pages.where("is_end").groupBy("indicator", "date_range").agg(F.min("page").alias("end"))
    return pages.join(end, ["indicator", "date_range"]).where("page <= end")


def answered_records(pages: DataFrame, classification: DataFrame) -> DataFrame:
    """Usable records before the end of data, as fact rows with their ``date`` and whether
    their code is ``known``."""
    records = pages_to_end(pages).where("page < end").select(
        F.col("indicator").alias("indicator_id"), F.explode("records").alias("r")
    )
    usable = records.where(F.col("r.date").isNotNull() & is_usable_value("r.value"))
    lookup = region_lookup(classification)
    return usable.join(lookup, F.col("r.countryiso3code") == lookup["code"], "left").select(
        text_year("r.date").alias("year"),
        F.col("r.countryiso3code").alias("country_code"),
        F.col("r.country.value").alias("country_name"),
        "indicator_id",
        F.col("r.indicator.value").alias("indicator_value"),
        F.col("r.value").alias("value"),
        "region",
        F.col("r.date").alias("date"),
        F.col("code").isNotNull().alias("known"),
    )


class FeedMonitor:
    """Keeps a panel's facts and ranked tables current from its feed.

    Under ``root`` lie the ``requests``, the landed ``answers``, the ``records`` in them,
    the ``outcomes`` of all polls and the ``run_ledger`` of this monitor. To resume, open
    the monitor again over the same folder and the same stored facts.
    """

    def __init__(self, panel: Panel, answers: Answers, root: str, pipeline_name: str = "feed_monitor"):
        self.panel = panel
        self.spark = panel.tables.spark
        self.answers = answers
        self.root = root.rstrip("/")
        self.pipeline_name = pipeline_name

    def _batch(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def _request(self, name: str, requests: list) -> None:
        """Requests of one round, in a single file that appears whole."""
        self.spark.createDataFrame(requests, REQUEST).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/requests/{name}")

    # -- one round ---------------------------------------------------------------
    def _land(self, polls: list[Row], batch_id: int) -> DataFrame:
        """The round's answers. They are complete once the note beside them exists."""
        path, note = self._batch("answers", batch_id), self._batch("landed", batch_id)
        asked = [(p.indicator_id, f"{y}:{y}") for p in polls for y in range(p.first, p.last + 1)]
        if not _has_parquet(self.spark, note):
            self.answers(asked).write.mode("overwrite").parquet(path)
            self.spark.createDataFrame(asked, "indicator string, date_range string").coalesce(1).write.parquet(note)
        return self.spark.read.schema("indicator string, date_range string, page int, attempt int, status int, body string").parquet(path)

    def _judge(self, polls: list[Row], pages: DataFrame, records: DataFrame) -> dict[str, str | None]:
        """Why each poll fails, or None. Everything collected has one row per request."""
        counted = pages_to_end(pages).groupBy("indicator", "date_range", "end").count()
        answered = {(r.indicator, r.date_range) for r in counted.where("count = end").collect()}

        asked = self.spark.createDataFrame(polls, REQUEST).select("indicator_id", "first", "last")
        is_asked = F.coalesce(F.col("year").between(F.col("first"), F.col("last")), F.lit(False)) & (F.length("date") == 4)
        key = F.when(F.col("known"), F.struct("date", "country_code"))
        found = records.join(asked, "indicator_id").groupBy("indicator_id").agg(
            F.min(F.when(~is_asked, F.col("date"))).alias("odd_date"),
            (F.count(key) - F.count_distinct(key)).alias("repeated"),
        )
        found = {r.indicator_id: r for r in found.collect()}
        errors = {}
        for p in polls:
            row, error = found.get(p.indicator_id), None
            missing = [y for y in range(p.first, p.last + 1) if (p.indicator_id, f"{y}:{y}") not in answered]
            if missing:
                error = f"a page of {missing[0]} was never answered"
            elif row and row.odd_date is not None:
                error = f"date {row.odd_date!r} is not a year asked for"
            elif row and row.repeated:
                error = f"{row.repeated} repeated keys"
            errors[p.indicator_id] = error
        return errors

    def _poll(self, batch: DataFrame, batch_id: int) -> None:
        polls = batch.orderBy("indicator_id").collect()  # at most one per indicator
        if not polls:
            return
        before = self.ledger(before=batch_id).where(F.col("pipeline_name") == self.pipeline_name)
        run_id = (before.agg(F.max("run_id")).first()[0] or 0) + 1
        started = utc_now()
        runs = [
            (self.pipeline_name, run_id + i, json.dumps({
                "extract_type": "incremental", "incremental_column": "year", "indicator": p.indicator_id,
                "date_range": f"{p.first}:{p.last}",
            }, sort_keys=True))
            for i, p in enumerate(polls)
        ]
        self._log(batch_id, "start", [(name, run, started, "start", config, None) for name, run, config in runs])

        pages = self._stage(first_answers(self._land(polls, batch_id)), "pages", batch_id)
        records = self._stage(answered_records(pages, self.panel.tables.economies), "records", batch_id)
        errors = self._judge(polls, pages, records)
        good = [i for i, error in errors.items() if error is None]
        facts = records.where(F.col("known") & F.col("indicator_id").isin(good)).select(*FACT_COLUMNS)
        self.panel.store.upsert(facts)
        loaded = {r.indicator_id: r["count"] for r in facts.groupBy("indicator_id").count().collect()}

        # An indicator is ranked once, when its polls are over.
        done = [p.indicator_id for p in polls if p.loaded and p.indicator_id not in loaded]
        if done:
            self.panel.rebuild_ranked_of(done)
        outcomes = [(p.indicator_id, p.first, p.last, loaded.get(p.indicator_id, 0), errors[p.indicator_id]) for p in polls]
        ended = max(utc_now(), started)
        self._log(batch_id, "end", [
            (name, run, ended, "fail" if o[4] else "success", config, o[4] or f"rows_loaded={o[3]}")
            for (name, run, config), o in zip(runs, outcomes)
        ])
        following = [(p.indicator_id, p.last + 1, p.last + 1, True) for p in polls if p.indicator_id in loaded]
        # A repeated round finds its file in the stream's list already, so the file stays.
        if following and not _has_parquet(self.spark, f"{self.root}/requests/after-{batch_id}"):
            self._request(f"after-{batch_id}", following)
        # Outcomes come last: until they exist, a stopped round counts as open and is repeated.
        self.spark.createDataFrame(outcomes, OUTCOME).coalesce(1).write.mode("overwrite").parquet(self._batch("outcomes", batch_id))

    def _stage(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = self._batch(table, batch_id)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _log(self, batch_id: int, step: str, rows: list) -> None:
        self.spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{self._batch('run_ledger', batch_id)}/step={step}")

    # -- whole passes --------------------------------------------------------------
    def poll(self, name: str) -> None:
        """Poll all active indicators until nothing new comes. A pass that was stopped goes
        on when it is called again by its name; one that is over does nothing."""
        if not _has_parquet(self.spark, f"{self.root}/requests/{name}"):
            marks = self.panel.store.read().groupBy("indicator_id").agg(F.max("year").alias("mark"))
            active = self.panel.tables.catalogue.where("active").select("indicator_id").distinct()
            first, last = parse_range(CONFIGURED_RANGE)
            requests = [
                (r.indicator_id, first, last, False) if r.mark is None else (r.indicator_id, r.mark + 1, r.mark + 1, False)
                for r in active.join(marks, "indicator_id", "left").collect()
            ]
            if not requests:
                return
            self._request(name, requests)
        while self._open_requests():
            requests = self.spark.readStream.schema(REQUEST).option("maxFilesPerTrigger", 1).parquet(f"{self.root}/requests/*")
            writer = requests.writeStream.foreachBatch(self._poll).option("checkpointLocation", f"{self.root}/_checkpoint")
            writer.trigger(availableNow=True).start().awaitTermination()

    def _open_requests(self) -> bool:
        """Whether a request has no outcome yet."""
        asked = self.spark.read.schema(REQUEST).parquet(f"{self.root}/requests/*").count()
        return not _has_parquet(self.spark, f"{self.root}/outcomes") or asked > self.outcomes().count()

    def ledger(self, before: int | None = None) -> DataFrame:
        """The panel's ledger and this monitor's runs, or those of the rounds ``before`` one."""
        earlier, path = self.panel.ledger.read(), f"{self.root}/run_ledger"
        if not _has_parquet(self.spark, path):
            return earlier
        own = self.spark.read.schema(LEDGER).parquet(path)
        if before is not None:
            own = own.where(F.col("batch_id") < before)
        return earlier.unionByName(own.select(*LEDGER_COLUMNS))

    def outcomes(self) -> DataFrame:
        """Every poll: its round, its years, the rows it loaded and why it failed, if it did."""
        return self.spark.read.schema(OUTCOME).parquet(f"{self.root}/outcomes")

    def loaded(self) -> DataFrame:
        """Every fact that polls have loaded."""
        good = self.outcomes().where("rows_loaded > 0").select("batch_id", "indicator_id")
        rows = self.spark.read.parquet(f"{self.root}/records").where("known")
        return rows.join(good, ["batch_id", "indicator_id"], "left_semi").select(*FACT_COLUMNS)
