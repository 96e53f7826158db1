"""Refresh runs: extract, clean, load and re-rank, recorded in the ledger.

The stored facts and the ledger that a job updates are tables in the run's
workspace. They start out as the landed ``indicator_facts`` and ``run_ledger``,
which are only read: indicators are copied when a load touches them.

Extraction reads the *source view* (the latest landing of every indicator,
country and date), restricted to the run's indicator and years before the
view is built, so only those rows are shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions import first_four_year, is_digit_text, is_usable_value, text_year
from yearpanel.operators import clean, landings, ranking
from yearpanel.plans.ledger import RunLedger
from yearpanel.plans.store import (
    FactTable,
    KeyViolation,
    copy_facts,
    key_problems,
    replace_partitions,
    validate_mode,
)
from yearpanel.schemas import WATCHLIST_FACT
from yearpanel.session import Workspace
from yearpanel.sources.pages import ingest_pages, page_quarantine
from yearpanel.sources.tables import PanelTables

CONFIGURED_RANGE = "2019:2021"


class RejectedLandings(ValueError):
    """A batch holds landings with non-year dates."""


@dataclass
class Panel:
    """The landed tables plus writable versions of the facts and the ledger."""

    tables: PanelTables
    workspace: Workspace
    store: FactTable
    ledger: RunLedger
    ranked_root: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Panel":
        t = PanelTables(spark, root)
        ws = Workspace(spark)
        store = copy_facts(spark, t.facts, ws.path("indicator_facts"), ws)
        return cls(t, ws, store, RunLedger(spark, ws.path("run_ledger"), base=t.ledger))

    def indicator_id(self, table_name: str) -> str:
        """The catalogue's indicator code for a table name (one driver lookup)."""
        row = ranking.indicator_named(self.tables.catalogue, table_name).first()
        if row is None:
            raise KeyError(f"no catalogue entry named {table_name!r}")
        return row["indicator_id"]

    def stored_mark(self, indicator_id: str, column: str = "year"):
        """Largest stored value of an indicator's incremental column, aggregates included;
        None if none."""
        return (
            self.store.read().where(F.col("indicator_id") == indicator_id).agg(F.max(column)).first()[0]
        )

    @property
    def ranked_path(self) -> str:
        """Where the ranked rows of all indicators live, partitioned by table name: under
        ``ranked_root`` when set, else in the run's workspace."""
        return f"{self.ranked_root.rstrip('/')}/ranked" if self.ranked_root else self.workspace.path("ranked")

    def rebuild_ranked(self, *table_names: str) -> None:
        """Replace the ranked tables of these indicators whole from the stored facts."""
        t = self.tables
        named = t.catalogue.where(F.col("table_name").isin(list(table_names)))
        ids = [r["indicator_id"] for r in named.select("indicator_id").collect()]
        ranked = ranking.ranked_all_indicators(self.store.read().where(F.col("indicator_id").isin(ids)), named)
        replace_partitions(ranked, self.ranked_path, "table_name", list(table_names))

    def rebuild_ranked_of(self, indicator_ids: list) -> None:
        """Replace the ranked tables of these indicators; those without a catalogue entry
        have none."""
        named = self.tables.catalogue.where(F.col("indicator_id").isin(list(indicator_ids)) & F.col("table_name").isNotNull())
        names = [r["table_name"] for r in named.select("table_name").collect()]
        if names:
            self.rebuild_ranked(*names)

    def ranked(self, table_name: str) -> DataFrame:
        """The current ranked table of one indicator, whichever run built it."""
        rows = self.tables.spark.read.parquet(self.ranked_path).where(F.col("table_name") == table_name)
        return ranking.order_output(ranking.name_ranked(rows, table_name))


def observations_of(panel: Panel, indicator_id: str) -> DataFrame:
    """Raw records of one indicator. The plain filter keeps the others out of every
    shuffle."""
    return panel.tables.observations.where(F.col("indicator.id") == indicator_id)


def source_range(panel: Panel, indicator_id: str, lo: int, hi: int) -> DataFrame:
    """Source view of one indicator for years lo..hi."""
    rows = observations_of(panel, indicator_id).where(landings.in_year_range("date", lo, hi))
    return landings.source_view(rows, landings.CLEANING_COLUMNS)


def range_batch(panel: Panel, indicator_id: str, lo: int, hi: int) -> clean.Cleaned:
    """Cleaned fact rows of one indicator's source view for years lo..hi.

    The view is written once to the workspace, so the cleaned rows and the
    rejected-landing report are both computed from it, not from the landings.
    """
    t = panel.tables
    view = stage(panel, source_range(panel, indicator_id, lo, hi), "view")
    return clean.clean_enrich(view, t.economies)


def stage(panel: Panel, df: DataFrame, name: str) -> DataFrame:
    """Write a batch once to the workspace and read it back, so later checks
    and writes reuse it instead of recomputing it from the landings."""
    path = panel.workspace.staging(name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_indicator(
    panel: Panel,
    table_name: str,
    extract_type: str = "full",
    date_range: str = CONFIGURED_RANGE,
    pipeline_name: str = "monitor",
):
    """One refresh run of one indicator, recorded in the ledger.

    ``full`` extracts the configured range; ``incremental`` extracts the single
    year after the stored mark (the configured range when nothing is stored).
    The cleaned batch is upserted (a null or repeated key fails the run and
    changes nothing) and the ranked table is rebuilt, even after an empty batch.
    """
    if extract_type not in ("full", "incremental"):
        raise ValueError(f"unknown extract type {extract_type!r}")
    indicator_id = panel.indicator_id(table_name)
    config = {
        "extract_type": extract_type,
        "incremental_column": "year",
        "date_range": date_range,
        "indicator": indicator_id,
        "table_name": table_name,
    }

    def work():
        lo, hi = landings.parse_range(date_range)
        if extract_type == "incremental":
            mark = panel.stored_mark(indicator_id)
            if mark is not None:
                lo = hi = mark + 1
        batch = range_batch(panel, indicator_id, lo, hi).rows
        loaded = panel.store.upsert(batch)
        panel.rebuild_ranked(table_name)
        return {"range": landings.format_range(lo, hi), "rows_loaded": loaded}

    return panel.ledger.run(pipeline_name, config, work)


def indicator_rows(panel: Panel, indicator_id: str) -> DataFrame:
    """Stored rows of one indicator."""
    return panel.store.read().where(F.col("indicator_id") == indicator_id)


# -- named queries ------------------------------------------------------------

def refresh_indicator_full(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of ``gdp`` over the configured range; returns the
    indicator's stored rows afterwards."""
    panel = Panel.open(spark, root)
    refresh_indicator(panel, "gdp", "full").raise_error()
    return indicator_rows(panel, panel.indicator_id("gdp"))


def refresh_indicator_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Incremental refresh of ``gdp``: the year after its stored mark."""
    panel = Panel.open(spark, root)
    refresh_indicator(panel, "gdp", "incremental").raise_error()
    return indicator_rows(panel, panel.indicator_id("gdp"))


def ledger_append(spark: SparkSession, root: str, pipeline_name: str = "monitor_aaa") -> DataFrame:
    """Record one full refresh of ``gdp`` in the ledger; returns the two rows
    the run appended (start, then success or fail)."""
    panel = Panel.open(spark, root)
    outcome = refresh_indicator(panel, "gdp", "full", pipeline_name=pipeline_name)
    return (
        panel.ledger.read()
        .where((F.col("pipeline_name") == pipeline_name) & (F.col("run_id") == outcome.run_id))
        .orderBy("timestamp", F.col("status") != "start")
    )


def _gdp_range_batch(panel: Panel) -> DataFrame:
    """The cleaned ``gdp`` batch for the configured range, cleaned from the
    staged source view."""
    lo, hi = landings.parse_range(CONFIGURED_RANGE)
    return range_batch(panel, panel.indicator_id("gdp"), lo, hi).rows


def load_insert(spark: SparkSession, root: str) -> DataFrame:
    """Append the ``gdp`` years after its stored mark; any null, repeated or
    stored key fails the job and writes nothing. Returns the whole table."""
    panel = Panel.open(spark, root)
    ind = panel.indicator_id("gdp")
    mark = panel.stored_mark(ind)
    t = panel.tables
    rows = observations_of(panel, ind)
    if mark is not None:
        rows = rows.where(first_four_year("date") > mark)
    view = landings.source_view(rows, landings.CLEANING_COLUMNS)
    batch = stage(panel, clean.clean_enrich(view, t.economies).rows, "batch")
    panel.store.insert(batch)
    return panel.store.read()


def load_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the cleaned ``gdp`` batch for the configured range; returns the
    whole table."""
    panel = Panel.open(spark, root)
    panel.store.upsert(_gdp_range_batch(panel))
    return panel.store.read()


def load_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace all stored ``gdp`` rows by the cleaned batch; returns the whole
    table."""
    panel = Panel.open(spark, root)
    panel.store.overwrite(_gdp_range_batch(panel))
    return panel.store.read()


def load_dispatch(spark: SparkSession, root: str, modes=("insert", "upsert", "overwrite", "merge")) -> DataFrame:
    """Try each load mode on a fresh copy of the stored facts; report the
    outcome and the stored row count afterwards. Unknown modes are rejected
    before any data is looked at."""
    t = PanelTables(spark, root)
    ws = Workspace(spark)
    base = Panel(t, ws, copy_facts(spark, t.facts, ws.path("facts_source"), ws), RunLedger(spark, ws.path("ledger")))
    batch = _gdp_range_batch(base)
    stored_rows = base.store.read().count()
    report = []
    for i, mode in enumerate(modes):
        try:
            validate_mode(mode)
        except ValueError:
            report.append((mode, "rejected", stored_rows))
            continue
        copy = copy_facts(spark, base.store.read(), ws.path(f"facts_{i}_{mode}"), ws)
        try:
            copy.load(batch, mode)
            outcome = "loaded"
        except KeyViolation:
            outcome = "rejected"
        report.append((mode, outcome, copy.read().count()))
    return spark.createDataFrame(report, "mode string, outcome string, rows_after bigint")


def refresh_watchlist(spark: SparkSession, root: str, list_name: str = "exports_watch") -> DataFrame:
    """Full refresh of the exports watchlist table: the listed countries'
    cleaned rows (no region) upserted into their own table. A non-year date
    fails the run, which is recorded in the ledger."""
    panel = Panel.open(spark, root)
    t = panel.tables
    watch = FactTable(
        spark, panel.workspace.path("exports_watchlist"), panel.workspace, schema=WATCHLIST_FACT
    ).create()
    ind = panel.indicator_id("exports")
    lo, hi = landings.parse_range(CONFIGURED_RANGE)
    config = {"extract_type": "full", "date_range": CONFIGURED_RANGE, "indicator": ind,
              "table_name": "exports_watchlist", "watchlist": list_name}

    def work():
        view = source_range(panel, ind, lo, hi)
        cleaned = clean.clean_watchlist(view, clean.watchlist_names(t.watchlist, list_name))
        if not cleaned.rejected.isEmpty():
            bad = [r.asDict() for r in cleaned.rejected.limit(5).collect()]
            raise RejectedLandings(f"non-year dates in landings, e.g. {bad}")
        return {"rows_loaded": watch.upsert(stage(panel, cleaned.rows, "watch"))}

    panel.ledger.run("exports_watchlist", config, work).raise_error()
    return watch.read()


def refresh_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Incremental refresh of every active catalogue indicator, on a copy of
    the stored facts and ledger; one report row per indicator."""
    return refresh_all(Panel.open(spark, root))


@dataclass
class RangeRun:
    """One indicator's run over a range of years, as part of a joint load. ``error`` says
    why it failed; a run that has one before it starts loads nothing."""

    indicator_id: str
    pipeline_name: str
    config: dict
    lo: int = 0
    hi: int = 0
    error: str | None = None
    run_id: int = 0
    rows_loaded: int = 0

    @property
    def status(self) -> str:
        return "fail" if self.error else "success"


def run_together(panel: Panel, runs: list[RangeRun]) -> None:
    """Extract, clean and upsert the runs' indicators, each over its own years, and set
    their outcomes. There is one run per indicator.

    All go through the same few Spark jobs rather than one job chain each. An indicator
    whose batch holds a non-year date or a bad key fails alone: its rows are left out of
    the write. Each run gets its start and closing rows in the ledger, under the next run
    id of its pipeline, and the ranked tables of succeeded indicators are rebuilt.
    """
    if not runs:
        return
    t = panel.tables
    next_id = {name: panel.ledger.next_run_id(name) for name in {r.pipeline_name for r in runs}}
    for run in runs:
        run.run_id = next_id[run.pipeline_name]
        next_id[run.pipeline_name] += 1
    started = panel.ledger.clock()

    config = {r.indicator_id: json.dumps(r.config, sort_keys=True) for r in runs}
    panel.ledger.append([(r.pipeline_name, r.run_id, started, "start", config[r.indicator_id], None) for r in runs])
    going = {r.indicator_id: r for r in runs if not r.error}
    wanted = landings.of_ranges(t.observations, [(r.indicator_id, r.lo, r.hi) for r in going.values()])
    view = stage(panel, landings.source_view(wanted, landings.CLEANING_COLUMNS), "joint_view")
    dated = is_digit_text("date") & text_year("date").isNotNull()
    usable = F.col("date").isNotNull() & is_usable_value("value")
    odd_dates = view.where(usable & ~dated).select(F.col("indicator.id").alias("id")).distinct()
    for row in odd_dates.collect():  # at most one row per run, as below
        going.pop(row.id).error = "rejected landing"
    accepted = view.where(F.col("indicator.id").isin(list(going)))
    batch = stage(panel, clean.clean_enrich(accepted, t.economies).rows, "joint_batch")
    for row in key_problems(batch).select("indicator_id").distinct().collect():
        going.pop(row.indicator_id).error = "null or repeated key"
    good = batch.where(F.col("indicator_id").isin(list(going)))
    try:
        panel.store.upsert(good)
        for row in good.groupBy("indicator_id").count().collect():
            going[row.indicator_id].rows_loaded = row["count"]
    except Exception as error:
        for run in going.values():
            run.error = str(error)
    panel.rebuild_ranked_of([r.indicator_id for r in going.values() if not r.error])
    closed = max(panel.ledger.clock(), started)
    panel.ledger.append([
        (r.pipeline_name, r.run_id, closed, r.status, config[r.indicator_id], f"failed: {r.error}" if r.error else "loaded")
        for r in runs
    ])


def refresh_all(panel: Panel, pipeline_name: str = "monitor") -> DataFrame:
    """Incremental refresh of every active catalogue indicator in one pass (see
    :func:`run_together`); one report row per indicator."""
    t = panel.tables
    lo0, hi0 = landings.parse_range(CONFIGURED_RANGE)
    marks = panel.store.read().groupBy("indicator_id").agg(F.max("year").alias("_mark"))
    plan = t.catalogue.where(F.col("active")).select("indicator_id", "table_name").join(marks, "indicator_id", "left")
    runs, names = [], {}
    # One row per active indicator: bounded by the catalogue.
    for row in sorted(plan.collect(), key=lambda r: r["indicator_id"]):
        lo, hi = (lo0, hi0) if row["_mark"] is None else (row["_mark"] + 1,) * 2
        config = {
            "extract_type": "incremental", "incremental_column": "year", "date_range": landings.format_range(lo, hi),
            "indicator": row["indicator_id"], "table_name": row["table_name"],
        }
        names[row["indicator_id"]] = row["table_name"]
        runs.append(RangeRun(row["indicator_id"], pipeline_name, config, lo, hi))
    run_together(panel, runs)
    report = t.spark.createDataFrame(
        [(r.indicator_id, names[r.indicator_id], r.config["date_range"], r.status, r.rows_loaded) for r in runs],
        "indicator_id string, table_name string, date_range string, status string, rows_loaded bigint",
    )
    last = panel.store.read().groupBy("indicator_id").agg(F.max("year").alias("last_year"))
    return report.join(last, "indicator_id", "left")


def incremental_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Catch ``gdp`` up year by year on a copy of the stored facts and ledger."""
    return catch_up(Panel.open(spark, root), "gdp")


def catch_up(panel: Panel, table_name: str, pipeline_name: str = "monitor") -> DataFrame:
    """Repeat incremental runs of one indicator until a run finds no usable
    rows; one report row per step (year and rows loaded).

    Step k loads the year after the mark left by step k-1; with nothing stored, the first
    one loads the first configured year. The per-year counts of usable rows are computed
    in one pass. Each step's load is a run of its own in the ledger; one that fails is
    recorded there and ends the catch-up with its error.
    """
    t = panel.tables
    spark = t.spark
    ind = panel.indicator_id(table_name)
    mark = panel.stored_mark(ind)
    rows = observations_of(panel, ind).where(is_digit_text("date"))
    if mark is not None:
        rows = rows.where(text_year("date") > mark)
    rows = rows.where(F.col("date") == text_year("date").cast("string"))
    view = stage(panel, landings.source_view(rows, landings.CLEANING_COLUMNS), "catch_up_view")
    cleaned = stage(panel, clean.clean_enrich(view, t.economies).rows, "catch_up")
    # At most one row per calendar year.
    per_year = {r["year"]: r["n"] for r in cleaned.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    year = mark + 1 if mark is not None else landings.parse_range(CONFIGURED_RANGE)[0]
    steps = []
    while not steps or steps[-1][2]:
        step, n = len(steps) + 1, per_year.get(year, 0)
        config = {"extract_type": "incremental", "date_range": f"{year}:{year}", "indicator": ind,
                  "table_name": table_name, "step": step}
        batch = cleaned.where(F.col("year") == year)
        panel.ledger.run(
            pipeline_name, config, lambda: {"rows_loaded": panel.store.upsert(batch) if n else 0}
        ).raise_error()
        steps.append((step, year, n))
        year += 1
    panel.rebuild_ranked(table_name)
    return spark.createDataFrame(steps, "step int, year int, rows_loaded bigint")


def ingest_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Decode landed pages into the raw observation table (written to the
    workspace), quarantining rejected requests in their own table."""
    t = PanelTables(spark, root)
    ws = Workspace(spark)
    decoded = ingest_pages(t.api_pages)
    decoded.rows.write.mode("overwrite").parquet(ws.path("raw_observations"))
    decoded.rejected.write.mode("overwrite").parquet(ws.path("page_quarantine"))
    decoded.release()
    return spark.read.parquet(ws.path("raw_observations"))


def quarantine_pages(spark: SparkSession, root: str) -> DataFrame:
    """Unusable landed pages, written to their own table and read back."""
    t = PanelTables(spark, root)
    ws = Workspace(spark)
    page_quarantine(t.api_pages).write.mode("overwrite").parquet(ws.path("page_quarantine"))
    return spark.read.parquet(ws.path("page_quarantine"))
