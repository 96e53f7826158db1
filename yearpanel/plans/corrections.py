"""Jobs that bring stored facts in line with a source that changed after they were loaded.

Incremental refreshes ask only for the year after the last stored one. What they leave
behind is picked up here: revised and late values of loaded years, runs that failed, and
quarterly indicators, whose dates the annual runs reject.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions import is_usable_value, whole_year
from yearpanel.operators import history, landings
from yearpanel.operators.clean import drop_join_key, region_join
from yearpanel.plans.refresh import Panel, RangeRun, run_together, stage
from yearpanel.schemas import FACT_COLUMNS, FACT_KEY
from yearpanel.session import Workspace, parts_for
from yearpanel.sources.tables import PanelTables

#: Half-year marks between which analysts compare rankings.
COMPARED_TIMES = (datetime(2025, 7, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc))


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every source value with the time it held, written to its own table."""
    path = Workspace(spark).path("value_history")
    history.value_history(PanelTables(spark, root).observations).write.parquet(path)
    return spark.read.parquet(path)


def ranked_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Ranked rows of every indicator as the source stood in July of two years."""
    t = PanelTables(spark, root)
    return history.ranked_as_of(t.observations, t.economies, list(COMPARED_TIMES))


def source_facts(observations: DataFrame, classification: DataFrame) -> DataFrame:
    """The source view as fact rows: records with a plain year, a value and a known code.
    Other records are left out one by one."""
    view = landings.source_view(observations, landings.CLEANING_COLUMNS, parts_for(observations))
    usable = view.withColumn("year", whole_year("date")).where(F.col("year").isNotNull() & is_usable_value("value"))
    return drop_join_key(region_join(usable, classification)).select(
        "year", F.col("countryiso3code").alias("country_code"), F.col("country.value").alias("country_name"),
        F.col("indicator.id").alias("indicator_id"), F.col("indicator.value").alias("indicator_value"), "value", "region",
    )


def revisions(panel: Panel) -> DataFrame:
    """Source rows of loaded years that the stored facts lack (``added``) or hold with
    another value (``revised``): fact columns, ``change`` and ``old_value``."""
    stored = panel.store.read()
    spans = stored.groupBy("indicator_id").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    rows = panel.tables.observations
    year = whole_year("date")
    loaded = (rows["indicator"]["id"] == spans["indicator_id"]) & year.between(F.col("_lo"), F.col("_hi"))
    source = source_facts(rows.join(spans, loaded, "left_semi"), panel.tables.economies)
    old = stored.select(*FACT_KEY, F.col("value").alias("old_value"), F.lit(True).alias("_stored"))
    compared = source.join(old, list(FACT_KEY), "left")
    change = F.when(F.col("_stored").isNull(), "added").when(~F.col("old_value").eqNullSafe(F.col("value")), "revised")
    return compared.withColumn("change", change).where("change is not null").select(*FACT_COLUMNS, "change", "old_value")


def backfill(panel: Panel) -> DataFrame:
    """Upsert all revisions and rebuild the ranked tables of the indicators they touch;
    returns the changes. A second run on the same source finds none. Stored rows that the
    source no longer has stay."""
    changes = stage(panel, revisions(panel), "revisions")
    panel.store.upsert(changes)
    # at most one row per indicator
    panel.rebuild_ranked_of([r[0] for r in changes.select("indicator_id").distinct().collect()])
    return changes.select("indicator_id", "year", "country_code", "change", "old_value", F.col("value").alias("new_value"))


def backfill_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored facts of loaded years up to date with the source; lists every change."""
    return backfill(Panel.open(spark, root))


def unfinished_runs(ledger: DataFrame) -> DataFrame:
    """Each indicator's latest started run, if it has no ``success`` row: the ledger's
    columns and ``indicator_id``. Runs whose settings name no indicator are skipped."""
    indicator = F.get_json_object("config", "$.indicator").alias("indicator_id")
    started = ledger.where("status = 'start'").select("*", indicator).where("indicator_id is not null")
    latest = landings.latest_by_key(started, ["indicator_id"], order=("timestamp", "pipeline_name", "run_id"))
    return latest.join(ledger.where("status = 'success'"), ["pipeline_name", "run_id"], "left_anti")


def _range_of(config: dict, marks: dict) -> tuple[int, int]:
    """The years that a run's settings ask for now. ``marks`` holds the indicator's largest
    stored values by column."""
    kind = config.get("extract_type")
    if kind not in ("full", "incremental"):
        raise ValueError(f"unknown extract type {kind!r}")
    if kind == "incremental":
        column = config.get("incremental_column")
        if column not in FACT_COLUMNS:
            raise ValueError(f"no stored column {column!r}")
        if marks.get(column) is not None:
            return (int(marks[column]) + 1,) * 2
    return landings.parse_range(config["date_range"])


def retry_unfinished(panel: Panel) -> DataFrame:
    """Run again every indicator whose latest run failed or never finished, by that run's
    own settings, and report each. Settings that can't be read fail their retry alone."""
    # One row per indicator, as in all lists below.
    old = sorted(unfinished_runs(panel.ledger.read()).collect(), key=lambda r: r["indicator_id"])
    configs = [json.loads(r["config"]) for r in old]
    columns = sorted({c.get("incremental_column") for c in configs} & set(FACT_COLUMNS))
    stored = panel.store.read().where(F.col("indicator_id").isin([r["indicator_id"] for r in old]))
    marks = {}
    if columns:
        largest = stored.groupBy(F.col("indicator_id").alias("_id")).agg(*[F.max(c).alias(c) for c in columns])
        marks = {r["_id"]: r.asDict() for r in largest.collect()}
    runs = []
    for row, config in zip(old, configs):
        run = RangeRun(row["indicator_id"], row["pipeline_name"], config)
        try:
            run.lo, run.hi = _range_of(config, marks.get(run.indicator_id, {}))
        except (KeyError, ValueError) as error:
            run.error = f"settings: {error}"
        runs.append(run)
    run_together(panel, runs)
    asked = [landings.format_range(r.lo, r.hi) if r.lo else r.config.get("date_range") for r in runs]
    return panel.tables.spark.createDataFrame(
        [(r.indicator_id, r.pipeline_name, o["run_id"], a, r.status, r.rows_loaded) for r, o, a in zip(runs, old, asked)],
        "indicator_id string, pipeline_name string, run_id int, date_range string, status string, rows_loaded bigint",
    )


def retry_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Retry each indicator's latest run if it failed or never finished."""
    return retry_unfinished(Panel.open(spark, root))


def annual_means(observations: DataFrame, classification: DataFrame) -> DataFrame:
    """Quarterly source values as annual fact rows: the plain mean of years whose four
    quarters all have a value. Names come from the fourth quarter's record."""
    view = landings.source_view(observations.where(F.col("date").rlike(r"^[0-9]{4}Q[1-4]\z")), landings.CLEANING_COLUMNS)
    names = F.max(F.struct("date", "country", "indicator")).alias("last")
    years = (
        view.where(is_usable_value("value"))
        .groupBy(F.col("indicator.id").alias("indicator_id"), "countryiso3code", F.substring("date", 1, 4).cast("int").alias("year"))
        .agg(F.count("*").alias("quarters"), F.avg("value").alias("value"), names)
        .where("quarters = 4")
    )
    return drop_join_key(region_join(years, classification)).select(
        "year", F.col("countryiso3code").alias("country_code"), F.col("last.country.value").alias("country_name"),
        "indicator_id", F.col("last.indicator.value").alias("indicator_value"), "value", "region",
    )


def annualise_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Store the annual means of all quarterly catalogue indicators, rank them, and return
    the rows."""
    panel = Panel.open(spark, root)
    t = panel.tables
    quarterly = t.catalogue.where("frequency = 'quarterly'")
    rows = stage(panel, annual_means(landings.of_indicator(t.observations, quarterly), t.economies), "annual")
    panel.store.upsert(rows)
    panel.rebuild_ranked_of([r[0] for r in rows.select("indicator_id").distinct().collect()])
    return rows
