"""Ranked-table jobs: build an indicator's ranked table, replace it whole in
the run's workspace, and read it back in publication order."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import ranking
from yearpanel.plans.store import materialize
from yearpanel.sources.sql import run_sql
from yearpanel.session import Workspace
from yearpanel.sources.tables import PanelTables


def publish_ranked(facts: DataFrame, catalogue: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the ranked table of ``name`` at ``path`` and return it ordered by
    year, then country code."""
    return materialize_definition(facts.sparkSession, facts, catalogue, name, path)


def materialize_definition(
    spark: SparkSession,
    facts: DataFrame,
    catalogue: DataFrame,
    name: str,
    path: str,
    definitions: str | None = None,
) -> DataFrame:
    """Replace the ranked table of ``name`` at ``path`` and read it back.

    When ``definitions`` names a folder holding ``<name>_ranked.sql``, that
    statement is run (over the views ``facts`` and ``catalogue``) instead of
    the built-in ranking; any catalogue name works either way.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a table name: {name!r}")
    sql_file = os.path.join(definitions, f"{name}_ranked.sql") if definitions else None
    if sql_file and os.path.exists(sql_file):
        with open(sql_file, encoding="utf-8") as f:
            text = f.read()
        df = run_sql(spark, text, views={"facts": facts, "catalogue": catalogue})
    else:
        df = ranking.ranked_table(facts, catalogue, name)
    materialize(df, path)
    return ranking.order_output(spark.read.parquet(path))


def ranked_table_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Publish the ranked table of ``name`` into a fresh workspace and read it back."""
    t = PanelTables(spark, root)
    ws = Workspace(spark)
    return publish_ranked(t.facts, t.catalogue, name, ws.path(f"{name}_ranked"))


def gdp_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Ranked table of output (table name ``gdp``)."""
    return ranked_table_job(spark, root, "gdp")


def cpi_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Ranked table of consumer prices (table name ``cpi``)."""
    return ranked_table_job(spark, root, "cpi")


def unemployment_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Ranked table of unemployment; rank 1 is the highest unemployment."""
    return ranked_table_job(spark, root, "unemployment")


def exports_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Ranked table of the export index (table name ``exports``)."""
    return ranked_table_job(spark, root, "exports")


def industrial_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Ranked table of industrial growth (values may be negative)."""
    return ranked_table_job(spark, root, "industrial")


def materialize_named(spark: SparkSession, root: str, name: str = "unemployment") -> DataFrame:
    """Replace the ranked table of any catalogue name and read it back."""
    return ranked_table_job(spark, root, name)


def materialize_unemployment(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``unemployment_ranked`` whole from its definition and read it back."""
    return ranked_table_job(spark, root, "unemployment")


def ranked_all_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Ranked rows of every stored indicator in one pass, written as one ranked
    table per catalogue name (partitioned by table name) and read back."""
    t = PanelTables(spark, root)
    ws = Workspace(spark)
    path = ws.path("ranked_by_name")
    rows = ranking.ranked_all_indicators(t.facts, t.catalogue)
    rows.write.mode("overwrite").partitionBy("table_name").parquet(path)
    back = spark.read.parquet(path)
    return back.select(
        "indicator_id", "table_name", "year", "country_code", "country_name", "region",
        "value", "avg_by_year", "avg_by_region", "rank_by_year", "rank_by_region",
    )


def exclude_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts that take part in ranking (a real region)."""
    return ranking.exclude_aggregates(PanelTables(spark, root).facts)


def measure_projection(spark: SparkSession, root: str) -> DataFrame:
    """Ranked-eligible ``gdp`` facts with the value named ``gdp``."""
    t = PanelTables(spark, root)
    eligible = ranking.exclude_aggregates(ranking.facts_of(t.facts, t.catalogue, "gdp"))
    return ranking.measure_projection(eligible, "gdp")


def order_output(spark: SparkSession, root: str) -> DataFrame:
    """Ranked-eligible ``gdp`` facts sorted by year, then country code."""
    return ranking.order_output(measure_projection(spark, root))


def avg_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per ranked-eligible fact row, the mean over its indicator and year."""
    return ranking.avg_by_year(PanelTables(spark, root).facts)


def avg_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per ranked-eligible fact row, the mean over its indicator and region, all years pooled."""
    return ranking.avg_by_region(PanelTables(spark, root).facts)


def rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every ranked-eligible row within its indicator and year, largest first."""
    return ranking.rank_by_year(PanelTables(spark, root).facts)


def rank_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every ranked-eligible row within its indicator, year and region, largest first."""
    return ranking.rank_by_region(PanelTables(spark, root).facts)


def top10_economies_by_gdp(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest economies by output per year (ties may give more)."""
    t = PanelTables(spark, root)
    eligible = ranking.exclude_aggregates(ranking.facts_of(t.facts, t.catalogue, "gdp"))
    ranked = ranking.rank_by_year(eligible)
    top = ranked.where(F.col("rank_by_year") <= 10)
    names = eligible.select("indicator_id", "year", "country_code", "country_name")
    return top.join(names, ["indicator_id", "year", "country_code"]).select(
        "year", F.col("rank_by_year").alias("rank_gdp_by_year"), "country_code",
        "country_name", "region", F.col("value").alias("gdp"),
    )
