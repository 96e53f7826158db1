"""Named streaming queries: the landed page table is read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel.plans.refresh import Panel
from yearpanel.session import Workspace
from yearpanel.sources.tables import PanelTables, table_path
from yearpanel.streaming.monitor import FeedMonitor, recorded_answers
from yearpanel.streaming.pages import ContinuousRefresh, PageDecodeStream, table_stream


def stream_page_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode landed pages read as a stream into raw observation rows."""
    ws = Workspace(spark)
    job = PageDecodeStream(spark, ws.path("decode"), ws.path("_checkpoints", "decode"))
    job.run(table_stream(spark, table_path(root, "api_pages")))
    return job.rows()


def continuous_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored facts current from landed pages read as a stream;
    returns the whole fact table once the stream is drained."""
    t = PanelTables(spark, root)
    ws = Workspace(spark)
    job = ContinuousRefresh(
        spark, t.facts, t.economies, t.catalogue, ws.path("refresh"), ws.path("_checkpoints", "refresh")
    )
    # The landed fact table is read-only, so it serves as the base directly.
    job.initialize(snapshot=False)
    job.run(table_stream(spark, table_path(root, "api_pages")))
    return job.facts()


def poll_feed(spark: SparkSession, root: str) -> DataFrame:
    """Poll every active indicator, year after year, until its feed has nothing new;
    returns the facts loaded."""
    panel = Panel.open(spark, root)
    monitor = FeedMonitor(panel, recorded_answers(panel.tables.read("feed_responses")), panel.workspace.path("monitor"))
    monitor.poll("all")
    return monitor.loaded()
