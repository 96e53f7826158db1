"""The feed monitor against a plain replay of the recorded feed, and its restarts."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import economies, facts, page_body, record
from tests.support import assert_same_rows
from yearpanel.plans.refresh import Panel
from yearpanel.plans.store import FactTable
from yearpanel.plans.streams import poll_feed
from yearpanel.session import Workspace
from yearpanel.sources.tables import table_path
from yearpanel.streaming.monitor import FeedMonitor, recorded_answers

ANSWER = "indicator string, date_range string, page int, attempt int, status int, body string"


def _first_good(attempts):
    for _, status, body in sorted(attempts):
        try:
            items = json.loads(body)
        except ValueError:
            continue
        if status == 200 and isinstance(items, list):
            return items
    return None


def _replayed_poll(answers, indicator, years, regions):
    """Rows of one poll, or None if it fails."""
    rows = []
    for year in years:
        page = 1
        while True:
            items = _first_good(answers.get((indicator, f"{year}:{year}", page), []))
            if items is None:
                return None
            if len(items) < 2 or not isinstance(items[1], list) or not items[1]:
                break
            rows += items[1]
            page += 1
    rows = [r for r in rows if r["date"] is not None and r["value"] is not None and not math.isnan(r["value"])]
    if any(r["date"] not in map(str, years) for r in rows):
        return None
    rows = [r for r in rows if r["countryiso3code"] in regions]
    if len({(r["date"], r["countryiso3code"]) for r in rows}) < len(rows):
        return None
    return [
        (int(r["date"]), r["countryiso3code"], r["country"]["value"], indicator, r["indicator"]["value"],
         float(r["value"]), regions[r["countryiso3code"]])
        for r in rows
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_polls_load_what_a_plain_replay_loads(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"

    def read(columns, name):
        return duckdb.sql(f"SELECT {columns} FROM '{table_path(root, name)}'").fetchall()

    answers = defaultdict(list)
    for indicator, years, page, *attempt in read("indicator, date_range, page, attempt, status, body", "feed_responses"):
        answers[indicator, years, page].append(tuple(attempt))
    regions = {code: region for code, region in read("code, region", "economies") if code}
    marks = defaultdict(int)
    for indicator, year in read("indicator_id, year", "indicator_facts"):
        marks[indicator] = max(marks[indicator], year)
    expected = []
    for indicator, active in set(read("indicator_id, active", "indicator_catalogue")):
        years = [marks[indicator] + 1] if indicator in marks else [2019, 2020, 2021]
        while active and (rows := _replayed_poll(answers, indicator, years, regions)):
            expected += rows
            years = [years[-1] + 1]
    assert expected
    assert_same_rows(poll_feed(spark, root).collect(), expected)


class _Tables:
    """Landed tables held in memory."""

    def __init__(self, spark, **tables):
        self.spark = spark
        self.__dict__.update(tables)


def _monitor(spark, root, answers):
    """A monitor as each new process opens it, over the same folders."""
    catalogue = spark.createDataFrame([("A", "a", True), ("B", "b", True), ("C", "c", False)], "indicator_id string, table_name string, active boolean")
    tables = _Tables(spark, catalogue=catalogue, economies=economies(spark, [("AAA", "North"), ("BBB", "South")]))
    workspace = Workspace(spark)
    stored = facts(spark, [("A", 2020, "AAA", 1.0, "North"), ("C", 2020, "AAA", 1.0, "North")])
    store = FactTable.open(spark, f"{root}/facts", workspace, base=stored)

    class Ledger:
        def read(self):
            return spark.createDataFrame([], "pipeline_name string, run_id int, timestamp timestamp, status string, config string, logs string")

    return FeedMonitor(Panel(tables, workspace, store, Ledger(), ranked_root=root), answers, f"{root}/monitor")


def _feed(spark):
    """Made-up answers: A has 2021 and 2022 and then ends; B's second page never comes."""

    def a(year, page, records):
        return "A", f"{year}:{year}", page, 1, 200, page_body(records)

    return spark.createDataFrame(
        [
            ("A", "2021:2021", 1, 1, 503, "[]"),
            ("A", "2021:2021", 1, 2, 200, page_body([record("AAA", "2021", 2.0), record("ZZZ", "2021")])),
            a(2021, 2, [record("BBB", "2021", 3.0)]), a(2021, 3, []),
            a(2022, 1, [record("AAA", "2022", 4.0)]), a(2022, 2, None),
            a(2023, 1, [record("AAA", "2023", None)]), a(2023, 2, []),
            ("B", "2019:2019", 1, 1, 200, page_body([record("AAA", "2019")])),
            ("B", "2019:2019", 2, 1, 200, '[{"page": 2}, [{"indica'),
        ],
        ANSWER,
    )


@pytest.mark.parametrize("stopped_in", ["upsert", "rebuild_ranked_of", "_request", None])
def test_a_stopped_monitor_goes_on_without_asking_twice(spark, scratch, monkeypatch, stopped_in):
    asked = []

    def answers(requests):
        asked.extend(requests)
        return recorded_answers(_feed(spark))(requests)

    if stopped_in:
        monitor = _monitor(spark, scratch, answers)
        owner = {"upsert": monitor.panel.store, "rebuild_ranked_of": monitor.panel, "_request": monitor}[stopped_in]
        plain = getattr(owner, stopped_in)

        def stop(*args):
            if args[0] != "all":  # the first requests are written before any round
                raise RuntimeError("stopped")
            return plain(*args)

        monkeypatch.setattr(owner, stopped_in, stop)
        with pytest.raises(Exception, match="stopped"):
            monitor.poll("all")
    monitor = _monitor(spark, scratch, answers)
    monitor.poll("all")
    monitor.poll("all")

    assert Counter(asked) == Counter([("A", f"{y}:{y}") for y in (2021, 2022, 2023)] + [("B", f"{y}:{y}") for y in (2019, 2020, 2021)])
    loaded = sorted((r.year, r.country_code, r.value, r.region) for r in monitor.loaded().collect())
    assert loaded == [(2021, "AAA", 2.0, "North"), (2021, "BBB", 3.0, "South"), (2022, "AAA", 4.0, "North")]
    assert monitor.panel.store.read().count() == 5
    assert spark.read.parquet(monitor.panel.ranked_path).where("table_name = 'a'").count() == 4
    runs = monitor.ledger().groupBy("run_id").agg(F.sort_array(F.collect_list("status")).alias("s")).orderBy("run_id").collect()
    assert [r.s for r in runs] == [["start", "success"], ["fail", "start"], ["start", "success"], ["start", "success"]]
