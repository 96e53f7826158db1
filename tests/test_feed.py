"""The feed data source, replaying recorded answers from files."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tests.builders import page_body, record
from yearpanel.sources import feed
from yearpanel.sources.pages import ingest_pages


def _answer(folder, indicator, year, page, status, body):
    d = os.path.join(folder, indicator, f"{year}-{year}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, f"{page}.json"), "w", encoding="utf-8") as f:
        json.dump({"status": status, "body": body}, f)


def test_reads_every_page_until_end_of_data(spark, scratch):
    # Made-up recorded answers: two pages then the end for 2020, an error for 2021.
    _answer(scratch, "NA.GDP", 2020, 1, 200, page_body([record(code="AAA", date="2020")]))
    _answer(scratch, "NA.GDP", 2020, 2, 200, page_body([record(code="BBB", date="2020")]))
    _answer(scratch, "NA.GDP", 2020, 3, 200, page_body([]))
    _answer(scratch, "NA.GDP", 2020, 4, 200, page_body([record(code="ZZZ", date="2020")]))
    _answer(scratch, "NA.GDP", 2021, 1, 500, json.dumps([{"message": [{"id": "500"}]}]))
    feed.register(spark)
    pages = (
        spark.read.format("paged_feed")
        .option("transport", "files")
        .option("path", scratch)
        .option("indicators", "NA.GDP")
        .option("date_range", "2020:2021")
        .option("requests_per_second", "100")
        .option("retries", "1")
        .option("max_partitions", "1")
        .load()
    )
    assert pages.select(F.spark_partition_id()).distinct().count() == 1
    got = sorted((r.date_range, r.page, r.status) for r in pages.collect())
    assert got == [("2020:2020", 1, 200), ("2020:2020", 2, 200), ("2020:2020", 3, 200), ("2021:2021", 1, 500)]
    decoded = ingest_pages(pages)
    assert sorted(r.countryiso3code for r in decoded.rows.collect()) == ["AAA", "BBB"]
    assert {r.reason for r in decoded.rejected.collect()} == {"status"}


def test_fetch_ids_are_stable_per_run():
    a = feed.fetch_id_for("NA.GDP", "2020:2020", "run-1")
    assert a == feed.fetch_id_for("NA.GDP", "2020:2020", "run-1")
    assert a != feed.fetch_id_for("NA.GDP", "2020:2020", "run-2")
    assert 0 <= a < 2**63

def test_a_feed_that_never_sends_json_is_asked_once(monkeypatch):
    monkeypatch.setattr(feed.PagedFeedReader, "_get", lambda self, request, page: (200, "<html>busy</html>"))
    reader = feed.PagedFeedReader(
        {"transport": "files", "path": "/nowhere", "indicators": "NA.GDP", "date_range": "2020:2020", "requests_per_second": "1000"}
    )
    got = [row for partition in reader.partitions() for row in reader.read(partition)]
    assert [row[3] for row in got] == [1]


def test_requests_can_be_listed_one_by_one():
    asked = [["NA.GDP", "2020:2020"], ["SP.POP", "2023:2023"]]
    reader = feed.PagedFeedReader({"requests": json.dumps(asked)})
    assert [[r.indicator, r.date_range] for p in reader.partitions() for r in p.requests] == asked
