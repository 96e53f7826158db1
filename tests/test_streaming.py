"""Streams over landed pages: restart without loss or double counting, and
the same result as one batch."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tests.builders import economies, facts, page_body, pages, record
from tests.support import assert_same_rows
from yearpanel.plans import streams
from yearpanel.schemas import API_PAGE
from yearpanel.sources.pages import decode_usable_pages
from yearpanel.sources.tables import PanelTables
from yearpanel.streaming import pages as streaming_pages
from yearpanel.streaming.pages import ContinuousRefresh, PageDecodeStream, page_stream, refreshed_facts_batch


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _first_batch(spark):
    return pages(
        spark,
        [
            (1, 1, 200, page_body([record(code="AAA", value=1.0), record(code="BBB", value=2.0)]), 10),
            (1, 2, 200, page_body([]), 11),
            (2, 1, 500, '[{"message":[{"id":"500"}]}]', 12),
            (3, 1, 200, page_body([record(code="AAA", value=5.0)]), 13),
        ],
    )


def _second_batch(spark):
    return pages(
        spark,
        [
            (1, 1, 200, page_body([record(code="AAA", value=1.0), record(code="BBB", value=2.0)]), 10),
            (4, 1, 200, page_body([record(code="CCC", value=3.0)]), 20),
            (3, 2, 200, page_body([record(code="DDD", date="2021Q3", value=4.0)]), 21),
            (5, 1, 200, page_body([record(code="BBB", value=None)]), 30),
        ],
    )


def test_decode_stream_resumes_without_double_counting(spark, scratch):
    landing = f"{scratch}/landing"
    job = PageDecodeStream(spark, f"{scratch}/out", f"{scratch}/chk")
    _land(_first_batch(spark), landing, "part1")
    job.run(page_stream(spark, f"{landing}/*"))
    first = job.rows().count()
    _land(_second_batch(spark), landing, "part2")
    job.run(page_stream(spark, f"{landing}/*"))
    job.run(page_stream(spark, f"{landing}/*"))
    everything = _first_batch(spark).unionByName(_second_batch(spark)).distinct()
    expected = decode_usable_pages(everything).rows
    assert first == 3
    assert_same_rows(job.rows().select(*expected.columns).collect(), expected.collect())
    quarantined = spark.read.parquet(job.quarantine).collect()
    assert [(r.fetch_id, r.page, r.reason) for r in quarantined] == [(2, 1, "status")]


def test_refresh_stream_equals_batch_and_retracts_rejected_requests(spark, scratch):
    landing = f"{scratch}/landing"
    stored = facts(spark, [("NA.GDP", 2021, "AAA", 0.5, "North"), ("NA.GDP", 2020, "AAA", 0.1, "North"), ("X", 2021, "AAA", 9.0, "North")])
    dim = economies(spark, [("AAA", "North"), ("BBB", "South"), ("CCC", "South"), ("DDD", "North")])
    cat = spark.createDataFrame([("NA.GDP", "gdp")], "indicator_id string, table_name string")
    job = ContinuousRefresh(spark, stored, dim, cat, f"{scratch}/out", f"{scratch}/chk")
    job.initialize()
    _land(_first_batch(spark), landing, "part1")
    job.run(page_stream(spark, f"{landing}/*"))
    mid = {(r.indicator_id, r.year, r.country_code): r.value for r in job.facts().collect()}
    # Request 3 won key AAA in the first batch ...
    assert mid[("NA.GDP", 2021, "AAA")] == 5.0
    _land(_second_batch(spark), landing, "part2")
    job.run(page_stream(spark, f"{landing}/*"))
    end = {(r.indicator_id, r.year, r.country_code): r.value for r in job.facts().collect()}
    # ... and is rejected by its second page, so the older landing shows again.
    assert end[("NA.GDP", 2021, "AAA")] == 1.0
    assert end[("NA.GDP", 2021, "CCC")] == 3.0
    assert end[("X", 2021, "AAA")] == 9.0
    everything = spark.read.schema(API_PAGE).parquet(f"{landing}/*")
    expected = refreshed_facts_batch(everything, stored, dim)
    assert_same_rows(job.facts().collect(), expected.collect())


def test_long_running_refresh_picks_up_new_files(spark, scratch):
    landing = f"{scratch}/landing"
    stored = facts(spark, [("NA.GDP", 2021, "AAA", 0.5, "North")])
    dim = economies(spark, [("AAA", "North"), ("BBB", "South"), ("CCC", "South")])
    cat = spark.createDataFrame([("NA.GDP", "gdp")], "indicator_id string, table_name string")
    job = ContinuousRefresh(spark, stored, dim, cat, f"{scratch}/out", f"{scratch}/chk")
    job.initialize()
    _land(_first_batch(spark), landing, "part1")
    query = job.start(page_stream(spark, f"{landing}/*"), interval="1 second")
    try:
        query.processAllAvailable()
        _land(_second_batch(spark), landing, "part2")
        query.processAllAvailable()
    finally:
        query.stop()
    values = {(r.year, r.country_code): r.value for r in job.facts().collect()}
    assert values[(2021, "CCC")] == 3.0 and values[(2021, "AAA")] == 1.0


def test_refresh_restarts_with_a_new_job_object(spark, scratch):
    landing = f"{scratch}/landing"
    stored = facts(spark, [("NA.GDP", 2021, "AAA", 0.5, "North")])
    dim = economies(spark, [("AAA", "North"), ("BBB", "South"), ("CCC", "South"), ("DDD", "North")])
    cat = spark.createDataFrame([("NA.GDP", "gdp")], "indicator_id string, table_name string")

    def job():
        return ContinuousRefresh(spark, stored, dim, cat, f"{scratch}/out", f"{scratch}/chk")

    first = job()
    first.initialize(snapshot=False)
    _land(_first_batch(spark), landing, "part1")
    first.run(page_stream(spark, f"{landing}/*"))
    _land(_second_batch(spark), landing, "part2")
    job().run(page_stream(spark, f"{landing}/*"))
    everything = spark.read.schema(API_PAGE).parquet(f"{landing}/*")
    assert_same_rows(job().facts().collect(), refreshed_facts_batch(everything, stored, dim).collect())


def test_retraction_of_every_winner_of_an_indicator(spark, scratch):
    landing = f"{scratch}/landing"
    stored = facts(spark, [("NA.GDP", 2021, "AAA", 0.5, "North")])
    dim = economies(spark, [("AAA", "North")])
    cat = spark.createDataFrame([("NA.GDP", "gdp"), ("NEW.IND", "fresh")], "indicator_id string, table_name string")
    job = ContinuousRefresh(spark, stored, dim, cat, f"{scratch}/out", f"{scratch}/chk")
    job.initialize()
    first = pages(spark, [(9, 1, 200, page_body([record(ind="NEW.IND", code="AAA", value=2.0)]), 5)])
    _land(first, landing, "part1")
    job.run(page_stream(spark, f"{landing}/*"))
    assert ("NEW.IND", 2021, "AAA") in {(r.indicator_id, r.year, r.country_code) for r in job.facts().collect()}
    # The request's second page carries a quarterly date, so the request is rejected whole.
    second = pages(spark, [(9, 2, 200, page_body([record(ind="NEW.IND", code="AAA", date="2021Q1", value=3.0)]), 6)])
    _land(second, landing, "part2")
    job.run(page_stream(spark, f"{landing}/*"))
    keys = {(r.indicator_id, r.year, r.country_code): r.value for r in job.facts().collect()}
    assert keys == {("NA.GDP", 2021, "AAA"): 0.5}
    everything = spark.read.schema(API_PAGE).parquet(f"{landing}/*")
    assert_same_rows(job.facts().collect(), refreshed_facts_batch(everything, stored, dim).collect())


@pytest.mark.parametrize("parts", [1, 3])
def test_named_streams_read_a_file_and_a_folder_of_parts(spark, data_dir, scratch, parts):
    source = f"{data_dir}/sf0.001"
    for name in ("economies", "indicator_catalogue", "indicator_facts"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    landed = spark.read.parquet(f"{source}/api_pages.parquet")
    if parts == 1:
        os.symlink(f"{source}/api_pages.parquet", f"{scratch}/api_pages.parquet")
    else:
        landed.repartition(parts).write.parquet(f"{scratch}/api_pages.parquet")
    expected = decode_usable_pages(landed.distinct()).rows
    assert streams.stream_page_decode(spark, scratch).count() == expected.count() > 0
    t = PanelTables(spark, scratch)
    refreshed = refreshed_facts_batch(landed, t.facts, t.economies)
    assert_same_rows(streams.continuous_refresh(spark, scratch).collect(), refreshed.collect())


def test_named_stream_without_a_table_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        streams.stream_page_decode(spark, scratch)


@pytest.mark.parametrize("stop_before", ["indicator_id", "table_name"])
def test_refresh_stopped_between_writes_resumes_to_the_batch_result(spark, scratch, monkeypatch, stop_before):
    stored = facts(spark, [("NA.GDP", 2021, "AAA", 9.0, "North")])
    names = spark.createDataFrame([("NA.GDP", "gdp")], "indicator_id string, table_name string")
    lookup = economies(spark, [("AAA", "North"), ("BBB", "North"), ("DDD", "South")])
    landing = f"{scratch}/landing"

    def job():
        return ContinuousRefresh(spark, stored, lookup, names, f"{scratch}/out", f"{scratch}/chk")

    first = job()
    first.initialize()
    _land(_first_batch(spark), landing, "part1")
    first.run(page_stream(spark, f"{landing}/*"))
    # the second batch rejects request 3, whose value for AAA the first one took
    _land(_second_batch(spark), landing, "part2")
    write = streaming_pages.replace_partitions

    def stopped(df, path, column, values):
        if column == stop_before:
            raise RuntimeError("stopped")
        write(df, path, column, values)

    monkeypatch.setattr(streaming_pages, "replace_partitions", stopped)
    with pytest.raises(Exception, match="stopped"):
        job().run(page_stream(spark, f"{landing}/*"))
    monkeypatch.setattr(streaming_pages, "replace_partitions", write)
    again = job()
    again.run(page_stream(spark, f"{landing}/*"))
    everything = _first_batch(spark).unionByName(_second_batch(spark))
    assert_same_rows(again.facts().collect(), refreshed_facts_batch(everything, stored, lookup).collect())


def test_refresh_sets_aside_records_without_an_indicator(spark, scratch):
    nameless = record(code="AAA", value=7.0)
    nameless["indicator"] = None
    _land(pages(spark, [(1, 1, 200, page_body([nameless, record(code="AAA", value=1.0)]), 10)]), f"{scratch}/in", "p")
    names = spark.createDataFrame([("NA.GDP", "gdp")], "indicator_id string, table_name string")
    lookup = economies(spark, [("AAA", "North")])
    job = ContinuousRefresh(spark, facts(spark, [("NA.GDP", 2019, "AAA", 0.5, "North")]), lookup, names, f"{scratch}/out", f"{scratch}/chk")
    job.initialize()
    job.run(page_stream(spark, f"{scratch}/in/*"))
    assert sorted(r.value for r in job.facts().collect()) == [0.5, 1.0]
    assert [r.reason for r in spark.read.parquet(job.quarantine_path).collect()] == ["record without indicator"]


def test_a_rejected_request_takes_back_all_its_indicators(spark, scratch):
    """Made up: the request brings two indicators and is rejected later through one of them.
    Nothing was stored before the stream."""
    lookup = economies(spark, [("AAA", "North")])
    names = spark.createDataFrame([("NA.GDP", "gdp"), ("CPI", "cpi")], "indicator_id string, table_name string")
    job = ContinuousRefresh(spark, facts(spark, []), lookup, names, f"{scratch}/out", f"{scratch}/chk")
    job.initialize()
    both = [record(ind="NA.GDP", value=2.0), record(ind="CPI", value=3.0)]
    _land(pages(spark, [(1, 1, 200, page_body(both), 5), (2, 1, 200, page_body([record(ind="CPI", value=1.0)]), 4)]), f"{scratch}/in", "a")
    job.run(page_stream(spark, f"{scratch}/in/*"))
    assert sorted((r.indicator_id, r.value) for r in job.facts().collect()) == [("CPI", 3.0), ("NA.GDP", 2.0)]
    _land(pages(spark, [(1, 2, 200, page_body([record(ind="NA.GDP", date="2021Q1")]), 6)]), f"{scratch}/in", "b")
    job.run(page_stream(spark, f"{scratch}/in/*"))
    assert [(r.indicator_id, r.value) for r in job.facts().collect()] == [("CPI", 1.0)]
