"""Feed pages: decoding checked against Python's JSON parser, and edge cases."""

from __future__ import annotations

import json
import math

from tests.builders import page_body, pages, record
from tests.support import first_shuffle_is_dealt, plan_text
from yearpanel.plans import reports
from yearpanel.sources import pages as P


def _python_decode(rows):
    """Reference decoding with the standard JSON parser (accepts NaN)."""
    out = []
    for fetch_id, page, status, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, list) or len(doc) < 2 or not doc[1]:
            continue
        for i, rec in enumerate(doc[1], start=1):
            out.append((fetch_id, page, i, rec.get("countryiso3code"), rec.get("date"), rec.get("value")))
    return sorted(out, key=repr)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode_matches_python_parser_on_landed_pages(spark, data_dir):
    landed = spark.read.parquet(f"{data_dir}/odd/api_pages.parquet")
    rows = [(r.fetch_id, r.page, r.status, r.body) for r in landed.collect()]
    expected = _python_decode(rows)
    got = P.page_decode(landed).rows.select("fetch_id", "page", "item", "countryiso3code", "date", "value").collect()
    got = sorted((tuple(r) for r in got), key=repr)
    assert len(got) == len(expected)
    assert all(all(_same(x, y) for x, y in zip(g, e)) for g, e in zip(got, expected))


def test_edge_bodies(spark):
    df = pages(
        spark,
        [
            (1, 1, 200, page_body([record(value=float("nan")), record(code="BBB", value=None)])),
            (1, 2, 200, page_body([])),
            (2, 1, 200, json.dumps([{"page": 1}, None])),
            (3, 1, 200, json.dumps([{"page": 1}])),
            (4, 1, 200, page_body([record()])[:-10]),
        ],
    )
    rows = P.page_decode(df).rows.collect()
    assert [(r.fetch_id, r.item, r.countryiso3code) for r in rows] == [(1, 1, "AAA"), (1, 2, "BBB")]
    assert math.isnan(rows[0].value) and rows[1].value is None
    bad = P.page_decode(df).rejected.collect()
    assert [(r.fetch_id, r.reason) for r in bad] == [(4, "malformed")]


def _req(spark):
    # Pages 1, 2, 3 with status 200, 500, 200, then an end page.
    err = json.dumps([{"message": [{"id": "500"}]}])
    return pages(
        spark,
        [
            (7, 1, 200, page_body([record()])),
            (7, 2, 500, err),
            (7, 3, 200, page_body([record(code="CCC")])),
            (7, 4, 200, page_body([])),
            (8, 1, 200, page_body([record()])),
            (8, 2, 200, page_body([record(code="BBB")])),
            (8, 3, 200, page_body([])),
            (8, 3, 200, page_body([])),
        ],
    )


def test_page_cutoff_keeps_pages_before_first_bad(spark):
    got = sorted((r.fetch_id, r.page) for r in P.page_cutoff(_req(spark)).collect())
    assert got == [(7, 1), (8, 1), (8, 2)]


def test_paged_source_treats_one_element_error_as_end(spark):
    decoded = P.paged_source(_req(spark))
    assert sorted((r.fetch_id, r.page) for r in decoded.rows.collect()) == [(7, 1), (8, 1), (8, 2)]


def test_paged_source_fails_request_with_bad_page_before_end(spark):
    df = pages(
        spark,
        [
            (9, 1, 200, page_body([record()])),
            (9, 2, 200, page_body([record()])[:-5]),
            (9, 3, 200, page_body([])),
        ],
    )
    decoded = P.paged_source(df)
    assert decoded.rows.count() == 0
    assert [tuple(r) for r in decoded.rejected.collect()] == [(9, 2, "malformed")]


def test_ingest_rejects_request_with_any_failed_page(spark):
    decoded = P.ingest_pages(_req(spark))
    assert sorted((r.fetch_id, r.page, r.item) for r in decoded.rows.collect()) == [(8, 1, 1), (8, 2, 1)]
    reasons = sorted((r.fetch_id, r.page, r.reason) for r in decoded.rejected.collect())
    assert reasons == [(7, 1, "request"), (7, 2, "status"), (7, 3, "request"), (7, 4, "request")]


def test_quarantine_counts_identical_pages_once(spark):
    err = json.dumps([{"message": [{"id": "429"}]}])
    df = pages(spark, [(5, 1, 429, err), (5, 1, 429, err), (5, 2, 200, "[{")])
    got = sorted((r.page, r.reason) for r in P.page_quarantine(df).collect())
    assert got == [(1, "status"), (2, "malformed")]


def test_flatten_records_names_leaves_with_dots(spark):
    df = pages(spark, [(1, 1, 200, page_body([record(code="AAA")]))])
    flat = P.flatten_records(P.page_decode(df).rows)
    assert "indicator.id" in flat.columns and "country.value" in flat.columns
    row = flat.select("`indicator.id`", "`country.value`", "countryiso3code").first()
    assert tuple(row) == ("NA.GDP", "Somewhere", "AAA")


def test_a_body_is_valid_when_it_is_one_json_value(spark):
    whole = page_body([record()])
    bodies = {whole: True, '{"a": [1, 2]}': True, "[]": True, f"{whole} junk": False, f"{whole}]": False, f"{whole}] junk": False, f"{whole}],[{whole}": False, f'{whole}, "end"]': False, f"{whole}, {whole}": False, whole[:-3]: False, "": False}
    parsed = P.parse_pages(pages(spark, [(i, 1, 200, body) for i, body in enumerate(bodies)]))
    got = {r.body: (r.valid, r.is_end) for r in parsed.collect()}
    assert {body: valid for body, (valid, _) in got.items()} == bodies
    assert got['{"a": [1, 2]}'][1] and not got[whole][1]


def test_named_queries_list_what_they_reject(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    for name in ("cast_year", "clean_enrich", "page_decode", "paged_source"):
        getattr(reports, name)(spark, root, f"{scratch}/{name}")
    dates = {r.date for r in spark.read.parquet(f"{scratch}/clean_enrich").collect()}
    assert not any(d.isdigit() for d in dates)
    assert {r.reason for r in spark.read.parquet(f"{scratch}/page_decode").collect()} <= {"malformed"}
    assert {r.reason for r in spark.read.parquet(f"{scratch}/paged_source").collect()} <= {"status", "malformed"}


def test_record_flatten_names_nested_fields(spark, data_dir):
    flat = reports.record_flatten(spark, f"{data_dir}/sf0.001")
    assert {"indicator.id", "indicator.value", "country.id", "country.value", "countryiso3code"} <= set(flat.columns)
    assert flat.count() > 0


def test_bodies_are_parsed_once_for_their_records(spark):
    rows = P.page_decode(pages(spark, [(1, 1, 200, page_body([record()]))])).rows
    # the whole body, its elements and the records
    assert plan_text(rows, "simple").count("from_json(") == 3


def test_bodies_are_compared_in_parts_of_bounded_size(spark):
    landed = pages(spark, [(1, 1, 200, page_body([record()])), (1, 1, 200, page_body([record()]))])
    found = P.distinct_rows(landed)
    assert first_shuffle_is_dealt(found)
    assert found.count() == 1
