"""Jobs without a reference SQL statement: the ledger, approximate reports,
page ingest and the streams, checked against exact or brute-force versions."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from yearpanel.plans import refresh, reports, streams
from yearpanel.plans.ledger import RunLedger
from yearpanel.session import Workspace
from yearpanel.sources.pages import decode_usable_pages
from yearpanel.sources.tables import PanelTables
from yearpanel.streaming.pages import refreshed_facts_batch


def test_ledger_append_records_start_and_close(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    top = PanelTables(spark, root).ledger.where("pipeline_name = 'monitor_aaa'").agg(F.max("run_id")).first()[0]
    rows = refresh.ledger_append(spark, root).collect()
    assert [r.status for r in rows] == ["start", "success"]
    assert {r.run_id for r in rows} == {(top or 0) + 1}
    assert rows[0].logs is None and rows[1].logs
    assert rows[1].timestamp >= rows[0].timestamp
    assert json.loads(rows[0].config)["date_range"] == "2019:2021"


def test_failed_run_is_recorded_and_returned(spark):
    ledger = RunLedger(spark, Workspace(spark).path("ledger"))

    def work():
        raise ValueError("made-up failure for the test")

    first = ledger.run("job", {"k": 1}, work)
    second = ledger.run("job", {"k": 1}, lambda: {"rows": 3})
    assert first.status == "fail" and isinstance(first.error, ValueError)
    assert "made-up failure" in first.logs
    assert (first.run_id, second.run_id) == (1, 2)
    statuses = sorted((r.run_id, r.status) for r in ledger.read().collect())
    assert statuses == [(1, "fail"), (1, "start"), (2, "start"), (2, "success")]


def test_refresh_all_writes_ledger_rows_per_indicator(spark, data_dir):
    panel = refresh.Panel.open(spark, f"{data_dir}/sf0.001")
    before = panel.ledger.read()
    top = before.where("pipeline_name = 'monitor'").agg(F.max("run_id")).first()[0] or 0
    report = refresh.refresh_all(panel).collect()
    new = panel.ledger.read().where(f"pipeline_name = 'monitor' AND run_id > {top}").collect()
    assert len(new) == 2 * len(report)
    assert sorted({r.run_id for r in new}) == list(range(top + 1, top + 1 + len(report)))
    closing = {json.loads(r.config)["indicator"]: r.status for r in new if r.status != "start"}
    assert closing == {r.indicator_id: r.status for r in report}
    stored = panel.store.read().groupBy("indicator_id").agg(F.max("year").alias("y")).collect()
    last = {r.indicator_id: r.y for r in stored}
    assert all(last.get(r.indicator_id) == r.last_year for r in report)


def test_catch_up_leaves_consecutive_years_loaded(spark, data_dir):
    panel = refresh.Panel.open(spark, f"{data_dir}/sf0.01")
    ind = panel.indicator_id("gdp")
    mark = panel.stored_mark(ind)
    steps = refresh.catch_up(panel, "gdp").collect()
    loaded = [s.year for s in steps if s.rows_loaded > 0]
    assert [s.year for s in steps] == list(range(mark + 1, mark + 1 + len(steps)))
    assert steps[-1].rows_loaded == 0
    assert panel.stored_mark(ind) == (loaded[-1] if loaded else mark)
    per_year = {
        r.year: r.n
        for r in panel.store.read().where(F.col("indicator_id") == ind).where(F.col("year") > mark)
        .groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert per_year == {s.year: s.rows_loaded for s in steps if s.rows_loaded > 0}


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.indicator_id, r.year): r for r in reports.approx_quantiles_by_year(spark, root).collect()}
    facts = PanelTables(spark, root).facts.where(
        "region IS NOT NULL AND region <> 'nan' AND value IS NOT NULL AND NOT isnan(value)"
    )
    groups = {}
    for r in facts.select("indicator_id", "year", "value").collect():
        groups.setdefault((r.indicator_id, r.year), []).append(r.value)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    obs = PanelTables(spark, root).observations
    exact = {
        r.indicator_id: r.n
        for r in obs.groupBy(F.col("indicator.id").alias("indicator_id"))
        .agg(
            F.count_distinct(
                F.when(
                    F.col("value").isNotNull() & ~F.isnan("value") & (F.col("countryiso3code") != ""),
                    F.col("countryiso3code"),
                )
            ).alias("n")
        )
        .collect()
    }
    got = {r.indicator_id: r.reporters for r in reports.approx_distinct_reporters(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _python_ingest(pages):
    """Brute-force reading of landed pages: requests with any failed page are
    rejected; others are read up to the first end-of-data page."""
    pages = {(p.fetch_id, p.page, p.status, p.fetched_at, p.body) for p in pages}
    by_request = {}
    for p in pages:
        by_request.setdefault(p[0], []).append(p)
    out = []
    for fetch_id, ps in by_request.items():
        parsed = []
        failed = False
        for _, page, status, fetched_at, body in ps:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            if status != 200 or not isinstance(doc, list):
                failed = True
            parsed.append((page, doc))
        if failed:
            continue
        ends = [page for page, doc in parsed if len(doc) < 2 or not doc[1]]
        end = min(ends) if ends else None
        for page, doc in parsed:
            if end is not None and page >= end:
                continue
            for i, rec in enumerate(doc[1], start=1):
                out.append((fetch_id, page, i, rec.get("countryiso3code"), rec.get("date")))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = PanelTables(spark, root).api_pages.collect()
    got = refresh.ingest_landed_pages(spark, root).select(
        "fetch_id", "page", "item", "countryiso3code", "date"
    ).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_python_ingest(pages), key=repr)


def test_stream_decode_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = streams.stream_page_decode(spark, root)
    expected = decode_usable_pages(PanelTables(spark, root).api_pages.distinct()).rows
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_continuous_refresh_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = PanelTables(spark, root)
    got = streams.continuous_refresh(spark, root)
    expected = refreshed_facts_batch(t.api_pages, t.facts, t.economies)
    assert_same_rows(got.collect(), expected.collect())


def _python_refresh(pages, stored, classification):
    """Brute-force continuous refresh: usable pages, request rejection on
    non-year dates, latest page per fact key, upsert into the stored rows."""
    regions = {}
    for code, region in classification:
        if code:
            regions.setdefault(code, region)
    records = []
    for fetch_id, page, status, fetched_at, body in {tuple(p) for p in pages}:
        if status != 200:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, list) or len(doc) < 2 or not doc[1]:
            continue
        for item, rec in enumerate(doc[1], start=1):
            value, date = rec.get("value"), rec.get("date")
            if date is None or value is None or (isinstance(value, float) and math.isnan(value)):
                continue
            records.append((fetched_at, fetch_id, page, item, rec))
    rejected = {r[1] for r in records if not r[4]["date"].isdigit()}
    best = {}
    for order in records:
        fetched_at, fetch_id, page, item, rec = order
        code = rec.get("countryiso3code")
        if fetch_id in rejected or code not in regions:
            continue
        key = (rec["indicator"]["id"], int(rec["date"]), code)
        if key not in best or order[:4] > best[key][:4]:
            best[key] = order
    out = {(r[3], r[0], r[1]): r for r in stored}
    for (ind, year, code), (_, _, _, _, rec) in best.items():
        out[(ind, year, code)] = (
            year, code, rec["country"]["value"], ind, rec["indicator"]["value"], float(rec["value"]), regions[code],
        )
    return list(out.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_continuous_refresh_matches_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = PanelTables(spark, root)
    pages = [(p.fetch_id, p.page, p.status, p.fetched_at, p.body) for p in t.api_pages.collect()]
    stored = [tuple(r) for r in t.facts.select(
        "year", "country_code", "country_name", "indicator_id", "indicator_value", "value", "region"
    ).collect()]
    classification = [(r.code, r.region) for r in t.economies.collect()]
    expected = _python_refresh(pages, stored, classification)
    got = streams.continuous_refresh(spark, root).collect()
    assert_same_rows(got, expected)


def test_command_line_runs_a_named_query(spark, data_dir, scratch):
    from yearpanel.__main__ import main

    main(["plans.reports:high_watermark", f"{data_dir}/sf0.001", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_sql_binds_values_as_parameters(spark, scratch):
    from yearpanel.sources.sql import execute_sql, run_sql

    df = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    # A value that would break the statement if it were pasted into the text.
    hostile = "A' OR '1'='1"
    assert run_sql(spark, "SELECT * FROM t WHERE k = :k", views={"t": df}, args={"k": hostile}).count() == 0
    assert run_sql(spark, "SELECT * FROM t WHERE k = :k", views={"t": df}, args={"k": "A"}).count() == 1
    execute_sql(spark, f"CREATE TABLE IF NOT EXISTS sql_probe (k STRING) USING parquet LOCATION '{scratch}/probe'")
    execute_sql(spark, "INSERT INTO sql_probe VALUES (:k)", args={"k": "x"})
    assert [r.k for r in spark.table("sql_probe").collect()] == ["x"]
    spark.sql("DROP TABLE sql_probe")


def test_views_for_sql_and_ranked_table_for_any_name(spark, data_dir):
    from yearpanel.plans.ranked import materialize_named

    root = f"{data_dir}/sf0.001"
    PanelTables(spark, root).register_views()
    n = spark.sql("SELECT count(*) AS n FROM indicator_facts").first().n
    assert n == PanelTables(spark, root).facts.count()
    cpi = materialize_named(spark, root, "cpi")
    assert cpi.columns[4] == "cpi" and cpi.count() > 0


def _tiny_panel(spark, folder):
    """Write a made-up panel: a gdp series (one date with a leading zero) and
    an exports series whose landing also holds a quarterly date."""
    from datetime import datetime

    from tests.builders import economies, facts, obs

    obs(spark, [
        {"fetch_id": 5, "ind": "GDP", "code": "AAA", "name": "Endra", "date": "2021", "value": 1.0},
        {"fetch_id": 6, "ind": "GDP", "code": "AAA", "name": "Endra", "date": "02021", "value": 2.0},
        {"fetch_id": 7, "ind": "EXP", "code": "AAA", "name": "Endra", "date": "2020", "value": 3.0},
        {"fetch_id": 7, "ind": "EXP", "code": "AAA", "name": "Endra", "date": "2021Q1", "value": 4.0},
    ]).write.parquet(f"{folder}/observations.parquet")
    economies(spark, [("AAA", "North")]).write.parquet(f"{folder}/economies.parquet")
    facts(spark, [("GDP", 2019, "AAA", 0.5, "North")]).write.parquet(f"{folder}/indicator_facts.parquet")
    when = datetime(2024, 1, 1)
    spark.createDataFrame(
        [("GDP", "gdp", "Output", "annual", True, None, when), ("EXP", "exports", "Exports", "annual", True, None, when)],
        "indicator_id string, table_name string, label string, frequency string, active boolean, "
        "source_note string, added_at timestamp",
    ).write.parquet(f"{folder}/indicator_catalogue.parquet")
    spark.createDataFrame([("exports_watch", "Endra", when)], "list_name string, country_name string, added_at timestamp") \
        .write.parquet(f"{folder}/watchlist.parquet")
    spark.createDataFrame([], "pipeline_name string, run_id int, timestamp timestamp, status string, config string, logs string") \
        .write.parquet(f"{folder}/run_ledger.parquet")


def test_one_failing_indicator_does_not_stop_the_others(spark, scratch):
    _tiny_panel(spark, scratch)
    report = {r.indicator_id: r for r in refresh.refresh_catalogue(spark, scratch).collect()}
    # Exports holds a landing with a quarterly date: it fails alone.
    assert report["EXP"].status == "fail" and report["EXP"].rows_loaded == 0
    # gdp is stored up to 2019, so its incremental run asks for 2020 only,
    # which the source lacks: it succeeds with nothing to load.
    assert report["GDP"].date_range == "2020:2020"
    assert report["GDP"].status == "success" and report["GDP"].rows_loaded == 0
    assert report["GDP"].last_year == 2019
    # The watchlist run fails on the quarterly date and says so.
    with pytest.raises(refresh.RejectedLandings):
        refresh.refresh_watchlist(spark, scratch)
    # A full gdp refresh loads 2021; '02021' is not a date in 2019:2021.
    full = sorted((r.year, r.value) for r in refresh.refresh_indicator_full(spark, scratch).collect())
    assert full == [(2019, 0.5), (2021, 1.0)]


def test_single_and_catalogue_refreshes_share_one_ranked_table(spark, scratch):
    _tiny_panel(spark, scratch)
    panel = refresh.Panel.open(spark, scratch)
    refresh.refresh_indicator(panel, "gdp", "full").raise_error()
    assert [(r.year, r.gdp, r.rank_gdp_by_year) for r in panel.ranked("gdp").collect()] == [(2019, 0.5, 1), (2021, 1.0, 1)]
    from tests.builders import facts

    panel.store.upsert(facts(spark, [("GDP", 2021, "AAA", 8.0, "North")]))
    refresh.refresh_all(panel)
    assert [(r.year, r.gdp) for r in panel.ranked("gdp").collect()] == [(2019, 0.5), (2021, 8.0)]
