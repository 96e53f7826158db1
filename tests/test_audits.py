"""Audits of landings and reports over the ledger, against rows worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.builders import T0, economies, obs
from tests.support import first_shuffle_is_dealt, plan_text
from yearpanel.operators import audits, runs
from yearpanel.session import parts_for


def rows(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=str)


def test_revisions_need_two_different_usable_values(spark):
    landed = obs(spark, [
        {"fetch_id": 1, "at": 0, "code": "AAA", "value": 1.0},
        {"fetch_id": 2, "at": 10, "code": "AAA", "value": 2.0},
        {"fetch_id": 3, "at": 20, "code": "AAA", "value": 1.0},
        {"fetch_id": 3, "at": 20, "code": "AAA", "value": 1.0},
        {"fetch_id": 1, "at": 0, "code": "BBB", "value": 5.0},
        {"fetch_id": 2, "at": 10, "code": "BBB", "value": None},
        {"fetch_id": 3, "at": 20, "code": "BBB", "value": float("nan")},
        {"fetch_id": 1, "at": 0, "code": None, "value": 5.0},
        {"fetch_id": 2, "at": 10, "code": None, "value": 6.0},
    ])
    found = rows(
        audits.value_revisions(landed), "countryiso3code", "landings", "distinct_values", "first_value", "last_value",
        "last_landed_at",
    )
    assert found == [("AAA", 3, 2, 1.0, 1.0, T0 + timedelta(seconds=20))]


def test_latest_landing_wins_and_ties_go_to_the_larger_fetch(spark):
    landed = obs(spark, [
        {"fetch_id": 1, "at": 5, "code": "AAA", "value": 1.0},
        {"fetch_id": 2, "at": 5, "code": "AAA", "value": 2.0},
        {"fetch_id": 9, "at": 1, "code": "AAA", "value": 3.0},
        {"fetch_id": 1, "at": 5, "code": "BBB", "value": 4.0},
        {"fetch_id": 2, "at": 6, "code": "BBB", "value": None},
    ])
    found = rows(audits.latest_landing_per_key(landed), "countryiso3code", "fetch_id", "value")
    assert found == [("AAA", 2, 2.0), ("BBB", 2, None)]


def test_repeated_rows_are_counted_with_nulls_and_nan_equal(spark):
    landed = obs(spark, [
        {"fetch_id": 1, "at": 0, "value": None},
        {"fetch_id": 1, "at": 0, "value": None},
        {"fetch_id": 1, "at": 0, "value": 1.0},
        {"fetch_id": 2, "at": 0, "value": float("nan")},
        {"fetch_id": 2, "at": 0, "value": float("nan")},
        {"fetch_id": 3, "at": 0, "value": 1.0},
        {"fetch_id": 3, "at": 0, "value": 2.0},
    ])
    found = rows(audits.duplicate_landing_audit(landed), "fetch_id", "rows", "distinct_rows")
    assert found == [(1, 3, 2), (2, 2, 1)]


def test_codes_without_a_classification(spark):
    landed = obs(spark, [
        {"fetch_id": 1, "code": "AAA"},
        {"fetch_id": 1, "code": "ZZZ", "name": "One"},
        {"fetch_id": 2, "code": "ZZZ", "name": "Other"},
        {"fetch_id": 2, "code": "", "name": "Group"},
        {"fetch_id": 2, "code": None, "name": "Group"},
    ])
    found = audits.unmatched_country_codes(landed, economies(spark, [("AAA", "North"), (None, None)]))
    assert rows(found, "countryiso3code", "rows", "landings", "names") == [("", 1, 1, 1), ("ZZZ", 2, 2, 2), (None, 1, 1, 1)]


def test_ledger_reports(spark):
    def event(name, run, second, status):
        return name, run, datetime(2024, 1, 1) + timedelta(seconds=second), status, "{}", None

    ledger = spark.createDataFrame(
        [
            event("a", 1, 0, "start"),
            event("a", 1, 0, "start"),
            event("a", 1, 2.5, "success"),
            event("a", 2, 10, "start"),
            event("a", 2, 11, "fail"),
            event("a", 3, 20, "start"),
            event("b", 1, 30, "success"),
        ],
        "pipeline_name string, run_id int, timestamp timestamp, status string, config string, logs string",
    )
    summary = runs.run_outcome_summary(ledger)
    columns = ("pipeline_name", "runs", "succeeded", "failed", "unfinished", "repeated_rows")
    assert rows(summary, *columns) == [("a", 3, 1, 1, 1, 1), ("b", 1, 1, 0, 0, 0)]
    durations = runs.run_durations(ledger)
    assert rows(durations, "pipeline_name", "run_id", "status", "seconds") == [("a", 1, "success", 2.5), ("a", 2, "fail", 1.0)]


def test_repeated_keys_are_counted_in_parts_of_bounded_size(spark):
    landed = obs(spark, [{"fetch_id": 1}, {"fetch_id": 1}, {"fetch_id": 2}])
    assert parts_for(landed, rows=1) >= 3
    found = audits.batch_key_check(landed, economies(spark, [("AAA", "North")]))
    assert "REPARTITION_BY_NUM" in plan_text(found, "simple")
    assert rows(found, "fetch_id", "occurrences") == [(1, 2)]


def test_repeated_rows_are_counted_in_parts_of_bounded_size(spark):
    assert first_shuffle_is_dealt(audits.duplicate_landing_audit(obs(spark, [{"fetch_id": 1}])))


def test_latest_landings_are_found_in_parts_of_bounded_size(spark):
    assert first_shuffle_is_dealt(audits.latest_landing_per_key(obs(spark, [{"fetch_id": 1}])))
