"""History, backfills and retries on small panels. All rows are made up."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.builders import T0, economies, facts, obs
from yearpanel.operators import history
from yearpanel.plans import corrections
from yearpanel.plans.refresh import Panel
from yearpanel.schemas import CATALOGUE, LEDGER

NAN = float("nan")


def at(seconds):
    return (T0 + timedelta(seconds=seconds)).replace(tzinfo=timezone.utc)


def random_landings(seed, n=120):
    rng = random.Random(seed)
    day = 86_400
    return [
        {
            "fetch_id": rng.randrange(4), "at": rng.choice([rng.randrange(90) * day, 40 * day]),
            "code": rng.choice(["AAA", "BBB", None]), "date": rng.choice(["2020", "2021", "2021Q1", None]),
            "value": rng.choice([1.0, 2.0, None, NAN, 0.0]), "name": rng.choice(["Endra", "Ostia"]),
        }
        for _ in range(n)
    ]


def shown(value):
    return "nan" if value != value else value


def test_versions_replay_every_past_state(spark):
    for seed in range(2):
        rows = random_landings(seed)
        table = obs(spark, rows).cache()
        versions = history.value_history(table).collect()
        landed = [(r.landed_at, r.fetch_id, r.country, (r.value is not None, shown(r.value) == "nan", r.value or 0), r)
                  for r in table.collect() if None not in (r.countryiso3code, r.date)]
        landed.sort(key=lambda x: x[:4])
        for day in range(0, 95, 4):
            time = (T0 + timedelta(days=day)).replace(tzinfo=None)
            expected = {(r.countryiso3code, r.date): shown(r.value) for t, *_, r in landed if t <= time}
            held = {}
            for v in sorted(versions, key=lambda v: v.version):
                if v.valid_from <= time:
                    held[v.countryiso3code, v.date] = shown(v.value)
            assert held == expected
        by_key = {}
        for v in sorted(versions, key=lambda v: v.version):
            by_key.setdefault((v.countryiso3code, v.date), []).append(v)
        for series in by_key.values():
            assert [v.version for v in series] == list(range(1, len(series) + 1))
            assert [v.valid_to for v in series] == [v.valid_from for v in series[1:]] + [None]
            assert all(shown(a.value) != shown(b.value) for a, b in zip(series, series[1:]))


def test_later_landings_do_not_change_past_rankings(spark):
    classes = economies(spark, [("AAA", "North"), ("BBB", "North"), ("ALL", None), ("OLD", "nan")])
    early = [
        {"at": 10, "code": "AAA", "date": "2021", "value": 3.0}, {"at": 11, "code": "BBB", "date": "2021", "value": 5.0},
        {"at": 12, "code": "ALL", "date": "2021", "value": 9.0}, {"at": 12, "code": "OLD", "date": "2021", "value": 9.0},
        {"at": 12, "code": "AAA", "date": "2020", "value": 1.0}, {"at": 13, "code": "AAA", "date": "2020", "value": None},
    ]
    late = [{"at": 100, "code": "AAA", "date": "2021", "value": 8.0}, {"at": 200, "code": "BBB", "date": "2021", "value": 9.0}]
    ranked = lambda rows, *times: sorted(
        (r.as_of, r.year, r.country_code, r.value, r.avg_by_region, r.rank_by_year, r.rank_by_region)
        for r in history.ranked_as_of(obs(spark, rows), classes, [at(t) for t in times]).collect()
    )
    first = ranked(early, 50)
    assert [r[1:] for r in first] == [(2021, "AAA", 3.0, 4.0, 2, 2), (2021, "BBB", 5.0, 4.0, 1, 1)]
    both = ranked(early + late, 50, 100)
    assert both[:2] == first
    assert [r[1:] for r in both[2:]] == [(2021, "AAA", 8.0, 6.5, 1, 1), (2021, "BBB", 5.0, 6.5, 2, 2)]


def panel_of(spark, folder, observed, stored, runs=()):
    obs(spark, observed).write.parquet(f"{folder}/observations.parquet")
    economies(spark, [("AAA", "North"), ("BBB", "South"), ("ALL", None)]).write.parquet(f"{folder}/economies.parquet")
    facts(spark, stored).write.parquet(f"{folder}/indicator_facts.parquet")
    entries = [(i, i.lower(), i, "quarterly" if i == "QRT" else "annual", True, None, T0) for i in ("GDP", "CPI", "EXP", "QRT")]
    spark.createDataFrame(entries, CATALOGUE).write.parquet(f"{folder}/indicator_catalogue.parquet")
    spark.createDataFrame(list(runs), LEDGER).write.parquet(f"{folder}/run_ledger.parquet")
    return Panel.open(spark, folder)


def test_backfill_finds_nothing_the_second_time(spark, scratch):
    observed = [
        {"ind": "GDP", "code": "AAA", "date": "2019", "value": 1.5},  # revised
        {"ind": "GDP", "code": "BBB", "date": "2019", "value": 2.0},  # as stored
        {"ind": "GDP", "code": "BBB", "date": "2020", "value": 4.0},  # stored without a value
        {"ind": "GDP", "code": "ALL", "date": "2020", "value": 7.0},  # came late
        {"ind": "GDP", "code": "AAA", "date": "2021", "value": 9.0},  # not loaded yet
        {"ind": "GDP", "code": "ZZZ", "date": "2019", "value": 9.0},  # unknown code
        {"ind": "GDP", "code": "AAA", "date": "2020", "value": None},  # nothing to store
        {"ind": "CPI", "code": "AAA", "date": "2019", "value": 9.0},  # never stored
    ]
    stored = [("GDP", 2019, "AAA", 1.0, "North"), ("GDP", 2019, "BBB", 2.0, "South"),
              ("GDP", 2020, "BBB", None, "South"), ("GDP", 2020, "AAA", 3.0, "North")]
    panel = panel_of(spark, scratch, observed, stored)
    changes = sorted(map(tuple, corrections.backfill(panel).collect()))
    assert changes == [
        ("GDP", 2019, "AAA", "revised", 1.0, 1.5), ("GDP", 2020, "ALL", "added", None, 7.0), ("GDP", 2020, "BBB", "revised", None, 4.0),
    ]
    assert sorted((r.year, r.country_code, r.value) for r in panel.store.read().collect()) == [
        (2019, "AAA", 1.5), (2019, "BBB", 2.0), (2020, "AAA", 3.0), (2020, "ALL", 7.0), (2020, "BBB", 4.0)]
    assert [(r.country_code, r.rank_gdp_by_year) for r in panel.ranked("gdp").where("year = 2020").collect()] == [("AAA", 2), ("BBB", 1)]
    assert corrections.backfill(panel).count() == 0


def test_retries_follow_their_own_settings_and_fail_alone(spark, scratch):
    def run(pipeline, run_id, minute, status, **config):
        return (pipeline, run_id, T0 + timedelta(minutes=minute), status, json.dumps(config), None)

    incremental = {"extract_type": "incremental", "incremental_column": "year", "date_range": "2019:2019"}
    runs = [
        run("a", 1, 1, "start", indicator="GDP", **incremental), run("a", 1, 2, "success", indicator="GDP", **incremental),
        run("b", 1, 3, "start", indicator="GDP", **incremental), run("b", 1, 4, "fail", indicator="GDP", **incremental),
        run("a", 2, 5, "start", indicator="CPI", extract_type="full", date_range="2018:2020"),  # crashed
        run("a", 3, 6, "start", indicator="EXP", extract_type="full", date_range="2021:2021"),
        run("a", 4, 7, "start", indicator="QRT", **(incremental | {"incremental_column": "quarter"})),
        run("a", 5, 8, "start", indicator="OLD", **incremental), run("a", 5, 9, "success", indicator="OLD", **incremental),
    ]
    observed = [
        {"ind": "GDP", "code": "AAA", "date": "2021", "value": 1.0}, {"ind": "GDP", "code": "AAA", "date": "2022", "value": 1.0},
        {"ind": "CPI", "code": "AAA", "date": "2018", "value": 2.0}, {"ind": "CPI", "code": "BBB", "date": "2020", "value": 3.0},
        {"ind": "EXP", "code": "AAA", "date": "2021", "value": 2.0}, {"ind": "EXP", "code": "AAA", "date": "2021Q3", "value": 2.0},
    ]
    panel = panel_of(spark, scratch, observed, [("GDP", 2020, "AAA", 1.0, "North")], runs)
    report = sorted(map(tuple, corrections.retry_unfinished(panel).collect()))
    assert report == [
        ("CPI", "a", 2, "2018:2020", "success", 2), ("EXP", "a", 3, "2021:2021", "fail", 0),
        ("GDP", "b", 1, "2021:2021", "success", 1), ("QRT", "a", 4, "2019:2019", "fail", 0),
    ]
    assert panel.store.read().count() == 4
    new = panel.ledger.read().where(F.col("timestamp") > T0 + timedelta(days=1)).collect()
    assert sorted((r.pipeline_name, r.run_id) for r in new if r.status == "start") == [("a", 6), ("a", 7), ("a", 8), ("b", 2)]
    # what failed is still there to retry, what succeeded isn't
    assert sorted(r[0] for r in corrections.retry_unfinished(panel).select("indicator_id").collect()) == ["EXP", "QRT"]


def test_quarters_make_a_year_only_together(spark, scratch):
    def quarter(code, q, value, **more):
        return {"ind": "QRT", "code": code, "date": f"2021Q{q}", "value": value, "name": f"Name {q}", **more}

    observed = [quarter("AAA", q, float(q)) for q in (1, 2, 3, 4)] + [quarter("BBB", q, 1.0) for q in (1, 2, 3, 4)]
    observed += [quarter("BBB", 2, None), quarter("ALL", 4, 1.0), {"ind": "GDP", "date": "2021Q1"}]
    observed += [{"ind": "QRT", "date": "2021Q5"}, {"ind": "QRT", "date": "2021"}]
    panel_of(spark, scratch, observed, [])
    rows = [(r.year, r.country_code, r.country_name, r.value, r.region) for r in corrections.annualise_quarterly(spark, scratch).collect()]
    assert rows == [(2021, "AAA", "Name 4", 2.5, "North")]
