"""The rank log equals full rebuilds, however landings are cut into batches. Rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.builders import T0, economies, obs
from tests.support import first_shuffle_is_dealt, plan_text
from yearpanel.plans.corrections import source_facts
from yearpanel.operators.history import latest_rows
from yearpanel.operators.rank_changes import rank_changes
from yearpanel.operators.ranking import ranked_rows
from yearpanel.plans.rank_log import RankLog


def test_batches_add_up_to_a_full_rebuild(spark, scratch):
    rng = random.Random(5)
    classes = economies(spark, [("AAA", "North"), ("BBB", "North"), ("CCC", "South"), ("ALL", None)]).cache()
    rows = [
        {
            "ind": rng.choice(["GDP", "CPI"]), "code": rng.choice(["AAA", "BBB", "CCC", "ALL", "ZZZ", None]),
            "date": rng.choice(["2020", "2021", "2021Q1"]), "value": rng.choice([1.0, 2.0, 3.0, None]),
            "at": rng.randrange(180) * 86_400 + i, "fetch_id": i,
        }
        for i in range(150)
    ]
    landed = obs(spark, rows).cache()
    months = [T0.replace(month=m) for m in range(1, 9)]
    whole = RankLog(spark, f"{scratch}/whole", classes)
    whole.apply(landed, "all")
    parts = RankLog(spark, f"{scratch}/parts", classes)
    for first, last in ((0, 2), (2, 3), (3, 7)):
        batch = landed.where((F.col("landed_at") >= months[first]) & (F.col("landed_at") < months[last]))
        parts.apply(batch, f"{first}")
    log = sorted(map(tuple, whole.changes().collect()), key=str)
    assert log == sorted(map(tuple, parts.changes().collect()), key=str) and len(log) > 20

    def full(rows):
        return sorted((r.indicator_id, r.year, r.country_code, r.rank_by_year, r.rank_by_region) for r in rows.collect())

    for month in (months[2], months[5]):
        state = {}
        for m, *key, by_year, by_region in sorted(log, key=lambda r: r[0]):
            if m < month.date():
                state[tuple(key)] = (by_year, by_region)
        logged = sorted((*key, *ranks) for key, ranks in state.items() if ranks[0] is not None)
        assert logged == full(ranked_rows(source_facts(landed.where(F.col("landed_at") < month), classes)))
    assert full(parts.ranked()) == full(ranked_rows(source_facts(landed, classes)))


def test_series_and_years_are_dealt_into_parts_of_bounded_size(spark):
    landed = obs(spark, [{"fetch_id": 1}, {"fetch_id": 2}])
    before = latest_rows(landed, parts=3)
    assert first_shuffle_is_dealt(before)
    changes = rank_changes(before, landed, economies(spark, [("AAA", "North")]))
    # the series of both inputs, and the years
    assert plan_text(changes, "simple").count("REPARTITION_BY_NUM") == 3
