"""Releases are seen whole or not at all. All rows are made up."""

from __future__ import annotations

import pytest

from tests.builders import economies, facts, obs
from tests.support import plan_text
from yearpanel.plans.corrections import source_facts
from yearpanel.plans.releases import NoSuchRelease, Releases
from yearpanel.plans.store import KeyViolation

OLD = [("GDP", 2020, "AAA", 1.0, "North"), ("GDP", 2020, "BBB", 2.0, "North"), ("CPI", 2020, "AAA", 5.0, "North")]
NEW = [("GDP", 2020, "AAA", 3.0, "North"), ("GDP", 2021, "ALL", 9.0, None), ("EXP", 2021, "AAA", 4.0, "North")]


def seen(releases, number=None):
    """Values of the facts and of the ranked rows, which must fit each other."""
    rows = sorted((r.indicator_id, r.year, r.country_code, r.value) for r in releases.facts(number).collect())
    ranked = sorted((r.indicator_id, r.year, r.country_code, r.value) for r in releases.ranked(number).collect())
    assert ranked == [r for r in rows if r[2] != "ALL"]
    return rows


def test_releases_keep_earlier_ones_and_can_go_back(spark, scratch):
    releases = Releases(spark, scratch)
    assert releases.current() is None
    with pytest.raises(NoSuchRelease):
        releases.facts()
    assert releases.publish(facts(spark, OLD)) == 1
    before = seen(releases)
    assert releases.publish(facts(spark, NEW)) == 2
    assert [r[3] for r in seen(releases)] == [5.0, 4.0, 3.0, 2.0, 9.0]
    assert seen(releases, 1) == before
    assert {(r.indicator_id, r.fact_rows, r.ranked_rows, r.changed_rows) for r in releases.contents(2, 1).collect()} == {
        ("CPI", 1, 1, 0), ("EXP", 1, 1, 1), ("GDP", 3, 2, 2)}
    releases.make_current(1)
    assert (releases.current(), seen(releases)) == (1, before)
    assert releases.publish(facts(spark, NEW[:1]), "overwrite") == 3
    assert [r[3] for r in seen(releases)] == [5.0, 3.0]
    with pytest.raises(KeyViolation):
        releases.publish(facts(spark, NEW + NEW))
    assert releases.current() == 3


@pytest.mark.parametrize("step", ["facts", "ranked", "listing"])
@pytest.mark.parametrize("when", ["before", "after"])
def test_a_stopped_publication_leaves_the_last_release(spark, scratch, monkeypatch, step, when):
    releases = Releases(spark, scratch)
    releases.publish(facts(spark, OLD))
    before = seen(releases)
    stopped = Releases(spark, scratch)
    name = "_list" if step == "listing" else "_write"
    write = getattr(stopped, name)

    def stop(*args):
        here = step == "listing" or args[1] == getattr(stopped, f"{step}_path")
        if here and when == "before":
            raise RuntimeError("stopped")
        write(*args)
        if here:
            raise RuntimeError("stopped")

    monkeypatch.setattr(stopped, name, stop)
    with pytest.raises(RuntimeError):
        stopped.publish(facts(spark, NEW))
    if (step, when) == ("listing", "after"):
        assert releases.current() == 2 and seen(releases, 1) == before and len(seen(releases)) == 5
    else:
        assert releases.current() == 1 and seen(releases) == before
        assert releases.publish(facts(spark, NEW)) == 2 and len(seen(releases)) == 5


def test_source_rows_are_compared_in_parts_of_bounded_size(spark):
    rows = source_facts(obs(spark, [{"fetch_id": 1}, {"fetch_id": 2}]), economies(spark, [("AAA", "North")]))
    assert "REPARTITION_BY_NUM" in plan_text(rows, "simple")
    assert [(r.country_code, r.year) for r in rows.collect()] == [("AAA", 2023)]
