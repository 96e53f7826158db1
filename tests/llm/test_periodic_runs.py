"""Periodic runs against direct searches. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from yearpanel.llm.periodic_runs import digests, lyndon_lengths, periodic_runs, runs_of, without_repeats

WORDS = st.lists(st.integers(0, 3), max_size=30)


@st.composite
def repetitive(draw):
    """Words of which a part repeats itself, sometimes with a slip."""
    block = draw(st.lists(st.integers(0, 2), min_size=1, max_size=5))
    words = draw(WORDS) + block * draw(st.integers(2, 8)) + draw(WORDS)
    if draw(st.booleans()):
        words[draw(st.integers(0, len(words) - 1))] = 3
    return words


def direct_runs(words, min_length, min_periods):
    """Stretches of equal words for every distance, shorter periods first."""
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(min_length, min_periods * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(WORDS)
def test_longest_lyndon_words(codes):
    def longest(i):
        j = i + 1
        while j < len(codes) and codes[j:] > codes[i:]:
            j += 1
        return j - i

    assert lyndon_lengths(codes, 4) == [longest(i) for i in range(len(codes))]


@settings(max_examples=300, deadline=None)
@given(repetitive(), st.sampled_from([(2, 2), (5, 2), (6, 3), (24, 3), (1, 4)]))
def test_runs_equal_a_direct_search(words, limits):
    assert sorted(runs_of(words, *limits)) == direct_runs(words, *limits)


def test_long_runs_take_time_in_proportion():
    words = [i % 7 for i in range(100_000)]
    assert runs_of(words) == [(0, 100_000, 7)]
    assert len(without_repeats(words, runs_of(words))) == 7


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_columns_and_odd_texts(spark):
    menu = "home news help " * 9
    rows = [
        (1, "start one " + menu + "end", "a"),
        (2, None, "b"),
        (2, None, "b"),
        (3, "", None),
        (4, " \t\n", "runs"),
        (None, "x " * 30, "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = docs.select("*", periodic_runs(F.col("text")).alias("found"))
    got = {(r.doc_id, r.text): r for r in found.select("*", *digests(F.col("found"))).collect()}
    first = got[1, rows[0][1]]
    assert [tuple(run) for run in first.found.runs] == [(1, 27, 3)]
    assert first.found.collapsed == "start one home news help end"
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 27, 3, 9000)
    assert first.runs_sha256 == sha("1,27,3\n") and first.collapsed_sha256 == sha(first.found.collapsed)
    assert len(got) == 5 and found.count() == 6
    for key in ((2, None), (3, ""), (4, " \t\n")):
        assert (got[key].n_runs, got[key].start, got[key].exponent_milli) == (0, None, None)
        assert got[key].runs_sha256 == got[key].collapsed_sha256 == sha("")
    assert got[None, "x " * 30].found.collapsed == "x"


def test_the_run_with_most_periods_is_chosen_exactly(spark):
    text = "a b " * 13 + "| " + "c " * 26 + "| " + "d " * 26
    row = spark.createDataFrame([(text,)], "text string").select(periodic_runs(F.col("text")).alias("f"))
    got = row.select(*digests(F.col("f"))).first()
    assert (got.n_runs, got.start, got.length, got.period) == (3, 27, 26, 1)
