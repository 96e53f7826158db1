"""Hard negatives against a direct search over all rows. Vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearpanel.llm import hard_negatives as hn

SCHEMA = "id bigint, label int, vector array<bigint>, score string"


def direct(rows, is_anchor, positives=5, negatives=5, window=(80, 100)):
    rows = sorted({(i, l, tuple(v)) for i, l, v, *_ in rows if None not in (i, l, v)})
    width = max((len(v) for _, _, v in rows), default=0)
    rows = [(i, l, np.array(v + (0,) * (width - len(v)))) for i, l, v in rows]
    out = []
    for i, label, v in {r[0]: r for r in rows if is_anchor(r[0])}.values():
        scored = sorted((-int(v @ w), j, l) for j, l, w in rows)
        for minus, p, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            fits = [s for s in scored if s[2] != label and window[0] * -minus <= 100 * -s[0] <= window[1] * -minus]
            out += [(i, p, rank, j, -minus, -score) for rank, (score, j, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, **options)
    return sorted(map(tuple, found.collect()))


def test_equals_a_direct_search_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(hn, "SMALL_SHARD", 100)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), rng.integers(-20, 60, 6).tolist(), "x") for i in range(600)]
    rows += [(i, i % 2, [30, 30, 30, 0, 0, 9], "copy") for i in range(600, 900)]
    expected = direct(rows, lambda i: i % 10 == 0)
    assert len(expected) > 1000
    assert mined(spark, rows + rows[:50]) == expected


def test_copies_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(hn, "SMALL_SHARD", 100)
    rows = spark.createDataFrame([(i, 1, [7, 7, 7], "") for i in range(2_000)], SCHEMA)
    sharded, shards = hn._sharded(rows)
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert shards >= 20 and sum(sizes) == 2_000 and max(sizes) < 200


def test_odd_rows(spark):
    rows = [
        (0, 1, [5, 1], "a"), (1, 1, [4], "b"), (2, 2, [4, -1], None), (3, 2, [4, 0], "c"), (3, 2, [4, 0], "c"),
        (4, 3, [3, 4], "d"), (None, 1, [9, 9], "e"), (5, None, [4, 0], "f"), (6, 2, None, "g"), (3, 1, [0, 1], "h"),
    ]
    assert mined(spark, rows) == direct(rows, lambda i: i % 10 == 0) != []
    assert mined(spark, rows[:2]) == []
    assert mined(spark, rows[6:7]) == mined(spark, []) == []


@pytest.mark.parametrize("n", [1, 127, 128, 129, 3000])
def test_boxes_bound_all_their_rows(n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, 5)).round(2)
    tree = hn.Tree(np.arange(n), np.zeros(n, int), vectors)
    assert sorted(tree.ids) == list(range(n))
    anchors = rng.normal(size=(7, 5))
    least, most = tree.bounds(anchors)
    scores = anchors @ tree.vectors.T
    for leaf in range(tree.leaves):
        rows = scores[:, leaf * hn.LEAF : (leaf + 1) * hn.LEAF]
        assert (least[:, leaf] <= rows.min(1) + 1e-9).all() and (most[:, leaf] >= rows.max(1) - 1e-9).all()
    assert np.allclose(most[:, -1] >= scores.max(1) - 1e-9, True)


def test_whole_numbers(spark):
    values = [[0.5, -0.001], [math.nan, 1.0], [math.inf, 1.0], [None, 1.0], None, []]
    frame = spark.createDataFrame([(v,) for v in values], "v array<float>")
    got = [r[0] for r in frame.select(hn.whole_numbers(F.col("v"), 256)).collect()]
    assert got == [[128, -1], None, None, None, None, []]
