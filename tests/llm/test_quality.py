"""Learning quality from good and unlabelled texts. All texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from yearpanel.llm import quality

WORDS = "the river carries cold water past old stone houses while people walk home slowly in evening light".split()


def prose(rng):
    n = int(rng.integers(20, 90))
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def junk(rng):
    kind = rng.integers(3)
    if kind == 0:
        return " ".join(f"{w}$$$" for w in rng.choice(WORDS, 40))
    return " | ".join(rng.choice(WORDS, 30)) if kind == 1 else f"{rng.choice(WORDS)} " * 60


def test_risk_slopes_equal_differences():
    rng = np.random.default_rng(0)
    p, u = rng.normal(size=5), rng.normal(1, 1, 8)

    def risk(p, u):
        return 0.4 * np.logaddexp(0, -p).mean() + np.logaddexp(0, u).mean() - 0.4 * np.logaddexp(0, p).mean()

    slopes = quality.risk_slopes(p, u, 0.4)
    assert slopes[2] > 0
    for i in range(5):
        step = np.eye(5)[i] * 1e-6
        assert np.isclose((risk(p + step, u) - risk(p - step, u)) / 2e-6, slopes[0][i], atol=1e-6)
    # a negative risk of bad texts is undone: the step raises it
    high = quality.risk_slopes(p + 9, u - 9, 0.4)
    assert high[2] < 0 and (high[0] >= 0).all() and (high[1] <= 0).all()


def test_prior_is_found_on_mixtures():
    rng = np.random.default_rng(4)
    for share in (0.3, 0.8):
        good = rng.normal(0, 1, (3000, 4))
        mixed = np.concatenate([rng.normal(0, 1, (int(6000 * share), 4)), rng.normal(4, 1, (6000 - int(6000 * share), 4))])
        assert abs(quality.estimated_prior(good, rng.permutation(mixed)) - share) < 0.06


def test_unseen_texts_are_told_apart(spark):
    rng = np.random.default_rng(6)
    rows = [(i, prose(rng) if i % 5 else junk(rng), "extra") for i in range(1500)]
    rows += [(9001, None, None), (9002, "", "x"), (9001, None, None), (None, "words", "y"), (9003, "long text " * 200_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    trusted = docs.where("doc_id < 700 and doc_id % 5 > 0")
    model = quality.fit(docs.where("doc_id < 1000"), trusted)
    got = docs.select("*", quality.quality(spark, model, F.col("text")).alias("found")).collect()
    assert len(got) == len(rows) and all(0 <= r.found <= 1 for r in got)
    unseen = [r for r in got if r.doc_id is not None and 1000 <= r.doc_id < 1500]
    right = [(r.found >= quality.THRESHOLD) == (r.doc_id % 5 > 0) for r in unseen]
    assert np.mean(right) > 0.97


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = quality.fit(docs, docs.limit(0))
    assert [r[0] for r in docs.select(quality.quality(spark, model, F.col("text"))).collect()] == [0.5, 0.5]
    empty = docs.limit(0)
    assert quality.fit(empty, empty).prior is None


def test_features_do_not_depend_on_pieces(monkeypatch):
    text = "Some words, ÄÖ 12\n" * 50
    whole = quality.features(text)
    monkeypatch.setattr(quality, "PIECE", 7)
    assert np.allclose(quality.features(text), whole)
