"""Quality scores learnt from trusted good texts and unlabelled web text.

Good texts are easy to point out; bad ones are not, since they differ in ever new ways.
So the classifier sees texts that are known to be good and texts nobody has judged. The
latter are a mixture of good and bad, and from the share of good ones among them, the
class prior, the error on bad texts follows: what the unlabelled ones cost as bad, less
what good ones would, by their share. That difference can't be negative in truth. Where a
batch says so, the classifier has learnt its good texts by heart, and training takes a
step back (the non-negative risk).

The prior is estimated first. A classifier tells trusted from unlabelled texts; on texts
it hasn't seen, the best-scored ones of both kinds are compared. Among these nearly all
unlabelled ones are good, so their shares differ by the prior.

A text is described by how characters of eight kinds follow each other and by how its
words and lines repeat. Training reads at most ``TRUSTED`` and ``UNLABELLED`` texts; Spark
works out their numbers, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from yearpanel.sources.tables import table_path

#: Most texts of either kind that training reads.
TRUSTED, UNLABELLED = 6_000, 20_000
THRESHOLD = 0.3
HIDDEN, BATCH, STEPS, RATE = 16, 256, 1_500, 0.01
PIECE = 1 << 20

# Kinds of bytes: 0 other symbols, 1 small letters, 2 capitals, 3 digits, 4 spaces,
# 5 line ends, 6 marks of sentences, 7 letters beyond ASCII.
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'\"()-?", range(128, 256)), 1):
    _KINDS[list(_bytes)] = _kind
FEATURES = 64 + 6


def features(text: str | None) -> np.ndarray:
    """The numbers that describe a whole text; zeros for null and empty ones."""
    out = np.zeros(FEATURES, np.float32)
    data = (text or "").encode()
    if not data:
        return out
    pairs = np.zeros(64)
    for at in range(0, len(data), PIECE):
        kinds = _KINDS[np.frombuffer(data[at : at + PIECE + 1], np.uint8)]
        pairs += np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64)
    out[:64] = np.sqrt(pairs / max(1, len(data) - 1))
    words, lines = data.lower().split(), [line for line in data.split(b"\n") if line.strip()]
    n = max(1, len(words))
    out[64:] = (
        np.log1p(len(words)) / 10,
        sum(map(eq, words, words[1:])) / n,
        np.log1p(len(set(words))) / np.log1p(n),
        min(30, len(data) / n) / 10,
        1 - len(set(lines)) / max(1, len(lines)),
        min(1, len(lines) / n),
    )
    return out


class Network:
    """One hidden layer; gives the log-odds that a text is good."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centre, self.spread = centre, spread
        self.weights = [rng.normal(0, len(centre) ** -0.5, (len(centre), HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -8, 8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner, bias, outer, shift = self.weights
        return np.tanh(self.scaled(x) @ inner + bias) @ outer + shift[0]

    def gradients(self, scaled: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of a risk whose derivatives by the logits are ``slope``."""
        inner, bias, outer, _ = self.weights
        hidden = np.tanh(scaled @ inner + bias)
        back = slope[:, None] * outer * (1 - hidden**2)
        return [scaled.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()])]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def risk_slopes(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Derivatives of the non-negative risk by the logits of both kinds, and the risk of
    bad texts. The loss is logistic. When that risk is negative, the step undoes it."""
    bad = np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, trusted).mean()
    as_bad = -prior * sigmoid(trusted) / len(trusted), sigmoid(unlabelled) / len(unlabelled)
    if bad < 0:
        return -as_bad[0], -as_bad[1], float(bad)
    return as_bad[0] - prior * sigmoid(-trusted) / len(trusted), as_bad[1], float(bad)


def train(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> Network:
    """Minimises the non-negative risk by Adam. Without a prior the network just tells
    trusted from unlabelled texts."""
    both = np.concatenate([trusted, unlabelled])
    net = Network(both.mean(0), both.std(0) + 0.02)
    trusted, unlabelled = net.scaled(trusted), net.scaled(unlabelled)
    rng = np.random.default_rng(5)
    mean, square = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    inner = lambda x: np.tanh(x @ net.weights[0] + net.weights[1]) @ net.weights[2] + net.weights[3][0]
    for step in range(1, STEPS + 1):
        p, u = trusted[rng.integers(len(trusted), size=BATCH)], unlabelled[rng.integers(len(unlabelled), size=BATCH)]
        if prior is None:
            slopes = -sigmoid(-inner(p)) / BATCH, sigmoid(inner(u)) / BATCH
        else:
            slopes = risk_slopes(inner(p), inner(u), prior)[:2]
        for i, g in enumerate(net.gradients(np.concatenate([p, u]), np.concatenate(slopes))):
            g = g + 1e-4 * net.weights[i]
            mean[i] += 0.1 * (g - mean[i])
            square[i] += 0.01 * (g * g - square[i])
            size = np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8
            net.weights[i] -= RATE * (1 - step / (STEPS + 1)) * mean[i] / (1 - 0.9**step) / size
    return net


def estimated_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    For every cut, the unlabelled share above it divided by the trusted share above it is
    at least the prior. The cut with the least upper bound of that ratio is taken, and of
    the ratio there the low end of its error: with too high a prior, the risk of bad texts
    turns negative for the right classifier and stops training early.
    """
    net = train(trusted[::2], unlabelled[::2], None)
    p, u = np.sort(net.logits(trusted[1::2])), np.sort(net.logits(unlabelled[1::2]))
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    doubt = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
    best = np.argmin((above_u + doubt) / above_p)
    share = min(1.0, above_u[best] / above_p[best])
    return float(np.clip(share - 2 * np.sqrt(share * (1 - share) / len(u)), 0.01, 0.99))


class QualityModel:
    """Scores texts between 0 and 1. Without enough texts to learn from, all get 0.5."""

    def __init__(self, trusted: np.ndarray, unlabelled: np.ndarray):
        self.prior, self.network = None, None
        if min(len(trusted), len(unlabelled)) >= 4:
            self.prior = estimated_prior(trusted, unlabelled)
            self.network = train(trusted, unlabelled, self.prior)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.network.logits(x)) if self.network else np.full(len(x), 0.5)


@F.pandas_udf(ArrayType(FloatType()))
def _described(texts: pd.Series) -> pd.Series:
    return texts.map(features, na_action=None)


def fit(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Model from documents of which those with an id in ``trusted.doc_id`` are good. Of
    both kinds, the first texts in the order of their ids' hashes are read; all documents
    count as unlabelled, trusted ones included. Null ids are skipped."""
    texts = docs.where("doc_id is not null").select("doc_id", "text")

    def chosen(ids: DataFrame, most: int) -> np.ndarray:
        few = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = texts.join(F.broadcast(few), "doc_id").select("doc_id", _described("text").alias("x"))
        found = sorted((r.doc_id, r.x) for r in rows.collect())
        order = np.random.default_rng(1).permutation(len(found))
        return np.array([x for _, x in found], np.float64).reshape(-1, FEATURES)[order]

    return QualityModel(chosen(trusted.where("doc_id is not null"), TRUSTED), chosen(texts, UNLABELLED))


def quality(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score of a text column between 0 and 1, higher for better texts; null and empty
    texts get one too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([features(text) for text in batch], np.float64).reshape(-1, FEATURES)
            yield pd.Series(shared.value.scores(x))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Rows that are kept from training: a fifth, chosen by the CRC-32 of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learnt from those marked good and from unmarked text; a
    fifth of the documents is held out of both."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    known = ~held_out(F.col("doc_id"))
    model = fit(docs.where(known), labels.where(known & (F.col("quality") == 1)))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
