"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters the network with
what it and its character trigrams have said about toxicity in labelled texts. A
gated recurrent unit runs over the window in both directions, attention pools its
states, and a logistic unit gives the window's logit. The strongest window decides
on the text. Training and scoring are plain numpy; Spark spreads the texts.

The labelled sample that training uses is bounded by ``SAMPLE`` texts per class.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from yearpanel.sources.tables import table_path

#: Most labelled texts of each class that training reads.
SAMPLE = 1_500
THRESHOLD = 0.7
WINDOW, STEP = 32, 16
HIDDEN = 8
INPUTS = 3
BATCH = 4_096
ROUNDS = 4
DECAY = 0.05
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def trigrams(word: str) -> set[str]:
    marked = f"<{word}>"
    return {marked[i : i + 3] for i in range(len(marked) - 2)}


def _evidence(toxic: list[set[str]], clean: list[set[str]]) -> dict[str, float]:
    """Log-odds of toxicity for each item found in toxic texts. Counts in toxic texts
    are taken at the low end of their error, so that chance finds weigh little."""
    bad, good = Counter(), Counter()
    for items in toxic:
        bad.update(items)
    for items in clean:
        good.update(items)
    share = len(toxic) / max(1, len(toxic) + len(clean))
    out = {}
    for item, n in bad.items():
        low = max(0.0, n - 1.5 * n**0.5)
        p, q = (low + share) / len(toxic), (good[item] + 1 - share) / max(1, len(clean))
        out[item] = float(np.clip(np.log(p / q), -4, 6)) / 3
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """Weights, and the evidence of words and trigrams. ``parameters`` holds for each
    direction input, recurrent and bias weights of the update, reset and new gates, and
    then the attention, output and output bias weights."""

    def __init__(self, words: dict[str, float], grams: dict[str, float], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words, self.grams = words, grams
        self.parameters = {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("there", "back"):
            self.parameters[f"{way}.x"] = rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
            self.parameters[f"{way}.h"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.parameters[f"{way}.b"] = np.zeros(3 * HIDDEN)
        self.scale, self.shift = 1.0, 0.0
        self._seen: dict[str, int] = {}
        self._rows: list[tuple[float, float, float]] = []

    def __getstate__(self):
        return self.__dict__ | {"_seen": {}, "_rows": []}

    def inputs(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of all distinct words met so far, and each word's row among them."""
        if len(self._rows) > 1_000_000:
            self._seen, self._rows = {}, []
        seen, at = self._seen, []
        for words in texts:
            for word in words:
                row = seen.get(word)
                if row is None:
                    row = seen[word] = len(self._rows)
                    parts = [self.grams.get(g, 0.0) for g in trigrams(word)]
                    self._rows.append((self.words.get(word, 0.0), sum(parts) / len(parts), max(parts)))
                at.append(row)
        return np.array([*self._rows, (0.0, 0.0, 0.0)], np.float32), np.array(at, np.int64)

    def windows(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs (window, word, input), which places hold a word, and each window's text.
        A text without words has one empty window."""
        table, at = self.inputs(texts)
        sizes = np.array([len(words) for words in texts])
        count = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
        owner = np.repeat(np.arange(len(texts)), count)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        place = (number * STEP).astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
        there = place < sizes[owner][:, None]
        first = (np.cumsum(sizes) - sizes).astype(np.int32)[owner][:, None]
        rows = np.where(there, first + place, np.int32(len(at)))
        return table[np.append(at, len(table) - 1)[rows]], there, owner

    def _run(self, way: str, x: np.ndarray, there: np.ndarray, keep: list | None):
        """States of one direction (word, window, unit). Places without a word keep the state."""
        p, n = self.parameters, HIDDEN
        gates_x = x @ p[f"{way}.x"].astype(x.dtype) + p[f"{way}.b"].astype(x.dtype)
        recurrent = p[f"{way}.h"].astype(x.dtype)
        states = np.empty((x.shape[0], x.shape[1], n), x.dtype)
        h = np.zeros((x.shape[1], n), x.dtype)
        for t in range(len(x)) if way == "there" else range(len(x) - 1, -1, -1):
            gates_h = h @ recurrent
            zr = 1 / (1 + np.exp(-(gates_x[t, :, : 2 * n] + gates_h[:, : 2 * n])))
            z, r = zr[:, :n], zr[:, n:]
            new = np.tanh(gates_x[t, :, 2 * n :] + r * gates_h[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, z, r, new, gates_h[:, 2 * n :]))
            h = h + (there[t] * (1 - z)) * (new - h)
            states[t] = h
        return states

    def _forward(self, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        p = self.parameters
        x, there = x.transpose(1, 0, 2), there.T[:, :, None].astype(x.dtype)
        steps = {way: ([] if keep is not None else None) for way in ("there", "back")}
        states = np.concatenate([self._run(way, x, there, steps[way]) for way in steps], axis=2)
        weight = np.exp(np.clip(states @ p["attend"].astype(x.dtype), -30, 30)) * there[:, :, 0]
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"x": x, "there": there, "steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ p["out"].astype(x.dtype) + p["bias"][0]

    def _gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        p, n, k = self.parameters, HIDDEN, {}
        error = (_sigmoid(self._forward(x, there, k)) - label) / len(label)
        g = {"out": k["pooled"].T @ error, "bias": np.array([error.sum()])}
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, k["states"])
        d_score = k["weight"] * (d_weight - (k["weight"] * d_weight).sum(0))
        g["attend"] = np.einsum("tb,tbh->h", d_score, k["states"])
        d_states = k["weight"][:, :, None] * d_pooled + d_score[:, :, None] * p["attend"]
        for at, way in enumerate(("there", "back")):
            own = d_states[:, :, at * n : (at + 1) * n]
            g |= {f"{way}.{w}": np.zeros_like(p[f"{way}.{w}"]) for w in "xhb"}
            d_h = np.zeros_like(own[0])
            for t, h, z, r, new, gate in reversed(k["steps"][way]):
                d_h = d_h + own[t]
                on = k["there"][t]
                d_new = d_h * on * (1 - z) * (1 - new**2)
                d_z = -d_h * on * (new - h) * z * (1 - z)
                d_r = d_new * gate * r * (1 - r)
                d_x = np.concatenate([d_z, d_r, d_new], 1)
                d_gates = np.concatenate([d_z, d_r, d_new * r], 1)
                g[f"{way}.x"] += k["x"][t].T @ d_x
                g[f"{way}.b"] += d_x.sum(0)
                g[f"{way}.h"] += h.T @ d_gates
                d_h = d_h * (1 - on * (1 - z)) + d_gates @ p[f"{way}.h"].T
        return g

    def train(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, steps: int = 150, rate: float = 0.02):
        """Adam on random batches of windows, half of them toxic."""
        rng = np.random.default_rng(11)
        mean = {name: np.zeros_like(v) for name, v in self.parameters.items()}
        square = {name: np.zeros_like(v) for name, v in self.parameters.items()}
        classes = [np.flatnonzero(label == 1), np.flatnonzero(label == 0)]
        for step in range(1, steps + 1):
            at = np.concatenate([rng.choice(c, 64) for c in classes if len(c)])
            for name, g in self._gradients(x[at].astype(float), there[at], label[at]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                self.parameters[name] *= 1 - DECAY * rate
                self.parameters[name] -= rate * (1 - step / (steps + 1)) * mean[name] / (1 - 0.9**step) / size

    def window_logits(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(x[i : i + BATCH], there[i : i + BATCH]) for i in range(0, len(x), BATCH)])

    def logits(self, texts: list[list[str]]) -> np.ndarray:
        """Logit of the strongest window of each text."""
        x, there, owner = self.windows(texts)
        out = np.full(len(texts), -np.inf)
        np.maximum.at(out, owner, self.window_logits(x, there))
        return out

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        """Scores of whole texts, worked out in portions of bounded size."""
        out, portion, size = [np.zeros(0)], [], 0
        for text in texts:
            portion.append(words_of(text))
            size += len(portion[-1]) + 1
            if size > 200_000:
                out.append(self.logits(portion))
                portion, size = [], 0
        if portion:
            out.append(self.logits(portion))
        return _sigmoid(self.scale * np.concatenate(out) + self.shift)


def fit_texts(toxic: list[str | None], clean: list[str | None]) -> ToxicityModel:
    """Model from toxic and clean texts. With texts of one class only, all texts get
    that class's side of 0.5."""
    texts = [words_of(t) for t in [*toxic, *clean]]
    label = np.array([1.0] * len(toxic) + [0.0] * len(clean))
    sets = [set(words) for words in texts]
    grams = [set().union(*map(trigrams, words)) for words in sets]
    cut = len(toxic)
    model = ToxicityModel(_evidence(sets[:cut], sets[cut:]), _evidence(grams[:cut], grams[cut:]))
    del sets, grams
    if not toxic or not clean:
        model.scale, model.shift = 0.0, 2.0 if toxic else -2.0
        return model
    # of each text one window stands for its label: first the one with most evidence,
    # then the one that the network finds strongest
    x, there, owner = model.windows(texts)
    strength = x[:, :, 0].clip(0).sum(1)
    for _ in range(ROUNDS):
        order = np.lexsort((strength, owner))
        top = order[np.append(owner[order][1:] != owner[order][:-1], True)]
        model.train(x[top], there[top], label[owner[top]])
        strength = model.window_logits(x, there)
    logit = np.full(len(texts), -np.inf)
    np.maximum.at(logit, owner, strength)
    scale, shift = 1.0, 0.0
    weight = np.where(label == 1, 0.5 / cut, 0.5 / len(clean))
    design = np.stack([logit, np.ones_like(logit)], 1)
    for _ in range(20):  # Newton's method for the final logistic scale, slightly damped
        p = _sigmoid(scale * logit + shift)
        slope = design.T @ (weight * (label - p)) - 1e-3 * np.array([scale, 0])
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        scale, shift = scale + step[0], shift + step[1]
    model.scale, model.shift = max(scale, 1e-3), shift
    return model


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from labelled documents. ``labels`` has ``doc_id`` and ``toxic``; a document
    with several labels is toxic if one says so, and null labels don't count. Of each
    class at most ``SAMPLE`` documents are read, in the order of their ids' hashes."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (1, 0)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = texts.dropDuplicates(["doc_id"]).orderBy("doc_id").select("toxic", "text").collect()
    return fit_texts([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic != 1])


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score of a text column between 0 and 1; null and empty texts get one too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Rows that are kept from training: a third, chosen by the CRC-32 of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones that aren't held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out(F.col("doc_id")))
    model = fit(docs, labels)
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
