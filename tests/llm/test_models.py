"""Language model, toxicity network and piece sampling on small rows."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from yearpanel.llm import context_tree, piece_sampling, toxicity


def tree_of(texts):
    """Codes of the texts with their counts, and the upper levels of their tree."""
    codes, _ = context_tree.spelled(pa.array(texts))
    keys, n = np.unique(codes, return_counts=True)
    return keys, n, context_tree.shared_levels([context_tree.part_roots(keys, n)])


def test_tree_probabilities_add_up_and_follow_the_counts():
    keys, n, shared = tree_of(["abab abc"] * 20)
    for known in (keys[0], keys[-1], ord("z") << 48):
        every = (known >> 8 << 8) + np.arange(256)
        prices = context_tree.code_prices(np.append(keys, every), np.append(n, np.zeros(256, int)), shared)
        assert math.isclose((10.0 ** prices[-256:]).sum(), 1, rel_tol=1e-9)
    codes, _ = context_tree.spelled(pa.array(["ab"]))
    prices = context_tree.code_prices(np.append(keys, codes[1]), np.append(n, 0), shared)
    assert 10 ** prices[-1] > 0.9


def test_rare_contexts_count_however_large_the_corpus():
    keys, n, _ = tree_of(["qqxqqxz"] * 12)
    common, _ = context_tree.spelled(pa.array(["the cat sat on a mat"]))
    more = np.unique(common)
    keys, n = np.append(keys, more), np.append(n, np.full(len(more), 10_000_000))
    keys, n = context_tree._summed(keys, n)
    shared = context_tree.shared_levels([context_tree.part_roots(keys, n)])
    rare, _ = context_tree.spelled(pa.array(["qqxqqxz"]))
    prices = dict(zip(keys, context_tree.code_prices(keys, n, shared)))
    assert 10 ** prices[rare[6]] > 0.8


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(i, "red fox blue jay " * 5, False) for i in range(50)]
    rows += [(100, "red fox blue jay", True), (101, "fox red jay blue", True)]
    got = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    score = {r.doc_id: r.score for r in got.collect()}
    assert score[100] > score[101] + 1


def test_without_training_texts_a_byte_costs_eight_bits(spark):
    rows = [(1, "red fox", True), (2, None, True)]
    got = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    assert {r.doc_id: (r.train_tokens, round(r.bits_per_byte, 5)) for r in got.collect()} == {1: (0, 8.0), 2: (0, 8.0)}


def direct_price(texts, context, byte):
    """Probability of a byte after a context by the definition: every depth's estimate of
    each bit, mixed with what the next longer context says."""
    seen = {}
    for text in texts:
        data = bytes([context_tree.END]) * context_tree.DEPTH + text.encode() + bytes([0x20, context_tree.END])
        for i in range(context_tree.DEPTH, len(data)):
            for bit in range(8):
                for depth in range(context_tree.DEPTH + 1):
                    node = data[i - depth : i], bit, data[i] >> (8 - bit)
                    seen.setdefault(node, [0, 0])[data[i] >> (7 - bit) & 1] += 1

    def kt(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(node):
        here, depth = kt(*seen[node]), len(node[0])
        if depth == context_tree.DEPTH:
            return here
        longer = sum(weighted((bytes([b]) + node[0], *node[1:])) for b in range(256) if (bytes([b]) + node[0], *node[1:]) in seen)
        return np.logaddexp(here, longer) - math.log(2)

    total = 1.0
    for bit in range(8):
        want, mixed, left = byte >> (7 - bit) & 1, 0.0, 1.0
        for depth in range(context_tree.DEPTH + 1):
            node = context[len(context) - depth :], bit, byte >> (8 - bit)
            if node not in seen:
                break
            zeros, ones = seen[node]
            own = ((ones if want else zeros) + 0.5) / (zeros + ones + 1)
            stop = 1.0 if depth == context_tree.DEPTH else math.exp(kt(zeros, ones) - math.log(2) - weighted(node))
            price, mixed, left = mixed + left * own, mixed + left * stop * own, left * (1 - stop)
        total *= price if (context[:0], bit, byte >> (8 - bit)) in seen else 0.5
    return math.log10(total)


def test_prices_equal_a_direct_calculation():
    texts = ["abab abc", "bab ab", "cab"]
    keys, n, shared = tree_of(texts)
    prices = dict(zip(keys.tolist(), context_tree.code_prices(keys, n, shared)))
    for code, price in prices.items():
        context = code.to_bytes(7, "big")[:6][::-1]
        assert math.isclose(price, direct_price(texts, context, code & 255), rel_tol=1e-9)


def words_of(text):
    return (text or "").encode().lower().split()


def test_log_gamma():
    x = np.array([0.5, 1.0, 3.5, 20.0, 1e6])
    assert np.allclose(context_tree.log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("head", [1_000_000, 100])
def test_scores_count_tokens_and_come_near_the_true_odds(spark, monkeypatch, head):
    monkeypatch.setattr(context_tree, "HEAD_WORDS", head)
    monkeypatch.setattr(context_tree, "HEAD_CODES", head)
    rng = random.Random(3)
    syllables = ["ba", "ku", "ti", "ro", "mel"]

    def text():
        return " ".join("".join(rng.choices(syllables, k=rng.randint(4, 7))) for _ in range(60))

    rows = [(i, text(), i % 5 == 0, "x") for i in range(400)] + [(1000, None, True, ""), (1001, "", False, ""), (2000, "same", False, "")]
    rows += [(2000, "same", False, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score string")
    got = context_tree.score_texts(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    train = Counter(w for _, t, held, _ in rows if not held for w in [*words_of(t), b"\n"])
    total, distinct = sum(train.values()), len(train)
    by_id = {r[0]: r for r in rows[:402]}
    for r in got:
        if r.n_tokens == 2:
            continue
        tokens = [*words_of(by_id[r.doc_id][1]), b"\n"]
        base = sum(math.log10((train[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in train for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    # the words' source gives each syllable a fifth and each length a quarter
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    ideal = sum(
        len(w) / 2.2 * math.log10(1 / 5) + math.log10(1 / 4) for r in held for w in words_of(by_id[r.doc_id][1])
    )
    assert 1.15 * ideal < sum(r.score for r in held) < 0.95 * ideal


def test_toxicity_finds_words_in_held_out_texts(spark):
    rng = random.Random(4)
    plain = [f"w{i}" for i in range(200)]

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(5, 120))
        for _ in range(3 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["vexo", "brunk"])  # invented insults
        return " ".join(words)

    model = toxicity.fit_texts([text(True) for _ in range(60)], [text(False) for _ in range(60)])
    rows = [(i, text(i % 2 == 0)) for i in range(40)] + [(100, None), (101, ""), (102, "?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(spark, model, docs["text"]).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= toxicity.THRESHOLD) == (i % 2 == 0) for i in range(40)) >= 38
    assert got[100] == got[101] == got[102] < toxicity.THRESHOLD


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel({}, {})
    x, there = rng.normal(size=(3, 6, toxicity.INPUTS)), np.ones((3, 6), bool)
    there[1, 4:] = False
    label = np.array([1.0, 0.0, 1.0])

    def loss():
        p = 1 / (1 + np.exp(-model._forward(x, there)))
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, gradient in model._gradients(x, there, label).items():
        values = model.parameters[name].reshape(-1)
        for at in rng.integers(0, len(values), 3):
            values[at] += 1e-5
            up = loss()
            values[at] -= 2e-5
            slope = (up - loss()) / 2e-5
            values[at] += 1e-5
            assert math.isclose(slope, gradient.reshape(-1)[at], rel_tol=1e-3, abs_tol=1e-7), name


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE)


def test_samples_decode_exactly_and_differ(spark, model_file):
    texts = ["", None, "a", "the the the", " two  spaces \n\n\ttab ▁ é 一二 \U0001f600", "x" * 3000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = piece_sampling.sample_segmentations(docs, model_file, k=3).collect()
    assert all(r.exact for r in got)
    assert len({(r.doc_id, tuple(r.pieces)) for r in got}) == len(got)
    assert {r.doc_id for r in got} == set(range(len(texts)))
    again = piece_sampling.sample_segmentations(docs.repartition(5), model_file, k=3).collect()
    assert {(r.doc_id, r.sample, *r.pieces) for r in got} == {(r.doc_id, r.sample, *r.pieces) for r in again}


def test_memory_of_sampling_stays_small(model_file):
    # made-up words: few of them repeat, so nearly every one needs its own lattice
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(60_000)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts})
    model = piece_sampling.PieceModel(model_file)
    tracemalloc.start()
    try:
        rows = sum(len(out) for out in piece_sampling.sample_batches(model, [batch], k=2))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 600
    assert peak < 110e6


def test_samples_follow_their_probabilities(model_file):
    n, lattices = 8000, piece_sampling.Lattices(piece_sampling.PieceModel(model_file))
    seeds = np.arange(n).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    search = piece_sampling.Search(lattices, [" ab thing"] * n, seeds)
    search.run(2)
    odds, first, second = {}, Counter(), Counter()
    for _, rank, ids, total, _ in search.results():
        odds[tuple(ids)] = math.exp(total)
        (second if rank else first)[tuple(ids)] += 1
    for ids, p in odds.items():
        later = sum(q * p / (1 - q) for other, q in odds.items() if other != ids)
        assert abs(first[ids] / n - p) < 0.02 and abs(second[ids] / n - later) < 0.03


def test_words_keep_every_character():
    # made-up texts with runs of spaces, breaks and control characters
    texts = [" a", "  a \n\n b  ", "", "\n", "   ", "\0a\1 b\\", " a"]
    numbers, words, sizes = piece_sampling.split_words(texts)
    found = [words[i] for i in numbers]
    ends = sizes.cumsum()
    assert ["".join(found[end - size : end]) for end, size in zip(ends, sizes)] == texts
    assert found[1:7] == ["  a", " ", "\n", "\n", " b", "  "]
