"""Sampled SentencePiece segmentations without repeats, and decoding.

A text has many segmentations into pieces; a piece model gives each a probability. The
``k`` segmentations with the largest Gumbel-perturbed log probabilities are a sample
without replacement. They are found by A* search over the lattice of pieces, from the
top down: the best perturbed value below a lattice node is drawn first and handed to
one successor, and the others get smaller values. Whatever lies unexplored waits with
its best value, and the search goes on where that is largest.

No piece spans two words, so a text's lattice is a chain of word lattices. These are
built once per distinct word. Random numbers depend on the row's key and the place in
its lattice only: a rerun, or another partitioning, gives the same samples.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.sources.tables import table_path

SAMPLES = 2
#: Words whose lattices are drawn from at a time, and nodes that a worker keeps. Both
#: set a worker's memory, some 250 MB.
PORTION = 100_000
KEPT_NODES = 1_000_000
#: Words whose lattices are built at a time, and rows of a batch that are read at a time.
NEW_WORDS = 8_000
ROWS = 64
MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = re.compile(" +")


def split_words(texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Words of all texts as numbers, the distinct words that these stand for, and how
    many words each text has. Spaces belong to the word behind them; a line break is a
    word."""
    mark = next(c for c in map(chr, count()) if c not in " \n\\" and not any(c in text for text in texts))
    marked = [
        (_SPACES.sub(rf"{mark}\g<0>", text) if "  " in text else text.replace(" ", f"{mark} ")).replace(
            "\n", f"{mark}\n{mark}"
        )
        for text in texts
    ]
    lists = pc.split_pattern(pa.array(marked, pa.large_string()), mark)
    words = lists.values.dictionary_encode()
    numbers, distinct = words.indices.to_numpy(), words.dictionary.to_pylist()
    bounds = lists.offsets.to_numpy()
    if "" in distinct:  # between two marks
        real = numbers != distinct.index("")
        bounds = np.concatenate(([0], np.cumsum(real)))[bounds]
        numbers = numbers[real]
    return numbers, distinct, np.diff(bounds).astype(np.int64)


class PieceModel:
    """Pieces of a SentencePiece model with byte fallback: ids, bytes and weights.

    Merge-based models have ranks for scores. Their pieces get the weight that Zipf's
    law gives to the rank."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        usual = [s for s in scores.values() if s > -1e8]
        lowest = min(usual)
        ranked = lowest < -1000
        self.bytes = [b""] * len(ids)
        self.byte_ids = [0] * 256
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
        pieces: dict[str, tuple[int, float]] = {}
        self.longest = 1
        for i in plain:
            text = model.id_to_piece(i).replace(_SPACE, " ")
            if " " in text.lstrip(" ") or "\n" in text:
                raise ValueError(f"piece {i} spans several words")
            score = max(scores[i], lowest)
            pieces[text] = (i, 1 / (10 - score) if ranked else math.exp(score))
            self.bytes[i] = text.encode()
            self.longest = max(self.longest, len(text))
        self.spelling = pa.array(self.bytes, pa.binary())
        self.least = min(weight for _, weight in pieces.values())
        for text in list(pieces):
            for end in range(1, len(text)):
                pieces.setdefault(text[:end], (-1, 0.0))
        #: hashes of all pieces and of all beginnings of pieces, which have the id -1
        hashed = sorted((self._hash(text), *found) for text, found in pieces.items())
        self.keys = np.array([h for h, _, _ in hashed], np.uint64)
        self.ids = np.array([i for _, i, _ in hashed], np.int64)
        self.weights = np.array([w for _, _, w in hashed])

    @staticmethod
    def _hash(text: str) -> int:
        out = 0
        for character in text:
            out = (out * int(_BASE) + ord(character)) % 2**64
        return out

    @cached_property
    def lattices(self) -> Lattices:
        """Lattices of the words met so far; a worker keeps them from task to task."""
        return Lattices(self)

    def decode(self, ids) -> str:
        """Text of a segmentation; the space put before the text is taken off."""
        if not len(ids):
            return ""
        parts = self.spelling.take(pa.array(ids, pa.int32()))
        # an array's spellings lie one after the other in its last buffer
        return str(parts.buffers()[2], "utf-8", "replace")[1:]


class Lattices:
    """Lattices of all words met so far, in flat arrays.

    Every character of a word is a node, and node 0 ends all words. The edges of node
    ``i`` are those from ``first[i]`` to ``first[i + 1]``, long pieces first. ``share`` is an
    edge's probability given its node, ``upto`` the sum over the node's edges so far.
    """

    def __init__(self, model: PieceModel):
        self.model, self.starts, self._room = model, {}, {}
        self.first, self.piece, self.to = np.array([0, 1], np.int32), np.array([-1], np.int32), np.zeros(1, np.int32)
        self.share, self.upto = np.ones(1), np.full(1, 2.0)

    def _append(self, name: str, *parts: np.ndarray) -> None:
        """Adds to the end of a flat array. Room is left behind it, so it is rarely copied."""
        values = getattr(self, name)
        size = len(values) + sum(map(len, parts))
        if size > len(self._room.get(name, ())):
            self._room[name] = np.empty(2 * size, values.dtype)
            self._room[name][: len(values)] = values
        np.concatenate(parts, out=self._room[name][len(values) : size], casting="same_kind")
        setattr(self, name, self._room[name][:size])

    def add(self, words: list[str]) -> None:
        """Builds the lattices of new words, all at once."""
        if not words:
            return
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        n, ends, base = len(text), np.cumsum(lengths), len(self.first) - 1
        left = np.repeat(ends, lengths) - np.arange(n)
        at, size, piece, weight = self._pieces(text, left)

        # nodes are numbered by their distance from the word's end
        places = np.argsort(left, kind="stable")
        node = np.empty(n + 1, np.int64)
        node[places] = np.arange(n)
        node[n] = n  # all words' ends
        ahead = node[np.where(size == left[at], n, at + size)]

        # a character without a piece of its own is spelled in bytes: its node leads on by
        # the first byte, further nodes behind all characters hold the others
        single = np.zeros(n, bool)
        single[at[size == 1]] = True
        spelled = np.flatnonzero(~single)
        first_byte, detour, more = [], [], []
        follows = node[np.where(left == 1, n, np.arange(1, n + 1))]
        for place in spelled:
            raw = chr(int(text[place])).encode("utf-8", "replace")
            to = 0 if left[place] == 1 else base + follows[place]
            for byte in reversed(raw[1:]):
                more.append((self.model.byte_ids[byte], to))
                to = base + n + len(more) - 1
            first_byte.append(self.model.byte_ids[raw[0]])
            detour.append(to)
        to = np.concatenate((np.where(ahead == n, 0, base + ahead), np.array(detour, np.int64)))
        ahead = np.concatenate((ahead, follows[spelled]))
        key = np.concatenate((node[at] * 64 + 63 - np.minimum(size, 63), node[spelled] * 64 + 63))
        piece = np.concatenate((piece, np.array(first_byte, np.int64)))
        weight = np.concatenate((weight, np.full(len(spelled), self.model.least)))
        order = np.argsort(key)
        ahead, piece, to, share = ahead[order], piece[order], to[order], weight[order]

        # total weight of all segmentations from each node on, from the words' ends
        counts = np.bincount(key >> 6, minlength=n)
        first = np.cumsum(counts) - counts
        total, mass, follows = np.zeros(n + 1), np.empty(n), follows[places]
        levels = np.searchsorted(left[places], np.arange(1, lengths.max() + 2))
        edges = np.append(first, len(share))[levels]
        for low, high, begin, end in zip(levels[:-1], levels[1:], edges[:-1], edges[1:]):
            near = total[follows[low:high]]
            share[begin:end] *= np.exp(total[ahead[begin:end]] - np.repeat(near, counts[low:high]))
            mass[low:high] = np.add.reduceat(share[begin:end], first[low:high] - begin)
            total[low:high] = near + np.log(mass[low:high])
        share /= np.repeat(mass, counts)

        # summed as whole numbers, so that a word's odds don't depend on the words before it
        parts = np.rint(share * 2.0**32).astype(np.int64)
        upto = np.cumsum(parts)
        upto = (upto - np.repeat(upto[first] - parts[first], counts)) * 2.0**-32
        upto[first + counts - 1] = 2.0  # the last edge takes what rounding leaves
        counts = np.concatenate((counts, np.ones(len(more), np.int64)))
        rest = np.array(more, np.int64).reshape(-1, 2)
        self._append("first", self.first[-1] + np.cumsum(counts))
        self._append("piece", piece, rest[:, 0])
        self._append("to", to, rest[:, 1])
        self._append("share", share, np.ones(len(more)))
        self._append("upto", upto, np.full(len(more), 2.0))
        self.starts.update(zip(words, (base + node[ends - lengths]).tolist()))

    def _pieces(self, text: np.ndarray, left: np.ndarray):
        """All pieces in the words: where each begins, its length, id and weight."""
        model, found = self.model, []
        live, key = np.arange(len(text)), np.zeros(len(text), np.uint64)
        for size in range(1, model.longest + 1):
            inside = left[live] >= size
            live, key = live[inside], key[inside]
            key = key * _BASE + text[live + size - 1]
            row = np.minimum(np.searchsorted(model.keys, key), len(model.keys) - 1)
            known = model.keys[row] == key
            live, key, row = live[known], key[known], row[known]
            whole = model.ids[row] >= 0
            found.append((live[whole], np.full(whole.sum(), size), model.ids[row[whole]], model.weights[row[whole]]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _uniform(seed: np.ndarray, path: int, word: np.ndarray, step: int, use: int) -> np.ndarray:
    """Numbers between 0 and 1 from a row's seed and a place in its lattice."""
    x = seed + word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = x + np.uint64((step * 0xBF58476D1CE4E5B9 + path * 0x94D049BB133111EB + use * 0xD6E8FEB86659FD93) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54


def _walk(lattices, nodes: np.ndarray, seeds: np.ndarray, places: np.ndarray, path: int):
    """Random segmentations of words from given nodes on. Returns the edges taken, in
    word order, and how many each word has."""
    first, _, to, _, upto = lattices
    rounds, live, at, step = [], np.arange(len(nodes)), nodes.copy(), 0
    counts = np.zeros(len(nodes), np.int64)
    live = live[at > 0]
    at = at[live]
    while len(live):
        edge = first[at]
        u = _uniform(seeds[live], path, places[live], step, 0)
        more = np.flatnonzero(u > upto[edge])
        while len(more):
            edge[more] += 1
            more = more[u[more] > upto[edge[more]]]
        rounds.append((live, edge))
        counts[live] += 1
        at = to[edge]
        live, at, step = live[at > 0], at[at > 0], step + 1
    ends = np.cumsum(counts)
    out = np.zeros(ends[-1] if len(ends) else 0, np.int32)
    for step, (words, edges) in enumerate(rounds):
        out[ends[words] - counts[words] + step] = edges
    return out, counts


class Search:
    """The search over one portion of texts at once: each text's paths, and what waits."""

    def __init__(self, lattices: Lattices, texts: list[str], seeds: np.ndarray):
        self.texts, self.seeds = len(texts), seeds
        numbers, words, self.sizes = split_words(texts)
        new = [word for word in words if word and word not in lattices.starts]
        for begin in range(0, len(new), NEW_WORDS):
            lattices.add(new[begin : begin + NEW_WORDS])
        starts = np.fromiter((lattices.starts.get(word, 0) for word in words), np.int32, len(words))
        self.arrays = lattices.first, lattices.piece, lattices.to, lattices.share, lattices.upto
        self.nodes = starts[numbers]
        self.begin = np.cumsum(self.sizes) - self.sizes
        #: per text: (-value, path, edge number, edges ruled out) of what waits
        self.waiting: list[list] = [[] for _ in texts]
        self.paths: list[list] = [[] for _ in texts]

    def run(self, k: int):
        self.most = k + 1
        gumbel = -np.log(-np.log(_uniform(self.seeds, 0, np.zeros(self.texts), 0, 1)))
        everything = np.arange(self.texts)
        self._extend(everything, gumbel, [np.zeros(0, np.int32)] * self.texts, self.nodes, self.sizes, 0 * self.sizes, 0)
        for path in range(1, k):
            self._branch(path)

    def _extend(self, texts, value, heads, nodes, sizes, skipped, path):
        """Completes one path per text from its head on, and lets its alternatives wait."""
        _, _, _, share, _ = self.arrays
        places = np.arange(len(nodes)) - np.repeat(np.cumsum(sizes) - sizes - skipped, sizes)
        tails, counts = _walk(self.arrays, nodes, np.repeat(self.seeds[texts], sizes), places, path)
        ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(sizes)))]
        taken = share[tails]
        sums = np.concatenate(([0.0], np.cumsum(np.log(taken))))
        behind = np.array([float(np.log(share[head]).sum()) if len(head) else 0.0 for head in heads])
        for i, text in enumerate(texts):
            tail = tails[ends[i] : ends[i + 1]]
            edges = np.concatenate((heads[i], tail)) if len(heads[i]) else tail
            self.paths[text].append((edges, float(behind[i] + sums[ends[i + 1]] - sums[ends[i]]), float(value[i])))
        # Odds only fall along a path. Alternatives whose odds are e^-40 of the first one's
        # can't come next within double precision.
        lengths = np.minimum(np.searchsorted(-sums, 40 - sums[ends[:-1]]), ends[1:]) - ends[:-1]
        owner = np.repeat(np.arange(len(texts)), lengths)
        near = np.arange(len(owner)) + np.repeat(ends[:-1] - np.cumsum(lengths) + lengths, lengths)
        open_ = taken[near] < 1 - 1e-12
        owner, near = owner[open_], near[open_]
        place = near - ends[owner] + np.array([len(head) for head in heads], np.int64)[owner]
        odds = behind[owner] + sums[near] - sums[ends[owner]] + np.log(1 - taken[near])
        u = _uniform(self.seeds[texts][owner], path, place, 0, 2)
        drawn = -np.logaddexp(-value[owner], np.log(-np.log(u)) - odds)
        order = np.lexsort((-drawn, owner))
        first = np.searchsorted(owner[order], np.arange(len(texts)))
        order = order[np.arange(len(order)) - first[owner[order]] < self.most]  # no more can be reached
        for i, worth, at, edge in zip(owner[order], drawn[order].tolist(), place[order].tolist(), tails[near[order]].tolist()):
            self.waiting[texts[i]].append((-worth, path, at, (edge,)))

    def _branch(self, path: int):
        """Starts the next path of every text at the best of what waits."""
        first, _, to, share, _ = self.arrays
        texts, values, heads, nodes, sizes, skipped = [], [], [], [], [], []
        for text, waiting in enumerate(self.waiting):
            if not waiting:
                continue
            chosen = min(waiting)
            waiting.remove(chosen)
            value, source, at, out = -chosen[0], *chosen[1:]
            edges = self.paths[text][source][0]
            node = int(np.searchsorted(first, np.int32(out[0]), side="right")) - 1
            left = [e for e in range(first[node], first[node + 1]) if e not in out]
            odds = np.cumsum(share[left])
            u = _uniform(self.seeds[text : text + 1], path, np.array([at]), 0, 3)[0]
            edge = left[min(int(np.searchsorted(odds, u * odds[-1])), len(left) - 1)]
            if len(left) > 1:  # the others at this node go on waiting, below this value
                rest = math.log(odds[-1] - share[edge] + 1e-300) + float(np.log(share[edges[:at]]).sum())
                u = _uniform(self.seeds[text : text + 1], path, np.array([at]), 0, 4)[0]
                waiting.append((float(np.logaddexp(-value, -(rest - math.log(-math.log(u))))), source, at, (*out, edge)))
            word = int((to[edges[:at]] == 0).sum())
            rest_of_word = to[edge]
            begin, end = self.begin[text] + word, self.begin[text] + self.sizes[text]
            texts.append(text)
            values.append(value)
            heads.append(np.append(edges[:at], edge).astype(np.int32))
            nodes.append(np.concatenate(([rest_of_word], self.nodes[begin + 1 : end])))
            sizes.append(end - begin)
            skipped.append(word)
        if texts:
            self._extend(
                np.array(texts), np.array(values), heads, np.concatenate(nodes).astype(np.int32), np.array(sizes),
                np.array(skipped), path,
            )

    def results(self) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
        """Text, rank, piece ids, log probability and inclusion probability of each path.
        The last is taken at the largest value that was left out."""
        piece = self.arrays[1]
        for text, paths in enumerate(self.paths):
            limit = -min(self.waiting[text])[0] if self.waiting[text] else -math.inf
            for rank, (edges, total, _) in enumerate(paths):
                included = -math.expm1(-math.exp(min(total - limit, 700.0))) if limit > -math.inf else 1.0
                yield text, rank, piece[edges], total, included


_SCHEMA = "doc_id long, sample int, pieces array<int>, log_probability double, inclusion double, exact boolean"


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    sizes = [len(p) for p in columns[2]]
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), np.concatenate(columns[2]))
    kinds = (pa.int64(), pa.int32(), None, pa.float64(), pa.float64(), pa.bool_())
    values = [lists if t is None else pa.array(c, t) for c, t in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays(values, names=["doc_id", "sample", "pieces", "log_probability", "inclusion", "exact"])


def _solve(model: PieceModel, portion: list[tuple], k: int) -> Iterator[tuple]:
    if len(model.lattices.first) > KEPT_NODES:
        del model.lattices
    seeds = np.array([(i if i is not None else -1) & (2**64 - 1) for i, _ in portion], np.uint64)
    seeds = seeds * np.uint64(0xA0761D6478BD642F) + np.uint64(0xE7037ED1A0B428DB)
    search = Search(model.lattices, [" " + text for _, text in portion], seeds)
    search.run(k)
    for text, rank, ids, total, included in search.results():
        key, source = portion[text]
        yield key, rank, ids, total, included, model.decode(ids) == source


def sample_batches(model: PieceModel, batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Samples of all rows (id, text), a portion of the texts at a time. Besides the batch
    itself, memory doesn't depend on the number of rows."""
    portion, size = [], 0
    for rows in (batch.slice(begin, ROWS) for batch in batches for begin in range(0, len(batch), ROWS)):
        for key, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            portion.append((key, text or ""))
            size += len(portion[-1][1]) // 5 + 1
            if size >= PORTION:
                yield _table(list(_solve(model, portion, k)))
                portion, size = [], 0
    if portion:
        yield _table(list(_solve(model, portion, k)))


def sample_segmentations(docs: DataFrame, model_file: str, k: int = SAMPLES) -> DataFrame:
    """Up to ``k`` different segmentations of every text, likelier ones more often.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    row of ``docs`` and sample: ``doc_id``, ``sample`` (0 is the first drawn), ``pieces``
    (ids), ``log_probability`` (natural log, given the text), ``inclusion`` (probability of being among
    the samples, given the best value left out) and ``exact`` (decoding gives the text).

    The id is the key of the random numbers, so repeated rows get equal samples. Null
    texts count as empty, which has one segmentation: the space put before every
    text. A text with fewer than ``k`` segmentations gets them all.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: sample_batches(model.value, batches, k), _SCHEMA
    )


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Sampled segmentations of all documents; the model lies in TOKENIZER_DIR."""
    return sample_segmentations(
        spark.read.parquet(table_path(root, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
