"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Each document is the set of its n-grams. Two documents link when their sets'
Jaccard similarity reaches a threshold; linked documents form components.

1. Documents with equal sets are one *set*, named by a digest.
2. All n-grams get a global order, rarest first. Linked sets must share an n-gram
   within a short stretch at the start of that order, so a set whose start holds
   only n-grams of its own has no partner and leaves here. N-grams and digests
   travel in packed blocks cut by hash range: one row per block, not per n-gram.
3. What is left falls into candidate groups, connected by shared starts.
4. Within a group the ordered sets are stored in a prefix tree. Each set walks the
   tree once: sets with a common beginning share the overlap counted so far, and a
   branch ends when its remaining length can't reach the threshold any more. Large
   groups are cut into blocks and every pair of blocks is a task of its own.
5. The links found join sets into components.

N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.graph import components
from yearpanel.session import Workspace
from yearpanel.sources.tables import table_path

#: N-grams packed together before they are cut into ranges, and n-grams per range.
PACK = 3_000_000
RANGE = 2_000_000
#: Sets of a candidate group that one task compares with as many others.
BLOCK = 512
#: Rows up to which a table of ids is broadcast (16 bytes each).
BROADCAST_ROWS = 1_000_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams. Words are runs of anything
    but ASCII white space, A-Z in lower case. A text with fewer words is one n-gram;
    one without words, or null, has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + len(out)]) * _MIX[0]
        out ^= out >> np.uint64(29)
    return np.unique(out * _MIX[1] ^ (out >> np.uint64(32)))


def _digest(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _planes(values: np.ndarray, width: int) -> bytes:
    """Bytes of equal weight side by side, which compress well for sorted values."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unplanes(raw: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8")[:, 0]


def _cut(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted keys: the ranges that they fall into, and the bounds of each."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    at = np.searchsorted(bucket, np.arange(ranges + 1))
    return np.flatnonzero(np.diff(at)), at


def _signatures(n: int):
    def run(batches):
        for batch in batches:
            sets = [ngram_set(text, n) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(s) for s in sets],
                    "digest": pd.array([_digest(s) if len(s) else None for s in sets], "Int64"),
                }
            )

    return run


def _postings(n: int, ranges: int):
    """Blocks of (n-gram, set), one row per hash range. Equal sets go once a block."""

    def pack(sets: dict):
        digests = np.array(list(sets), np.int64)
        sizes = np.array([len(s) for s in sets.values()])
        grams = np.concatenate(list(sets.values()))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(grams)
        grams, owner = grams[order], owner[order]
        found, at = _cut(grams, ranges)
        rows = []
        for r in found:
            part = slice(at[r], at[r + 1])
            present, local = np.unique(owner[part], return_inverse=True)
            rows.append(
                (int(r), _planes(grams[part], 8), _planes(local, 4), digests[present].tobytes(),
                 sizes[present].astype("<i4").tobytes())
            )
        return pd.DataFrame(rows, columns=["range", "grams", "owners", "digests", "sizes"])

    def run(batches):
        sets, total = {}, 0
        for batch in batches:
            for text in batch["text"]:
                grams = ngram_set(text, n)
                if len(grams):
                    total += len(grams)
                    sets[_digest(grams)] = grams
                if total > PACK:
                    yield pack(sets)
                    sets, total = {}, 0
        if sets:
            yield pack(sets)

    return run


def _shared(ranges: int):
    """N-grams of one hash range that several sets have, handed back to the sets."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        grams, digests, sizes = [], [], []
        for g, o, d, s in zip(group["grams"], group["owners"], group["digests"], group["sizes"]):
            local = _unplanes(o, 4).astype(np.int64)
            grams.append(_unplanes(g, 8))
            digests.append(np.frombuffer(d, np.int64)[local])
            sizes.append(np.frombuffer(s, "<i4")[local])
        grams, digests, sizes = np.concatenate(grams), np.concatenate(digests), np.concatenate(sizes)
        order = np.lexsort((digests, grams))
        grams, digests, sizes = grams[order], digests[order], sizes[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (digests[1:] != digests[:-1])
        grams, digests, sizes = grams[new], digests[new], sizes[new]
        _, where, count = np.unique(grams, return_inverse=True, return_counts=True)
        often = count[where]
        keep = often > 1
        keys = digests[keep].view(np.uint64)
        order = np.argsort(keys)
        keys, grams, often, sizes = keys[order], grams[keep][order], often[keep][order], sizes[keep][order]
        found, at = _cut(keys, ranges)
        rows = [
            (int(r), *(_planes(x[at[r] : at[r + 1]], w) for x, w in ((keys, 8), (grams, 8), (often, 4), (sizes, 4))))
            for r in found
        ]
        return pd.DataFrame(rows, columns=["range", "digests", "grams", "often", "sizes"])

    return run


def _starts(percent: int):
    """The shared n-grams at the start of each set's global order. Linked sets
    have one in common."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        digests, grams, often, sizes = (
            np.concatenate([_unplanes(x, w) for x in group[c]])
            for c, w in (("digests", 8), ("grams", 8), ("often", 4), ("sizes", 4))
        )
        order = np.lexsort((grams, often, digests))
        digests, grams, sizes = digests[order], grams[order], sizes[order].astype(np.int64)
        _, first, where, shared = np.unique(digests, return_index=True, return_inverse=True, return_counts=True)
        rank = np.arange(len(digests)) - first[where]
        start = sizes - -(-percent * sizes // 100) + 1
        keep = rank < start - (sizes - shared[where])
        return pd.DataFrame({"gram": grams[keep].view(np.int64), "digest": digests[keep].view(np.int64)})

    return run


class PrefixTree:
    """Ordered sets of ranks; common beginnings are stored once.

    A node holds the ranks between two branchings. Nodes are grouped by level, so
    that a walk handles a whole level at a time.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
        self.sizes = np.array([len(s) for s in sets])
        runs, parent, depth, level, leaf = [np.zeros(0, np.int64)], [-1], [0], [0], [-1]
        path: list[int] = [0]

        def add(run, above, at, owner):
            runs.append(run)
            parent.append(above)
            depth.append(at)
            level.append(level[above] + 1)
            leaf.append(owner)
            return len(runs) - 1

        before = np.zeros(0, np.int64)
        for i in order:
            one = sets[i]
            m = min(len(one), len(before))
            differ = np.flatnonzero(one[:m] != before[:m])
            common = int(differ[0]) if len(differ) else m
            while depth[path[-1]] > common:
                below = path.pop()
                if depth[path[-1]] < common:  # cut the node where the paths part
                    cut = common - depth[path[-1]]
                    upper = add(runs[below][:cut], path[-1], common, -1)
                    runs[below], parent[below] = runs[below][cut:], upper
                    path.append(upper)
            path.append(add(one[common:], path[-1], len(one), i))
            before = one
        self.parent, self.depth, self.leaf = np.array(parent), np.array(depth), np.array(leaf)
        reach = np.where(self.leaf >= 0, self.depth, 0)
        children: list[list[int]] = [[] for _ in runs]
        for node, above in enumerate(parent):
            if above >= 0:
                children[above].append(node)
        self.levels, now = [], children[0]
        while now:
            self.levels.append(np.array(now))
            now = [c for node in now for c in children[node]]
        for nodes in reversed(self.levels):
            np.maximum.at(reach, self.parent[nodes], reach[nodes])
        self.reach = reach
        lengths = np.array([len(r) for r in runs])
        self.start, self.length = np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths
        self.ranks = np.concatenate(runs)

    def matches(self, one: np.ndarray, percent: int, ranks: int) -> np.ndarray:
        """Indices of the stored sets whose Jaccard similarity with ``one`` reaches
        ``percent``."""
        has = np.zeros(ranks + 1, np.int32)
        has[one] = 1
        size, found = len(one), []
        overlap = np.zeros(len(self.parent), np.int64)
        alive = np.zeros(len(self.parent), bool)
        alive[0] = True
        least = -(-percent * size // 100)  # no partner shares fewer
        for nodes in self.levels:
            nodes = nodes[alive[self.parent[nodes]]]
            if not len(nodes):
                break
            length = self.length[nodes]
            ends = np.cumsum(length)
            at = np.arange(ends[-1]) + np.repeat(self.start[nodes] - ends + length, length)
            sums = np.concatenate(([0], np.cumsum(has[self.ranks[at]])))
            overlap[nodes] = overlap[self.parent[nodes]] + sums[ends] - sums[ends - length]
            here = self.leaf[nodes] >= 0
            own = nodes[here]
            shared, other = overlap[own], self.sizes[self.leaf[own]]
            found.append(self.leaf[own[100 * shared >= percent * (size + other - shared)]])
            alive[nodes] = overlap[nodes] + self.reach[nodes] - self.depth[nodes] >= least
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def link_sets(digests: list[int], sets: list[np.ndarray], split: list[bool], percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets as all links at or above ``percent`` do.

    ``split`` tells two blocks apart; when both occur, only links between them
    are looked for."""
    values, count = np.unique(np.concatenate(sets), return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    # big-endian, so that comparing bytes compares ranks
    ranked = [np.sort(rank[np.searchsorted(values, s)]).astype(">i8") for s in sets]
    left = [i for i, s in enumerate(split) if not s]
    right = [i for i, s in enumerate(split) if s]
    stored, walking = (left, right) if left and right else (left or right, left or right)
    tree = PrefixTree([ranked[i] for i in stored])
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in walking:
        for j in tree.matches(ranked[i].astype(np.int64), percent, len(values)):
            a, b = top(i), top(stored[j])
            if a != b:
                root[a] = b
                links.append((digests[i], digests[stored[j]]))
    return links


def _join_group(n: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [ngram_set(text, n) for text in group["text"]]
        links = link_sets(list(group["digest"]), sets, list(group["right"]), percent) if len(sets) > 1 else []
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return run


def duplicate_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under n-gram Jaccard similarity of at least
    ``percent`` per cent.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to. Null or empty texts, and
    texts without words, have an empty set and are linked with nothing. Repeated rows
    and repeated ids stay; rows with a null id take part in links but don't name a
    component unless nothing else does.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    space = Workspace(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(space.path(name))
        return spark.read.parquet(space.path(name))

    members = stored(docs.mapInPandas(_signatures(n), "doc_id long, size long, digest long"), "members")
    grams = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(16, -(-grams // RANGE))
    blocks = docs.select("text").mapInPandas(
        _postings(n, ranges), "range long, grams binary, owners binary, digests binary, sizes binary"
    )
    shared = blocks.groupBy("range").applyInPandas(
        _shared(ranges), "range long, digests binary, grams binary, often binary, sizes binary"
    )
    starts = stored(shared.groupBy("range").applyInPandas(_starts(percent), "gram long, digest long"), "starts")
    least = starts.groupBy("gram").agg(F.min("digest").alias("b"), F.max("digest").alias("top")).where("b <> top")
    groups = stored(
        components(starts.join(least, "gram").select(F.col("digest").alias("a"), "b").distinct()), "groups"
    )

    # blocks of a group hold sets of like size; blocks of sizes too far apart can't link
    named = members.where("digest is not null").groupBy("digest", "size").agg(F.min("doc_id").alias("doc_id"))
    sized = groups.join(named, groups["node"] == named["digest"]).select("digest", "root", "size", "doc_id")
    counts = sized.groupBy("root").agg(F.count("*").alias("sets"))
    placed = sized.join(counts, "root").withColumn("blocks", F.ceil(F.col("sets") / BLOCK).cast("int"))
    placed = placed.withColumn("block", F.expr("cast(pmod(xxhash64(digest), blocks) as int)"))
    placed = stored(placed, "placed")
    texts = _texts_of(docs, placed)
    paired = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("right"),
        "digest",
        "text",
    )
    links = paired.groupBy("root", "low", "high").applyInPandas(_join_group(n, percent), "a long, b long")
    linked = stored(components(stored(links, "links")), "linked")

    whole = members.join(linked, members["digest"] == linked["node"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "digest").alias("class")
    )
    first = whole.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    return whole.join(first, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def _texts_of(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The text of one document per set. The ids are broadcast when they are few."""
    ids = placed.count()
    side = F.broadcast(placed) if ids <= BROADCAST_ROWS else placed
    found = docs.join(side, docs["doc_id"].eqNullSafe(placed["doc_id"])).drop(placed["doc_id"])
    return found.select("root", "blocks", "block", "digest", "text")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents under 4-word n-grams and a similarity of 0.85."""
    return duplicate_components(spark.read.parquet(table_path(root, "documents")), n=4, percent=85)
