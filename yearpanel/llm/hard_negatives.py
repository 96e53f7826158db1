"""Hard negatives: rows of other labels that score almost like an anchor's positives.

Rows have an id, a label and a vector of whole numbers; a row's score is its inner product
with the anchor. An anchor's positives are the best rows of its own label. The negatives of
a positive are the best rows of other labels whose scores lie in a window below it.

Method: rows are packed into R-trees by sorting and tiling (STR). Spark cuts them into
shards along the two coordinates that vary most, each shard is tiled further down to
leaves, and every node knows its bounding box. A box bounds the inner products of all its
rows with an anchor from both sides, so a queue takes the most promising box first, skips
boxes outside the score windows and stops at those strictly below the k-th best found.

Anchors meet all shards in blocks, and each shard returns only its best rows. Equal vectors
are spread over shards by their ids, so many copies make no large shard. Scores are exact
below 2**53.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.session import Workspace

#: Rows of a shard, at most and in small tables, and anchors that meet a shard at once.
SHARD_ROWS, SMALL_SHARD, ANCHOR_BLOCK = 100_000, 2_048, 20_000
LEAF, FANOUT = 128, 8
#: Anchors whose box bounds are held at once.
AT_ONCE = 512


def whole_numbers(vector: Column, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down. Null for null vectors and for
    those with a null, infinite or NaN component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Tree:
    """R-tree over the rows of one shard, packed by sorting and tiling."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = self._tiled(vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF)
        low = np.minimum.reduceat(self.vectors, starts)
        high = np.maximum.reduceat(self.vectors, starts)
        self.leaves = len(starts)
        # nodes by level, leaves first; the children of a node follow each other
        self.low, self.high, self.children = low, high, []
        first, count = 0, len(starts)
        while count > 1:
            starts = np.arange(0, count, FANOUT)
            self.children += [range(first + s, first + min(s + FANOUT, count)) for s in starts]
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.low, self.high = np.concatenate([self.low, low]), np.concatenate([self.high, high])
            first, count = first + count, len(starts)

    @staticmethod
    def _tiled(vectors: np.ndarray) -> np.ndarray:
        """Order of the rows: slabs by the coordinate that varies most, in them slabs by the
        next one, and so on until slabs are leaves."""
        spread = np.argsort(-vectors.var(0), kind="stable")
        order, size = np.arange(len(vectors)), len(vectors)
        for level, axis in enumerate(spread):
            if size <= LEAF:
                break
            slab = np.arange(len(vectors)) // size
            order = order[np.lexsort((vectors[order, axis], slab))]
            parts = 2 if level < len(spread) - 1 else -(-size // LEAF)
            size = max(LEAF, -(-(-(-size // parts)) // LEAF) * LEAF)
        return order

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each anchor with each node's rows."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, anchor, anchor_id, label, same: bool, windows, k: int, least, most) -> list[tuple[int, int, int]]:
        """The ``k`` best rows for each window (lowest and highest score) as window number,
        id and score. ``same`` tells whether rows have the anchor's label or others."""
        found = [(np.empty(0), np.empty(0, np.int64))] * len(windows)
        floors = [low for low, _ in windows]  # lowest score that still counts
        top = max(high for _, high in windows)
        queue = [(-most[-1], len(most) - 1)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < min(floors):
                break
            if node >= self.leaves:
                for child in self.children[node - self.leaves]:
                    if most[child] >= min(floors) and least[child] <= top:
                        heapq.heappush(queue, (-most[child], child))
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            scores = self.vectors[rows] @ anchor
            fits = (scores >= min(floors)) & (scores <= top) & ((self.labels[rows] == label) == same)
            at = np.flatnonzero(fits)
            if same:
                at = at[self.ids[rows][at] != anchor_id]
            if not len(at):
                continue
            scores, ids = scores[at], self.ids[rows][at]
            for w, (_, high) in enumerate(windows):
                inside = (scores >= floors[w]) & (scores <= high)
                if inside.any():
                    s, i = np.append(found[w][0], scores[inside]), np.append(found[w][1], ids[inside])
                    first = np.lexsort((i, -s))[:k]
                    found[w] = s[first], i[first]
                    if len(first) == k:
                        floors[w] = found[w][0][-1]
        return [(w, int(i), int(s)) for w, (ss, ii) in enumerate(found) for s, i in zip(ss, ii)]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]) if column.num_chunks else pa.array([], pa.int64())
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def _search(rows: pa.Table, anchors: pa.Table, same: bool, k: int, window: tuple[int, int]) -> pa.Table:
    """The best rows of one shard for each anchor, or for each positive of each anchor."""
    out: list[tuple] = []
    if rows.num_rows and anchors.num_rows:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = _matrix(rows["vector"], len(ids))
        # full repetitions of a row share its shard and count once
        distinct = np.unique(np.column_stack([ids, labels, vectors.astype(np.int64)]), axis=0, return_index=True)[1]
        tree = Tree(ids[distinct], labels[distinct], vectors[distinct])
        points = _matrix(anchors["vector"], anchors.num_rows)
        known = zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist())
        for n, (anchor_id, label, positives) in enumerate(known):
            if n % AT_ONCE == 0:
                least, most = tree.bounds(points[n : n + AT_ONCE])
            if same:
                windows = [(-np.inf, np.inf)]
            else:  # exact whole-number limits of the window
                windows = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in positives]
            at = n % AT_ONCE
            for w, row_id, score in tree.best(points[n], anchor_id, label, same, windows, k, least[at], most[at]):
                found = positives[w] if positives else {"id": None, "score": None}
                out.append((anchor_id, found["id"], found["score"], row_id, score))
    columns = zip(*out) if out else [[]] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=FOUND)


FOUND = ["anchor_id", "positive_id", "positive_score", "id", "score"]


def _sharded(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with the number of their ``shard``, and the number of shards."""
    d = F.size("vector")
    n, shortest, longest = rows.agg(F.count("*"), F.min(d), F.max(d)).first()
    if not n or not longest:
        return rows.withColumn("shard", F.lit(0)), 1
    if shortest < longest:  # missing components are zeros
        padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - d))
        rows = rows.withColumn("vector", padded)
    shards = max(-(-n // SHARD_ROWS), min(64, -(-n // SMALL_SHARD)))
    spread = rows.agg(*[F.var_pop(F.get("vector", F.lit(i))).alias(str(i)) for i in range(longest)]).first()
    first, second = (sorted(range(longest), key=lambda i: -spread[i]) * 2)[:2]
    # an offset by id below one keeps the order of whole numbers and parts equal ones
    offset = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    slabs = int(np.ceil(shards**0.5))
    tiles = -(-shards // slabs)

    def cuts(value: Column, parts: int) -> Column:
        if parts < 2:
            return F.array().cast("array<double>")
        return F.percentile_approx(value, [i / parts for i in range(1, parts)], 10_000)

    def place(value: Column, edges: Column) -> Column:
        return F.size(F.filter(edges, lambda edge: edge <= value))

    x, y = F.get("vector", F.lit(first)) + offset, F.get("vector", F.lit(second)) + offset
    edges = rows.agg(cuts(x, slabs)).first()[0] if slabs > 1 else []
    placed = rows.withColumn("slab", place(x, F.array(*map(F.lit, edges)).cast("array<double>")))
    within = placed.groupBy("slab").agg(cuts(y, tiles).alias("edges") if tiles > 1 else F.first(F.array().cast("array<double>")).alias("edges"))
    placed = placed.join(F.broadcast(within), "slab")  # one row per slab
    shard = F.col("slab") * tiles + place(y, F.col("edges"))
    return placed.withColumn("shard", shard).select(*rows.columns, "shard"), slabs * tiles


def _found(rows: DataFrame, shards: int, anchors: DataFrame, same: bool, k: int, window: tuple[int, int]) -> DataFrame:
    """Best rows of all shards for the anchors; ``rank`` counts from 1."""
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    left = rows.withColumn("block", F.explode(F.array(*[F.lit(b).cast("bigint") for b in range(blocks)])))
    right = anchors.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
    found = pairs.applyInArrow(
        lambda a, b: _search(a, b, same, k, window), ", ".join(f"{name} bigint" for name in FOUND)
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)
) -> DataFrame:
    """Negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank`` (int,
    from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``id`` and ``label`` (whole numbers) and ``vector`` (array of bigint); other
    columns are ignored. ``is_anchor`` picks the anchors. A negative's score lies between
    the ``window``'s percentages of the positive's. Higher scores come first, then smaller
    ids. Rows with a null take no part. Full repetitions count once; rows that share an id
    but differ are rows of their own, of which the greatest is the anchor. Missing
    components at the end of a vector are zeros.
    """
    space = Workspace(rows.sparkSession)
    read = rows.sparkSession.read.parquet
    usable = rows.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector", is_anchor.alias("is_anchor"))
    sharded, shards = _sharded(usable.dropna(subset=["id", "label", "vector"]))
    sharded.write.parquet(space.path("rows"))
    sharded = read(space.path("rows"))
    row = F.max(F.struct("label", "vector")).alias("row")
    none = F.lit(None).cast("array<struct<score:bigint,id:bigint>>").alias("positives")
    anchors = sharded.where("is_anchor").groupBy("id").agg(row).select("id", "row.*")
    anchors.write.parquet(space.path("anchors"))
    sharded = sharded.drop("is_anchor")

    best = _found(sharded, shards, read(space.path("anchors")).select("*", none), True, positives, window)
    best.write.parquet(space.path("positives"))
    scores = F.collect_list(F.struct("score", "id")).alias("positives")
    known = read(space.path("positives")).groupBy(F.col("anchor_id").alias("id")).agg(scores)
    found = _found(sharded, shards, read(space.path("anchors")).join(known, "id"), False, negatives, window)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
