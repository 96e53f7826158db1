"""Language-model scores from context-tree weighting over bytes.

A text is a sequence of tokens: its words (runs of anything but ASCII white
space, A-Z lower-cased) and one end mark. Each word is spelled byte by byte and
closed by a space. Every byte is coded as eight binary decisions. For each
decision a context tree over the preceding ``DEPTH`` bytes, which reach into the
words before, holds a Krichevsky-Trofimov estimate at every depth, and the weighted
mixture of all depths gives the probability. Where a longer context was never seen,
its weight goes to the longest one that was. So probabilities of all texts add up to one.

The tree keeps every context of the training texts and grows with them. It lives in
Spark tables: a part has all that follows some groups of ``SHARED`` bytes, as sorted
codes of context and next byte. Only the nodes above, whose number the alphabet bounds,
are worked out in one place. Each text's codes are joined with their prices. Frequent
codes and words are broadcast to save shuffling; all others are joined by part. There,
words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.session import Workspace
from yearpanel.sources.tables import table_path

DEPTH = 6
#: Contexts of this length and longer stay in the parts.
SHARED = 3
#: Words and codes that are broadcast with their prices.
HEAD_WORDS = 50_000
HEAD_CODES = 1_500_000
#: Bytes of text that a task splits at a time, and distinct codes that it gathers before
#: it sends their counts.
PORTION = 1_000_000
FLUSH_CODES = 1_500_000
#: Training tokens for which there is one more part.
PART_TOKENS = 20_000_000
LEAST_PARTS = 24
#: The same for the parts in which rare codes and words of the texts meet their prices.
JOIN_TOKENS = 2_000_000
#: A byte that UTF-8 never uses: it ends a text and stands before its start.
END = 0xFF


def portions(batches):
    """The batches, cut so that a portion's texts stay small unless one text is large."""
    for batch in batches:
        step = max(1, batch.num_rows * PORTION // max(batch.nbytes, PORTION))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of some texts in lower case (A-Z only), and for every token its
    place among them and its text's place. Null counts as empty."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = lists.flatten().dictionary_encode()
    at = coded.indices.to_numpy()
    words = coded.dictionary
    blank = words.index("").as_py()  # texts that begin or end with white space have blanks
    if blank >= 0:
        real = at != blank
        at, text = at[real], text[real]
        at = at - (at > blank)
        words = pa.concat_arrays([words[:blank], words[blank + 1 :]])
    return words, at, text


def spelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One code per byte of every text with its end mark, and the text's place. A code
    holds, from the top: the preceding byte, the one before it and so on, ``DEPTH`` in
    all, then the byte itself."""
    lower = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    before, after, nothing = (pa.scalar(x, pa.large_binary()) for x in (bytes([END]) * DEPTH, bytes([0x20, END]), b""))
    framed = pc.binary_join_element_wise(before, lower, after, nothing)
    raw = np.frombuffer(b"".join(framed.to_pylist()), np.uint8)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), pc.binary_length(framed).to_numpy(zero_copy_only=False))
    blank = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    first = np.ones(len(raw), bool)
    first[1:] = ~blank[:-1] & (raw[:-1] != END)
    keep = ~blank | first
    raw, text = np.where(blank, np.uint8(0x20), raw)[keep], text[keep]
    real = text[DEPTH:] == text[:-DEPTH]  # not the bytes before a text's start
    # eight bytes read as one number have the last byte on top and those before it in place
    eight = np.ndarray(len(real), "<i8", np.append(np.uint8(END), raw), strides=(1,))[real]
    return eight & ((1 << 56) - 256) | eight >> 56 & 255, text[DEPTH:][real]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x >= 0.5 (Stirling's series from 8 up)."""
    shift = np.zeros_like(x)
    y = x.copy()
    for _ in range(8):
        low = y < 8
        shift[low] += np.log(y[low])
        y[low] += 1
    inv = 1 / y
    series = inv * (1 / 12 - inv * inv * (1 / 360 - inv * inv / 1260))
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - shift


_HALVES = log_gamma(np.arange(4096) + 0.5)
_WHOLES = log_gamma(np.arange(4096) + 1.0)


def _log_gamma_of(counts: np.ndarray, table: np.ndarray, more: float) -> np.ndarray:
    """``log_gamma(counts + more)``; small counts are looked up."""
    out = table[np.minimum(counts, len(table) - 1)]
    high = counts >= len(table)
    out[high] = log_gamma(counts[high] + more)
    return out


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of that many zeros and ones."""
    halves = _log_gamma_of(zeros, _HALVES, 0.5) + _log_gamma_of(ones, _HALVES, 0.5)
    return halves - _log_gamma_of(zeros + ones, _WHOLES, 1.0) - math.log(math.pi)


def _nodes(codes: np.ndarray, bit: int) -> np.ndarray:
    """Where each code's decision is: the bits before it in the byte, then the context."""
    return (codes & 255) >> (8 - bit) << (8 * DEPTH) | codes >> 8


def _climb(nodes, depth: int, top: int):
    """Levels of a tree from ``depth`` up to ``top``, and the nodes above them.

    Nodes are sorted keys, zeros and ones seen there, and the log probability of all that
    their subtrees saw (None at the leaves). A level has its keys, the estimates of a one
    and the weights of stopping there."""
    keys, zeros, ones, split = nodes
    levels = []
    for _ in range(depth, top - 1, -1):
        below = stop = _kt(zeros, ones)
        if split is not None:
            below = np.logaddexp(stop, split) - math.log(2)
            stop = stop - math.log(2)
        levels.append((keys, (ones + 0.5) / (zeros + ones + 1), np.exp(stop - below)))
        up = keys >> 8
        starts = np.flatnonzero(np.diff(up, prepend=-1))
        keys = up[starts]
        zeros, ones, split = (np.add.reduceat(x, starts) if len(starts) else x for x in (zeros, ones, below))
    return levels, (keys, zeros, ones, split)


def _descend(levels, above=None):
    """Probability of a one at each node of the levels, from the deepest up, and the state
    in which the last level leaves its children: keys, mixture so far, weight left."""
    priced = []
    for keys, own, stop in reversed(levels):
        mixed, left = 0.0, 1.0
        if above is not None:
            parent = np.searchsorted(above[0], keys >> 8)
            mixed, left = above[1][parent], above[2][parent]
        above = keys, mixed + left * stop * own, left * (1 - stop)
        priced.insert(0, (keys, mixed + left * own))
    return priced, above


def _leaves(codes: np.ndarray, n: np.ndarray, bit: int):
    keys, where = np.unique(_nodes(codes, bit), return_inverse=True)
    one = (codes >> (7 - bit) & 1).astype(bool)
    zeros, ones = (np.bincount(where[use], n[use], len(keys)).astype(np.int64) for use in (~one, one))
    return keys, zeros, ones, None


def part_roots(codes: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each of the eight decisions, what a part adds to the nodes above it."""
    return [_climb(_leaves(codes[n > 0], n[n > 0], bit), DEPTH, SHARED)[1] for bit in range(8)]


def shared_levels(roots: list[list[tuple[np.ndarray, ...]]]):
    """The upper levels of each decision's tree, from the roots of all parts."""
    out = []
    for found in zip(*roots):
        keys, where = np.unique(np.concatenate([root[0] for root in found]), return_inverse=True)
        zeros, ones, split = (
            np.bincount(where, np.concatenate([root[i] for root in found]), len(keys)) for i in (1, 2, 3)
        )
        if not len(keys):  # nothing to learn from
            out.append(([], None))
            continue
        nodes = keys, zeros.astype(np.int64), ones.astype(np.int64), split
        out.append(_descend(_climb(nodes, SHARED - 1, 0)[0]))
    return out or [([], None)] * 8


def code_prices(codes: np.ndarray, n: np.ndarray, shared) -> np.ndarray:
    """log10 probability of the byte of each of a part's codes. Codes that training texts
    lack have a count of 0."""
    out = np.zeros(len(codes))
    for bit, (upper, above) in enumerate(shared):
        lower = []
        if (n > 0).any():
            lower, _ = _descend(_climb(_leaves(codes[n > 0], n[n > 0], bit), DEPTH, SHARED)[0], above)
        want = _nodes(codes, bit)
        p = np.full(len(codes), 0.5)
        left = np.arange(len(codes))
        for depth, (keys, odds) in zip(range(DEPTH if lower else SHARED - 1, -1, -1), lower + upper):
            sought = want[left] >> (8 * (DEPTH - depth))
            at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            hit = keys[at] == sought
            p[left[hit]] = odds[at[hit]]
            left = left[~hit]
        out += np.log10(np.where(codes >> (7 - bit) & 1, p, 1 - p))
    return out


class FrequentCodes:
    """Prices of frequent codes by hash. Of codes that share a slot only the most frequent
    is held; the others count as rare."""

    BITS = 22

    def __init__(self, codes: np.ndarray, prices: np.ndarray):
        """The most frequent codes come last."""
        self.codes, self.prices = np.full(1 << self.BITS, -1), np.zeros(1 << self.BITS, np.float32)
        self.codes[self._slots(codes)] = codes
        held = self.codes[self._slots(codes)] == codes
        self.prices[self._slots(codes[held])] = prices[held]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return codes * 0x9E3779B97F4A7C1 >> (64 - self.BITS - 1) & ((1 << self.BITS) - 1)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each code is held, and its price or 0."""
        slots = self._slots(codes)
        held = self.codes[slots] == codes
        return held, self.prices[slots] * held


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def _by_part(part: np.ndarray, parts: int) -> list[np.ndarray]:
    """Where the members of each part are."""
    part = part.astype(np.min_scalar_type(parts))
    return np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1])


def _part_of(codes: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds a code: one for all codes after the same ``SHARED`` bytes."""
    return (codes >> (8 * (DEPTH + 1 - SHARED))) * 40503 % 65521 % parts


def _dealt(codes: np.ndarray, parts: int) -> np.ndarray:
    """A part for each code by itself, so that no context fills one."""
    return (codes * 0x5851F42D4C957F2D >> 33 & 0x3FFFFFFF) % parts


def _by_place(values: np.ndarray) -> bytes:
    """An array's bytes, first the lowest of all values, then the next. Neighbours share
    most high bytes, which then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _placed(table: pa.Table | pa.RecordBatch, column: str, kind) -> np.ndarray:
    """The arrays of a column written by :func:`_by_place`, one after the other."""
    size = np.dtype(kind).itemsize
    found = [np.frombuffer(b, np.uint8).reshape(size, -1).T for b in table[column].to_pylist()]
    return np.concatenate(found).reshape(-1).view(kind) if found else np.zeros(0, kind)


def _arrays(table: pa.Table | pa.RecordBatch, column: str, kind) -> np.ndarray:
    """The packed arrays of a column, one after the other."""
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of a number and packed arrays."""
    schema = pa.schema([(names[0], pa.int32())] + [(name, pa.binary()) for name in names[1:]])
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _count_words(batches):
    """Words of training texts. Those of held-out texts count 0, so that they get a base
    score as well. The null word stands for the end marks."""
    for batch in portions(batches):
        words, at, text = split_words(batch["text"])
        train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        n = np.append(np.bincount(at, train[text], len(words)), train.sum()).astype(np.int64)
        yield pa.record_batch({"token": pa.concat_arrays([words.cast(pa.binary()), pa.nulls(1, pa.binary())]), "n": n})


def _code_counter(parts: int):
    """Counts codes in training texts, packed by part. Those of held-out texts count 0."""

    def packed(codes, n):
        where = _by_part(_part_of(codes, parts), parts)
        return _packed([(p, _by_place(codes[at]), _by_place(n[at])) for p, at in enumerate(where) if len(at)], ["part", "codes", "counts"])

    def count(batches):
        none = np.zeros(0, np.int64)
        known, n = none, none
        found, size = [], 0
        for batch in portions(batches):
            codes, text = spelled(batch["text"])
            train = ~batch["held_out"].to_numpy(zero_copy_only=False)[text]
            for some, times in ((codes[train], 1), (codes[~train], 0)):
                keys, seen = np.unique(some, return_counts=True)
                found.append((keys, seen * times))
                size += len(keys)
            del codes, text, train
            if size > FLUSH_CODES:
                known, n = _summed(*map(np.concatenate, zip((known, n), *found)))
                found, size = [], 0
            if len(known) > FLUSH_CODES:
                yield packed(known, n)
                known, n = none, none
        known, n = _summed(*map(np.concatenate, zip((known, n), *found)))
        if len(known):
            yield packed(known, n)

    return count


def _merge_counts(table: pa.Table) -> pa.Table:
    codes, n = _summed(_placed(table, "codes", np.int64), _placed(table, "counts", np.int64))
    return pa.Table.from_batches([_packed([(table["part"][0].as_py(), _by_place(codes), _by_place(n))], ["part", "codes", "counts"])])


def _each_part(batches):
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            yield row["part"][0].as_py(), _placed(row, "codes", np.int64), _placed(row, "counts", np.int64)


def _find_roots(batches):
    for _, codes, n in _each_part(batches):
        rows = [(bit, *(column.tobytes() for column in root)) for bit, root in enumerate(part_roots(codes, n)) if len(root[0])]
        if rows:
            yield _packed(rows, ["bit", "keys", "zeros", "ones", "split"])


def price_codes(docs: DataFrame, parts: int, folder: str) -> DataFrame:
    """Prices of all codes of some texts (``text``, ``held_out``) under the tree of those
    that aren't held out: ``part`` and the packed ``ids`` (codes, the most frequent first)
    and ``values`` (log10 probabilities)."""
    spark = docs.sparkSession
    counted = docs.select("text", "held_out").mapInArrow(_code_counter(parts), "part int, codes binary, counts binary")
    merged = counted.repartition(parts, "part").groupBy("part").applyInArrow(
        _merge_counts, "part int, codes binary, counts binary"
    )
    merged.write.parquet(f"{folder}/counts")
    merged = spark.read.parquet(f"{folder}/counts")
    found = merged.mapInArrow(_find_roots, "bit int, keys binary, zeros binary, ones binary, split binary").toArrow()
    roots = [found.filter(pc.field("bit") == bit) for bit in range(8)]
    kinds = {"keys": np.int64, "zeros": np.int64, "ones": np.int64, "split": np.float64}
    shared = spark.sparkContext.broadcast(
        shared_levels([[tuple(_arrays(root, c, kind) for c, kind in kinds.items()) for root in roots]])
    )

    def price(batches):
        for part, codes, n in _each_part(batches):
            prices, order = code_prices(codes, n, shared.value).astype(np.float32), np.argsort(-n)
            yield _packed([(part, codes[order].tobytes(), prices[order].tobytes())], ["part", "ids", "values"])

    merged.mapInArrow(price, "part int, ids binary, values binary").write.parquet(f"{folder}/prices")
    return spark.read.parquet(f"{folder}/prices")


def _ids(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _add_up(texts: pa.Table, known: pa.Table, parts: int, norm: float) -> pa.Table:
    """Sums over one part's codes, or words (in the parts from ``parts`` up), for each text
    that has any of them. The packs of the texts are worked out one by one."""
    found = [{"doc": np.zeros(0, np.int64), "key": np.zeros(0, np.int64)} | {s: np.zeros(0) for s in SUMS}]
    if texts.num_rows:
        codes = texts["part"][0].as_py() < parts
        ids, values = _placed(known, "ids", np.int64), _placed(known, "values", np.float32 if codes else np.int64)
        order = np.argsort(ids)
        ids, values = ids[order], values[order]
    for row in range(texts.num_rows):
        doc, key, wanted = (np.frombuffer(texts[c][row].as_buffer(), np.int64) for c in ("docs", "keys", "ids"))
        held = values[np.searchsorted(ids, wanted)]
        starts = np.flatnonzero((np.diff(key, prepend=0) != 0) | (np.diff(doc, prepend=0) != 0) | (np.arange(len(key)) == 0))
        nothing = np.zeros(len(starts))
        if codes:
            sums = np.add.reduceat(held.astype(float), starts), nothing, nothing
        else:
            sums = nothing, np.add.reduceat(np.log10(held + 0.1) - norm, starts), np.add.reduceat((held > 0).astype(float), starts)
        found.append({"doc": doc[starts], "key": key[starts]} | dict(zip(SUMS, sums)))
    return pa.table({c: np.concatenate([f[c] for f in found]) for c in found[0]})


#: What is added up for each text: its score, its base score and its known tokens.
SUMS = ("tree", "base", "known")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the context tree and under a smoothed
    word model, both learnt from the rows that are not held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``,
    ``score`` and ``bits_per_byte``.

    Null texts count as empty and hold just the end mark. Repeated rows each get
    their own result; null ids are kept. With no training rows every byte costs
    eight bits.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out")
    )
    space = Workspace(spark)
    counted = docs.select("text", "held_out").mapInArrow(_count_words, "token binary, n long")
    counted.groupBy("token").agg(F.sum("n").alias("n")).write.parquet(space.path("words"))
    words = spark.read.parquet(space.path("words"))
    ends = words.where("token is null").select("n").first()
    texts = ends.n if ends else 0
    words = words.where("token is not null")
    n, v = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = n + texts, v + (texts > 0)
    norm = math.log10(total + 0.1 * (distinct + 1))
    parts, joins = LEAST_PARTS + total // PART_TOKENS, LEAST_PARTS + total // JOIN_TOKENS

    prices = price_codes(docs, parts, space.path("codes"))
    share = HEAD_CODES // parts
    top = prices.select(F.substring("ids", 1, 8 * share).alias("ids"), F.substring("values", 1, 4 * share).alias("values")).toArrow()
    head_codes = spark.sparkContext.broadcast((_arrays(top, "ids", np.int64)[::-1], _arrays(top, "values", np.float32)[::-1]))
    top = words.orderBy(F.desc("n"), "token").limit(HEAD_WORDS).toArrow()
    head_words = spark.sparkContext.broadcast((top["token"].to_pylist(), top["n"].to_numpy()))
    end = math.log10(texts + 0.1) - norm

    def word_places(words: pa.Array) -> np.ndarray:
        """Each word's place among the frequent ones, or -1."""
        found = pc.index_in(words.cast(pa.binary()), value_set=pa.array(head_words.value[0], pa.binary()))
        return found.fill_null(-1).to_numpy(zero_copy_only=False)

    def add_frequent(batches):
        """A row per text: its length, and the sums over its frequent codes and words."""
        frequent = FrequentCodes(*head_codes.value)
        for batch in portions(batches):
            rows = batch.num_rows
            words, at, text = split_words(batch["text"])
            place = word_places(words)[at]
            seen, n = text[place >= 0], head_words.value[1][place[place >= 0]]
            codes, of = spelled(batch["text"])
            yield pa.record_batch({c: batch[c] for c in ("doc_id", "doc", "key", "held_out")} | {
                "n_tokens": np.bincount(text, minlength=rows) + 1,
                "size": np.bincount(of, minlength=rows),
                "tree": np.bincount(of, frequent.look_up(codes)[1], rows),
                "base": np.bincount(seen, np.log10(n + 0.1) - norm, rows) + end,
                "known": np.bincount(seen, n > 0, rows) + float(texts > 0),
            })

    def pack_rare(batches):
        """Other codes and words of the texts by part."""
        frequent = FrequentCodes(*head_codes.value)
        for batch in portions(batches):
            doc, key = batch["doc"].to_numpy(), batch["key"].to_numpy()
            rows = []

            def pack(ids, text, part, first):
                where = _by_part(part, joins)
                rows.extend(
                    (first + p, doc[text[of]].tobytes(), key[text[of]].tobytes(), ids[of].tobytes())
                    for p, of in enumerate(where) if len(of)
                )

            codes, text = spelled(batch["text"])
            rare = ~frequent.look_up(codes)[0]
            codes = codes[rare]
            pack(codes, text[rare], _dealt(codes, joins), 0)
            words, at, text = split_words(batch["text"])
            rare = word_places(words) < 0
            ids = np.zeros(len(words), np.int64)
            ids[rare] = _ids(words.filter(pa.array(rare)).cast(pa.binary()).to_pylist())
            use = rare[at]
            pack(ids[at[use]], text[use], ids[at[use]] % joins, joins)
            if rows:
                yield _packed(rows, ["part", "docs", "keys", "ids"])

    def packed_prices(ids, values, part, first):
        rows = [(first + p, _by_place(ids[at]), _by_place(values[at])) for p, at in enumerate(_by_part(part, joins)) if len(at)]
        return _packed(rows, ["part", "ids", "values"])

    def pack_words(batches):
        for batch in batches:
            if batch.num_rows:
                ids = _ids(batch["token"].to_pylist())
                yield packed_prices(ids, batch["n"].to_numpy(), ids % joins, joins)

    def pack_codes(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                codes, values = (_arrays(batch.slice(at, 1), c, kind) for c, kind in (("ids", np.int64), ("values", np.float32)))
                order = np.argsort(codes)
                codes = codes[order]
                yield packed_prices(codes, values[order], _dealt(codes, joins), 0)

    keyed = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("doc_id", "text").alias("key"), "held_out", "text"
    )
    doubles = ", ".join(f"{s} double" for s in SUMS)
    common = keyed.mapInArrow(
        add_frequent, f"doc_id long, doc long, key long, held_out boolean, n_tokens long, size long, {doubles}"
    )
    rare = keyed.select("doc", "key", "text").mapInArrow(pack_rare, "part int, docs binary, keys binary, ids binary")
    packs = "part int, ids binary, values binary"
    known = prices.mapInArrow(pack_codes, packs).union(words.mapInArrow(pack_words, packs))
    others = rare.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
        lambda texts, known: _add_up(texts, known, joins, norm), f"doc long, key long, {doubles}"
    )
    per_text = common.unionByName(others, allowMissingColumns=True).groupBy("doc", "key").agg(
        F.count("held_out").alias("copies"),
        *[F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "size")],
        *[F.sum(s).alias(s) for s in SUMS],
    )
    score = F.col("tree") / F.col("copies")
    return per_text.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.round(F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.col("size")).alias("bits_per_byte"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by the CRC-32 of the id,
    is held out from training."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(docs.select("doc_id", "text", held.alias("held_out")))
