"""Finds benchmark passages in training texts, also with words replaced.

Spaced seeds: a mask selects some of the words of a short window and ignores the
others, so a seed still matches when an ignored word was replaced. Every window of
every text is hashed under each mask and joined with the seeds of the benchmark.
``MASKS`` hit every passage of ``SPAN`` words in which up to two words were replaced.
Shorter items have masks of their own, ``SHORT_MASKS``, which hit them with one word
replaced from seven words up, and unchanged below. Items under ``LEAST_WORDS`` words are
too common as phrases to show anything and never count.

A hit aligns a document with a benchmark item. The words of both are then compared
along that alignment; an overlap counts when some ``SPAN`` successive words of the item
agree in at least ``AGREE`` places (shorter items: in the same share of their words).
All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.tables import if_small
from yearpanel.session import Workspace
from yearpanel.sources.tables import table_path

#: Word positions that each seed looks at.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4, 5, 6))
SPAN = 13
AGREE = 11
LEAST_WORDS = 5


def _hashes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    """Seeds of all masks, one mask after the other, each in word order; null where a mask
    would reach over the end of the text."""

    def under(mask: tuple[int, ...]) -> Column:
        kind, rest = F.lit(str(mask)), mask[1:]
        return F.transform(
            words,
            lambda first, i: F.when(
                i + mask[-1] < F.size(words), F.xxhash64(kind, first, *[F.get(words, i + k) for k in rest])
            ),
        )

    return F.concat(*map(under, masks))


def _placed_seeds(rows: DataFrame, key: str, name: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    sown = rows.select(key, F.size("words").alias("n"), F.posexplode(_seeds(F.col("words"), masks)).alias("i", "seed"))
    return sown.select(key, "seed", (F.col("i") % F.col("n")).alias(name))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents, one row for each pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``agreeing_words`` (over
    the whole item), ``item_words``, ``best_span`` (agreeing words in the best ``SPAN``
    successive ones) and ``doc_word`` (where the item's start lies in the text; negative
    when the text holds only a later part). Of several places the one that agrees
    best is given, then the first.

    Words are runs of letters and digits in lower case. Null and empty texts or items
    overlap with nothing, nor do items under ``LEAST_WORDS`` words. Rows with a null id count like others. Repeated rows give
    one result.
    """
    spark = docs.sparkSession
    space = Workspace(spark)
    docs = docs.select("doc_id", _hashes(F.col("text")).alias("words"))
    items = benchmark.select("item_id", _hashes(F.col("text")).alias("item"))
    items.where(F.size("item") >= LEAST_WORDS).distinct().write.parquet(space.path("items"))
    items = spark.read.parquet(space.path("items"))
    sown = items.withColumnRenamed("item", "words")
    short = sown.where(F.size("words") < SPAN)
    tests = _placed_seeds(sown.where(F.size("words") >= SPAN), "item_id", "item_at", MASKS)
    masks = MASKS
    if not short.isEmpty():
        tests = tests.unionByName(_placed_seeds(short, "item_id", "item_at", SHORT_MASKS))
        masks = MASKS + SHORT_MASKS
    tests.where("seed is not null").write.parquet(space.path("seeds"))
    tests = if_small(spark.read.parquet(space.path("seeds")))
    hits = _placed_seeds(docs, "doc_id", "doc_at", masks).join(tests, "seed")
    hits = hits.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    hits.write.parquet(space.path("hits"))
    hits = spark.read.parquet(space.path("hits"))

    aligned = hits.join(if_small(items, 20_000), hits["item_id"].eqNullSafe(items["item_id"])).drop(items["item_id"])
    aligned.write.parquet(space.path("aligned"))
    aligned = spark.read.parquet(space.path("aligned")).withColumnRenamed("doc_id", "hit_id")
    both = docs.join(if_small(aligned, 50_000), F.col("doc_id").eqNullSafe(F.col("hit_id")))
    agrees = F.transform(
        "item", lambda w, i: (w == F.get("words", F.when(i + F.col("shift") >= 0, i + F.col("shift")))).cast("int")
    )
    agrees = F.transform(agrees, lambda x: F.coalesce(x, F.lit(0)))
    compared = both.select("doc_id", "item_id", "shift", agrees.alias("agrees"))
    n = F.size("agrees")
    starts = F.sequence(F.lit(1), F.greatest(n - (SPAN - 1), F.lit(1)))
    best = F.array_max(F.transform(starts, lambda s: _total(F.slice("agrees", s, SPAN))))
    scored = compared.select(
        "doc_id",
        "item_id",
        _total(F.col("agrees")).alias("agreeing_words"),
        n.alias("item_words"),
        best.alias("best_span"),
        F.col("shift").alias("doc_word"),
    )
    enough = F.ceil(F.least("item_words", F.lit(SPAN)) * (AGREE / SPAN))
    ranked = F.struct("best_span", "agreeing_words", (-F.col("doc_word")).alias("early"), "item_words")
    found = scored.where(F.col("best_span") >= enough).groupBy("doc_id", "item_id").agg(F.max(ranked).alias("x"))
    return found.select(
        "doc_id", "item_id", "x.agreeing_words", "x.item_words", "x.best_span", (-F.col("x.early")).alias("doc_word")
    )


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return overlaps(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
