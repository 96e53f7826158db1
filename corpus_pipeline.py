"""Corpus cleaning pipeline: from raw documents to sampled token sequences.

Stages run in order. Each gets the documents that its predecessor kept and returns a
table that is written out and read back for the next one, so a lost executor never
costs more than a stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm import decontaminate, piece_sampling, prefix_tree_join, toxicity
from yearpanel.llm.tables import if_small
from yearpanel.session import Workspace
from yearpanel.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject. It learns from all labelled
    documents among them."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(root, "labels")))
    return docs.where(toxicity.toxicity(spark, model, F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.
    Documents without words stay, as do those with a null id."""
    groups = prefix_tree_join.duplicate_components(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return _without(spark, docs, copies).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = decontaminate.overlaps(docs, spark.read.parquet(table_path(root, "benchmark")))
    return _without(spark, docs, found.select("doc_id").distinct())


def segment(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled token sequences of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE)
    return piece_sampling.sample_segmentations(docs, path)


def _without(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    folder = Workspace(spark).path("dropped")
    ids.write.parquet(folder)
    return docs.join(if_small(spark.read.parquet(folder)), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("segmentation", segment),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the documents in a folder of tables."""
    space = Workspace(spark)
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(space.path(f"stage-{number}"))
        docs = spark.read.parquet(space.path(f"stage-{number}"))
    return docs
