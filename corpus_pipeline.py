"""Preparation of a document collection for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents that
hold benchmark items go, sources are mixed to their target weights, and the mix is
shuffled into shards. Every stage takes what the one before it kept, as written
files, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.decontaminate import without_passages
from tripweave.llm.mixing import mixed_documents
from tripweave.llm.sharding import shuffle_into_shards
from tripweave.llm.signature_tree import keep_one_of_each_group
from tripweave.llm.tables import written
from tripweave.llm.toxicity import CUT, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("toxicity") < CUT).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its word shingles."""
    return keep_one_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items or edited copies of them."""
    return without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix with the shard and the place in it of every row."""
    return shuffle_into_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_benchmark_items),
    ("mix of sources", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the shuffled shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
