"""The operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.decontaminate import find_passages
from tripweave.llm.importance import resample
from tripweave.llm.mixing import mix_sources
from tripweave.llm.pivot_index import similar_vectors
from tripweave.llm.repeated_text import remove_repeats
from tripweave.llm.sharding import shuffle_into_shards
from tripweave.llm.signature_tree import similarity_groups
from tripweave.llm.toxicity import CUT, fit_toxicity, held_out, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the model trained on labels outside the held-out ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, _table(spark, folder, "labels")))
    score = F.col("toxicity")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= CUT).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles."""
    return similarity_groups(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix at target weights takes from each document."""
    return mix_sources(_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much more likely they are as good text than as any text."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal row counts."""
    shards = shuffle_into_shards(_table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "shard",
        "slot",
        F.lit("rows").alias("law"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
