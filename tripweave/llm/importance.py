"""Choice of documents that resemble good ones, by importance resampling.

Two generative models count hashed words and word pairs: one in documents labelled
as good, one in all documents. The log ratio of the two likelihoods is a document's
weight. Adding Gumbel noise and keeping the highest draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import written
from tripweave.llm.words import find_words, ngrams, small_batches

BUCKETS = 10_000
# Most labelled documents that teach what good text looks like.
TARGET_DOCUMENTS = 20_000
BINS = 10_000


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 1) -> DataFrame:
    """``doc_id``, ``log_ratio``, ``draw`` (log ratio plus noise) and ``kept`` of every document.

    The documents with the highest draws are kept, ``share`` of all; by default as
    large a share as the labels call good. The same rows and seed give the same
    choice. Null and empty texts have a log ratio of 0. Without labelled good texts
    every log ratio is 0 and the choice is uniform.
    """
    known = labels.where("quality is not null")
    if share is None:
        share = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
        share = 1.0 if share is None else share
    good = known.where("quality = 1").select(F.col("doc_id").alias("_id")).distinct()
    good = good.orderBy(F.xxhash64("_id")).limit(TARGET_DOCUMENTS).withColumn("good", F.lit(True))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = texts.join(F.broadcast(good), texts["doc_id"] == good["_id"], "left")  # at most TARGET_DOCUMENTS ids
    counts = np.zeros((2, BUCKETS))
    for bucket, target, raw in (
        marked.select("text", "good").mapInArrow(_count, "bucket int, target long, raw long").groupBy("bucket").agg(F.sum("target"), F.sum("raw")).collect()
    ):
        counts[:, bucket] = target, raw
    counts += 1
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    if counts[0].sum() == BUCKETS:
        ratio[:] = 0
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    scored = texts.withColumn("noise", -F.log(-F.log(uniform))).mapInArrow(_score(ratio), "doc_id long, log_ratio double, noise double")
    scored = written(scored.select("doc_id", "log_ratio", (F.col("log_ratio") + F.col("noise")).alias("draw")), "draws")
    return keep_highest(scored, share)


def keep_highest(scored: DataFrame, share: float) -> DataFrame:
    """Mark the rows with the highest ``draw`` as ``kept``, exactly ``share`` of all, rounded up.

    A histogram finds the bin with the last row to keep; only that bin is ranked.
    """
    low, high, rows = scored.agg(F.min("draw"), F.max("draw"), F.count("*")).first()
    if not rows:
        return scored.withColumn("kept", F.lit(True))
    width = (high - low) / BINS or 1.0
    binned = scored.withColumn("bin", F.floor((F.col("draw") - low) / width).cast("int"))
    left, last = math.ceil(share * rows), -1
    for last, size in binned.groupBy("bin").count().orderBy(F.desc("bin")).collect():
        if size >= left:
            break
        left -= size
    order = Window.partitionBy("bin").orderBy(F.desc("draw"), "doc_id")
    edge = binned.where(F.col("bin") == last).withColumn("kept", F.row_number().over(order) <= left)
    rest = binned.where(F.col("bin") != last).withColumn("kept", F.col("bin") > last)
    return rest.unionByName(edge).drop("bin")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text of each."""
    words = find_words(texts)
    pairs, owner = ngrams(words, 2)
    own = np.repeat(np.arange(len(texts)), np.diff(words.first))
    both = np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)
    return both.astype(np.int64), np.concatenate([own, owner])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    target, raw = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in small_batches(batches):
        buckets, owner = _features(batch.column("text"))
        good = batch.column("good").is_valid().to_numpy(zero_copy_only=False)
        raw += np.bincount(buckets, minlength=BUCKETS)
        target += np.bincount(buckets[good[owner]], minlength=BUCKETS)
    yield pa.record_batch([pa.array(np.arange(BUCKETS), pa.int32()), pa.array(target), pa.array(raw)], ["bucket", "target", "raw"])


def _score(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            buckets, owner = _features(batch.column("text"))
            total = np.bincount(owner, ratio[buckets], minlength=batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(total), batch.column("noise")], ["doc_id", "log_ratio", "noise"])

    return run
