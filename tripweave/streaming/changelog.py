"""Changelog sink for running aggregates.

Streaming aggregates run in ``update`` mode: each micro-batch emits only the
keys whose value changed. ``foreachBatch`` writes those rows to
``<root>/epoch=<batch id>`` with overwrite, so a batch replayed after a failure
rewrites the same folder instead of appending twice. The current result is, per
key, the row of the highest epoch. Writing is proportional to the changes, not
to the size of the result.

For long-running streams ``compact_changelog`` writes the current result as a
snapshot tagged with the highest epoch it covers, under
``<root>/_snapshots/version=<epoch>``. Readers then combine the newest snapshot
with the epochs after it only; older epoch folders are pruned by partition
value and never read. Snapshots are written with Spark's commit protocol, so a
snapshot counts only once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.sources import fs

_SNAPSHOTS = "_snapshots"
_VERSION = "version="


def changelog_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch to its epoch folder."""
    root = root.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id}")

    return write


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    base = f"{root}/{_SNAPSHOTS}"
    versions = [n for n in fs.list_children(spark, base) if n.startswith(_VERSION)]
    for name in sorted(versions, key=lambda n: int(n[len(_VERSION):]), reverse=True):
        if fs.exists(spark, f"{base}/{name}/_SUCCESS"):
            return int(name[len(_VERSION):]), f"{base}/{name}"
    return None


def read_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Latest row per key (null keys compare equal), from the newest snapshot
    and the epochs written after it."""
    root = root.rstrip("/")
    changes = spark.read.option("basePath", root).parquet(f"{root}/epoch=*")
    snapshot = _latest_snapshot(spark, root)
    if snapshot is not None:
        covered, path = snapshot
        base = spark.read.parquet(path).withColumn("epoch", F.lit(covered))
        changes = base.unionByName(changes.where(F.col("epoch") > covered))
    return _newest(changes, keys)


def _newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest epoch for each key, without its epoch."""
    columns = [c for c in changes.columns if c != "epoch"]
    row = F.struct(*[F.col(c) for c in columns])
    newest = changes.groupBy(*keys).agg(F.max_by(row, "epoch").alias("_row"))
    return newest.select(*[F.col("_row").getField(c).alias(c) for c in columns])


def compact_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> int:
    """Write the current result as a snapshot covering the epochs finished so far;
    returns the last one. Safe to run while the stream keeps writing: an epoch
    counts once its ``_SUCCESS`` marker exists, and no epoch after an unfinished
    one is covered, so those stay in the changelog and win over the snapshot."""
    root = root.rstrip("/")
    epochs = [int(n[len("epoch="):]) for n in fs.list_children(spark, root) if n.startswith("epoch=")]
    if not epochs:
        raise FileNotFoundError(f"no changelog epochs under {root}")
    finished = []
    for epoch in sorted(epochs):
        if not fs.exists(spark, f"{root}/epoch={epoch}/_SUCCESS"):
            break
        finished.append(epoch)
    snapshot = _latest_snapshot(spark, root)
    if not finished:
        if snapshot is None:
            raise FileNotFoundError(f"no finished changelog epochs under {root}")
        return snapshot[0]
    covered = finished[-1]
    changes = spark.read.option("basePath", root).parquet(f"{root}/epoch=*").where(F.col("epoch") <= covered)
    if snapshot is not None:
        done, path = snapshot
        if done >= covered:
            return done
        base = spark.read.parquet(path).withColumn("epoch", F.lit(done))
        changes = base.unionByName(changes.where(F.col("epoch") > done))
    current = _newest(changes, keys)
    current.write.mode("overwrite").parquet(f"{root}/{_SNAPSHOTS}/{_VERSION}{covered}")
    return covered
