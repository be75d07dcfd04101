"""Versioned tables: replace a table as a whole, atomically for readers.

Each write goes to a new folder ``<root>/version=<id>`` (ids sort by time).
Spark's file commit protocol writes the ``_SUCCESS`` marker only after every
task's output has been moved into place, so a version counts as published once
its marker exists. Readers open the newest published version: they see the old
report or the new one, never a mix. Old versions are left for the caller's
retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.sources import fs
from tripweave.sources.tables import new_load_id

_PREFIX = "version="


def publish_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write a new version of the table; returns its folder."""
    target = f"{root.rstrip('/')}/{_PREFIX}{version or new_load_id()}"
    df.write.mode("overwrite").parquet(target)
    return target


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None."""
    root = root.rstrip("/")
    versions = [n for n in fs.list_children(spark, root) if n.startswith(_PREFIX)]
    for name in sorted(versions, reverse=True):
        if fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest published version of a versioned table."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
