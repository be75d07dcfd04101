"""The stored trips table (Parquet) and table writers.

Layout: a folder of Parquet files, append-only. Every load writes into its own
new sub-folder ``load=<id>``; its last step creates the marker file ``_LOADED`` there.
Readers skip load folders without the marker, so a load becomes visible all at
once, and one that failed at any step is never seen.
Readers use the declared schema and select the stored columns by name, so any
partition columns on disk (such as ``load``) are ignored.

Files are sorted within each write task by region and time, which keeps
Parquet min/max statistics tight for region and time filters without a global
sort (no extra shuffle on the write path).

One writer per table at a time: plain Parquet appends are not transactional
across concurrent jobs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.schema import STORED_COLUMNS, STORED_SCHEMA
from tripweave.session import new_shared_dir
from tripweave.sources import fs

# Side tables of at most so many rows are broadcast in joins.
BROADCAST_ROWS = 200_000

LOADED = "_LOADED"
_LOAD = "load="


def new_load_id() -> str:
    """Sortable, unique load id: UTC milliseconds then a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def read_trips_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a stored trips table, stored columns and types, stored order.

    Folders without loads (a table written by other means) are read as they are.
    """
    paths = [path]
    children = [] if fs.is_file(spark, path) else fs.list_children(spark, path)
    if any(name.startswith(_LOAD) for name in children):
        root = path.rstrip("/")
        shown = [name for name in children if name[0] not in "._"]
        paths = [f"{root}/{n}" for n in shown if not n.startswith(_LOAD) or fs.exists(spark, f"{root}/{n}/{LOADED}")]
        if not paths:
            return spark.createDataFrame([], STORED_SCHEMA)
    return (
        spark.read.schema(STORED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
        .select(*STORED_COLUMNS)
    )


def append_trips(trips: DataFrame, path: str, load_id: str | None = None) -> str:
    """Append trips as one new load folder (creating the table if absent).

    Duplicates are kept: appending the same rows twice stores them twice.
    Returns the folder written.
    """
    target = write_load(trips.select(*STORED_COLUMNS), path, load_id)
    finish_load(trips.sparkSession, target)
    return target


def write_load(trips: DataFrame, path: str, load_id: str | None = None) -> str:
    """Write a load folder that readers do not see before ``finish_load``."""
    target = f"{path.rstrip('/')}/{_LOAD}{load_id or new_load_id()}"
    trips.sortWithinPartitions("region", "datetime").write.mode("errorifexists").parquet(target)
    return target


def finish_load(spark: SparkSession, target: str) -> None:
    """Make a written load part of its table."""
    fs.create_marker(spark, f"{target}/{LOADED}")


def write_bounded_files(df: DataFrame, path: str, max_rows: int, rebalance_by: str | None = None) -> None:
    """Write files holding at most ``max_rows`` rows each.

    ``rebalance`` (optionally by a column) lets adaptive execution even out
    partition sizes, and ``maxRecordsPerFile`` rolls a new file whenever a task
    reaches the cap, so the cap holds whatever the partition sizes are.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    hinted = df.hint("rebalance", rebalance_by) if rebalance_by else df.hint("rebalance")
    hinted.write.option("maxRecordsPerFile", max_rows).mode("errorifexists").parquet(path)


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per data file of a Parquet folder (observed, read back)."""
    return (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("file_rows"))
    )


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_table(df: DataFrame, name: str) -> DataFrame:
    """A table to look values up in: written once, counted, and broadcast only if small."""
    table = write_new_table(df, new_shared_dir(df.sparkSession, name))
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def read_trips_tables(spark: SparkSession, *paths: str) -> DataFrame:
    """Several stored trips tables read as one, for example the batch-loaded
    table and the folder a streaming ingest writes to (which must stay apart,
    since Spark reads a stream's folder through its commit log)."""
    if not paths:
        raise ValueError("at least one table path is required")
    frames = [read_trips_table(spark, p) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
