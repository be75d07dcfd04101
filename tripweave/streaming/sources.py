"""Streaming inputs: tables read as streams of appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.schema import LANDED_SCHEMA, RAW_SCHEMA, STORED_COLUMNS, STORED_SCHEMA
from tripweave.sources import fs

LANDING_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    # Landing folders nest files by date (incoming/yyyy/MM/dd/name.csv).
    "recursiveFileLookup": "true",
}


def _file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file given by its path
    (its folder, filtered to that file name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_trips_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored trips read as a stream: every Parquet file appended to ``path``
    becomes input exactly once (tracked by the query's checkpoint)."""
    return _file_stream(spark, STORED_SCHEMA, path, max_files_per_trigger).select(*STORED_COLUMNS)


def stream_landed_rows(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows kept as Parquet (file_name, line_no and the five text
    fields) read as a stream."""
    return _file_stream(spark, LANDED_SCHEMA, path, max_files_per_trigger).select(*LANDED_SCHEMA.fieldNames())


def stream_landing_csv(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip CSV files arriving in a landing folder, with the declared all-text
    schema; Spark checks each file's header against it."""
    reader = spark.readStream.schema(RAW_SCHEMA).options(**LANDING_CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing_dir)
