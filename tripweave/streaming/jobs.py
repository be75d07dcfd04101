"""Structured Streaming jobs.

Every job keeps its progress (which input files were processed) and its
aggregation state in a checkpoint folder, so it can be stopped and restarted,
or lose executors, without skipping or double-counting input. ``trigger`` is
either ``"available_now"`` (process what has arrived, then stop) or a
processing-time interval such as ``"1 minute"`` for a continuously running job.
No watermark is used: late rows for any week or source still update the
result, at the price of state that grows with the number of keys (regions,
sources, days, files), which stays small next to the trips themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripweave.functions.calendar import week_start_sunday
from tripweave.functions.times import DEFAULT_TIME_FORMATS
from tripweave.operators.landing import file_region_counts
from tripweave.operators.normalize import normalize_trips, reread_lines
from tripweave.operators.weekly import weekly_from_daily
from tripweave.schema import STORED_COLUMNS
from tripweave.sources.tables import read_trips_table
from tripweave.streaming.changelog import changelog_writer, read_changelog


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _finish(query: StreamingQuery, trigger: str) -> StreamingQuery:
    if trigger == "available_now":
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest_landing_stream(
    source: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Normalize arriving trip files (lenient) into a Parquet trips folder.

    The target folder belongs to this stream alone: Spark's file sink keeps a
    log of committed files there, and batch appends to the same folder would
    be ignored by readers. Combine it with the batch table by union when
    reading.
    """
    normalized = normalize_trips(source, formats, "null")
    writer = (
        normalized.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", target_dir)
        .outputMode("append")
    )
    return _finish(_trigger(writer, trigger).start(), trigger)


def _run_changelog(agg: DataFrame, result_dir: str, checkpoint_dir: str, trigger: str) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(result_dir))
    )
    return _finish(_trigger(writer, trigger).start(), trigger)


def region_frequency_stream(
    trips: DataFrame, result_dir: str, checkpoint_dir: str, trigger: str = "available_now"
) -> StreamingQuery:
    """Running trip count per region."""
    agg = trips.groupBy("region").agg(F.count(F.lit(1)).alias("frequency"))
    return _run_changelog(agg, result_dir, checkpoint_dir, trigger)


def read_region_frequency(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_changelog(spark, result_dir, ["region"]).select("region", "frequency")


def datasource_latest_stream(
    trips: DataFrame, result_dir: str, checkpoint_dir: str, trigger: str = "available_now"
) -> StreamingQuery:
    """Running latest trip time per data source; late rows are never dropped."""
    agg = trips.groupBy("datasource").agg(F.max("datetime").alias("latest"))
    return _run_changelog(agg, result_dir, checkpoint_dir, trigger)


def read_datasource_latest(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_changelog(spark, result_dir, ["datasource"]).select("datasource", "latest")


def weekly_region_stream(
    trips: DataFrame, region: str, result_dir: str, checkpoint_dir: str, trigger: str = "available_now"
) -> StreamingQuery:
    """Running daily counts of one region; the weekly view is derived on read."""
    agg = (
        trips.where(F.col("region") == F.lit(region))
        .groupBy(F.to_date("datetime").alias("date"))
        .agg(F.count("datetime").alias("trips"))
    )
    return _run_changelog(agg, result_dir, checkpoint_dir, trigger)


def read_weekly_region(spark: SparkSession, result_dir: str) -> DataFrame:
    """Weekly averages (yyyy/MM/dd week, rounded mean over active days)."""
    daily = read_changelog(spark, result_dir, ["date"]).select(
        "date", week_start_sunday(F.col("date")).alias("start_of_week"), "trips"
    )
    return weekly_from_daily(daily)


def landing_report_stream(
    landed: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Running per-(file, region) rows, malformed rows and time range; the
    per-file report (with distinct regions) is derived on read."""
    return _run_changelog(file_region_counts(landed, formats), result_dir, checkpoint_dir, trigger)


def read_landing_report(spark: SparkSession, result_dir: str) -> DataFrame:
    per_region = read_changelog(spark, result_dir, ["file_name", "region"])
    return per_region.groupBy("file_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("malformed_rows").cast("bigint").alias("malformed_rows"),
        F.count("region").alias("regions"),
        F.min("earliest_trip").alias("earliest_trip"),
        F.max("latest_trip").alias("latest_trip"),
    )


def quarantine_stream(
    landed: DataFrame,
    trips_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Split arriving raw rows: well-formed rows are normalized and appended to
    ``trips_dir``; lines with a malformed point or time go to ``quarantine_dir``
    with the reason. Each batch writes to ``epoch=<id>`` folders with
    overwrite, so a replayed batch does not duplicate rows."""
    trips_root, quarantine_root = trips_dir.rstrip("/"), quarantine_dir.rstrip("/")

    def split(batch: DataFrame, epoch_id: int) -> None:
        # Each row is parsed once; a part lost with its executor is parsed again from the batch.
        lines = reread_lines(batch, formats).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = lines.where(F.col("reason").isNull()).select("trip.*")
            good.write.mode("overwrite").parquet(f"{trips_root}/epoch={epoch_id}")
            bad = lines.where(F.col("reason").isNotNull()).drop("trip")
            bad.write.mode("overwrite").parquet(f"{quarantine_root}/epoch={epoch_id}")
        finally:
            lines.unpersist()

    writer = landed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(split)
    return _finish(_trigger(writer, trigger).start(), trigger)


def read_quarantine(spark: SparkSession, quarantine_dir: str, schema=None) -> DataFrame:
    """Quarantined lines, one per (file_name, line_no) even when captured twice."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.option("basePath", quarantine_dir).parquet(f"{quarantine_dir.rstrip('/')}/epoch=*")
    return rows.drop("epoch").dropDuplicates(["file_name", "line_no"])


def read_stream_trips(spark: SparkSession, trips_dir: str) -> DataFrame:
    """Trips appended by a stream job, in stored columns."""
    return read_trips_table(spark, trips_dir).select(*STORED_COLUMNS)
