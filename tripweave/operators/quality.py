"""Data-quality views of the trips table: duplicates, nulls, spelling variants,
extents and activity summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.calendar import trip_date, week_start_sunday
from tripweave.functions.text import canonical_region
from tripweave.schema import STORED_COLUMNS


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.

    Grouping treats nulls as equal and compares doubles by value (Spark
    normalizes -0.0 and NaN in grouping keys). The partial aggregate collapses
    copies inside each scan task before the shuffle.
    """
    cols = list(STORED_COLUMNS)
    return (
        trips.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row once; region spellings are not normalized."""
    return trips.select(*STORED_COLUMNS).distinct()


def trip_null_profile(trips: DataFrame) -> DataFrame:
    """Null count per stored column and the total row count, in one scan.

    NaN doubles and empty strings are values, not nulls.
    """
    sums = [F.count_if(F.col(c).isNull()).alias(c) for c in STORED_COLUMNS]
    wide = trips.agg(F.count(F.lit(1)).alias("_total"), *sums)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in STORED_COLUMNS])
    )
    return wide.select(stacked.alias("s"), "_total").select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.nulls").alias("nulls"),
        F.col("_total").alias("total_rows"),
    )


def region_spelling_variants(trips: DataFrame) -> DataFrame:
    """Exact region values sharing a canonical form (NFC, stripped, lower-cased)
    with at least one other value, with their row counts.

    The trips are first reduced to one row per exact region value; the
    canonical form is then computed over that small aggregate only.
    """
    per_value = trips.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("trips")
    )
    canon = per_value.select(canonical_region(F.col("region")).alias("canonical"), "region", "trips")
    shared = canon.groupBy("canonical").agg(F.count(F.lit(1)).alias("_values")).where(
        F.col("_values") >= 2
    )
    return canon.join(shared.select("canonical"), "canonical", "left_semi").select(
        "canonical", "region", "trips"
    )


def region_bounding_boxes(trips: DataFrame) -> DataFrame:
    """Per non-null region: the box around all non-null trip ends, and its rows."""
    return (
        trips.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.least(F.min("origin_lat"), F.min("destination_lat")).alias("min_lat"),
            F.greatest(F.max("origin_lat"), F.max("destination_lat")).alias("max_lat"),
            F.least(F.min("origin_long"), F.min("destination_long")).alias("min_long"),
            F.greatest(F.max("origin_long"), F.max("destination_long")).alias("max_long"),
            F.count(F.lit(1)).alias("trips"),
        )
    )


def _activity(trips: DataFrame, key: str, other: str) -> DataFrame:
    """Per key: rows, distinct days and weeks, first/last trip, distinct other values.

    One scan: the trips are partially aggregated to (key, day, other) in every
    scan task, so the shuffle carries at most one row per key, day and partner
    value per task; the distinct counts then run over that small table.
    """
    day = trip_date(F.col("datetime"))
    base = trips.groupBy(key, day.alias("date"), other).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("datetime").alias("first_trip"),
        F.max("datetime").alias("last_trip"),
    )
    return base.groupBy(key).agg(
        F.sum("rows").alias("trips"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct(week_start_sunday(F.col("date"))).alias("active_weeks"),
        F.min("first_trip").alias("first_trip"),
        F.max("last_trip").alias("last_trip"),
        F.count_distinct(other).alias("_others"),
    )


def region_activity_summary(trips: DataFrame) -> DataFrame:
    """Per region: trips, active days and weeks, first and last trip, sources."""
    return _activity(trips, "region", "datasource").select(
        "region",
        F.col("trips").cast("bigint").alias("trips"),
        "active_days",
        "active_weeks",
        "first_trip",
        "last_trip",
        F.col("_others").alias("sources"),
    )


def datasource_activity_span(trips: DataFrame) -> DataFrame:
    """Per data source: trips, first and last trip, active days, regions."""
    return _activity(trips, "datasource", "region").select(
        "datasource",
        F.col("trips").cast("bigint").alias("trips"),
        "first_trip",
        "last_trip",
        "active_days",
        F.col("_others").alias("regions"),
    )


def datasource_gaps(trips: DataFrame, min_days: int = 1) -> DataFrame:
    """Runs of at least ``min_days`` days without any trip of a data source,
    between its first and last trip: datasource, gap_start, gap_end, gap_days.

    Each source's active days are reduced to one row per day first; the window
    that pairs every active day with the next runs per source over those days,
    so a group holds at most one row per calendar day.
    """
    from pyspark.sql import Window

    days = (
        trips.where(F.col("datasource").isNotNull() & F.col("datetime").isNotNull())
        .select("datasource", trip_date(F.col("datetime")).alias("day"))
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("datasource").orderBy("day"))
    paired = days.select("datasource", "day", following.alias("next_day"))
    gap = F.datediff(F.col("next_day"), F.col("day")) - 1
    return paired.where(gap >= F.lit(min_days)).select(
        "datasource",
        F.date_add(F.col("day"), 1).alias("gap_start"),
        F.date_sub(F.col("next_day"), 1).alias("gap_end"),
        gap.cast("int").alias("gap_days"),
    )


def unusual_feed_days(trips: DataFrame, weeks: int = 5) -> DataFrame:
    """Days on which a data source delivered far fewer or more trips than on the same
    weekday of the weeks before: datasource, date, trips, usual.

    ``usual`` is the median of these weeks, and a day is unusual when it is off by more
    than three times the square root of ``usual`` + 1. Days without trips count as 0. A
    source is judged from ``weeks`` weeks after its first trip to the last day of any
    source. Windows run over one row for each source and day.
    """
    from pyspark.sql import Window

    dated = trips.where(F.col("datasource").isNotNull() & F.col("datetime").isNotNull())
    counts = dated.groupBy("datasource", trip_date(F.col("datetime")).alias("date")).agg(F.count(F.lit(1)).alias("trips"))
    spans = counts.groupBy("datasource").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    last = F.max("last").over(Window.partitionBy())
    calendar = spans.withColumn("last", last).select("datasource", "first", F.explode(F.sequence("first", "last")).alias("date"))
    days = calendar.join(counts, ["datasource", "date"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    source = Window.partitionBy("datasource").orderBy("date")
    before = F.sort_array(F.array(*[F.lag("trips", 7 * k).over(source) for k in range(1, weeks + 1)]))
    judged = days.withColumn("usual", F.get(before, F.lit(weeks // 2))).where(F.date_diff("date", "first") >= 7 * weeks)
    off = F.col("trips") - F.col("usual")
    return judged.where(off * off > 9 * (F.col("usual") + 1)).select("datasource", "date", "trips", "usual")
