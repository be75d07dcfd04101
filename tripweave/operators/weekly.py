"""Weekly average trips per active day.

For the selected trips, trips with a non-null time are counted per calendar day;
each day belongs to the week starting on the Sunday on or before it; a week's
figure is the mean of its daily counts over the days that had a trip (not the
weekly total, not divided by seven), rounded to two decimals. Trips without a
time form one more group, the null week, whose average is 0.0 because
``count(datetime)`` skips nulls. Weeks without trips produce no row.

Plan shape: the first aggregate groups by (keys, date); Spark runs it as a
partial aggregate in every scan task, so only one row per (key, day, task)
crosses the shuffle and a hot region or day cannot skew it. The week is derived
once per day after that aggregate, and the second aggregate works on at most
(#keys x #days) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.calendar import date_label, trip_date, week_start_sunday
from tripweave.operators.filters import BoundingBox, filter_trips

WEEK_LABEL_FORMAT = "yyyy/MM/dd"


def daily_counts(trips: DataFrame, keys: Sequence[str] = (), keep_null_day: bool = True) -> DataFrame:
    """Trips per (keys, calendar day) with the Sunday week start.

    Columns: keys..., date, start_of_week, trips. With ``keep_null_day`` the
    trips without a time form a row with null date and 0 trips (the source of
    the null week); otherwise only dated days are returned.
    """
    day = trips.select(*keys, trip_date(F.col("datetime")).alias("date"), "datetime")
    if not keep_null_day:
        day = day.where(F.col("date").isNotNull())
    return (
        day.groupBy(*keys, "date")
        .agg(F.count("datetime").alias("trips"))
        .select(*keys, "date", week_start_sunday(F.col("date")).alias("start_of_week"), "trips")
    )


def weekly_from_daily(
    daily: DataFrame, keys: Sequence[str] = (), week_format: str | None = WEEK_LABEL_FORMAT
) -> DataFrame:
    """Mean daily count per (keys, week), rounded to two decimals.

    ``week_format=None`` keeps the week as a date.
    """
    weekly = daily.groupBy(*keys, "start_of_week").agg(
        F.round(F.avg("trips"), 2).alias("average_trips")
    )
    week: Column = F.col("start_of_week")
    if week_format is not None:
        week = F.date_format(week, week_format)
    return weekly.select(*keys, week.alias("start_of_week"), "average_trips")


def region_days(trips: DataFrame) -> DataFrame:
    """Trips per non-null region and day: region, date, rows. Unlike averages, these
    counts of several tables or loads can be added up. Trips without a time have a null date."""
    day = trip_date(F.col("datetime")).alias("date")
    return trips.where(F.col("region").isNotNull()).groupBy("region", day).agg(F.count(F.lit(1)).alias("rows"))


def weekly_from_region_days(counts: DataFrame, *also: str) -> DataFrame:
    """The weekly report from added-up counts of region and day.

    ``also`` names further count columns to total for each week.
    """
    daily = counts.groupBy("region", "date").agg(*[F.sum(c).alias(c) for c in ("rows", *also)])
    trips = F.when(F.col("date").isNull(), 0).otherwise(F.col("rows"))
    weekly = daily.groupBy("region", week_start_sunday(F.col("date")).alias("week")).agg(
        F.round(F.avg(trips), 2).alias("average_trips"), *[F.sum(c).cast("bigint").alias(c) for c in also]
    )
    return weekly.select("region", date_label(F.col("week")).alias("start_of_week"), "average_trips", *also)


def weekly_average(
    trips: DataFrame,
    region: str | None = None,
    box: BoundingBox | None = None,
    keys: Sequence[str] = (),
    week_format: str | None = WEEK_LABEL_FORMAT,
    ordered: bool = True,
) -> DataFrame:
    """Weekly averages of the trips passing the given filters.

    With no keys the rows are ordered newest week first, the null week last.
    """
    selected = filter_trips(trips, region=region, box=box)
    weekly = weekly_from_daily(daily_counts(selected, keys), keys, week_format)
    if ordered:
        weekly = weekly.orderBy(*keys, F.col("start_of_week").desc_nulls_last())
    return weekly


def weekly_json(weekly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Week-keyed JSON object per key group: newest week first, null week last
    under the key "null", ``{}`` when there are no weeks.

    Each group holds at most one entry per week, so the collected list is small
    and bounded by the calendar, not by the data volume.
    """
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("start_of_week").alias("k"), F.col("average_trips").alias("v"))),
        asc=False,
    )
    labelled = F.transform(
        entries, lambda e: F.struct(F.coalesce(e["k"], F.lit("null")).alias("k"), e["v"].alias("v"))
    )
    grouped = weekly.groupBy(*keys) if keys else weekly.groupBy()
    return grouped.agg(F.to_json(F.map_from_entries(labelled)).alias("weekly"))


def calendar_fields(trips: DataFrame) -> DataFrame:
    """Per distinct non-null trip time: date, Sunday-0 weekday, week start, labels."""
    ts = F.col("datetime")
    d = trip_date(ts)
    return (
        trips.select("datetime")
        .where(ts.isNotNull())
        .distinct()
        .select(
            "datetime",
            d.alias("trip_date"),
            (F.dayofweek(d) - 1).alias("day_of_week"),
            week_start_sunday(d).alias("week_start"),
            date_label(d).alias("date_label"),
            date_label(week_start_sunday(d)).alias("week_label"),
        )
    )


def weekly_avg_canonical_region(trips: DataFrame) -> DataFrame:
    """Weekly averages per canonical region: spelling variants of a city count
    as one region. Trips without a region are left out.

    Trips are first counted per written region and day; only those few rows get
    their region's canonical form and are added up again.
    """
    from tripweave.functions.text import canonical_region

    daily = daily_counts(trips.where(F.col("region").isNotNull()), ["region"])
    merged = daily.groupBy(canonical_region(F.col("region")).alias("canonical_region"), "date", "start_of_week")
    return weekly_from_daily(merged.agg(F.sum("trips").alias("trips")), ["canonical_region"])


def datasource_weekly_share(trips: DataFrame) -> DataFrame:
    """Per region, Sunday week and data source: dated trips and the source's
    share of the region's dated trips that week (a fraction, unrounded).

    The window runs over (region, week) groups of the aggregate, which hold one
    row per data source.
    """
    from pyspark.sql import Window

    dated = trips.where(F.col("region").isNotNull() & F.col("datetime").isNotNull())
    per_day = dated.groupBy("region", "datasource", trip_date(F.col("datetime")).alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_week = per_day.groupBy("region", week_start_sunday(F.col("date")).alias("week"), "datasource").agg(
        F.sum("n").alias("trips")
    )
    total = F.sum("trips").over(Window.partitionBy("region", "week"))
    return per_week.select(
        "region",
        date_label(F.col("week")).alias("start_of_week"),
        "datasource",
        F.col("trips").cast("bigint").alias("trips"),
        (F.col("trips") / total).alias("share"),
    )


def top_regions_by_week(trips: DataFrame, k: int = 3) -> DataFrame:
    """The k regions with the most dated trips in every Sunday week, ranked
    1..k (ties to the smaller name, null region last)."""
    from pyspark.sql import Window

    dated = trips.where(F.col("datetime").isNotNull())
    per_day = dated.groupBy("region", trip_date(F.col("datetime")).alias("date")).agg(F.count(F.lit(1)).alias("n"))
    per_week = per_day.groupBy(week_start_sunday(F.col("date")).alias("week"), "region").agg(
        F.sum("n").cast("bigint").alias("trips")
    )
    order = Window.partitionBy("week").orderBy(F.col("trips").desc(), F.col("region").asc_nulls_last())
    ranked = per_week.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(date_label(F.col("week")).alias("start_of_week"), "rank", "region", "trips")


def month_first_errors(landed: DataFrame) -> DataFrame:
    """The weekly report of every region with day-first times read as month first, beside
    the right one: region, start_of_week, old_average, right_average.

    Only valid day-first times whose day could be a month change. An average is null
    where its report has no such row.
    """
    from tripweave.functions.times import parse_trip_time
    from tripweave.operators.normalize import normalize_trips

    trips = normalize_trips(landed.withColumn("written", F.col("datetime")), keep=["written"])
    misread = F.coalesce(parse_trip_time(F.col("written"), ["MM-dd-yy HH:mm"]), F.col("datetime"))
    old = trips.withColumn("datetime", F.when(F.col("datetime").isNotNull(), misread))
    reports = [
        weekly_from_region_days(region_days(t)).select(F.struct("region", "start_of_week").alias("key"), F.col("average_trips").alias(name))
        for t, name in ((old, "old_average"), (trips, "right_average"))
    ]
    both = reports[0].unionByName(reports[1], allowMissingColumns=True).groupBy("key")
    both = both.agg(F.max("old_average").alias("old_average"), F.max("right_average").alias("right_average"))
    return both.select("key.region", "key.start_of_week", "old_average", "right_average")
