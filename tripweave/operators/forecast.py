"""Weekly trip forecast per region.

For each region the weekly averages (trips per active day) of all its dated
weeks are fitted with an ordinary least-squares line over the
week index, using Spark's ``regr_slope`` / ``regr_intercept`` aggregates; the
line is read off at the ``horizon`` weeks after the last week of the whole table,
the same weeks for every region, and clipped at zero. A region with a single week forecasts that week's value. Everything runs
as aggregates over the (region, week) table, which is tiny next to the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.calendar import trip_date, week_start_sunday
from tripweave.operators.weekly import daily_counts, weekly_from_daily

# Weeks whose mean the regular forecast repeats.
LEVEL_WEEKS = 4


def weekly_trip_forecast(trips: DataFrame, horizon: int = 4, level_weeks: int | None = None) -> DataFrame:
    """Columns: region, start_of_week (yyyy/MM/dd), forecast_trips, fitted_weeks.

    With ``level_weeks`` the forecast is the mean of the region's last so many weeks
    instead of its trend; where feeds come and go, the trend of old weeks misleads.
    """
    if horizon < 1:
        raise ValueError("horizon must be positive")
    daily = daily_counts(trips.where(F.col("region").isNotNull()), ["region"], keep_null_day=False)
    weekly = weekly_from_daily(daily, ["region"], week_format=None)
    week_index = (F.datediff(F.col("start_of_week"), F.lit("1970-01-04").cast("date")) / 7).cast("int")
    weekly = weekly.withColumn("x", week_index)
    if level_weeks:
        latest = F.max("x").over(Window.partitionBy("region"))
        weekly = weekly.withColumn("latest", latest).where(F.col("x") > F.col("latest") - level_weeks)
    fit = weekly.groupBy("region").agg(
        F.regr_slope("average_trips", "x").alias("slope"),
        F.regr_intercept("average_trips", "x").alias("intercept"),
        F.avg("average_trips").alias("mean"),
        F.max("x").alias("last_x"),
        F.count(F.lit(1)).alias("fitted_weeks"),
    )
    # One row per region is left, so the last week of all is a window over few rows.
    fit = fit.withColumn("last_x", F.max("last_x").over(Window.partitionBy()))
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x_next = F.col("last_x") + F.col("step")
    line = F.col("mean") if level_weeks else F.coalesce(F.col("intercept") + F.col("slope") * x_next, F.col("mean"))
    week_date = F.date_add(F.lit("1970-01-04").cast("date"), (x_next * 7).cast("int"))
    return ahead.select(
        "region",
        F.date_format(week_date, "yyyy/MM/dd").alias("start_of_week"),
        F.round(F.greatest(line, F.lit(0.0)), 2).alias("forecast_trips"),
        F.col("fitted_weeks").cast("int").alias("fitted_weeks"),
    )


def weekly_forecast_accuracy(trips: DataFrame, weeks: int = 4) -> DataFrame:
    """What the forecast would have said for the last ``weeks`` weeks, made from the trips
    before them alone, beside what came: region, start_of_week, forecast, actual."""
    sunday = week_start_sunday(trip_date(F.col("datetime")))
    latest = trips.select(F.max(sunday)).first()[0]
    tested = F.date_sub(F.lit(latest).cast("date"), 7 * (weeks - 1))
    before = trips.where(sunday < tested)
    known = before.select(F.max(sunday)).first()[0]
    ahead = weekly_trip_forecast(before, (latest - known).days // 7 if known else weeks, LEVEL_WEEKS)
    daily = daily_counts(trips.where(F.col("region").isNotNull() & (sunday >= tested)), ["region"], keep_null_day=False)
    actual = weekly_from_daily(daily, ["region"])
    return actual.join(ahead, ["region", "start_of_week"]).select(
        "region", "start_of_week", F.col("forecast_trips").alias("forecast"), F.col("average_trips").alias("actual")
    )
