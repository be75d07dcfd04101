"""Past answers to weekly-report requests, from what each store held at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.calendar import date_label, trip_date
from tripweave.operators.landing import first_notifications
from tripweave.operators.normalize import normalize_trips
from tripweave.operators.ranges import weekly_counts_in_ranges
from tripweave.operators.requests import BOX_COLUMNS, filter_ranges, request_filters
from tripweave.session import new_shared_dir
from tripweave.sources.tables import write_new_table


def replay_weekly_requests(requests: DataFrame, events: DataFrame, landed: DataFrame) -> DataFrame:
    """The weekly rows each valid request was answered with: request_id, start_of_week, average_trips.

    A store holds the trips of a file from its first notification on. The store and the
    latest arrival that a request could see are bounds like those of its box, so the
    trips it read are counted directly.
    """
    spark = requests.sparkSession
    arrival = F.unix_micros("arrival").alias("arrival")
    files = first_notifications(events).select("file_name", (F.col("target") == "lite").cast("int").alias("local"), arrival)
    trips = normalize_trips(landed, keep=["file_name"]).join(files, "file_name")
    trips = trips.select(trip_date(F.col("datetime")).alias("date"), "region", *BOX_COLUMNS, "local", "arrival")
    trips = write_new_table(trips, new_shared_dir(spark, "arrived"))

    local = F.coalesce(F.col("backend") == "lite", F.lit(True)).cast("int")
    asked = request_filters(requests, keep=["requested_at", "backend"]).where("valid").select(
        F.monotonically_increasing_id().alias("id"),
        "request_id",
        *filter_ranges(),
        local.alias("local_lo"),
        local.alias("local_hi"),
        F.lit(None).cast("long").alias("arrival_lo"),
        F.unix_micros("requested_at").alias("arrival_hi"),
    )
    asked = write_new_table(asked, new_shared_dir(spark, "asked"))
    weekly = weekly_counts_in_ranges(trips, asked, [*BOX_COLUMNS, "local", "arrival"])
    # Trips without a time are no trips of a day.
    average = F.when(F.col("start_of_week").isNull(), 0.0).otherwise(F.round(F.col("rows") / F.col("days"), 2))
    return asked.select("id", "request_id").join(weekly, "id").select(
        "request_id", date_label(F.col("start_of_week")).alias("start_of_week"), average.alias("average_trips")
    )
