"""Small-memory estimates: heavy-hitter regions, distinct regions per source,
daily-count quantiles.

Heavy hitters come from Spark's ``approx_top_k`` aggregate, whose sketch keeps a fixed
number of values. That number is set from the wanted error: an estimate is off by
at most ``eps`` times the number of rows, so the k largest estimates hold every
region whose true count exceeds the k-th largest one by more than ``2 * eps * N``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most values that the sketch may track.
MOST_TRACKED = 1_000_000


def approx_top_regions(trips: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """At most k regions with the largest estimated trip counts, busiest first;
    a null region is a value. Columns: region, est_frequency."""
    if not 0 < eps < 1 or k < 1:
        raise ValueError("eps must be in (0, 1) and k positive")
    tracked = max(k, math.ceil(4 / eps))
    if tracked > MOST_TRACKED:
        raise ValueError(f"eps {eps} needs {tracked} tracked values; at most {MOST_TRACKED} are possible")
    top = trips.agg(F.expr(f"approx_top_k(region, {k}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
    return top.select(F.col("t.item").alias("region"), F.col("t.count").cast("bigint").alias("est_frequency")).orderBy(
        F.col("est_frequency").desc(), F.col("region").asc_nulls_last()
    )


def approx_distinct_regions_per_datasource(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null regions per data source."""
    return trips.groupBy("datasource").agg(
        F.approx_count_distinct("region", rsd=rsd).cast("double").alias("est_regions")
    )


def approx_daily_count_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each region's daily trip counts.

    The (region, day) aggregate is small; ``percentile_approx`` then keeps a
    bounded sketch per region (rank error at most 1/accuracy).
    """
    daily = (
        trips.where(F.col("region").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("region", F.to_date("datetime").alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    q = F.percentile_approx("trips", [0.5, 0.9], accuracy)
    return daily.groupBy("region").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "region",
        "days",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )
