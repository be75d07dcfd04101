"""Region and data-source rankings.

Every ranking breaks ties by name ascending in code-point order (Spark compares
strings by their UTF-8 bytes, which is code-point order), null names last, so
results are deterministic. Top-k uses ``orderBy(...).limit(k)``, which Spark
plans as ``TakeOrderedAndProject``: each task keeps only its k best rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PICKS = ("stalest", "freshest")


def region_frequency(trips: DataFrame) -> DataFrame:
    """Rows per exact region value; null is its own group."""
    return trips.groupBy("region").agg(F.count(F.lit(1)).alias("frequency"))


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The k regions with the most rows, busiest first."""
    return region_frequency(trips).orderBy(
        F.col("frequency").desc(), F.col("region").asc_nulls_last()
    ).limit(k)


def join_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Trips of the k busiest regions, via a broadcast left-semi join.

    The broadcast side holds at most k rows, so its size is bounded by the
    parameter, not by the data. A null region in the top k matches nothing.
    """
    top = top_regions(trips, k).select("region")
    return trips.join(F.broadcast(top), on="region", how="left_semi")


def datasource_latest(trips: DataFrame) -> DataFrame:
    """Latest trip time per data source (null source its own group)."""
    return trips.groupBy("datasource").agg(F.max("datetime").alias("latest"))


def _pick_order(pick: str):
    if pick == "stalest":
        return [F.col("latest").asc_nulls_first(), F.col("datasource").asc_nulls_last()]
    if pick == "freshest":
        return [F.col("latest").desc_nulls_last(), F.col("datasource").asc_nulls_last()]
    raise ValueError(f"pick must be one of {PICKS}, got {pick!r}")


def first_datasource_by_latest(trips: DataFrame, pick: str = "stalest") -> DataFrame:
    """The source that went quiet first (stalest) or reported last (freshest)."""
    return datasource_latest(trips).orderBy(*_pick_order(pick)).limit(1)


def top_regions_source(trips: DataFrame, pick: str = "stalest", k: int = 2) -> DataFrame:
    """Among trips of the k busiest regions, the single source picked by its latest trip."""
    return first_datasource_by_latest(join_top_regions(trips, k), pick).select("datasource")


def datasource_latest_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Every source in the k busiest regions with latest trip, trip count and
    stalest-first rank.

    The rank window has no partition key: it runs over one row per data source,
    an aggregate whose size is the number of feeds.
    """
    per_source = join_top_regions(trips, k).groupBy("datasource").agg(
        F.max("datetime").alias("latest"), F.count(F.lit(1)).alias("trips")
    )
    order = Window.orderBy(*_pick_order("stalest"))
    return per_source.select(
        "datasource", "latest", "trips", F.row_number().over(order).alias("rank_stalest")
    )


def datasource_latest_per_region(trips: DataFrame) -> DataFrame:
    """Trips and latest trip per (region, datasource) pair, nulls as values."""
    return trips.groupBy("region", "datasource").agg(
        F.count(F.lit(1)).alias("trips"), F.max("datetime").alias("latest")
    )


def regions_for_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Distinct region values (null included) among one source's trips."""
    return trips.where(F.col("datasource") == F.lit(datasource)).select("region").distinct()


def distinct_regions(trips: DataFrame) -> DataFrame:
    """Every distinct exact region value, null included."""
    return trips.select("region").distinct()


def regions_per_datasource(trips: DataFrame) -> DataFrame:
    """Per non-null source: sorted distinct non-null regions and whether a null
    region occurs. Distinct (source, region) pairs are formed first, so each
    collected list holds at most one entry per region."""
    pairs = trips.where(F.col("datasource").isNotNull()).select("datasource", "region").distinct()
    return pairs.groupBy("datasource").agg(
        F.array_sort(F.collect_list("region")).alias("regions"),
        F.max(F.col("region").isNull()).alias("has_null_region"),
    )
