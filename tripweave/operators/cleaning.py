"""A clean copy of the trips, and trips coarse enough to be published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.text import canonical_region
from tripweave.operators.places import ENDS, grid_cell, on_earth, repair_swapped_ends
from tripweave.schema import STORED_COLUMNS
from tripweave.session import new_shared_dir
from tripweave.sources.tables import side_table, write_new_table


def with_usual_spelling(trips: DataFrame) -> DataFrame:
    """Regions that differ only in case, blanks or Unicode form all take the spelling that
    most trips have, ties to the smaller one."""
    counts = trips.where("region is not null").groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("canonical", canonical_region(F.col("region")))
    usual = counts.groupBy("canonical").agg(F.min_by("region", F.struct(-F.col("n"), "region")).alias("usual"))
    names = side_table(counts.join(usual, "canonical").select(F.col("region").alias("written"), "usual"), "spellings")
    joined = trips.join(names, F.col("region") == F.col("written"), "left")
    return joined.withColumn("region", F.col("usual")).select(*STORED_COLUMNS)


def with_missing_regions(trips: DataFrame, per_degree: int = 20) -> DataFrame:
    """Trips without a region take the most frequent one of those that start in the same
    grid cell, ties to the smaller one; null stays where there is none."""
    cell = [grid_cell("origin_lat", per_degree), grid_cell("origin_long", per_degree)]
    known = trips.where(F.col("region").isNotNull() & on_earth("origin"))
    counts = known.groupBy(cell[0].alias("i"), cell[1].alias("j"), "region").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("i", "j").agg(F.min_by("region", F.struct(-F.col("n"), "region")).alias("usual"))
    place = [F.when(on_earth("origin"), c) for c in cell]
    missing = trips.where("region is null").withColumns({"at_i": place[0], "at_j": place[1]})
    filled = missing.join(side_table(usual, "cell-regions"), (F.col("at_i") == F.col("i")) & (F.col("at_j") == F.col("j")), "left")
    return trips.where("region is not null").unionByName(filled.withColumn("region", F.col("usual")).select(*STORED_COLUMNS))


def clean_trips(trips: DataFrame, reach: float = 1.0) -> DataFrame:
    """One spelling for each region, trip ends the right way round, missing regions filled
    in from trips that start near by, and every distinct row once."""
    repaired = repair_swapped_ends(with_usual_spelling(trips), reach).select(*STORED_COLUMNS)
    repaired = write_new_table(repaired, new_shared_dir(trips.sparkSession, "repaired"))
    return with_missing_regions(repaired).distinct()


def anonymous_trips(trips: DataFrame, fewest: int = 10) -> DataFrame:
    """Groups of at least ``fewest`` distinct trips with the same coarse places.

    Level 1 groups all trips by cells of a tenth of a degree and hour of day. Trips of
    smaller groups are grouped among themselves without the hour (level 2), then by cells
    of a whole degree (level 3); what is still in a smaller group is withheld. Each level
    adds up the groups of the one before, so trips are counted only once.
    """
    names = [f"{e}_{axis}_cell" for e in ENDS for axis in ("lat", "long")]
    cells = [grid_cell(name.removesuffix("_cell"), 10).alias(name) for name in names]
    usable = trips.where(F.col("datetime").isNotNull() & on_earth("origin") & on_earth("destination"))
    rest = usable.select(*STORED_COLUMNS).distinct().groupBy(*cells, F.hour("datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    published = []
    for level in (1, 2, 3):
        if level > 1:
            coarse = [(F.floor(F.col(n) / 10) if level == 3 else F.col(n)).alias(n) for n in names]
            rest = rest.groupBy(*coarse).agg(F.sum("trips").alias("trips")).withColumn("hour", F.lit(None).cast("int"))
        published.append(rest.where(F.col("trips") >= fewest).select(F.lit(level).alias("level"), *names, "hour", "trips"))
        rest = rest.where(F.col("trips") < fewest)
    return published[0].unionByName(published[1]).unionByName(published[2])
