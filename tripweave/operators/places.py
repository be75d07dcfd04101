"""Where trips start and end: grid cells, recurring flows, pickup zones, and trip
ends stored with latitude and longitude exchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.calendar import trip_date
from tripweave.schema import STORED_COLUMNS
from tripweave.sources.tables import side_table

ENDS = ("origin", "destination")
ZONE_SCHEMA = (
    "lat_cell long, long_cell long, cells long, trips long, "
    "min_lat double, max_lat double, min_long double, max_long double"
)


def grid_cell(degrees: str, per_degree: int) -> Column:
    """Number of the grid cell that holds a coordinate, counted from 0 degrees."""
    return F.floor(F.col(degrees) * F.lit(float(per_degree))).cast("bigint")


def on_earth(end: str) -> Column:
    """Both coordinates of a trip end are given and possible; NaN is neither."""
    return F.col(f"{end}_lat").between(-90.0, 90.0) & F.col(f"{end}_long").between(-180.0, 180.0)


def similar_trip_groups(trips: DataFrame, per_degree: int = 10) -> DataFrame:
    """Trips by origin cell, destination cell and hour of day, with the distinct days
    on which the group travelled. Trips without a time or a usable end are left out."""
    cells = [grid_cell(f"{e}_{axis}", per_degree).alias(f"{e}_{axis}_cell") for e in ENDS for axis in ("lat", "long")]
    names = [f"{e}_{axis}_cell" for e in ENDS for axis in ("lat", "long")]
    usable = trips.where(F.col("datetime").isNotNull() & on_earth("origin") & on_earth("destination"))
    per_day = usable.groupBy(*cells, F.hour("datetime").alias("hour"), trip_date(F.col("datetime")).alias("date"))
    per_day = per_day.agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(*names, "hour").agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("days"))


def pickup_zones(trips: DataFrame, per_degree: int = 20, one_in: int = 10_000) -> DataFrame:
    """Connected areas of cells where at least one in ``one_in`` trips starts.

    Cells that share an edge belong together. A zone is named by its first cell and has
    the box around its cells. There are never more than ``one_in`` such cells, whatever
    the number of trips, so they are joined into zones on the driver.
    """
    starts = trips.where(on_earth("origin"))
    fewest = -(-starts.count() // one_in)
    cells = starts.groupBy(
        grid_cell("origin_lat", per_degree).alias("lat"), grid_cell("origin_long", per_degree).alias("long")
    ).agg(F.count(F.lit(1)).alias("trips"))
    dense = {(r["lat"], r["long"]): r["trips"] for r in cells.where(F.col("trips") >= fewest).collect()}
    rows = []
    for zone in _connected(set(dense)):
        lats, longs = zip(*zone, strict=True)
        box = (min(lats), max(lats) + 1, min(longs), max(longs) + 1)
        rows.append((*min(zone), len(zone), sum(dense[c] for c in zone), *(edge / per_degree for edge in box)))
    return trips.sparkSession.createDataFrame(rows, ZONE_SCHEMA)


def _connected(cells: set[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The cells in groups linked by shared edges."""
    left, zones = set(cells), []
    while left:
        zone = [left.pop()]
        for lat, long in zone:  # grows while it is read
            near = {(lat - 1, long), (lat + 1, long), (lat, long - 1), (lat, long + 1)} & left
            left -= near
            zone += near
        zones.append(zone)
    return zones


def lower_medians(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of each key group, the smaller middle one of an even number.

    Each step finds the span that holds the median and looks only into that one next:
    hundredths, then hundred-thousandths, then single values. What a step orders for one
    group are counts of spans, so a group of any size is never sorted. ``values`` has no
    nulls and is read once for each step. Returns the keys and ``median``.
    """
    spans = [F.floor(F.col(value) * 100), F.floor(F.col(value) * 100_000), F.col(value)]
    ordered, whole = Window.partitionBy(*keys).orderBy("span"), Window.partitionBy(*keys)
    rest = values.select(*keys, value)
    rank: Column = F.floor((F.sum("n").over(whole) + 1) / 2)
    for step, span in enumerate(spans):
        counts = rest.groupBy(*keys, *(["rank"] if step else []), span.alias("span")).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumns({"rank": F.col("rank") if step else rank, "upto": F.sum("n").over(ordered)})
        before = F.col("upto") - F.col("n")
        found = counts.where((F.col("upto") >= F.col("rank")) & (before < F.col("rank")))
        found = found.select(*keys, (F.col("rank") - before).alias("rank"), F.col("span").alias("in_span"))
        if step < len(spans) - 1:
            rest = values.select(*keys, value).join(side_table(found, "medians"), list(keys)).where(span == F.col("in_span"))
    return found.select(*keys, F.col("in_span").alias("median"))


def region_centres(trips: DataFrame) -> DataFrame:
    """Median latitude and longitude of all trip ends of each region: region, lat, long."""
    ends = F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(f"{e}_{axis}").alias("degrees")) for e in ENDS for axis in ("lat", "long")])
    values = trips.where("region is not null").select("region", F.inline(ends)).where(
        F.col("degrees").isNotNull() & ~F.isnan("degrees")
    )
    medians = lower_medians(values, ["region", "axis"], "degrees")
    return medians.groupBy("region").agg(*[F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a) for a in ("lat", "long")])


def repair_swapped_ends(trips: DataFrame, reach: float = 1.0) -> DataFrame:
    """All trips, with latitude and longitude exchanged in ends that were stored the wrong way round.

    An end is swapped when it lies more than ``reach`` degrees from its region's centre on
    either axis, but within reach on both once exchanged. Adds ``origin_swapped`` and
    ``destination_swapped``. Ends with a null or NaN and trips without a region stay as
    they are.
    """
    centres = side_table(region_centres(trips), "centres").select(F.col("region").alias("_region"), "lat", "long")
    joined = trips.select(*STORED_COLUMNS).join(centres, F.col("region") == F.col("_region"), "left")

    def near(degrees: str, centre: str) -> Column:
        return F.abs(F.col(degrees) - F.col(centre)) <= F.lit(float(reach))

    swapped = {}
    for end in ENDS:
        lat, long = f"{end}_lat", f"{end}_long"
        numbers = ~F.isnan(lat) & ~F.isnan(long)
        wrong = numbers & ~(near(lat, "lat") & near(long, "long")) & near(long, "lat") & near(lat, "long")
        swapped[end] = F.coalesce(wrong, F.lit(False))
    flagged = joined.withColumns({f"{end}_swapped": wrong for end, wrong in swapped.items()})
    columns = {c: F.col(c) for c in STORED_COLUMNS}
    for end in ENDS:
        lat, long = f"{end}_lat", f"{end}_long"
        columns[lat] = F.when(F.col(f"{end}_swapped"), F.col(long)).otherwise(F.col(lat))
        columns[long] = F.when(F.col(f"{end}_swapped"), F.col(lat)).otherwise(F.col(long))
    return flagged.select(*[c.alias(name) for name, c in columns.items()], *[f"{end}_swapped" for end in ENDS])
