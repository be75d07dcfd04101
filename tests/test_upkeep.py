"""Laws of the jobs that keep stored trips and reports in order, and odd rows.

All landed rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import make_trips
from tripweave.operators import places, uploads
from tripweave.operators.normalize import normalize_trips, quarantine_rows
from tripweave.plans import jobs
from tripweave.schema import LANDED_SCHEMA, LANDING_EVENT_SCHEMA
from tripweave.sources.store import Change, read_stored

POINT = "POINT (8 47)"


def landed(spark, *files):
    """Files given as name and trip times, one line for each time."""
    rows = [(name, k + 2, "A", POINT, POINT, time, "s") for name, times in files for k, time in enumerate(times)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def arrivals(spark, *names):
    rows = [(k, name, dt.datetime(2023, 1, 1 + k), None, "lite", "upload") for k, name in enumerate(names)]
    return spark.createDataFrame(rows, LANDING_EVENT_SCHEMA)


def report(df):
    return {(r["region"], r["start_of_week"]): r["average_trips"] for r in df.collect()}


def test_equal_fingerprints_are_not_taken_for_equal_files(spark):
    """With a hash that is the same for all lines only the comparison line by line tells files apart."""
    rows = landed(spark, ("a", ["1", "2"]), ("b", ["1", "3"]), ("c", ["1", "2"]), ("d", ["1", "3"]), ("e", ["4", "4"]))
    events = arrivals(spark, "c", "d")
    for line_hash in (F.xxhash64, lambda *_: F.lit(7).cast("long")):
        found = {r["file_name"]: r["original"] for r in uploads.original_uploads(rows, events, line_hash).collect()}
        assert found == {"a": "c", "b": "d", "c": "c", "d": "d", "e": "e"}


def test_empty_fields_and_repeated_captures_make_no_difference(spark):
    rows = [("a", 2, None, POINT, POINT, "", "s"), ("a", 2, None, POINT, POINT, "", "s"), ("b", 2, "", POINT, POINT, None, "s")]
    found = uploads.original_uploads(spark.createDataFrame(rows, LANDED_SCHEMA), arrivals(spark)).collect()
    assert sorted(tuple(r) for r in found) == [("a", "a", 1), ("b", "a", 1)]


def test_unpublished_changes_are_not_seen(spark, workdir):
    one = spark.range(1)
    change = Change(spark, workdir)
    change.add("t", one)
    change.publish()
    Change(spark, workdir).replace("t", spark.range(5))
    assert read_stored(spark, workdir, "t", "id long").count() == 1
    assert read_stored(spark, workdir, "other", "id long").count() == 0


def test_lower_medians_equal_sorting(spark):
    rows = [("a", float(v)) for v in (3, 1, 2, 2.0000001, 2.0000002, -1e300)] + [("b", 5.5)] + [("c", -0.001 * k) for k in range(999)]
    found = places.lower_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    groups = {k: sorted(v for g, v in rows if g == k) for k in "abc"}
    assert {r["k"]: r["median"] for r in found} == {k: v[(len(v) - 1) // 2] for k, v in groups.items()}


def test_zones_join_at_edges_only(spark):
    at = dt.datetime(2023, 1, 1)
    cells = [(0, 0), (0, 1), (1, 1), (2, 2), (-1, -1)]
    trips = make_trips(spark, [("A", i / 20 + 0.01, j / 20 + 0.01, 0.0, 0.0, at, "s") for i, j in cells] + [("A", 91.0, 0.0, 0.0, 0.0, at, "s"), (None, None, float("nan"), 0.0, 0.0, None, None)])
    zones = sorted(tuple(r)[:4] for r in places.pickup_zones(trips).collect())
    assert zones == [(-1, -1, 1, 1), (0, 0, 3, 3), (2, 2, 1, 1)]
    assert places.pickup_zones(trips.limit(0)).count() == 0
