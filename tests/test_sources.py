import datetime as dt
import math
import os
import uuid

import pytest

from tests.conftest import make_trips
from tripweave.sources import  tables

T0 = dt.datetime(2023, 1, 5, 7, 30)

# Made-up trips with nulls, blanks around names, an empty string, an
# apostrophe, non-ASCII text, a repeated row and awkward doubles.
TRIPS = [
    ("Velmora", 47.1, 8.5, 47.2, 8.6, T0, "metro_hop"),
    ("Velmora", 47.1, 8.5, 47.2, 8.6, T0, "metro_hop"),
    (" Velmora ", 0.1 + 0.2, -1e-7, 1e21, -0.0, T0, "metro_hop"),
    ("Sant'Orvena", None, 7.7, 45.1, 7.8, None, None),
    (None, 45.0, 7.0, 45.0, 7.0, dt.datetime(2022, 12, 31, 23, 59), "pedal_grid"),
    ("", 1.0, 2.0, 3.0, 4.0, T0, "x,y \"quoted\""),
    ("Şirinköy", 41.0, 28.9, 41.1, 29.0, T0, "bus_tracker"),
]


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_append_creates_and_keeps_duplicates(spark, workdir):
    trips = make_trips(spark, TRIPS)
    target = f"{workdir}/trips"
    tables.append_trips(trips, target)
    tables.append_trips(trips, target)
    back = tables.read_trips_table(spark, target)
    assert back.schema == trips.schema
    assert as_set(back) == sorted(as_set(trips) * 2, key=repr)


def test_bounded_files_laws(spark, workdir):
    trips = make_trips(spark, TRIPS * 5)
    tables.write_bounded_files(trips, f"{workdir}/out", 4)
    counts = [r["file_rows"] for r in tables.file_row_counts(spark, f"{workdir}/out").collect()]
    assert all(1 <= c <= 4 for c in counts) and sum(counts) == trips.count()
    assert as_set(tables.read_trips_table(spark, f"{workdir}/out")) == as_set(trips)


def test_versioned_report_readers_see_only_published_versions(spark, workdir):
    from tripweave.plans.reports import materialize_weekly_reports
    from tripweave.sources.versioned import latest_version, read_latest

    trips = make_trips(spark, TRIPS)
    root = f"{workdir}/weekly"
    first = as_set(materialize_weekly_reports(spark, trips, root))
    older = latest_version(spark, root)
    second = as_set(materialize_weekly_reports(spark, trips.union(trips), root))
    assert first and second and latest_version(spark, root) != older
    # A version still being written (no commit marker yet) is not visible.
    os.makedirs(f"{root}/version=9999999999999-unfinished")
    assert as_set(read_latest(spark, root)) == second
