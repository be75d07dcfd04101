import collections
import datetime as dt
import json
import unicodedata

import pytest

from tests.conftest import make_trips, tables_dir
from tripweave.operators import requests, suggestions
from tripweave.operators.filters import BoundingBox, filter_bbox
from tripweave.operators.weekly import weekly_average
from tripweave.plans import jobs
from tripweave.schema import WEEKLY_REQUEST_SCHEMA

T0 = dt.datetime(2023, 1, 2, 8, 0)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2023, 1, 1), *r) for i, r in enumerate(rows)], WEEKLY_REQUEST_SCHEMA
    )


def test_classification(spark):
    req = _requests(
        spark,
        [
            ("lite", "A", None, None, None, None),
            (None, None, 1.0, 2.0, 3.0, 4.0),
            ("aws", "A", 1.0, 2.0, 3.0, 4.0),
            ("Lite", None, None, None, None, None),
            ("lite", "A", 1.0, None, None, None),
            ("lite", "", None, None, None, None),
            ("lite", "null", None, None, None, None),
        ],
    )
    got = [tuple(r) for r in requests.classify_requests(req).orderBy("request_id").collect()]
    assert got == [
        (1, "region", 0, True, True),
        (2, "box", 4, True, True),
        (3, "region_box", 4, True, False),
        (4, "no_filter", 0, False, False),
        (5, "partial_box", 1, False, True),
        (6, "region", 0, True, True),
        (7, "region", 0, True, True),
    ]


def test_batch_answers_equal_one_by_one(spark):
    """The grid join gives what filtering the trips for each request gives."""
    trips = jobs.read_trips(spark, tables_dir("sf0.01"))
    req = jobs.read_requests(spark, tables_dir("sf0.01"))
    batch = {}
    for r in requests.weekly_report_requests(req, trips).collect():
        batch.setdefault(r["request_id"], set()).add((r["start_of_week"], r["average_trips"]))
    for r in req.collect():
        try:
            box = BoundingBox.from_corners(r["lat1"], r["long1"], r["lat2"], r["long2"])
        except ValueError:
            assert r["request_id"] not in batch
            continue
        if r["region"] is None and box is None:
            assert r["request_id"] not in batch
            continue
        one = {tuple(x) for x in weekly_average(trips, region=r["region"], box=box, ordered=False).collect()}
        assert batch.get(r["request_id"], set()) == one, r["request_id"]


def test_boxes_of_any_size_and_edges(spark):
    trips = make_trips(
        spark,
        [
            ("A", 10.0, 20.0, 10.0, 20.0, T0, "s"),
            ("A", 10.0, 20.0, 11.0, 21.0, T0, "s"),
            ("A", -80.0, -170.0, 80.0, 170.0, T0, "s"),
            ("A", 10.0, 20.0, None, 20.0, T0, "s"),
        ],
    )
    req = _requests(
        spark,
        [
            (None, None, 10.0, 20.0, 10.0, 20.0),  # a point-sized box, edges included
            (None, None, -90.0, -180.0, 90.0, 180.0),  # the whole world
            ("lite", "A", 11.0, 21.0, 10.0, 20.0),  # corners reversed
        ],
    )
    got = {tuple(r) for r in requests.request_trip_matches(req, trips).collect()}
    assert got == {(1, 1, 1, 1), (2, 3, 3, 1), (3, 2, 2, 1)}


def test_responses(spark):
    trips = jobs.read_trips(spark, tables_dir("odd"))
    req = jobs.read_requests(spark, tables_dir("odd"))
    rows = {r["request_id"]: r for r in requests.weekly_request_responses(req, trips).collect()}
    kinds = {r["request_id"]: r["kind"] for r in requests.classify_requests(req).collect()}
    assert set(rows) == set(kinds)
    for rid, row in rows.items():
        if kinds[rid] in ("no_filter", "partial_box"):
            assert row["status"] == "error" and row["weekly"] is None
            assert row["error"] == kinds[rid].replace("_", " ")
        else:
            keys = list(json.loads(row["weekly"]))
            dated = [k for k in keys if k != "null"]
            assert dated == sorted(dated, reverse=True) and ("null" not in keys or keys[-1] == "null")


def test_corner_far_out_of_range_answers_like_the_single_report(spark):
    """A box to a corner far outside the globe (made up for the test) holds what it holds."""
    trips = jobs.read_trips(spark, tables_dir("sf0.001"))
    req = _requests(spark, [(None, None, -1e13, -1e13, 1e13, 1e13), (None, None, 0.0, 0.0, 1e13, 500.0)])
    got = {r["request_id"]: r["matched"] for r in requests.request_trip_matches(req, trips).collect()}
    whole = [BoundingBox(-1e13, -1e13, 1e13, 1e13), BoundingBox(0.0, 0.0, 1e13, 500.0)]
    assert got == {k + 1: filter_bbox(trips, box).count() for k, box in enumerate(whole)}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggested(asked, known):
    form = lambda t: unicodedata.normalize("NFC", t).strip().lower()
    out = set()
    for text, n in asked.items():
        if text not in known:
            distance, _, region = min((_edits(form(text), form(r)), -trips, r) for r, trips in known.items())
            out.add((text, n, distance, region if 3 * distance <= len(form(text)) else None))
    return out


@pytest.mark.parametrize("block", [suggestions.BLOCK, 2])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggested_regions_equal_all_comparisons(spark, scale, block, monkeypatch):
    monkeypatch.setattr(suggestions, "BLOCK", block)
    counts = [
        collections.Counter(r["region"] for r in spark.read.parquet(f"{tables_dir(scale)}/{t}.parquet").select("region").collect() if r["region"] is not None)
        for t in ("weekly_requests", "trips")
    ]
    got = [tuple(r) for r in jobs.suggest_requested_regions(spark, tables_dir(scale)).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == _suggested(*counts)


def test_suggested_regions_of_made_up_texts(spark):
    asked = ["Zürich", "Zu\u0308rich ", "zurich", "Bsael", "Xy", "", None, "Bern", "zurich"]
    trips = make_trips(spark, [(r, None, None, None, None, None, None) for r in ["Zürich", "Basel", "basel", "basel", "Bern", None]])
    req = _requests(spark, [("lite", r, None, None, None, None) for r in asked])
    got = {r["requested"]: tuple(r)[1:] for r in suggestions.suggest_requested_regions(req, trips).collect()}
    assert got == {"Zu\u0308rich ": (1, 0, "Zürich"), "zurich": (2, 1, "Zürich"), "Bsael": (1, 2, None), "Xy": (1, 4, None), "": (1, 4, None)}
    none = suggestions.suggest_requested_regions(req, trips.limit(0)).collect()
    assert len(none) == 7 and all(r["distance"] is None and r["suggestion"] is None for r in none)
