import datetime as dt

from tripweave.operators import rankings
from tests.conftest import make_trips


def test_top_regions_tie_break_and_stalest_freshest(edge_trips):
    top = [tuple(r) for r in rankings.top_regions(edge_trips, 2).collect()]
    assert top == [("A", 6), ("B", 2)]
    assert rankings.top_regions_source(edge_trips, "stalest").first()["datasource"] == "s3"
    assert rankings.top_regions_source(edge_trips, "freshest").first()["datasource"] == "s2"


def test_regions_for_source_includes_null(edge_trips):
    got = [r["region"] for r in rankings.regions_for_datasource(edge_trips, "s4").collect()]
    assert sorted(got, key=str) == [None, "O'Hare"]


def test_null_region_takes_a_slot_and_matches_nothing(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    trips = make_trips(
        spark,
        [(None, 1.0, 1.0, 1.0, 1.0, t, "a")] * 3 + [("X", 1.0, 1.0, 1.0, 1.0, t, "b")] * 2
        + [("Y", 1.0, 1.0, 1.0, 1.0, t, "c")],
    )
    top = [tuple(r) for r in rankings.top_regions(trips, 2).collect()]
    assert top == [(None, 3), ("X", 2)]
    assert rankings.join_top_regions(trips).count() == 2


def test_source_with_all_null_times_is_stalest(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    trips = make_trips(spark, [("X", 1.0, 1.0, 1.0, 1.0, t, "a"), ("X", 1.0, 1.0, 1.0, 1.0, None, "b")])
    assert rankings.first_datasource_by_latest(trips).first()["datasource"] == "b"
    assert rankings.top_regions_source(trips, "freshest").first()["datasource"] == "a"
    ranked = {r["datasource"]: r["rank_stalest"] for r in rankings.datasource_latest_in_top_regions(trips).collect()}
    assert ranked == {"b": 1, "a": 2}


def test_empty_input_gives_no_row(spark):
    empty = make_trips(spark, [])
    assert rankings.first_datasource_by_latest(empty).count() == 0
    assert rankings.top_regions_source(empty, "stalest").count() == 0


def test_datasource_gaps(spark):
    from tripweave.operators.quality import datasource_gaps

    days = [1, 2, 5, 6, 10]
    trips = make_trips(
        spark,
        [("X", 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, d, 9, 0), "a") for d in days]
        + [("X", 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 3, 9, 0), None), ("X", 1.0, 1.0, 1.0, 1.0, None, "a")],
    )
    got = sorted(tuple(r) for r in datasource_gaps(trips).collect())
    assert got == [("a", dt.date(2024, 1, 3), dt.date(2024, 1, 4), 2), ("a", dt.date(2024, 1, 7), dt.date(2024, 1, 9), 3)]
    assert [tuple(r)[3] for r in datasource_gaps(trips, min_days=3).collect()] == [3]
