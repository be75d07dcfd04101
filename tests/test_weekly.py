import json

import pytest
from pyspark.sql import functions as F

from tripweave.operators.filters import BoundingBox, filter_bbox, filter_region
from tripweave.operators.weekly import daily_counts, weekly_average, weekly_json
from tripweave.plans.reports import weekly_report_any_source


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_region_weeks_with_null_week(edge_trips):
    got = rows(weekly_average(edge_trips, region="A"))
    assert got == [("2024/01/07", 1.33), ("2023/12/31", 1.0), (None, 0.0)]


def test_apostrophe_region_is_plain_text(edge_trips):
    assert rows(weekly_average(edge_trips, region="O'Hare")) == [("2024/01/21", 1.0), ("2024/01/14", 1.0)]
    assert rows(weekly_average(edge_trips, region="x' OR '1'='1")) == []


def test_no_match_gives_no_rows_and_empty_json(edge_trips):
    assert rows(weekly_average(edge_trips, region="a")) == []
    assert weekly_json(weekly_average(edge_trips, region="a", ordered=False)).first()["weekly"] == "{}"


def test_box_weeks(edge_trips):
    box = BoundingBox(10, 9, 20, 11)
    assert rows(weekly_average(edge_trips, box=box)) == [("2024/01/07", 2.0), ("2023/12/31", 1.0), (None, 0.0)]
    assert rows(weekly_average(edge_trips, box=BoundingBox(41, -88, 42, -87))) == [("2024/01/14", 1.0)]


def test_region_and_box(edge_trips):
    got = rows(weekly_average(edge_trips, region="A", box=BoundingBox(10, 9, 20, 11)))
    assert got == [("2024/01/07", 1.5), ("2023/12/31", 1.0), (None, 0.0)]


def test_corner_order_does_not_matter(edge_trips):
    a = rows(weekly_average(edge_trips, box=BoundingBox(10, 9, 20, 11)))
    b = rows(weekly_average(edge_trips, box=BoundingBox(20, 11, 10, 9)))
    c = rows(weekly_average(edge_trips, box=BoundingBox(10, 11, 20, 9)))
    assert a == b == c


def test_region_box_law(edge_trips):
    box = BoundingBox(10, 9, 20, 11)
    both = rows(weekly_average(edge_trips, region="A", box=box))
    assert both == rows(weekly_average(filter_bbox(edge_trips, box), region="A"))
    assert both == rows(weekly_average(filter_region(edge_trips, "A"), box=box))


def test_json_map_order_and_null_key(edge_trips):
    text = weekly_json(weekly_average(edge_trips, region="A", ordered=False)).first()["weekly"]
    assert list(json.loads(text).items()) == [("2024/01/07", 1.33), ("2023/12/31", 1.0), ("null", 0.0)]


def test_daily_counts_sum_to_dated_rows(edge_trips):
    daily = daily_counts(edge_trips, keep_null_day=False)
    assert daily.agg(F.sum("trips")).first()[0] == edge_trips.where(F.col("datetime").isNotNull()).count()


def test_repartitioning_changes_nothing(edge_trips):
    a = sorted(rows(weekly_average(edge_trips, region="A", ordered=False)), key=str)
    b = sorted(rows(weekly_average(edge_trips.repartition(7), region="A", ordered=False)), key=str)
    assert a == b


def test_any_source_rejects_missing_or_partial_filters(spark, workdir):
    with pytest.raises(ValueError, match="no filter"):
        weekly_report_any_source(spark, workdir)
    with pytest.raises(ValueError, match="partial box"):
        weekly_report_any_source(spark, workdir, region="A", lat1=1.0, long1=2.0)
