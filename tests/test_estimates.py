import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripweave.operators import approx, forecast, rankings
from tripweave.operators.weekly import daily_counts, weekly_from_daily
from tripweave.plans import jobs


def test_heavy_hitters_within_error_bound(spark):
    trips = jobs.read_trips(spark, tables_dir("sf0.01")).repartition(8)
    n = trips.count()
    exact = {r["region"]: r["frequency"] for r in rankings.region_frequency(trips).collect()}
    for eps, k in ((0.001, 10), (0.05, 5)):
        got = approx.approx_top_regions(trips, k, eps).collect()
        assert len(got) <= k
        for r in got:
            assert abs(r["est_frequency"] - exact[r["region"]]) <= eps * n
        fk = sorted(exact.values(), reverse=True)[k - 1]
        must = {reg for reg, f in exact.items() if f > fk + 2 * eps * n}
        assert must <= {r["region"] for r in got}


def test_heavy_hitters_keep_null_as_a_value(spark):
    df = spark.createDataFrame([(None,)] * 50 + [("a",)] * 30 + [(str(i),) for i in range(40)], "region string")
    got = {r["region"]: r["est_frequency"] for r in approx.approx_top_regions(df, 2, eps=0.05).collect()}
    assert abs(got[None] - 50) <= 0.05 * 120 and abs(got["a"] - 30) <= 0.05 * 120


def test_distinct_regions_within_ten_percent(spark):
    trips = jobs.read_trips(spark, tables_dir("sf0.01"))
    exact = {
        r["datasource"]: r["n"]
        for r in trips.groupBy("datasource").agg(F.count_distinct("region").alias("n")).collect()
    }
    for r in approx.approx_distinct_regions_per_datasource(trips).collect():
        assert abs(r["est_regions"] - exact[r["datasource"]]) <= 0.1 * exact[r["datasource"]]


def test_daily_quantiles_rank_bounds(spark):
    trips = jobs.read_trips(spark, tables_dir("sf0.01"))
    daily = daily_counts(trips.where(F.col("region").isNotNull()), ["region"], keep_null_day=False)
    counts = {}
    for r in daily.collect():
        counts.setdefault(r["region"], []).append(r["trips"])
    for r in approx.approx_daily_count_quantiles(trips).collect():
        values = sorted(counts[r["region"]])
        n = len(values)
        assert r["days"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            # Some position of v in the sorted list lies within the allowed ranks.
            assert below <= (q + 0.01) * n + 1 and at_most >= (q - 0.01) * n


def test_forecast_extends_a_linear_history_exactly(spark):
    import datetime as dt

    rows = []
    # Made-up region: week w has (w + 1) trips on each of two days.
    for w in range(6):
        for day in (1, 2):
            d = dt.datetime(2023, 1, 1) + dt.timedelta(days=7 * w + day)
            rows += [("R", 1.0, 1.0, 1.0, 1.0, d, "s")] * (w + 1)
    trips = spark.createDataFrame(rows, jobs.read_trips(spark, tables_dir("sf0.001")).schema)
    got = [tuple(r) for r in forecast.weekly_trip_forecast(trips, horizon=2).orderBy("start_of_week").collect()]
    assert got == [("R", "2023/02/12", 7.0, 6), ("R", "2023/02/19", 8.0, 6)]


def test_forecast_matches_least_squares_on_real_history(spark):
    trips = jobs.read_trips(spark, tables_dir("sf0.01"))
    weekly = weekly_from_daily(
        daily_counts(trips.where(F.col("region") == "Velmora"), keep_null_day=False), week_format=None
    ).orderBy("start_of_week").collect()
    y = np.array([r["average_trips"] for r in weekly])
    x = np.arange(len(y))
    slope, intercept = np.polyfit(x, y, 1)
    want = round(max(intercept + slope * len(y), 0.0), 2)
    got = forecast.weekly_trip_forecast(trips.where(F.col("region") == "Velmora"), horizon=1).first()
    assert abs(got["forecast_trips"] - want) <= 0.011


def test_forecast_weeks_follow_the_last_week_of_all_regions(spark):
    trips = jobs.read_trips(spark, tables_dir("sf0.01"))
    last = trips.agg(F.date_format(F.max(F.date_trunc("day", "datetime")), "yyyy/MM/dd")).first()[0]
    got = forecast.weekly_trip_forecast(trips, horizon=2).groupBy("region").agg(F.min("start_of_week").alias("w")).collect()
    assert len({r["w"] for r in got}) == 1 and got[0]["w"] > last


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_is_about_as_good_as_repeating_the_last_week(spark, scale):
    trips = jobs.read_trips(spark, tables_dir(scale))
    rows = forecast.weekly_forecast_accuracy(trips).collect()
    tested = sorted({r["start_of_week"] for r in rows})
    weekly = jobs.weekly_avg_all_regions(spark, tables_dir(scale)).where(F.col("start_of_week") < tested[0])
    last = {r["region"]: r["last"] for r in weekly.groupBy("region").agg(F.max_by("average_trips", "start_of_week").alias("last")).collect()}
    assert len(tested) == 4 and all(r["forecast"] >= 0 for r in rows)
    assert sum(abs(r["forecast"] - r["actual"]) for r in rows) <= 1.25 * sum(abs(last[r["region"]] - r["actual"]) for r in rows)
    assert forecast.weekly_forecast_accuracy(trips.limit(0)).count() == 0
