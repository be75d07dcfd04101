import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweave.operators import ranges

NAN = float("nan")


@pytest.mark.parametrize("block", [ranges.BLOCK_ROWS, 7])
def test_counts_equal_those_of_a_join(spark, block, monkeypatch):
    """Made-up rows and ranges with nulls, NaN, repeated values and empty ranges."""
    monkeypatch.setattr(ranges, "BLOCK_ROWS", block)
    monkeypatch.setattr(ranges, "TASK_ROWS", 50)
    rng = random.Random(4)
    number = lambda: rng.choice([None, NAN, -0.0, 0.0, 1.0, 2.5, rng.uniform(0, 3), float("inf")])
    days = [None, dt.date(1969, 5, 1), dt.date(2023, 1, 1), dt.date(2023, 1, 2)]
    rows = [(rng.choice(days), rng.choice(["A", "B", "", None]), number(), number()) for _ in range(300)]
    asked = [(k, rng.choice(["A", "", "none", None, None]), number(), number(), number(), number()) for k in range(150)]
    rows = spark.createDataFrame(rows, "date date, region string, x double, y double")
    asked = spark.createDataFrame(asked, "id long, region string, x_lo double, x_hi double, y_lo double, y_hi double")
    rows.createOrReplaceTempView("range_rows")
    asked.createOrReplaceTempView("ranges_asked")
    want = spark.sql(
        """SELECT id, date, count(*) FROM range_rows r JOIN ranges_asked a
        ON (a.region IS NULL OR r.region = a.region)
        AND (x_lo IS NULL OR x >= x_lo) AND (x_hi IS NULL OR x <= x_hi)
        AND (y_lo IS NULL OR y >= y_lo) AND (y_hi IS NULL OR y <= y_hi) GROUP BY id, date"""
    )
    got = ranges.daily_counts_in_ranges(rows, asked, ["x", "y"])
    assert sorted(map(str, got.collect())) == sorted(str(r).replace("count(1)", "rows") for r in want.collect())
    weekly = """SELECT id, date_sub(date, dayofweek(date) - 1) AS start_of_week, count(*) AS rows, count(DISTINCT date) AS days
        FROM range_rows r JOIN ranges_asked a ON (a.region IS NULL OR r.region = a.region)
        AND (x_lo IS NULL OR x >= x_lo) AND (x_hi IS NULL OR x <= x_hi)
        AND (y_lo IS NULL OR y >= y_lo) AND (y_hi IS NULL OR y <= y_hi) GROUP BY ALL"""
    weeks = ranges.weekly_counts_in_ranges(rows, asked, ["x", "y"]).withColumn("days", F.when(F.col("start_of_week").isNull(), 0).otherwise(F.col("days")))
    assert sorted(map(tuple, weeks.collect()), key=str) == sorted(map(tuple, spark.sql(weekly).collect()), key=str)
    for counts in (ranges.daily_counts_in_ranges, ranges.weekly_counts_in_ranges):
        assert counts(rows.limit(0), asked, ["x", "y"]).count() == 0
        assert counts(rows, asked.limit(0), ["x", "y"]).count() == 0


def test_ranges_reach_only_the_parts_that_may_hold_their_rows(spark):
    cuts = np.arange(1.0, 100.0)
    asked = [(5.2, 6.1), (7.0, 7.0), (None, 3.5), (98.5, None), (None, None), (NAN, NAN), (-5.0, 0.0)]
    asked = spark.createDataFrame(asked, "low double, high double").coalesce(1)
    got = [tuple(r) for r in asked.select(*ranges._reach(cuts, "low", "high")).collect()]
    assert got == [(5, 6), (6, 7), (0, 3), (98, 99), (0, 99), (99, 99), (0, 0)]


def test_parts_of_rows_are_found_without_a_loop_over_an_array(spark):
    cuts = np.array([1.0, 2.0, 2.0, 3.5, 8.0, NAN])
    rows = spark.createDataFrame([(v,) for v in (None, NAN, -1.0, 1.0, 2.0, 3.0, 8.0, 9.0)], "x double").coalesce(1)
    got = ranges._placed(rows, cuts, "x").select("first", "last")
    assert got.collect() == rows.select(*[c.alias(n) for c, n in zip(ranges._reach(cuts, "x", "x"), ("first", "last"), strict=True)]).collect()
    assert "lambda" not in got._jdf.queryExecution().toString()


def test_rows_and_ranges_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranges, "TASK_ROWS", 10)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    rows = spark.range(200).selectExpr("date'2023-01-01' AS date", "'A' AS region", "double(id) AS x")
    asked = spark.range(20).selectExpr("id", "'A' AS region", "id * 10.0D AS x_lo", "id * 10.0D + 9 AS x_hi")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = ranges.daily_counts_in_ranges(rows, asked, ["x"]).select("id", "rows").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got)) == [(k, 10) for k in range(20)]


def test_tasks_bring_a_week_together_as_one_row(spark):
    rows = spark.range(700).selectExpr("date_add(date'2023-01-01', int(id % 7)) AS date", "'A' AS region", "double(id) AS x")
    asked = spark.range(20).selectExpr("id", "'A' AS region", "0D AS x_lo", "id * 7.0D + 6 AS x_hi")
    found = ranges._found(rows, asked, ["x"], ranges._by_week, "id long, start_of_week date, rows long, days int")
    assert sorted((r.id, r.rows, r.days) for r in found.collect()) == [(k, 7 * k + 7, 127) for k in range(20)]
