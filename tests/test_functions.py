import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripweave.functions.calendar import date_label, day_of_week_sunday0, week_start_sunday
from tripweave.functions.points import point_latitude, point_longitude, point_status
from tripweave.functions.times import parse_trip_time, time_status

POINTS = [
    ("POINT (14.5 50.0)", 14.5, 50.0, "ok"),
    ("POINT(11.5 2)", 11.5, 2.0, "ok"),
    ("  point  (  -0.25   1e2 )  ", -0.25, 100.0, "ok"),
    ("POINT (1.5E-3 +2)", 0.0015, 2.0, "ok"),
    ("POINT (x y)", None, None, "malformed"),
    ("POINT EMPTY", None, None, "malformed"),
    ("POINT (NaN 41.3)", None, None, "malformed"),
    ("POINT (23.7,38.0)", None, None, "malformed"),
    ("14.5 50.0", None, None, "malformed"),
    ("POINT (1. 2)", None, None, "malformed"),
    ("POINT (1 2 3)", None, None, "malformed"),
    ("", None, None, "missing"),
    ("   ", None, None, "missing"),
    (None, None, None, "missing"),
]


def test_point_parsing(spark):
    df = spark.createDataFrame([(p,) for p, *_ in POINTS], "p string")
    got = df.select(
        "p", point_longitude(F.col("p")).alias("lon"), point_latitude(F.col("p")).alias("lat"),
        point_status(F.col("p")).alias("s"),
    ).collect()
    by_text = {r["p"]: (r["lon"], r["lat"], r["s"]) for r in got}
    for text, lon, lat, status in POINTS:
        assert by_text[text] == (lon, lat, status), text


def test_point_law_matches_slice_and_split(spark):
    """On well-formed text: drop 'POINT (' and ')', split once at the space."""
    texts = ["POINT (14.4973794438195 50.00136875782316)", "POINT (-123.1370 49.3323)", "POINT (7 45)"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    rows = df.select("p", point_longitude(F.col("p")).alias("lon"), point_latitude(F.col("p")).alias("lat")).collect()
    for r in rows:
        lon, lat = r["p"][7:-1].split(" ", 1)
        assert (r["lon"], r["lat"]) == (float(lon), float(lat))


TIMES = [
    ("28-05-18 09:03", dt.datetime(2018, 5, 28, 9, 3), "ok"),
    (" 06-05-18 10:00 ", dt.datetime(2018, 5, 6, 10, 0), "ok"),
    ("2021-03-07 10:00:00", dt.datetime(2021, 3, 7, 10, 0), "ok"),
    ("01-01-99 10:00", dt.datetime(2099, 1, 1, 10, 0), "ok"),
    ("31-02-21 10:00", None, "malformed"),
    ("5-1-23 10:00", None, "malformed"),
    ("12/01/2023 10:00", None, "malformed"),
    ("2023-01-05T25:00", None, "malformed"),
    ("24-01-23 24:00", None, "malformed"),
    ("yesterday", None, "malformed"),
    ("", None, "missing"),
    ("  ", None, "missing"),
    (None, None, "missing"),
]


def test_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TIMES], "t string")
    got = df.select("t", parse_trip_time(F.col("t")).alias("ts"), time_status(F.col("t")).alias("s")).collect()
    by_text = {r["t"]: (r["ts"], r["s"]) for r in got}
    for text, ts, status in TIMES:
        assert by_text[text] == (ts, status), text


@pytest.mark.parametrize("zone", ["Europe/Prague", "America/New_York", "UTC", "+05:30"])
def test_time_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["25-03-18 02:30", "10-03-24 02:30", "2018-10-28 02:30:00", "31-02-21 10:00"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(parse_trip_time(F.col("t"))).collect()]
        assert got == [
            dt.datetime(2018, 3, 25, 2, 30), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2018, 10, 28, 2, 30), None,
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_custom_formats_in_order(spark):
    df = spark.createDataFrame([("2023/01/05 07:00",), ("05-01-23 07:00",)], "t string")
    got = df.select(parse_trip_time(F.col("t"), ["yyyy/MM/dd HH:mm"]).alias("ts")).collect()
    assert [r["ts"] for r in got] == [dt.datetime(2023, 1, 5, 7, 0), None]
    with pytest.raises(ValueError):
        parse_trip_time(F.col("t"), [])


def test_sunday_weeks_cross_year_end(spark):
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2023, 3, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(
        "d", day_of_week_sunday0(F.col("d")).alias("w"), week_start_sunday(F.col("d")).alias("s"),
        date_label(week_start_sunday(F.col("d"))).alias("label"),
    ).collect()
    expect = {
        dt.date(2023, 12, 31): (0, dt.date(2023, 12, 31), "2023/12/31"),
        dt.date(2024, 1, 1): (1, dt.date(2023, 12, 31), "2023/12/31"),
        dt.date(2024, 1, 6): (6, dt.date(2023, 12, 31), "2023/12/31"),
        dt.date(2024, 1, 7): (0, dt.date(2024, 1, 7), "2024/01/07"),
        dt.date(2023, 3, 1): (3, dt.date(2023, 2, 26), "2023/02/26"),
    }
    for r in got:
        assert (r["w"], r["s"], r["label"]) == expect[r["d"]]



def test_time_parsing_with_default_session_zone(spark):
    """A session that never set spark.sql.session.timeZone uses the JVM zone."""
    spark.conf.unset("spark.sql.session.timeZone")
    try:
        df = spark.createDataFrame([("28-05-18 09:03",), ("bad",)], "t string")
        got = [r[0] for r in df.select(parse_trip_time(F.col("t"))).collect()]
        assert got == [dt.datetime(2018, 5, 28, 9, 3), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_overflowing_exponent_reads_as_infinity(spark):
    df = spark.createDataFrame([("POINT (1e999 -1e-999)",)], "p string")
    row = df.select(point_longitude(F.col("p")).alias("lon"), point_latitude(F.col("p")).alias("lat")).first()
    assert row["lon"] == float("inf") and row["lat"] == 0.0


def test_canonical_region_matches_python(spark):
    import os
    import unicodedata

    from tripweave.functions.text import canonical_region

    # Made-up names covering decomposed accents, dotted capital I, final sigma,
    # sharp s, no-break and ideographic spaces.
    names = ["Ve\u0301lrune", "V\u00c9LRUNE", " \u0130stanbul ", "\u039f\u0394\u039f\u03a3", "Stra\u00dfe",
             "\u00a0Nordhavn \u00d8st\u3000", "A\u030angstro\u0308m", "\tSant'Orvena\n", ""]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "trips.parquet")
    real = [r[0] for r in spark.read.parquet(folder).select("region").distinct().collect()]
    df = spark.createDataFrame([(n,) for n in names + real], "r string")
    for row in df.select("r", canonical_region(F.col("r")).alias("c")).collect():
        want = None if row["r"] is None else unicodedata.normalize("NFC", row["r"]).strip().lower()
        assert row["c"] == want, repr(row["r"])


def test_whitespace_set_is_unicode_white_space():
    from tripweave.functions.text import UNICODE_WHITESPACE

    assert sorted(UNICODE_WHITESPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())
