"""Generated inputs checked against straightforward Python versions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripweave.functions.points import point_latitude, point_longitude, point_status

BLANKS = st.text(alphabet=" \t", max_size=2)
NUMBER = st.builds(
    lambda sign, whole, frac, exp: f"{sign}{whole}{frac}{exp}",
    st.sampled_from(["", "-", "+"]),
    st.integers(0, 999).map(str),
    st.sampled_from(["", ".5", ".25", ".", ".0001"]),
    st.sampled_from(["", "e3", "E-2", "e", "e+1"]),
)
POINTS = st.one_of(
    st.builds(
        lambda b1, word, b2, b3, x, sep, y, b4, b5: f"{b1}{word}{b2}({b3}{x}{sep}{y}{b4}){b5}",
        BLANKS, st.sampled_from(["POINT", "point", "Point", "POINTS", ""]), BLANKS, BLANKS, NUMBER,
        st.sampled_from([" ", "  ", ",", ", ", "\t", ""]), NUMBER, BLANKS, BLANKS,
    ),
    st.text(alphabet="POINT() .-0123456789e,xy", max_size=20),
)

_NUM = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def expected(text):
    """The same point rules written with Python's re module and float()."""
    if text is None or text.strip(" \t\n\r\f\v") == "":
        return None, None, "missing"
    m = re.fullmatch(rf"[ \t\n\r\f\v]*POINT[ \t\n\r\f\v]*\([ \t\n\r\f\v]*({_NUM})[ \t\n\r\f\v]+({_NUM})[ \t\n\r\f\v]*\)[ \t\n\r\f\v]*", text, re.IGNORECASE)
    if not m:
        return None, None, "malformed"
    return float(m.group(1)), float(m.group(2)), "ok"


@settings(max_examples=30, deadline=None)
@given(st.lists(POINTS, min_size=1, max_size=40))
def test_points_match_python_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = df.select(
        "p", point_longitude(F.col("p")).alias("x"), point_latitude(F.col("p")).alias("y"),
        point_status(F.col("p")).alias("s"),
    ).collect()
    for r in got:
        assert (r["x"], r["y"], r["s"]) == expected(r["p"]), r["p"]


def expected_time(text):
    """Day-first two-digit fields (years 2000-2099), else ISO, with Python's datetime."""
    import datetime as dt

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"(\d\d)-(\d\d)-(\d\d) (\d\d):(\d\d)", t, re.ASCII)
    if m:
        d, mo, y, h, mi = map(int, m.groups())
        parts = (2000 + y, mo, d, h, mi, 0)
    else:
        m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", t, re.ASCII)
        if not m:
            return None
        parts = tuple(map(int, m.groups()))
    try:
        return dt.datetime(*parts)
    except ValueError:
        return None


TWO = st.integers(0, 99).map(lambda v: f"{v:02d}")
TIMES = st.one_of(
    st.builds(lambda d, m, y, h, mi, pad: f"{pad}{d}-{m}-{y} {h}:{mi}{pad}", TWO, TWO, TWO, TWO, TWO, BLANKS),
    st.builds(
        lambda y, m, d, h, mi, s: f"{y}-{m}-{d} {h}:{mi}:{s}",
        st.integers(1, 9999).map(lambda v: f"{v:04d}"), TWO, TWO, TWO, TWO, TWO,
    ),
    st.text(alphabet="0123456789-: /T", max_size=19),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=40))
def test_times_match_python_reading(spark, texts):
    from tripweave.functions.times import parse_trip_time

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_trip_time(F.col("t")).alias("ts")).collect():
        assert r["ts"] == expected_time(r["t"]), r["t"]


def brute_force_weekly(rows, region, box):
    """Weekly averages computed row by row in Python."""
    import datetime as dt
    from collections import defaultdict

    lat_lo, lat_hi = sorted((box[0], box[2])) if box else (None, None)
    long_lo, long_hi = sorted((box[1], box[3])) if box else (None, None)
    per_day = defaultdict(int)
    null_week = False
    for reg, olat, olong, dlat, dlong, when, _ in rows:
        if region is not None and reg != region:
            continue
        if box is not None:
            coords = (olat, olong, dlat, dlong)
            if any(c is None for c in coords):
                continue
            if not (lat_lo <= olat <= lat_hi and lat_lo <= dlat <= lat_hi):
                continue
            if not (long_lo <= olong <= long_hi and long_lo <= dlong <= long_hi):
                continue
        if when is None:
            null_week = True
        else:
            per_day[when.date()] += 1
    weeks = defaultdict(list)
    for day, n in per_day.items():
        start = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        weeks[start.strftime("%Y/%m/%d")].append(n)
    out = {(w, round(sum(v) / len(v), 2)) for w, v in weeks.items()}
    if null_week:
        out.add((None, 0.0))
    return out


def _trip_rows():
    import datetime as dt

    when = st.one_of(
        st.none(),
        st.datetimes(min_value=dt.datetime(2022, 12, 20), max_value=dt.datetime(2023, 1, 20)).map(
            lambda t: t.replace(second=0, microsecond=0)
        ),
    )
    coord = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 1.5, 2.0]))
    row = st.tuples(st.sampled_from(["A", "B", "a", None]), coord, coord, coord, coord, when, st.just("s"))
    return st.lists(row, min_size=1, max_size=60).map(lambda rs: rs + rs[:3])


@settings(max_examples=25, deadline=None)
@given(
    _trip_rows(),
    st.sampled_from(["A", "a", None]),
    st.one_of(st.none(), st.tuples(*[st.sampled_from([0.0, 0.5, 1.0, 2.0])] * 4)),
)
def test_weekly_average_matches_brute_force(spark, rows, region, box):
    from tripweave.operators.filters import BoundingBox
    from tripweave.operators.weekly import weekly_average
    from tripweave.schema import STORED_SCHEMA

    if region is None and box is None:
        region = "A"
    trips = spark.createDataFrame(rows, STORED_SCHEMA)
    got = weekly_average(trips, region=region, box=BoundingBox(*box) if box else None, ordered=False)
    assert {tuple(r) for r in got.collect()} == brute_force_weekly(rows, region, box)
