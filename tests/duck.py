"""DuckDB over the test tables, and multiset comparison with Spark rows."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("trips", "raw_trips", "landing_files", "weekly_requests")


def duck_rows(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)
