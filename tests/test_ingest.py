import os
import uuid

import pytest
from tripweave.operators.normalize import normalize_trips
from tripweave.sources import fs


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_strict_normalize_fails_and_lenient_equals_strict_on_clean_input(spark):
    from tests.conftest import edge_raw

    raw = edge_raw(spark)
    assert as_set(normalize_trips(raw, on_error="fail")) == as_set(normalize_trips(raw))
    bad = raw.union(spark.createDataFrame([("A", "POINT (x y)", None, None, "s")], raw.schema))
    with pytest.raises(Exception, match="malformed origin_coord: 'POINT \\(x y\\)'"):
        normalize_trips(bad, on_error="fail").collect()
