"""Loads that are whole or absent: failures, long and broken text, odd file names, unfinished work."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from tripweave.operators.normalize import normalize_trips
from tripweave.streaming.changelog import changelog_writer, compact_changelog, read_changelog

HEADER = "region,origin_coord,destination_coord,datetime,datasource\n"
LINE = "A,POINT (1 2),POINT (3 4),07-01-24 00:00,s1\n"


def trip(region):
    return (region, 1.0, 2.0, 3.0, 4.0, None, "s1")


def regions(df):
    return sorted(r["region"] for r in df.select("region").collect())


def test_strict_normalization_fails_whatever_is_read(spark):
    raw = spark.createDataFrame([("A", "POINT (1 2)", "nowhere", None, "s")], HEADER.strip().replace(",", " string, ") + " string")
    strict = normalize_trips(raw, on_error="fail")
    for read in (strict.count, strict.select("region").collect):
        with pytest.raises(Exception, match="malformed destination_coord: 'nowhere'"):
            read()


def test_compaction_leaves_an_unfinished_epoch_alone(spark, workdir):
    write = changelog_writer(workdir)
    changes = [spark.createDataFrame([("A", n)], "region string, n int") for n in (1, 9)]
    write(changes[0], 0)
    os.makedirs(f"{workdir}/epoch=1")  # being written
    assert compact_changelog(spark, workdir, ["region"]) == 0
    write(changes[1], 1)
    assert [r["n"] for r in read_changelog(spark, workdir, ["region"]).collect()] == [9]
    assert read_changelog(spark, workdir, ["region"]).where(F.col("region") == "A").count() == 1
