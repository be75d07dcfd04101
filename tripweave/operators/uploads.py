"""Files landed more than once, and trips taken back out of a table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.landing import first_notifications
from tripweave.schema import RAW_COLUMNS, STORED_COLUMNS
from tripweave.session import new_shared_dir
from tripweave.sources.tables import side_table, write_new_table

_PRINT = ("lines", "print_a", "print_b")


def original_uploads(
    landed: DataFrame, events: DataFrame, line_hash: Callable[..., Column] = F.xxhash64
) -> DataFrame:
    """Each landed file with the first upload of its content: file_name, original, lines.

    Files are equal when they hold the same numbered lines, null and empty fields being
    the same; order, repeated captures and names do not count. The first upload is the
    one announced first; files never announced come last, ties go to the smaller name.

    Every file is reduced to a fingerprint, the exclusive or of its distinct lines'
    hashes. Files that share one are then compared line by line with the first of them.
    Those that differ after all are traced again among themselves, so the result does
    not rest on ``line_hash``.
    """
    spark = landed.sparkSession
    fields = ["line_no", *RAW_COLUMNS]
    lines = landed.select("file_name", "line_no", *[F.coalesce(c, F.lit("")).alias(c) for c in RAW_COLUMNS])
    hashed = lines.select(
        "file_name", "line_no", *[line_hash(F.lit(k), *fields).alias(name) for k, name in enumerate(_PRINT[1:])]
    ).distinct()
    files = hashed.groupBy("file_name").agg(
        F.count_distinct("line_no").alias("lines"), *[F.bit_xor(name).alias(name) for name in _PRINT[1:]]
    )
    arrivals = first_notifications(events).select("file_name", "arrival")
    left = write_new_table(files.join(arrivals, "file_name", "left"), new_shared_dir(spark, "uploads"))
    settled: list[DataFrame] = []
    order = F.struct(F.col("arrival").isNull(), "arrival", "file_name")
    while True:
        firsts = left.groupBy(*_PRINT).agg(F.min_by("file_name", order).alias("original"))
        traced = left.join(firsts, list(_PRINT))
        repeats = traced.where("file_name <> original").select("file_name", "original")
        other = _unequal_files(lines, repeats).withColumn("other", F.lit(True))
        traced = write_new_table(traced.join(other, "file_name", "left"), new_shared_dir(spark, "uploads"))
        settled.append(traced.where("other is null").select("file_name", "original", "lines"))
        left = traced.where("other").select("file_name", "arrival", *_PRINT)
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def _unequal_files(lines: DataFrame, repeats: DataFrame) -> DataFrame:
    """The files of ``repeats`` with a line that their ``original`` lacks, or the other way round."""
    named = repeats.withColumnRenamed("file_name", "repeat")
    own = named.join(lines, named["repeat"] == lines["file_name"]).withColumn("side", F.lit(1))
    first = named.join(lines, named["original"] == lines["file_name"]).withColumn("side", F.lit(2))
    by_line = own.unionByName(first).groupBy("repeat", "line_no", *RAW_COLUMNS).agg(F.bit_or("side").alias("sides"))
    return by_line.where("sides <> 3").select(F.col("repeat").alias("file_name")).distinct()


def last_file(landed: DataFrame, events: DataFrame) -> str | None:
    """Of the files with rows the last to arrive; ties go to the smaller name.

    Files never announced count as arriving before all others.
    """
    arrivals = first_notifications(events).select("file_name", "arrival")
    files = landed.select("file_name").distinct().join(arrivals, "file_name", "left")
    last = files.orderBy(F.desc_nulls_last("arrival"), "file_name").first()
    return last["file_name"] if last else None


def subtract_trips(trips: DataFrame, taken: DataFrame) -> DataFrame:
    """``trips`` without as many copies of each row as ``taken`` holds.

    Rows are equal when all stored columns are, nulls included. Only rows that
    ``taken`` holds as well are counted and shuffled; all others pass as they are.
    """
    trips, taken = trips.select(*STORED_COLUMNS), taken.select(*STORED_COLUMNS)
    keys = side_table(taken.distinct(), "taken").alias("k")
    same = reduce(Column.__and__, [F.col(f"t.{c}").eqNullSafe(F.col(f"k.{c}")) for c in STORED_COLUMNS])
    untouched = trips.alias("t").join(keys, same, "left_anti")
    return untouched.unionByName(trips.alias("t").join(keys, same, "left_semi").exceptAll(taken))
