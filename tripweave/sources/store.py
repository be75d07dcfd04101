"""Tables that change together.

A store is a folder of numbered changes. A change holds, for every table it touches,
either rows to add or the whole table anew; its last step creates a marker. Readers
skip changes without the marker, so all tables of a change move at once: rows taken
from one table and put into another are never lost and never in both, whatever fails
on the way. Nothing is ever overwritten, so a table read earlier stays readable.

One writer at a time, as for the plain trips table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripweave.sources import fs
from tripweave.sources.tables import write_new_table

_CHANGE = "change="
_PUBLISHED = "_PUBLISHED"
_ADDED, _WHOLE = "added", "whole"


def _changes(spark: SparkSession, root: str) -> list[str]:
    return [name for name in fs.list_children(spark, root) if name.startswith(_CHANGE)]


class Change:
    """One change of a store: write its tables, then publish it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        taken = [int(name[len(_CHANGE) :].split("-")[0]) for name in _changes(spark, root)]
        self._spark = spark
        self.path = f"{root.rstrip('/')}/{_CHANGE}{max(taken, default=0) + 1:09d}-{uuid.uuid4().hex[:12]}"

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Rows to append to a table; returns them as written."""
        return write_new_table(rows, f"{self.path}/{table}/{_ADDED}")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows that a table consists of from now on; returns them as written."""
        return write_new_table(rows, f"{self.path}/{table}/{_WHOLE}")

    def publish(self) -> None:
        """Show the change to readers, all tables at once."""
        fs.create_marker(self._spark, f"{self.path}/{_PUBLISHED}")


def read_stored(spark: SparkSession, root: str, table: str, schema: StructType | str) -> DataFrame:
    """A table of the store as the published changes leave it; empty if none touched it."""
    root, paths = root.rstrip("/"), []
    for name in sorted(_changes(spark, root), reverse=True):
        if not fs.exists(spark, f"{root}/{name}/{_PUBLISHED}"):
            continue
        found = fs.list_children(spark, f"{root}/{name}/{table}")
        paths += [f"{root}/{name}/{table}/{kind}" for kind in found if kind in (_ADDED, _WHOLE)]
        if _WHOLE in found:
            break
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
