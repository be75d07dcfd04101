"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.session import new_shared_dir


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Each row as one column, ``row``, beside the given ones: no column of the input can clash."""
    whole = F.struct(*[df[f"`{c}`"].alias(c) for c in df.columns]).alias("row")
    return df.select(whole, *[c.alias(name) for name, c in columns.items()])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a result under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so the work before is not repeated when an
    executor is lost.
    """
    path = new_shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
