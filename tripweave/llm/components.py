"""Connected components of a graph given as an edge table, or as arrays within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and loops
    do not matter. Returns ``node``, ``component``. Alternates between linking
    larger neighbours and smaller neighbours to the smallest one, which ends in a
    star for each component after a number of rounds that grows with the
    logarithm of the nodes. Minima are aggregated before each shuffle, so a node
    with very many neighbours is no hot spot.
    """
    a, b = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = written(edges.where("a <> b").select(a, b).distinct(), "edges")
    mark = _mark(stars)
    while mark[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = written(small.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "edges")
        before, mark = mark, _mark(stars)
        if mark == before:
            break
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _mark(stars: DataFrame) -> tuple:
    """Count and checksum, equal for equal edge sets."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def merged_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups of items after linking each ``a`` with its ``b``.

    ``group`` has the smallest member of each item's group.
    """
    group = group.copy()
    while (apart := group[a] != group[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        np.minimum.at(group, high, low)
        while (group != group[group]).any():
            group = group[group]
    return group
