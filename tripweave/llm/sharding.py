"""A uniform shuffle of rows into shards of exact size.

How many rows go from each part of the input to each shard is drawn first, from the
multivariate hypergeometric distribution, which is the distribution those counts
have under a uniform shuffle. Each part then permutes its own rows and deals them out
by these counts, the rows are exchanged, and each shard permutes what it got.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import packed

SHARDS = 8
PART_ROWS = 20_000


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """All rows and columns with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    Shard sizes differ by one row at most. Parts are made by a hash of all columns,
    so a task that runs again deals the same rows out alike, and the same rows and
    seed give the same result. Nulls and repeated rows are rows like others. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    parts = max(4, -(-total // PART_ROWS))
    keyed = packed(rows, _key=F.xxhash64(F.lit(seed), *rows.columns)).withColumn("_part", F.pmod("_key", F.lit(parts)))
    sizes = dict(keyed.groupBy("_part").count().collect())
    deal = rows.sparkSession.createDataFrame(communication_matrix(sizes, shards, seed), "_from long, _cuts array<long>")
    # Equal rows have equal keys. Their numbers tell them apart before the part is permuted.
    part = Window.partitionBy("_part")
    numbered = keyed.withColumn("_number", F.row_number().over(part.orderBy("_key")))
    place = F.row_number().over(part.orderBy(F.xxhash64("_key", "_number", F.lit("deal")), "_number")) - 1
    dealt = numbered.withColumn("_place", place).join(deal, F.col("_part") == F.col("_from"))
    dealt = dealt.withColumn("shard", F.size(F.filter("_cuts", lambda cut: cut <= F.col("_place")))).select("row", "_key", "shard", "_part", "_place")
    # The second permutation: the shard in order of a new hash, cut into ranges that are numbered apart.
    dealt = dealt.withColumn("_order", F.xxhash64("_key", "_place", F.lit("slot")))
    dealt = dealt.withColumn("_range", F.pmod("_order", F.lit(parts)))
    inside = Window.partitionBy("shard", "_range").orderBy("_order", "_key", "_place")
    ranges = dealt.groupBy("shard", "_range").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_range")) - F.col("count")
    ranges = ranges.select(F.col("shard").alias("_shard"), F.col("_range").alias("_of"), before.alias("_before"))
    numbered = dealt.withColumn("_inside", F.row_number().over(inside) - 1)
    numbered = numbered.join(ranges, (F.col("shard") == F.col("_shard")) & (F.col("_range") == F.col("_of")))
    return numbered.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("_before") + F.col("_inside")).cast("long").alias("slot"))


def communication_matrix(sizes: dict[int, int], shards: int, seed: int) -> list[tuple[int, list[int]]]:
    """For each part, the places at which its permuted rows change to the next shard."""
    rng = np.random.default_rng(seed)
    total = sum(sizes.values())
    room = np.array([total // shards + (k < total % shards) for k in range(shards)], np.int64)
    out = []
    for part in sorted(sizes):
        taken = rng.multivariate_hypergeometric(room, sizes[part], method="marginals")
        room -= taken
        out.append((part, np.cumsum(taken)[:-1].tolist()))
    return out
