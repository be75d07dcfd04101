"""Near-duplicate vectors found with a pivot-permutation index.

Reference points (pivots) are taken from a bounded sample of the vectors. Every
vector is described by its nearest pivots in order of distance, and filed in the
inverted lists of the ``HEAD`` nearest ones. Within a list the shared pivots of all
vectors are counted. Those that share at least ``SHARED`` of their ``NEAREST`` pivots are
candidates, and only their cosines are computed, in double precision, so no pair below
the threshold ever links. Every vector is indexed; close pairs are missed only when
their nearest pivots differ, which ``tests/llm`` measures against brute force.

A list of the index of more than ``LIST_BLOCK`` vectors is cut into blocks, and each
pair of blocks is compared in a task of its own. It returns one row for each vector with
links, not the pairs. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.components import connected_components, merged_groups
from tripweave.llm.tables import written

LEAST_COSINE = 0.9
# Pivots: about one for each 50 vectors, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 32, 2_048
NEAREST = 12
HEAD = 8
SHARED = 4
LIST_BLOCK = 2_000
AT_ONCE = 1 << 15  # candidates verified at once


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors link when their cosine is at least ``LEAST_COSINE``. A vector that is
    null, empty, all zero or holds null or non-finite components links with
    nothing, and so do vectors of different lengths. Repeated rows are separate
    vectors. ``kept`` marks the smallest id of each component.
    """
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.exists(values, lambda x: x != 0) & ~odd
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.when(F.coalesce(usable, F.lit(False)), values).alias("vector")
    ).withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    rows = written(rows, "vectors")
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("lowest")
    )
    distinct = written(distinct, "vectors")
    links = written(_links(distinct), "links")
    linked = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("others"))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    keys = distinct.drop("vector").join(linked, "key", "left").join(roots, "key", "left")
    keys = keys.withColumn("component", F.coalesce("component", "key"))
    smallest = keys.groupBy("component").agg(F.min("lowest").alias("component_id"))
    keys = keys.join(smallest, "component").select(
        "key", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.drop("vector").join(keys, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"),
        own.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1; all vectors have as many components."""
    flat = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _links(distinct: DataFrame) -> DataFrame:
    """For vectors with links, ``a``: their number, ``links``, and ``b``, a vector connected with it.

    A vector comes once for each part of the index in which links of it were found.
    """
    count = max(2, min(MOST_PIVOTS, max(FEWEST_PIVOTS, distinct.count() // 50)))
    sample = distinct.orderBy(F.xxhash64("key", F.lit("pivot")), "key").limit(count).select("vector").collect()
    pivots: dict[int, list] = {}
    for (vector,) in sample:
        pivots.setdefault(len(vector), []).append(vector)
    units = {n: _unit(pa.array(rows)) for n, rows in pivots.items()}

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                near = np.zeros((part.num_rows, 1), np.int64)  # without a pivot of this length: one list
                if n in units:
                    distance = -(_unit(part.column("vector")) @ units[n].T)
                    near = np.argsort(distance, 1, kind="stable")[:, :NEAREST]
                lists = pa.array((near[:, :HEAD] + (int(n) << 32)).tolist(), pa.list_(pa.int64()))
                yield pa.record_batch(
                    [part.column("key"), part.column("copies"), part.column("vector"), pa.array(near.tolist(), pa.list_(pa.int32())), lists],
                    ["key", "copies", "vector", "near", "lists"],
                )

    schema = "key long, copies long, vector array<double>, near array<int>, lists array<long>"
    filed = distinct.drop("lowest").mapInArrow(described, schema)
    filed = filed.withColumn("list", F.explode("lists"))
    sizes = filed.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    filed = filed.join(sizes, "list").withColumn("blocks", F.ceil(F.col("size") / LIST_BLOCK).cast("int"))
    filed = filed.withColumn("block", F.pmod(F.hash("key"), F.col("blocks")))
    paired = filed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = paired.groupBy("list", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return groups.applyInArrow(_compare, "a long, b long, links long")


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links between two blocks of a list (or within one).

    A pair that shares several lists counts in the first of them only.
    """
    here, low, high = (k.as_py() for k in key)
    table = table.combine_chunks()
    keys, copies = table.column("key").to_numpy(), table.column("copies").to_numpy()
    block = table.column("block").to_numpy()
    units = _unit(table.column("vector").chunk(0))
    near = np.array(table.column("near").to_pylist())
    lists = np.array(table.column("lists").to_pylist())
    pivots, number = np.unique(near, return_inverse=True)
    filed = np.zeros((len(keys), len(pivots)), np.float32)
    filed[np.arange(len(keys))[:, None], number.reshape(near.shape)] = 1
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links, group = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for at in range(0, len(left), 256):
        rows = left[at : at + 256]
        some, others = np.nonzero(filed[rows] @ filed[right].T >= min(SHARED, near.shape[1]))
        some, others = rows[some], right[others]
        if low == high:
            once = some < others
            some, others = some[once], others[once]
        for k in range(0, len(some), AT_ONCE):
            a, b = some[k : k + AT_ONCE], others[k : k + AT_ONCE]
            linked = np.einsum("ij,ij->i", units[a], units[b]) >= LEAST_COSINE
            a, b = a[linked], b[linked]
            same = lists[a][:, :, None] == lists[b][:, None, :]
            first = np.where(same.any(2), lists[a], np.iinfo(np.int64).max).min(1) == here
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            group = merged_groups(group, a, b)
    found = links > 0
    return pa.table({"a": keys[found], "b": keys[group[found]], "links": links[found]})
