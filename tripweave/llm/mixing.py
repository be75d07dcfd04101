"""A mix of sources at target weights, in equal-token blocks.

Targets share the words of all documents by weight; no source gives more than
``MOST_REPEATS`` times its own words, and what it cannot give goes to the others by
weight. The mix has up to ``BLOCKS`` blocks of equally many words. Sainte-Laguë
apportionment hands them to the sources by the highest quotients
``target / (2k - 1)``, and doing so for each growing number of shards gives every
shard its own whole number of blocks from each source. A source's documents stand in
a seeded random order; its blocks are taken from the front, starting over when the
source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import packed, written
from tripweave.llm.words import word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCKS = 100_000
SHARDS = 8
# Parts of a source whose places are summed up apart, so that no task orders a whole source.
PARTS = 4_096


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``source``, ``size`` (words of the text, null: 0), ``source_size``,
    ``target`` of the source, ``taken`` and ``taken_by_shard``. Sources in code-point
    order, null last, have the given weights in turn. The same rows and seed give the
    same mix; repeated rows are separate documents. Other columns are not read.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"), order.alias("place"))
    sized = written(sized.withColumn("part", F.pmod("place", F.lit(PARTS))), "sizes")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part")
    parts = parts.withColumn("before", F.sum("words").over(before) - F.col("words"))
    quotas = written(_quotas(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, shards), "quotas")
    within = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("to", F.sum("size").over(within)).alias("d")
    same_part = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part"))
    start = F.col("before") + F.col("to") - F.col("size")
    placed = placed.join(parts.alias("p"), same_part).select("doc_id", "d.source", "size", start.alias("start")).alias("d")
    rows = placed.join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")))

    def overlap(low: Column, high: Column) -> Column:
        """Words of the document between two places of the source, read over and over."""
        total = F.lit(0)
        for turn in range(MOST_REPEATS):
            at = F.col("start") + F.col("source_size") * turn
            total = total + F.greatest(F.lit(0), F.least(high, at + F.col("size")) - F.greatest(low, at))
        return total

    by_shard = F.transform("ends", lambda e, i: overlap(F.coalesce(F.get("ends", i - 1), F.lit(0)), e).cast("long"))
    return rows.select(
        "doc_id",
        "d.source",
        "size",
        "source_size",
        "target",
        overlap(F.lit(0), F.element_at("ends", -1)).cast("long").alias("taken"),
        by_shard.alias("taken_by_shard"),
    )


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``target`` words of each source; one row per source.

    The level is the number of words for each unit of weight at which the shares,
    cut at what the sources can give, add up to all words.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    most = F.col("source_size") * MOST_REPEATS
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("full_at", most / F.col("weight"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, 0)) - most)
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", F.when(level <= F.col("full_at"), level))
    level = F.coalesce(F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0))
    return sources.withColumn("target", F.least(most.cast("double"), level * F.col("weight"))).drop("level", "full_at", "weight")


def _quotas(sources: DataFrame, weights: tuple[int, ...], shards: int) -> DataFrame:
    """``ends``: the place in each source up to which each shard takes words."""
    total, count = F.sum("source_size").over(Window.partitionBy()), F.count("*").over(Window.partitionBy())
    block = F.greatest(F.lit(1), F.ceil(total / BLOCKS))
    wide = source_targets(sources, weights).withColumns({"total": total, "half": count / 2, "block": block})
    wide = wide.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    wide = wide.withColumn("house", F.round(F.col("total") / F.col("block") * F.col("shard") / shards))
    share = F.col("target") / F.greatest(F.col("total"), F.lit(1))
    # Rounding with a divisor that gives too few seats in all, and with one that gives too many.
    sure = F.greatest(F.lit(0), F.floor(share * (F.col("house") - F.col("half")) + 0.5)).cast("long")
    most = F.floor(share * (F.col("house") + F.col("half")) + 1.5).cast("long")
    wide = wide.withColumns({"sure": sure, "next": F.explode(F.sequence(sure, F.greatest(sure, most)))})
    # The first row of each source stands for its sure seats, each further one for one more.
    extra = F.col("next") > F.col("sure")
    quotient = F.when(extra, F.col("target") / (2 * F.col("next") - 1))
    house = Window.partitionBy("shard")
    open_seats = F.col("house") - F.sum(F.when(~extra, F.col("sure")).otherwise(0)).over(house)
    rank = F.row_number().over(house.orderBy(F.desc_nulls_last(quotient), F.asc_nulls_last("source")))
    won = (extra & (F.col("target") > 0) & (rank <= open_seats)).cast("long")
    seats = wide.withColumn("won", won).groupBy("source", "source_size", "target", "block", "shard").agg((F.first("sure") + F.sum("won")).alias("seats"))
    end = F.struct("shard", (F.col("seats") * F.col("block")).cast("long").alias("end"))
    ends = F.transform(F.array_sort(F.collect_list(end)), lambda x: x["end"])
    return seats.groupBy("source", "source_size", "target").agg(ends.alias("ends"))


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents of the mix: each as often as it is taken, to the nearest whole number.

    Documents without words stay once. All columns are kept as they are.
    """
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")).cast("int"))
    mix = mix_sources(docs, seed=seed).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), times.alias("_times"))
    mix = mix.groupBy("_id", "_source", "_size").agg(F.min("_times").alias("_times"))
    sized = packed(docs, doc_id=F.col("doc_id"), source=F.col("source"), words=word_count(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("words") == F.col("_size"))
    taken = sized.join(mix.where("_times > 0"), same)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*")
