"""Benchmark passages in documents, found by shared word n-grams and local alignment.

All 3-word sequences of a benchmark item are its seeds. How often each occurs in the
documents tells the rare ones, the rarest of every few in a row. A document is aligned
with an item if it has a rare seed of it, or two others near each other: common
sequences alone join no document to an item, and an edited copy that lost its rare words
is found by the others. Alignment is by the Smith-Waterman method over words, so copies
with changed, missing or added words count as well.

The documents are read twice: for the seeds in them, and again for the words of the few
that are aligned. Bitmaps of fixed size let each scan pass over the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import packed, written
from tripweave.llm.words import find_words, small_batches

SEED_WORDS = 3
# A seed is rare if it is the rarest of some STRETCH seeds in a row. It is worth ENOUGH others.
STRETCH, ENOUGH = 3, 2
# Part of the best possible score that an alignment needs.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
BITMAP = 1 << 22
NOT_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id``, ``score`` (1.0 for a whole exact copy) and ``text_key``, a hash of
    the document's text. Case and punctuation do not count. Null and empty texts
    hold nothing and are held by nothing; items of fewer than three words are not
    searched for. Repeated rows give one result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    items = written(items.mapInArrow(_item_words, "item_id long, item array<long>"), "items")
    seeds = written(items.mapInArrow(_seeds, "item_id long, seed long, place int, size int"), "seeds")
    hits = texts.mapInArrow(_hits(_marks(seeds, F.col("seed"))), "doc_id long, text_key long, seeds array<struct<seed: long, at: int>>")
    found = written(hits, "hits").select("doc_id", "text_key", F.inline("seeds"))
    places = _places(found, _with_weights(seeds, found.groupBy("seed").agg(F.count("*").alias("n"))))
    places = written(places.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_key", "_key"), "places")
    chosen = texts.mapInArrow(_words_of(_marks(places, F.col("_key"))), "doc_id long, text_key long, words array<long>")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    slack = F.lit(5) + F.floor(F.size("item") / 5)
    first = F.greatest(F.lit(0), F.col("low") - slack)
    passages = chosen.join(places, same).join(items, "item_id").select(
        "doc_id",
        "text_key",
        "item_id",
        "item",
        F.slice("words", (first + 1).cast("int"), (F.col("high") + F.size("item") + slack - first).cast("int")).alias("passage"),
    )
    # Each word of the item adds MATCH once at most, and only if the passage has it.
    present = F.size(F.array_intersect("item", "passage")) + F.size("item") - F.size(F.array_distinct("item"))
    passages = passages.where(present >= LEAST_SCORE * F.size("item"))
    scored = passages.mapInArrow(_align, "doc_id long, text_key long, item_id long, score double")
    return scored.where(F.col("score") >= LEAST_SCORE).groupBy("doc_id", "text_key", "item_id").agg(F.max("score").alias("score"))


def _marks(rows: DataFrame, value: Column) -> np.ndarray:
    """A packed bitmap with the last bits of the given values; at most BITMAP numbers come to the driver."""
    marks = np.zeros(BITMAP, bool)
    marks[rows.select(value.bitwiseAND(BITMAP - 1).alias("at")).distinct().toArrow().column("at").to_numpy()] = True
    return np.packbits(marks)


def _with_weights(seeds: DataFrame, counts: DataFrame) -> DataFrame:
    """The seeds with ``weight``: ENOUGH for the rarest of each STRETCH in a row, else 1."""
    item = Window.partitionBy("item_id").orderBy("place")
    seeds = seeds.join(counts, "seed").withColumn("least", F.min("n").over(item.rowsBetween(0, STRETCH - 1)))
    rare = F.max("least").over(item.rowsBetween(1 - STRETCH, 0)) == F.col("n")
    weight = F.when(rare | (F.col("size") < SEED_WORDS + ENOUGH - 1), ENOUGH).otherwise(1)
    return seeds.select("item_id", "seed", "place", "size", weight.alias("weight"))


def _places(found: DataFrame, seeds: DataFrame) -> DataFrame:
    """Where documents have seeds of an item whose weights reach ENOUGH.

    Places are grouped in stretches of twice the item's size, and again in stretches
    that begin halfway, so that the seeds of one copy are together in some group.
    """
    begin = F.col("at") - F.col("place")
    shifted = F.explode(F.array(F.lit(0), F.col("size"))).alias("shift")
    places = found.join(seeds, "seed").withColumn("begin", begin).select("*", shifted)
    part = F.floor((F.col("begin") + F.col("shift")) / (2 * F.col("size"))).alias("part")
    places = places.groupBy("doc_id", "text_key", "item_id", F.col("shift") > 0, part)
    places = places.agg(F.min("begin").alias("low"), F.max("begin").alias("high"), F.sum("weight").alias("weight"))
    return places.where(F.col("weight") >= ENOUGH).select("doc_id", "text_key", "item_id", "low", "high").distinct()


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_passages(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = packed(docs, doc_id=F.col("doc_id"), text_key=F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return keyed.join(written(found, "found"), same, "left_anti").select("row.*")


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = find_words(batch.column("text"), NOT_WORDS)
        lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes.view(np.int64)))
        yield pa.record_batch([batch.column("item_id"), lists], ["item_id", "item"])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for item, values in zip(batch.column("item_id").to_pylist(), batch.column("item").to_pylist(), strict=True):
            if len(values) >= SEED_WORDS:
                grams = _grams(np.array(values, np.int64).view(np.uint64)).view(np.int64)
                rows += ((item, gram, place, len(values)) for place, gram in enumerate(grams.tolist()))
        names = ["item_id", "seed", "place", "size"]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)


def _grams(words: np.ndarray) -> np.ndarray:
    """Hashes of the seed-long sequences that begin at each word, within one run of words."""
    n = len(words) - SEED_WORDS + 1
    out = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        out = (out ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _hits(packed: np.ndarray):
    """Texts that may hold seeds, and the places of those seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(packed).astype(bool)
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), NOT_WORDS)
            if len(words.hashes) < SEED_WORDS:
                continue
            grams = _grams(words.hashes)
            at = np.flatnonzero(np.take(marks, (grams & np.uint64(BITMAP - 1)).astype(np.int64)))
            text = np.searchsorted(words.first, at, "right") - 1
            inside = at + SEED_WORDS <= words.first[text + 1]
            at, text = at[inside], text[inside]
            rows = np.unique(text)
            items = pa.StructArray.from_arrays(
                [pa.array(grams[at].view(np.int64)), pa.array(at - words.first[text], pa.int32())], ["seed", "at"]
            )
            seeds = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(text, rows), len(text)), pa.int32()), items)
            part = batch.take(pa.array(rows))
            yield pa.record_batch([part.column("doc_id"), part.column("text_key"), seeds], ["doc_id", "text_key", "seeds"])

    return run


def _words_of(packed: np.ndarray):
    """The words of the texts whose keys are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(packed).astype(bool)
        for batch in batches:
            marked = marks[batch.column("text_key").to_numpy() & (BITMAP - 1)]
            for part in small_batches([batch.filter(pa.array(marked))]):
                words = find_words(part.column("text"), NOT_WORDS)
                lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes.view(np.int64)))
                yield pa.record_batch([part.column("doc_id"), part.column("text_key"), lists], ["doc_id", "text_key", "words"])

    return run


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = []
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            scores.append(local_alignment(*(_padded(part.column(c), fill) for c, fill in (("item", 0), ("passage", 1)))))
        columns = [batch.column(c) for c in ("doc_id", "text_key", "item_id")]
        yield pa.record_batch([*columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "text_key", "item_id", "score"])


def _padded(lists: pa.ListArray, fill: int) -> tuple[np.ndarray, np.ndarray]:
    size = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), max(size.max(initial=0), 1)), fill, np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
    return out, size


def local_alignment(items: tuple[np.ndarray, np.ndarray], passages: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Best Smith-Waterman score of each pair, as a part of the item's best possible one.

    Both arguments hold padded rows of word hashes and their sizes. All pairs advance
    together, one item word at a time.
    """
    (item, size), (passage, width) = items, passages
    step = np.arange(passage.shape[1]) * -GAP
    row = np.zeros(passage.shape, np.int64)
    best = np.zeros(len(item), np.int64)
    inside = np.arange(passage.shape[1]) < width[:, None]
    for k in range(item.shape[1]):
        pair = np.where((passage == item[:, k : k + 1]) & inside, MATCH, MISMATCH)
        before = np.pad(row, ((0, 0), (1, 0)))[:, :-1]
        value = np.maximum(np.maximum(before + pair, row + GAP), 0)
        row = np.maximum.accumulate(value + step, 1) - step  # words skipped in the passage
        best = np.where(k < size, np.maximum(best, row.max(1)), best)
    return best / (MATCH * np.maximum(size, 1))
