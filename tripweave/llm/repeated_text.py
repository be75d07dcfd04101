"""Removal of long byte strings that occur more than once in a collection.

Every byte covered by a ``LENGTH``-byte string that also starts somewhere else, in the
same or another document, is removed. Strings never cross documents and are judged
on the input, so nothing depends on an order of removal. The steps:

1. Each string is filed under the smallest hash of its 32-byte parts. Equal strings
   have equal parts, so only strings whose anchor occurs again can repeat; the text
   around all other anchors is left out from here on.
2. Strings with the same anchor meet in one partition. There they are cut into
   shards, and each shard gets a Burrows-Wheeler transform over blocks of ``BLOCK``
   bytes: for the suffixes in sorted order, the block that comes before each.
3. The transforms are merged by refining their interleave: one pass per block moves
   every suffix to the place of its preceding block, which sorts the union by one
   more block without sorting the suffixes again. The same passes keep the bounds
   between suffixes with different common prefixes. Rows within one bound after the
   last pass are equal strings.

Equal texts are handled once: all of a copied text of at least ``LENGTH`` bytes repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm import words
from tripweave.llm.tables import written
from tripweave.llm.words import small_batches, text_buffer

LENGTH = 400
BLOCK = 100
PART = 32
# Strings in one shard, and bytes merged at once (more only if one anchor has more).
SHARD = 250_000
MERGED = 4 << 20

_PLACES = np.uint64((1 << 18) - 1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document, and what was removed.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the bytes left, joined; a cut can fall within a
    character) and ``removed`` (``start``, from 0, and ``size`` of each run of removed bytes) for
    every row. Null texts are empty. Repeated rows are separate documents, so long ones
    repeat as a whole.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    rows = written(texts.mapInArrow(_anchored, _ROW), "anchors")
    keys = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("lowest"), F.max("n_bytes").alias("n_bytes"))

    found = rows.select("text_key", F.inline("strings"))
    place = F.struct("text_key", "start")
    shared = found.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("again").alias("again")).where("again or a <> b").select("anchor")
    found = found.drop("again")
    runs = found.join(shared, "anchor").groupBy("text_key").agg(F.collect_set(F.struct("anchor", "start", "count")).alias("runs"))
    runs = runs.join(keys.drop("n_bytes"), "text_key").select(F.col("text_key").alias("_key"), "lowest", "runs")
    same = (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("lowest"))
    suspects = written(texts.join(runs, same).dropDuplicates(["_key", "lowest"]).select("text_key", "text", "runs"), "suspects")

    strings = suspects.mapInArrow(_cut, "anchor long, text_key long, start int, piece binary")
    strings = strings.repartition("anchor").sortWithinPartitions("anchor")
    repeats = strings.mapInArrow(_repeats, "text_key long, start int, count int")
    repeats = repeats.groupBy("text_key").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))
    copied = keys.where((F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH))
    every = F.array(F.struct(F.lit(0).alias("start"), (F.col("n_bytes") - LENGTH + 1).cast("int").alias("count")))
    copied = copied.select("text_key", every.alias("all"))
    repeats = repeats.join(copied, "text_key", "full").select("text_key", F.coalesce("all", "repeats").alias("repeats"))
    return texts.join(repeats, "text_key", "left").mapInArrow(_remove, _LEFT)


_ROW = "doc_id long, text_key long, n_bytes long, strings array<struct<anchor: long, start: int, count: int, again: boolean>>"
_LEFT = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, size: long>>"


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on; ``data`` is at most a slice long."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.take(words.BYTE_CODES, data) * words.POWERS[: len(data)], out=sums[1:])
    return words.mix((sums[length:] - sums[:-length]) * words.INVERSES[: len(data) - length + 1])


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: text, anchor, first start, number of starts,
    and whether the anchor occurs more than once in the run."""
    out = []
    span = LENGTH - PART + 1
    for at in range(0, max(0, len(data) - LENGTH + 1), 1 << 17):
        part = data[at : at + (1 << 17) + LENGTH - 1]
        hashes = _hashes(part, PART)
        marked = (hashes & ~_PLACES) | np.arange(len(hashes), dtype=np.uint64)  # the first of equal ones wins
        n = len(hashes) - span + 1
        padded = np.full(-(-len(marked) // span) * span, np.iinfo(np.uint64).max)
        padded[: len(marked)] = marked
        table = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(table, 1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & _PLACES).astype(np.int64)
        starts = at + np.arange(n)
        text = np.searchsorted(bounds, starts, "right") - 1
        inside = starts + LENGTH <= bounds[text + 1]
        starts, text, anchor = starts[inside], text[inside], anchor[inside]
        value, moved = hashes[anchor].view(np.int64), np.diff(anchor, prepend=-1) != 0
        new = np.ones(len(starts), bool)
        new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        new = np.flatnonzero(new)
        again = np.add.reduceat(moved, new) > 1 if len(new) else np.zeros(0, bool)
        out.append((text[new], value[new], starts[new] - bounds[text[new]], np.diff(new, append=len(starts)), again))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 5


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in small_batches(batches):
        keys = batch.column("text_key").to_pylist()
        new = np.array([k not in seen and not seen.add(k) for k in keys], bool)
        text, anchor, start, count, again = find_anchors(*text_buffer(batch.column("text")))
        mine = new[text.astype(np.int64)]  # copies have nothing to add
        text, anchor, start, count, again = (x[mine] for x in (text, anchor, start, count, again))
        columns = [pa.array(anchor, pa.int64()), pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(again.astype(bool))]
        items = pa.StructArray.from_arrays(columns, ["anchor", "start", "count", "again"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(keys) + 1)), pa.int32()), items)
        sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), sizes, lists], ["doc_id", "text_key", "n_bytes", "strings"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run, from its first start to the end of its last string."""
    for batch in small_batches(batches, most=1 << 20):
        data, bounds = text_buffer(batch.column("text"))
        runs = batch.column("runs")
        items = runs.flatten()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
        start, count = (items.field(c).to_numpy() for c in ("start", "count"))
        begin = bounds[owner] + start
        size = count + LENGTH - 1
        ends = np.cumsum(size)
        index = np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(size), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[index].tobytes())]
        )
        keys = pa.array(batch.column("text_key").to_numpy()[owner])
        yield pa.record_batch([items.field("anchor"), keys, items.field("start"), pieces], ["anchor", "text_key", "start", "piece"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of starts whose string occurs again; rows come in order of their anchors."""
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            to = batch.num_rows
            if size >= MERGED:  # stop where the anchor changes
                anchors = batch.column("anchor").to_numpy()
                same = held[-1].column("anchor")[-1].as_py()
                to = int(np.argmax(anchors != same)) if (anchors != same).any() else to
                if to == 0:
                    yield _find(pa.Table.from_batches(held))
                    held, size = [], 0
                    continue
            part = batch.slice(0, to)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("piece"))).as_py()
            batch = batch.slice(to)
    if held:
        yield _find(pa.Table.from_batches(held))


def _find(table: pa.Table) -> pa.RecordBatch:
    """Equal pieces are looked at once: all strings of a piece that comes twice repeat."""
    pieces = table.column("piece").combine_chunks()
    pieces = (pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces).dictionary_encode()
    kind = pieces.indices.to_numpy()
    twice = np.bincount(kind, minlength=len(pieces.dictionary)) > 1
    symbols, owner, start = _symbols(*text_buffer(pieces.dictionary))
    repeated = twice[owner]
    repeated[merge([Shard(symbols[k : k + SHARD]) for k in range(0, len(symbols), SHARD)])] = True
    owner, start = owner[repeated], start[repeated]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    count, owner, start = np.diff(new, append=len(owner)), owner[new], start[new]
    first = np.searchsorted(owner, np.arange(len(twice) + 1))  # runs of each piece
    runs = np.diff(first)[kind]
    row = np.repeat(np.arange(len(kind)), runs)
    run = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[kind[row]]
    keys = pa.array(table.column("text_key").to_numpy()[row])
    begin = pa.array(table.column("start").to_numpy()[row] + start[run], pa.int32())
    return pa.record_batch([keys, begin, pa.array(count[run], pa.int32())], ["text_key", "start", "count"])


def _symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string: hashes of its blocks, its piece and its place in the piece."""
    hashes = np.zeros(len(data), np.uint64)
    for at in range(0, max(0, len(data) - BLOCK + 1), 1 << 17):
        part = _hashes(data[at : at + (1 << 17) + BLOCK - 1], BLOCK)
        hashes[at : at + len(part)] = part
    count = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = bounds[owner] + start
    return np.column_stack([hashes[at + k] for k in range(0, LENGTH, BLOCK)]), owner, start


class Shard:
    """Burrows-Wheeler transform of the strings of a shard, over whole blocks.

    ``before[k]`` has, for the suffixes of k blocks in sorted order, the block before
    each; ``order`` has the strings themselves in sorted order.
    """

    def __init__(self, symbols: np.ndarray):
        self.before: list[np.ndarray] = []
        self.order = np.arange(len(symbols))
        for k in reversed(range(symbols.shape[1])):
            self.before.append(symbols[self.order, k])
            self.order = self.order[np.argsort(self.before[-1], kind="stable")]


def merge(shards: list[Shard]) -> np.ndarray:
    """Numbers of the strings that occur more than once in all shards, ascending."""
    sizes = [len(s.order) for s in shards]
    if not sum(sizes):
        return np.zeros(0, np.int64)
    source = np.repeat(np.arange(len(shards), dtype=np.int16), sizes)
    common = np.zeros(len(source), np.int64)  # equal for suffixes that agree so far
    for k in range(len(shards[0].before)):
        merged = np.empty(len(source), np.uint64)
        for number, shard in enumerate(shards):
            merged[source == number] = shard.before[k]
        place = np.argsort(merged, kind="stable")
        merged, common, source = merged[place], common[place], source[place]
        new = np.ones(len(source), bool)
        new[1:] = (merged[1:] != merged[:-1]) | (common[1:] != common[:-1])
        common = np.cumsum(new)
    repeated = ~new | ~np.append(new[1:], True)
    found = [s.order[repeated[source == k]] + sum(sizes[:k]) for k, s in enumerate(shards)]
    return np.sort(np.concatenate(found))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts, repeats = batch.column("text"), batch.column("repeats")
        kept, removed = texts.to_pylist(), [[] for _ in range(batch.num_rows)]
        for row in np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False)).tolist():
            data = np.frombuffer(kept[row], np.uint8)
            items = repeats[row].values
            change = np.zeros(len(data) + 1, np.int64)
            start, count = (items.field(c).to_numpy() for c in ("start", "count"))
            np.add.at(change, start, 1)
            np.add.at(change, start + count + LENGTH - 1, -1)
            covered = np.cumsum(change)[:-1] > 0
            bounds = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            kept[row] = data[~covered].tobytes()
            removed[row] = [{"start": a, "size": b - a} for a, b in bounds.tolist()]
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())])))
        sizes = pc.binary_length(texts).cast(pa.int64())
        yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(kept, pa.binary()), spans], ["doc_id", "n_bytes", "kept", "removed"])
