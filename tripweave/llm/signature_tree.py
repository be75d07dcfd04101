"""Similarity join of documents on word shingles with signature trees.

Two documents link when the Jaccard similarity of their sets of 5-word shingles
is at least 80 %. The join is exact (up to 64-bit hashes) and has three steps:

1. Documents are brought together. Under one order of all shingles, two linked
   documents share one of their first ``size - ceil(0.8 * size) + 1`` shingles, so
   documents that share such a shingle are put in one cluster. Common shingles come
   last in that order, and pairs whose token bitmaps rule a link out are left out,
   so a widespread passage does not join unrelated documents.
2. Each cluster gets a signature tree: every node holds the OR of the token bitmaps
   below it, the range of set sizes and the shingles that all below it have. Pairs of
   nodes are visited from the root down. A pair is left when the largest overlap that
   its bitmaps and sizes allow is too small, and linked as a whole when the shingles
   common to all are enough. What remains is compared exactly at the leaves.
3. Every link is counted for both of its documents, and the links give the groups. A
   task returns one row for each of its texts, however many links it finds.

Equal texts are compared once. A cluster of more than ``CLUSTER_BLOCK`` texts is cut
into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.components import connected_components
from tripweave.llm.tables import packed, written
from tripweave.llm.url_filter import possible_hits
from tripweave.llm.words import WORD_PATTERN, distinct_by_text, find_words, ngrams, small_batches

SHINGLE = 5
PERCENT = 80
# Bits that mark common shingles by hash, and most shingles marked. They only order the
# shingles: they decide how much is compared, never what is found.
MARKS = 1 << 24
COMMON_SHINGLES = 1 << 20
# Bits by which shingles are brought together: fewer to shuffle, and what meets by chance is ruled out later.
MEETING_BITS = (1 << 40) - 1
# 64-bit words of the bitmap that tells which texts may have copies.
PICK_WORDS = 1 << 16
CLUSTER_BLOCK = 4_000
TASK_TEXTS = 250
# Documents in a leaf of a tree, and nodes below another.
LEAF = 16
FANOUT = 4
# Texts with a common shingle are paired at once up to this number, else compared as one group.
PAIRED = 16


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    ``component_id`` is the smallest id that can be reached over links, its own
    included; ``n_links`` counts the other documents linked directly. Null, empty and blank texts have no shingles and link with nothing;
    a text of fewer than five words is one shingle. Repeated rows are separate
    documents. Other columns of the input are not read.
    """
    sets, classes = _classes(docs, id_col, text_col)
    return sets.join(classes.drop("root"), "text_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without all but one of each group: that with the smallest id.

    Documents without shingles stay. All columns are kept as they are. Only texts that
    have copies are shuffled, and a few that share a mark with one of them.
    """
    sets, classes = _classes(docs, id_col, text_col)
    ids = sets.where("n_shingles > 0").groupBy("text_key", "doc_id").agg(F.count("*").alias("n")).join(classes, "text_key")
    ids = written(ids.withColumn("pick", F.xxhash64("text_key", "doc_id")), "ids")
    firsts = ids.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min_by("pick", "text_key").alias("pick"))
    ids = ids.select("pick", "n").join(firsts.select("pick", F.lit(True).alias("first")), "pick", "left")
    # What is not the first of its group goes, and of a repeated first row one stays.
    unsure = written(ids.where("first is null or n > 1").select("pick", F.coalesce("first", F.lit(False)).alias("first")), "copies")
    has_words = F.coalesce(F.col(text_col), F.lit("")).rlike(WORD_PATTERN)
    pick = F.when(has_words, F.xxhash64(_text_key(text_col), F.col(id_col).cast("long")))
    marked = _marked(packed(docs, pick=pick), unsure)
    moved = marked.where("marked").join(unsure, "pick", "left").where(F.coalesce("first", F.lit(True))).dropDuplicates(["pick"])
    return marked.where("not marked").select("row.*").unionByName(moved.select("row.*"))


def _marked(rows: DataFrame, picks: DataFrame) -> DataFrame:
    """The rows with ``marked``: false only if ``pick`` is null or not among the given ones.

    The marks are a bitmap of ``PICK_WORDS`` words, so they can be sent to all tasks.
    """
    word, bit = F.shiftright("pick", 6).bitwiseAND(F.lit(PICK_WORDS - 1)), F.expr("shiftleft(1L, cast(pick & 63 as int))")
    marks = picks.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    found = rows.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    return found.select(*rows.columns, F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False)).alias("marked"))


def _text_key(text_col: str):
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _classes(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Shingle counts of all rows, and the component and links of every distinct text."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), _text_key(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    common = _common_shingles(texts)
    sets = written(
        texts.mapInArrow(_prefixes(common), _SET), "shingles"
    )
    shared = sets.select("text_key", _meeting()).repartition("shingle").sortWithinPartitions("shingle")
    clusters = connected_components(_possible(shared.mapInArrow(_sharing, "a long, b long, frequent boolean"), sets))
    first = sets.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("copies"))
    links = written(_links(texts, written(clusters.join(first, clusters["node"] == first["text_key"]), "clusters")), "links")
    linked = connected_components(links).select(F.col("node").alias("text_key"), F.col("component").alias("root"))
    others = links.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("others"))
    lowest = first.join(linked, "text_key", "left").join(others, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    groups = lowest.groupBy("root").agg(F.min("lowest").alias("component_id"))
    n_links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
    return sets.drop("prefix", "bits"), lowest.join(groups, "root").select("text_key", "root", "component_id", n_links.alias("n_links"))


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct_by_text(*ngrams(find_words(texts), SHINGLE))


def _meeting() -> Column:
    return F.explode(F.transform("prefix", lambda shingle: shingle.bitwiseAND(F.lit(MEETING_BITS)))).alias("shingle")


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Marks of the shingles that more than ``PAIRED`` texts have among their lowest hashes."""
    lowest = texts.mapInArrow(_prefixes(None), _SET).select(_meeting())
    common = lowest.groupBy("shingle").count().where(F.col("count") > PAIRED)
    common = common.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    marks = np.zeros(MARKS, bool)
    marks[common.column("shingle").to_numpy() & (MARKS - 1)] = True
    return np.packbits(marks)


_SET = "doc_id long, text_key long, n_shingles long, prefix array<long>, bits binary"


def _prefixes(packed: np.ndarray | None):
    """For each document: its number of shingles and those that a linked one must share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        common = None if packed is None else np.unpackbits(packed).astype(bool)
        for batch in small_batches(batches):
            shingles, owner = _shingles(batch.column("text"))
            if common is not None:  # common ones last, the others stay in hash order
                late = np.take(common, (shingles & np.uint64(MARKS - 1)).astype(np.int64))
                few = np.uint16 if batch.num_rows < 1 << 15 else np.int64
                shingles = shingles[np.argsort((owner * 2 + late).astype(few), kind="stable")]
            size = np.bincount(owner, minlength=batch.num_rows)
            take = np.where(size, size - (PERCENT * size + 99) // 100 + 1, 0)
            for row, key in enumerate(batch.column("text_key").to_pylist()):
                if key in seen:  # copies have nothing to add
                    take[row] = 0
                seen.add(key)
            begin = np.cumsum(size) - size
            bounds = np.concatenate([[0], np.cumsum(take)])
            index = np.repeat(begin - bounds[:-1], take) + np.arange(bounds[-1])
            prefix = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles[index].view(np.int64)))
            bits = [_bitmap(shingles[a : a + n]) if k and common is not None else None for a, n, k in zip(begin, size, take, strict=True)]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(size, pa.int64()), prefix, pa.array(bits, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "prefix", "bits"],
            )

    return run


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each shingle, in a power of two of at least as many bits."""
    width = max(8, 1 << int(len(shingles) - 1).bit_length())
    marks = np.zeros(width, np.uint8)
    marks[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(marks, bitorder="little").tobytes()


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that share a shingle; rows come in order of shingles.

    A shingle with more than ``PAIRED`` texts gives no pairs but its texts: rows with
    ``frequent`` set, ``a`` the text and ``b`` the shingle.
    """
    shingle, text = np.zeros(0, np.int64), np.zeros(0, np.int64)
    begun = None  # shingle of a group that is too large to hold
    for batch in _and_none(batches):
        last = batch is None
        if not last:
            shingle = np.concatenate([shingle, batch.column("shingle").to_numpy()])
            text = np.concatenate([text, batch.column("text_key").to_numpy()])
        if not last and len(shingle) < 200_000:
            continue
        to = len(shingle) if last else int(np.searchsorted(shingle, shingle[-1]))
        if to == 0 and not last:  # one shingle fills all that is held
            begun = shingle[0]
            yield _edges(text, shingle, True)
            shingle, text = shingle[:0], text[:0]
            continue
        yield from _pairs(shingle[:to], text[:to], begun)
        shingle, text = shingle[to:], text[to:]


def _and_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _edges(a: np.ndarray, b: np.ndarray, frequent: bool) -> pa.RecordBatch:
    if not frequent:
        a, b = np.unique(np.sort(np.stack([a, b], 1)[a != b], 1), axis=0).T
    return pa.record_batch([pa.array(a), pa.array(b), pa.array(np.full(len(a), frequent))], ["a", "b", "frequent"])


def _pairs(shingle: np.ndarray, text: np.ndarray, begun: np.int64 | None) -> Iterator[pa.RecordBatch]:
    if not len(shingle):
        return
    starts = np.flatnonzero(np.diff(shingle, prepend=shingle[0] - 1))
    size = np.repeat(np.diff(starts, append=len(shingle)), np.diff(starts, append=len(shingle)))
    large = size > PAIRED
    if begun is not None:
        large |= shingle == begun
    yield _edges(text[large], shingle[large], True)
    small = np.flatnonzero(~large)
    for step in range(1, PAIRED):
        a = small[small + step < len(shingle)]
        a = a[shingle[a] == shingle[a + step]]
        if len(a):
            yield _edges(text[a], text[a + step], False)


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sizes and bitmaps allow a link; those of a frequent shingle only as far as they connect texts."""
    pairs = written(pairs.distinct(), "pairs")
    known = sets.where("bits is not null").dropDuplicates(["text_key"])
    left = pairs.where("not frequent")
    for columns in (["n_shingles"], ["bits"]):  # most pairs go by their sizes, before bitmaps are sent
        for side in "ab":
            renamed = [F.col(c).alias(f"{side}_{c}") for c in columns]
            left = left.join(known.select(F.col("text_key").alias(side), *renamed), side)
        if columns == ["n_shingles"]:
            low, high = F.least("a_n_shingles", "b_n_shingles"), F.greatest("a_n_shingles", "b_n_shingles")
            left = left.where(low * 100 >= high * PERCENT)
    members = pairs.where("frequent").select(F.col("a").alias("text_key"), F.col("b").alias("shingle"))
    members = members.join(known.select("text_key", "n_shingles", "bits"), "text_key")
    members = members.repartition("shingle").sortWithinPartitions("shingle", "n_shingles")
    return left.mapInArrow(_bits_allow, "a long, b long").unionByName(members.mapInArrow(_connected, "a long, b long"))


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that may hold among the texts of each shingle; rows come in order of shingles and sizes."""
    held: list[pa.RecordBatch] = []
    for batch in _and_none(batches):
        if batch is not None and not batch.num_rows:
            continue
        if held and (batch is None or batch.column("shingle")[-1] != held[0].column("shingle")[0]):
            rows = pa.Table.from_batches(held if batch is None else [*held, batch])
            shingle = rows.column("shingle").to_numpy()
            to = len(shingle) if batch is None else int(np.flatnonzero(shingle != shingle[-1])[-1]) + 1
            starts = np.flatnonzero(np.diff(shingle[:to], prepend=shingle[0] - 1))
            text, size = rows.column("text_key").to_numpy(), rows.column("n_shingles").to_numpy()
            found = [np.zeros((2, 0), np.int64)]
            for a, b in zip(starts, np.append(starts[1:], to), strict=True):
                found.append(text[a:b][possible_links(size[a:b], rows.column("bits")[a:b].to_pylist())])
            pairs = np.concatenate(found, 1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
            held = rows.slice(to).to_batches()
        elif batch is not None:
            held.append(batch)


def possible_links(size: np.ndarray, bits: list[bytes]) -> np.ndarray:
    """Pairs of sets that may link by size and bitmap: enough of them to connect all that may.

    ``size`` ascends. Returns two rows of positions.
    """
    width = np.array([len(b) for b in bits])
    group, pairs = np.arange(len(size)), [np.zeros((2, 0), np.int64)]
    end = np.searchsorted(size, size * 100 // PERCENT, "right")
    for bytes_each in np.unique(width):
        # Sets of up to 100 / 80 of a size have bitmaps of the same width or of twice that.
        rows = np.flatnonzero((width == bytes_each) | (width == 2 * bytes_each))
        marks = np.zeros((len(rows), -(-bytes_each // 8) * 8), np.uint8)
        for k, row in enumerate(rows):
            own = np.frombuffer(bits[row], np.uint8).reshape(-1, bytes_each)
            marks[k, :bytes_each] = np.bitwise_or.reduce(own, 0)
        marks = marks.view(np.uint64)
        slack = size[rows] - np.bitwise_count(marks).sum(1, dtype=np.int64)
        for k in range(int((width[rows] == bytes_each).sum())):
            one = rows[k]
            others = np.arange(k + 1, np.searchsorted(rows, end[one]))
            others = others[group[rows[others]] != group[one]]
            if not len(others):
                continue
            common = np.bitwise_count(marks[others] & marks[k]).sum(1, dtype=np.int64) + np.minimum(slack[others], slack[k])
            near = rows[others[common * (100 + PERCENT) >= PERCENT * (size[one] + size[rows[others]])]]
            if len(near):
                near = near[np.unique(group[near], return_index=True)[1]]
                pairs.append(np.stack([np.full(len(near), one), near]))
                group[np.isin(group, group[near])] = group[one]
    return np.concatenate(pairs, 1)


def _bits_allow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("a_n_shingles", "a_bits", "b_n_shingles", "b_bits"))
        allowed = [most_common(*row) * (100 + PERCENT) >= PERCENT * (row[0] + row[2]) for row in zip(*columns, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(allowed, pa.bool_()))


def most_common(a_size: int, a_bits: bytes, b_size: int, b_bits: bytes) -> int:
    """Most shingles that two sets with these bitmaps can share."""
    a, b = int.from_bytes(a_bits, "little"), int.from_bytes(b_bits, "little")
    width = 8 * min(len(a_bits), len(b_bits))
    a, b = _folded(a, width), _folded(b, width)
    # Common shingles set common bits; more than one on a bit count as slack.
    return (a & b).bit_count() + min(a_size - a.bit_count(), b_size - b.bit_count())


def _folded(bits: int, width: int) -> int:
    out = 0
    while bits:
        out |= bits & ((1 << width) - 1)
        bits >>= width
    return out


def _links(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each text of a cluster, ``a``: its ``links`` to others, and ``b``, a text connected with it.

    A text of a cluster in several blocks comes once for each pair of blocks.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("blocks"))
    blocks = clusters.drop("text_key").join(sizes, "component")
    blocks = blocks.withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    tasks = max(1, clusters.count() // TASK_TEXTS)
    first = (F.col("text_key") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("lowest"))
    members = possible_hits(texts.withColumn("key", F.col("text_key")), blocks.select(F.col("node").alias("key")))
    members = members.drop("key").join(blocks, first).dropDuplicates(["node", "lowest"])
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "text_key",
        "text",
        "copies",
        F.concat_ws(" ", "component", F.least("block", "other"), F.greatest("block", "other")).alias("cluster"),
        F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
    )
    grouped = paired.withColumn("task", F.pmod(F.hash("cluster"), F.lit(tasks))).groupBy("task")
    return grouped.applyInArrow(_join_clusters, "a long, b long, links long")


def _join_clusters(table: pa.Table) -> pa.Table:
    sets: list[np.ndarray] = []
    for batch in small_batches(table.select(["text"]).to_batches()):
        shingles, owner = _shingles(batch.column("text"))
        sets += np.split(shingles, np.searchsorted(owner, np.arange(1, batch.num_rows)))
    keys, copies, side = (table.column(c).to_numpy() for c in ("text_key", "copies", "side"))
    clusters: dict[str, list[int]] = {}
    for row, cluster in enumerate(table.column("cluster").to_pylist()):
        clusters.setdefault(cluster, []).append(row)
    links, group = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for rows in clusters.values():
        rows = np.array(sorted(rows, key=lambda r: side[r]))
        left = None if side[rows[0]] == 0 else int((side[rows] < 0).sum())  # two blocks, or one with itself
        links[rows], reached = tree_join([sets[r] for r in rows], copies[rows], left)
        group[rows] = rows[reached]
    return pa.table({"a": keys, "b": keys[group], "links": links})


@dataclass
class _Node:
    """The documents from ``low`` to ``high``, in the order of the tree."""

    low: int
    high: int
    below: list[_Node]
    bits: int  # OR of their bitmaps
    slack: int  # most shingles of one document that share a bit with another of it
    smallest: int
    largest: int
    core: np.ndarray  # shingles that all of them have

    def may_link(self, other: _Node) -> bool:
        """Whether sizes and bitmaps allow a link between documents of the two nodes."""
        if self.largest * 100 < PERCENT * other.smallest or other.largest * 100 < PERCENT * self.smallest:
            return False
        overlap = min((self.bits & other.bits).bit_count() + min(self.slack, other.slack), self.largest, other.largest)
        return overlap * (100 + PERCENT) >= PERCENT * (self.smallest + other.smallest)

    def all_link(self, other: _Node) -> bool:
        """Whether what all documents have in common links every pair."""
        needed = PERCENT * (self.largest + other.largest)
        common = min(len(self.core), len(other.core))
        if self is not other and common * (100 + PERCENT) >= needed:
            common = len(np.intersect1d(self.core, other.core, assume_unique=True))
        return common * (100 + PERCENT) >= needed


class _Sets:
    """Sets of shingles, numbered and one after another in one array, with their links so far."""

    def __init__(self, sets: list[np.ndarray], copies: np.ndarray):
        self.items, self.copies = np.unique(np.concatenate(sets), return_inverse=True)[1], copies
        self.size = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.size)])
        self.width = 1 << int(4 * self.size.mean()).bit_length()
        self.marks = np.zeros(int(self.items.max()) + 1, bool)
        self.links = np.zeros(len(sets), np.int64)
        self.group = np.arange(len(sets))

    def tree(self, low: int, high: int) -> _Node:
        level = [self._leaf(k, min(k + LEAF, high)) for k in range(low, high, LEAF)]
        while len(level) > 1:
            level = [self._above(level[k : k + FANOUT]) for k in range(0, len(level), FANOUT)]
        return level[0]

    def _leaf(self, low: int, high: int) -> _Node:
        items, size = self.items[self.bounds[low] : self.bounds[high]], self.size[low:high]
        used = np.zeros((high - low, self.width), bool)
        used[np.repeat(np.arange(high - low), size), items & (self.width - 1)] = True
        values, counts = np.unique(items, return_counts=True)
        bits = int.from_bytes(np.packbits(used.any(0)).tobytes(), "big")
        slack = int((size - used.sum(1)).max())
        return _Node(low, high, [], bits, slack, int(size.min()), int(size.max()), values[counts == high - low])

    def _above(self, below: list[_Node]) -> _Node:
        bits, core = 0, below[0].core
        for node in below:
            bits |= node.bits
            core = core if node is below[0] else np.intersect1d(core, node.core, assume_unique=True)
        slack, smallest, largest = max(n.slack for n in below), min(n.smallest for n in below), max(n.largest for n in below)
        return _Node(below[0].low, below[-1].high, below, bits, slack, smallest, largest, core)

    def link(self, one: int, others: np.ndarray | slice) -> None:
        self.links[one] += self.copies[others].sum()
        self.links[others] += self.copies[one]
        self._connect(one, others)

    def link_all(self, a: _Node, b: _Node) -> None:
        left, right = slice(a.low, a.high), slice(b.low, b.high)
        self.links[left] += self.copies[right].sum()
        if a is b:
            self.links[left] -= self.copies[left]
        else:
            self.links[right] += self.copies[left].sum()
            self._connect(a.low, right)
        self._connect(b.low, left)

    def _connect(self, one: int, others: np.ndarray | slice) -> None:
        groups = self.group[others]
        if (groups != self.group[one]).any():
            groups = np.append(groups, self.group[one])
            self.group[np.isin(self.group, groups)] = groups.min()

    def compare(self, a: _Node, b: _Node) -> None:
        """Link the documents of two leaves by their exact similarity."""
        for one in range(a.low, a.high):
            low = one + 1 if a is b else b.low
            if low == b.high:
                break
            own = self.items[self.bounds[one] : self.bounds[one + 1]]
            self.marks[own] = True
            found = self.marks[self.items[self.bounds[low] : self.bounds[b.high]]]
            common = np.add.reduceat(found, self.bounds[low : b.high] - self.bounds[low], dtype=np.int64)
            self.marks[own] = False
            linked = 100 * common >= PERCENT * (self.size[one] + self.size[low : b.high] - common)
            if linked.any():
                self.link(one, low + np.flatnonzero(linked))


def tree_join(sets: list[np.ndarray], copies: np.ndarray, left: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the number of others it links with, and a set that stands for its group.

    ``sets`` holds ascending arrays of distinct values, none empty; set k counts as
    ``copies[k]`` others. With ``left``, only the first so many sets are compared with
    the rest, else all with each other.
    """
    if len(sets) < 2 or left in (0, len(sets)):
        return np.zeros(len(sets), np.int64), np.arange(len(sets))
    # In order of size and lowest shingle, which puts copies side by side.
    side = np.arange(len(sets)) >= (left or 0)
    order = np.lexsort(([s[0] for s in sets], [len(s) for s in sets], side))
    found = _Sets([sets[k] for k in order], copies[order])
    top = found.tree(left or 0, len(sets))
    waiting = [(found.tree(0, left) if left else top, top)]
    while waiting:
        a, b = waiting.pop()
        if a is not b and not a.may_link(b):
            continue
        if a.all_link(b):
            found.link_all(a, b)
        elif not a.below and not b.below:
            found.compare(a, b)
        elif a is b:
            waiting += [(x, y) for k, x in enumerate(a.below) for y in a.below[k:]]
        elif not b.below or (a.below and a.high - a.low >= b.high - b.low):
            waiting += [(x, b) for x in a.below]
        else:
            waiting += [(a, x) for x in b.below]
    links, group = np.empty_like(found.links), np.empty_like(found.group)
    links[order], group[order] = found.links, order[found.group]
    return links, group
