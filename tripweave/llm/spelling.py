"""Words that are one typing error apart, grouped under their most frequent spelling.

The letters are hashed to a few symbols, which leaves short reduced words from a small
alphabet. For each of them the full one-edit neighbourhood is generated: the word itself,
all deletions and all replacements by another symbol (an insertion is the deletion seen
from the longer word). Joined with the reduced vocabulary this gives every pair of words
that can be one edit apart, and some that are not; the words themselves decide.

Neighbourhoods are numbers, not texts: the value of a changed word follows from that of
the word in one step, so words of any length are cheap. The values of the unreduced words
rule out most false pairs before any word is fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.tables import written
from tripweave.llm.words import BASE, INVERSE, mix

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 8
LEAST_LETTERS, LEAST_COUNT = 5, 3
# A form has at least so many times the occurrences of the word it corrects.
MORE_FREQUENT = 2
BITMAP = 1 << 26
_LETTERS_AT_ONCE = 1 << 16
# Places of changes that have none of their own: equal reduced words, and deletions.
_ANYWHERE, _DELETED = -1, -2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``word``: every run of letters of every text, A-Z in lower case; null texts have none."""
    return docs.select(F.explode(F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))).alias("word"))


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The distinct words with their more frequent spelling, one row for each word.

    ``words`` has a row for each occurrence in ``word``, made of letters up to U+00FF; nulls
    do not count. Words with fewer letters or occurrences are left out. Returns ``word``, ``n``
    (occurrences), ``n_near`` (words exactly one inserted, deleted or replaced letter away),
    ``form`` (the most frequent of these if it has at least twice as many occurrences, ties
    to the smaller word, else null), ``form_n`` and ``root`` (the last form reached by
    going from form to form; the word itself if it has none).
    """
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= least_count).withColumn("id", F.xxhash64("word"))
    vocabulary = written(counts, "vocabulary")
    pairs = _near_words(vocabulary)
    best = F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(best).alias("best"))
    table = vocabulary.select("word", "n").join(near, "word", "left")
    better = -F.col("best.n") >= MORE_FREQUENT * F.col("n")
    table = table.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.word")).alias("form"),
        F.when(better, -F.col("best.n")).alias("form_n"),
    )
    table = written(table, "forms")
    roots = _roots(table.where("form is not null").select("word", F.col("form").alias("root")))
    return table.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """Both orders of every pair of words one edit apart: word, other, other_n."""
    reduced = vocabulary.select("id", "word")
    plain = written(reduced.mapInArrow(_reduced_words, "other long, other_full long, other_size int, code long"), "reduced")
    changed = reduced.mapInArrow(_neighbourhoods(_filled(plain)), "id long, full long, size int, place int, code long")
    # Words of equal length meet from both sides; one of the two is enough.
    once = (F.col("size") > F.col("other_size")) | (F.col("id") < F.col("other"))
    pairs = changed.join(plain, "code").where(once).select("id", "other", "full", "other_full", "size", "place")
    pairs = pairs.mapInArrow(_one_edit_apart, "id long, other long")
    a, b = (vocabulary.select(F.col("id").alias(i), F.col("word").alias(w), F.col("n").alias(n)) for i, w, n in (("id", "word", "n"), ("other", "word_b", "n_b")))
    near = pairs.join(a, "id").join(b, "other").where(F.levenshtein("word", "word_b", 1) == 1)
    both = F.array(
        F.struct("word", F.col("word_b").alias("other"), F.col("n_b").alias("other_n")),
        F.struct(F.col("word_b").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return near.select(F.inline(both))


def _filled(plain: DataFrame) -> np.ndarray:
    """A bitmap of the reduced vocabulary, of a fixed size: what it lacks need not be joined."""
    bucket = F.col("code").bitwiseAND(BITMAP - 1)
    bits = plain.groupBy(F.shiftright(bucket, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 AS int))")).alias("bits"))
    rows = bits.toArrow()  # BITMAP / 64 rows at most
    out = np.zeros(BITMAP // 64, np.uint64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each one; every round doubles the steps taken."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(forms.join(ahead, "root", "left"), "roots")
        forms = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            return forms


def _symbols() -> np.ndarray:
    """The symbol of each letter, from 1 on."""
    return mix(np.arange(256, dtype=np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and sizes of a few words at a time, and all their letters."""
    for batch in batches:
        words, ids = batch.column("word").to_pylist(), batch.column("id").to_numpy()
        sizes = np.array([len(w) for w in words], np.int64)
        part = np.cumsum(sizes) // _LETTERS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(words)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield ids[a:b], sizes[a:b], np.frombuffer("".join(words[a:b]).encode("latin-1"), np.uint8)


def _code(value: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a reduced word is joined by: its value, told apart by its length."""
    return mix(value ^ mix(lengths.astype(np.uint64)))


def _rows(names: list[str], ids: np.ndarray, full: np.ndarray, sizes: np.ndarray, *others: np.ndarray) -> pa.RecordBatch:
    columns = [ids, full.view(np.int64), sizes.astype(np.int32), *others]
    columns[-1] = columns[-1].view(np.int64)
    return pa.record_batch([pa.array(c) for c in columns], names)


def _reduced_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = _symbols()
    for ids, sizes, letters in _letters(batches):
        start = np.cumsum(sizes) - sizes
        power = _powers(BASE, int(sizes.max()))[np.arange(len(letters)) - np.repeat(start, sizes)]
        full, value = (np.add.reduceat(codes * power, start) for codes in (letters.astype(np.uint64), symbols[letters]))
        yield _rows(["other", "other_full", "other_size", "code"], ids, full, sizes, _code(value, sizes))


def _neighbourhoods(filled: np.ndarray):
    """The value of each reduced word, of its deletions and of its replacements, if the vocabulary may have it."""

    def known(ids, full, sizes, places, code) -> pa.RecordBatch:
        bit = code & np.uint64(BITMAP - 1)
        hit = np.flatnonzero(filled[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
        columns = (ids[hit], full[hit], sizes[hit], places[hit].astype(np.int32), code[hit])
        return _rows(["id", "full", "size", "place", "code"], *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _symbols()
        for ids, sizes, letters in _letters(batches):
            start = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(ids)), sizes)
            place = np.arange(len(letters)) - start[owner]
            power = _powers(BASE, int(sizes.max()))[place]
            symbols = table[letters]
            full, full_without = _deletions(letters.astype(np.uint64) * power, start, owner)
            value, without = _deletions(symbols * power, start, owner)
            yield known(ids, full, sizes, np.full(len(ids), _ANYWHERE), _code(value, sizes))
            # Taking any one of several equal letters in a row gives the same word.
            new = np.append(True, letters[1:] != letters[:-1])
            new[start] = True
            of = owner[new]
            yield known(ids[of], full_without[new], sizes[of], np.full(len(of), _DELETED), _code(without[new], sizes[of] - 1))
            for shift in range(1, SYMBOLS):
                other = (symbols - np.uint64(1) + np.uint64(shift)) % np.uint64(SYMBOLS) + np.uint64(1)
                changed = value[owner] + (other - symbols) * power
                yield known(ids[owner], full[owner], sizes[owner], place, _code(changed, sizes[owner]))

    return run


def _deletions(terms: np.ndarray, start: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each word, and what it is without each of its letters."""
    value, upto = np.add.reduceat(terms, start), np.cumsum(terms)
    before = upto - terms - (upto - terms)[start][owner]
    return value, before + (value[owner] - before - terms) * np.uint64(INVERSE)


def _one_edit_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full values differ by one letter at the place that was changed."""
    for batch in batches:
        full, other, size, place = (batch.column(c).to_numpy() for c in ("full", "other_full", "size", "place"))
        apart = full.view(np.uint64) - other.view(np.uint64)
        good = (place == _DELETED) & (apart == 0)
        rows, at = np.flatnonzero((place != _DELETED) & (apart != 0)), 0
        inverse = _powers(INVERSE, int(size.max(initial=0)) + 1)
        fixed = rows[place[rows] >= 0]
        good[fixed] = _is_letter(apart[fixed] * inverse[place[fixed]])
        rows = rows[place[rows] == _ANYWHERE]
        while len(rows):
            good[rows] |= _is_letter(apart[rows] * inverse[at])
            at += 1
            rows = rows[~good[rows] & (size[rows] > at)]
        yield pa.record_batch([batch.column(c) for c in ("id", "other")], ["id", "other"]).filter(pa.array(good))


def _is_letter(difference: np.ndarray) -> np.ndarray:
    return np.abs(difference.view(np.int64)) < 256
