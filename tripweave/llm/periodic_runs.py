"""Runs: stretches of a text in which the same words come again and again.

A run is a stretch with period q, so words q apart are equal, that is at least two
periods long and that no neighbouring word extends. All runs of a text are found:

* Short periods are compared directly, word by word.
* Longer ones go by scales, each twice the last. A scale of t words selects the places
  whose next t words have the lowest hash near by. The choice depends on the words there
  alone, so where a text repeats itself, the same places are selected again. Two places
  with equal words after them propose their distance as a period of 2t to 4t.
* Inside a stretch that repeats at a shorter distance the selected places stand at equal
  steps. They count as one progression: distances within it are no new periods, and two
  progressions propose each of their distances once.
* A proposal is extended both ways as far as the words agree, which gives the run.

Texts are worked on in batches, laid end to end with a mark of its own after each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tripweave.llm.words import BASE, INVERSE, find_words, mix, small_batches, text_buffer

LEAST_WORDS = 12
SMALLEST_SCALE = 4
PRIMES = (2_147_483_647, 2_147_483_629)
_PIECE = 1 << 16  # words copied at once

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows and columns with ``runs`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and smallest period of every run of
    at least ``least_words`` words, by start, then period. ``collapsed`` is the text with
    only the first period of each run, words joined by one blank. Null and empty texts have
    no runs and become empty. Words are compared as they are written. Input columns named
    ``runs`` or ``collapsed`` are replaced.
    """
    kept = docs.drop("runs", "collapsed")
    schema = StructType([*kept.schema.fields, StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = [*batch.columns, *_runs_of_texts(batch.column("text"), least_words)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(run, schema)


def _runs_of_texts(texts: pa.Array, least_words: int) -> tuple[pa.Array, pa.Array]:
    words = find_words(texts, fold=False)
    n, owner = len(texts), np.repeat(np.arange(len(texts)), np.diff(words.first))
    # After each text a mark that occurs nowhere else, so that no run crosses it.
    marks = mix(np.arange(1, n + 1, dtype=np.uint64)) ^ np.uint64(0xA5A5A5A5A5A5A5A5)
    line = np.insert(words.hashes, words.first[1:], marks)
    start, length, period = runs_of_sequence(line, int(np.diff(words.first).max(initial=0)), least_words)
    text = np.searchsorted(words.first[1:] + np.arange(n), start, "right")
    start = start - text  # back to the place among the words alone
    drop = np.zeros(len(owner) + 1, np.int64)
    np.add.at(drop, start + period, 1)
    np.add.at(drop, start + length, -1)
    keep = np.flatnonzero(np.cumsum(drop)[:-1] == 0)
    columns = [pa.array(c.astype(np.int64)) for c in (start - words.first[text], length, period)]
    runs = pa.StructArray.from_arrays(columns, fields=[pa.field(f.name, pa.int64()) for f in _RUN])
    bounds = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
    return pa.ListArray.from_arrays(bounds, runs), _joined(texts, words.start[keep], words.end[keep], owner[keep])


def _joined(texts: pa.Array, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> pa.Array:
    """The given words of each text, joined by one blank."""
    data, _ = text_buffer(texts)
    first = np.diff(owner, prepend=-1) != 0
    size = end - start + ~first  # a word and the blank before it
    out = np.full(int(size.sum()), 32, np.uint8)
    to = np.cumsum(size)
    for at in range(0, len(size), _PIECE):
        a, n = start[at : at + _PIECE], (end - start)[at : at + _PIECE]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[np.repeat(to[at : at + _PIECE] - n, n) + step] = data[np.repeat(a, n) + step]
    bounds = np.concatenate([[0], to])[np.searchsorted(owner, np.arange(len(texts) + 1))]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out))


def runs_of_sequence(line: np.ndarray, longest: int, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period.

    ``line`` holds a 64-bit number for each word; no run is longer than ``longest``.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(2 * SMALLEST_SCALE, longest // 2 + 1)):
        same = np.diff((line[period:] == line[:-period]).astype(np.int8), prepend=0, append=0)
        start, stop = np.flatnonzero(same == 1), np.flatnonzero(same == -1)
        long = stop - start >= max(period, least - period)
        found.append(np.column_stack([start, stop - start + period, np.full(len(start), period)])[long])
    scale, same_words = SMALLEST_SCALE, None
    while 4 * scale <= longest:
        places, distances = _proposals(line, scale)
        if len(places):
            same_words = same_words or _Agreement(line)
            back, ahead = same_words.around(places, distances)
            rows = np.column_stack([places - back, back + ahead + distances, distances])
            found.append(rows[(back + ahead >= distances) & (rows[:, 1] >= least)])
        scale *= 2
    rows = np.concatenate(found)
    # A multiple of a run's period gives the same stretch again: the smallest one stays.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    rows = rows[new]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    return rows[:, 0], rows[:, 1], rows[:, 2]


def _spread(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best value of each window of ``width``, a power of two."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _contexts(line: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    powers = _powers_of(BASE, len(line))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(line * powers)])
    return mix((sums[size:] - sums[:-size]) * _powers_of(INVERSE, len(line))[: len(line) - size + 1])


_POWERS: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch unless very many."""
    known = _POWERS.get(base, np.zeros(0, np.uint64))
    if len(known) < n:
        known = np.full(max(n, 1 << 16), np.uint64(base), np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= 1 << 20:
            _POWERS[base] = known
    return known[:n]


def _proposals(line: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of 2 to 4 times ``scale`` at which the text may repeat itself.

    Some place among the first ``scale`` of a run, and the one a period later, are both
    selected: the windows that select them hold the same words.
    """
    context = _contexts(line, scale)
    if len(context) < scale:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lowest = np.pad(_spread(context, scale, np.minimum), scale - 1)
    place = np.flatnonzero(_spread(lowest, scale, np.maximum) == context)
    order = np.argsort(context[place], kind="stable")
    place, value = place[order], context[place][order]
    # Progressions: places with equal words after them, at equal steps of a third of the scale at most.
    gap = np.diff(place)
    near = (value[1:] == value[:-1]) & (gap <= scale // 3)
    joined = near.copy()
    joined[1:] &= ~near[:-1] | (gap[1:] == gap[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~joined]))
    tail = np.append(head[1:], len(place)) - 1
    first, last, value = place[head], place[tail], value[head]
    step = np.where(tail > head, gap[np.minimum(head, len(gap) - 1)] if len(gap) else 0, 0)
    places, distances = [], []
    for ahead in range(1, len(first)):
        a, b = slice(None, -ahead), slice(ahead, None)
        closest = first[b] - last[a]
        pair = np.flatnonzero((value[a] == value[b]) & (closest < 4 * scale))
        if len(pair) == 0:
            break
        other = pair + ahead
        closest, farthest = closest[pair], last[other] - first[pair]
        by = np.maximum(np.gcd(step[pair], step[other]), 1)
        low = closest + np.maximum(0, -((closest - 2 * scale) // by)) * by
        count = np.maximum(0, (np.minimum(farthest, 4 * scale - 1) - low) // by + 1)
        which = np.repeat(np.arange(len(pair)), count)
        distance = low[which] + (np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)) * by[which]
        places.append(np.maximum(first[pair][which], first[other][which] - distance))
        distances.append(distance)
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(distances)


class _Agreement:
    """How far a text agrees with itself at a distance, from hashes of its beginnings."""

    def __init__(self, line: np.ndarray) -> None:
        self.sums, self.powers, self.size = [], [], len(line)
        for prime in PRIMES:
            p = np.uint64(prime)
            powers, top = np.ones(1, np.uint64), np.uint64(1_000_003)
            while len(powers) <= len(line):
                powers = np.concatenate([powers, powers * top % p])
                top = top * top % p
            self.powers.append(powers)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(line % p * powers[: len(line)] % p)]))

    def _equal(self, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
        out = np.ones(len(at), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers, strict=True):
            p, other = np.uint64(prime), at + distance
            here = (sums[at + size] - sums[at]) % p * powers[distance] % p
            out &= here == (sums[other + size] - sums[other]) % p
        return out

    def around(self, place: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equal words before each place, and from it on."""
        back, ahead = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        size = 1 << max(self.size.bit_length() - 1, 0)
        while size:
            fits = np.flatnonzero(place + distance + ahead + size <= self.size)
            ahead[fits[self._equal((place + ahead)[fits], distance[fits], size)]] += size
            fits = np.flatnonzero(place - back - size >= 0)
            back[fits[self._equal((place - back)[fits] - size, distance[fits], size)]] += size
            size //= 2
        return back, ahead
