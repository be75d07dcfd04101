"""Word and byte hashing of whole Arrow text columns with numpy.

A batch of texts is one byte buffer, so words are found and hashed for all texts
of a batch at once, without a Python loop over rows or words. Null texts count
as empty. Words never cross texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACES = bytes([32, *range(9, 14)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 17  # bytes hashed at once: what stays in a core's cache


def word_count(text: Column) -> Column:
    """Number of words of a text column; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
POWERS = _powers(BASE, _SLICE + 4096)
INVERSES = _powers(INVERSE, _SLICE + 4096)
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 bounds of the texts."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of a batch of texts.

    ``hashes`` has one value per word, ``start`` and ``end`` its byte range in the
    batch, and the words of text i are ``first[i]`` to ``first[i + 1]``.
    ``prefixes`` has a column of hashes for each asked prefix length.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    prefixes: np.ndarray


def find_words(
    texts: pa.Array,
    separators: bytes = SPACES,
    prefix_lengths: tuple[int, ...] = (),
    fold: bool = True,
) -> Words:
    """Words of every text, with A-Z read as a-z unless ``fold`` is off."""
    data, bounds = text_buffer(texts)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = np.take(is_word, data)
    change = np.diff(inside)
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word ends and the next text's begins
    start = np.flatnonzero(change == 1)
    end = np.flatnonzero(change == -1)
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    lengths = [None, *prefix_lengths]
    out = np.zeros((len(lengths), len(start)), np.uint64)
    codes = BYTE_CODES.copy()
    if fold:
        codes[65:91] = BYTE_CODES[97:123]
    at = 0
    while at < len(start):  # by slices, so that the powers needed stay few
        origin = start[at]
        to = max(at + 1, int(np.searchsorted(end, origin + _SLICE, "right")))
        stop = end[to - 1]
        if stop - origin > _SLICE:  # one word longer than a slice
            for k, n in enumerate(lengths):
                out[k, at] = _long_word(codes, data[origin : stop if n is None else min(stop, origin + n)])
            at = to
            continue
        sums = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum(np.take(codes, data[origin:stop]) * POWERS[: stop - origin], out=sums[1:])
        a, b = start[at:to] - origin, end[at:to] - origin
        for k, n in enumerate(lengths):
            e = b if n is None else np.minimum(b, a + n)
            out[k, at:to] = (sums[e] - sums[a]) * INVERSES[a]
        at = to
    out = mix(out.ravel()).reshape(out.shape)
    return Words(out[0], start, end, np.searchsorted(start, bounds), out[1:].T)


def _long_word(codes: np.ndarray, data: np.ndarray) -> np.uint64:
    total, power = np.zeros(1, np.uint64), 1
    for at in range(0, len(data), _SLICE):
        part = data[at : at + _SLICE]
        total += (codes[part] * POWERS[: len(part)]).sum(dtype=np.uint64, keepdims=True) * np.uint64(power)
        power = power * pow(BASE, len(part), 1 << 64) % (1 << 64)
    return total[0]


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word sequences of each text and the text of each.

    A text with fewer words gives its whole sequence as one; a text without words
    gives none.
    """
    count = np.diff(words.first)
    per = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), per)
    begin = words.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per)
    left = words.first[owner + 1] - begin
    out = np.zeros(len(owner), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        out = (out + np.where(left > k, padded[begin + k], np.uint64(0))) * _ODD
        out ^= out >> np.uint64(29)
    return mix(out), owner


def distinct_by_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text, ascending, and their texts."""
    order = np.argsort(hashes)
    few = np.uint16 if len(owner) == 0 or owner[-1] < 1 << 16 else np.int64  # 16 bits sort by counting
    order = order[np.argsort(owner[order].astype(few), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], owner[keep]


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-2)) if len(part) else np.zeros(1, np.int64)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(int(a), int(b - a))
