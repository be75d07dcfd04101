"""Document fingerprints that can be added up.

Each paragraph is hashed to a wide vector and a text's fingerprint is the sum of these
vectors, modulo a power of two in every place. The order of paragraphs does not matter,
and a paragraph is put in or taken out by adding or subtracting its vector, without the
rest of the text.

A second part of the vector counts sentences with random signs, in the same way. The
product of two such sums estimates how many sentences two texts share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tripweave.llm.words import Words, find_words, mix, small_batches

PARAGRAPH_ENDS, SENTENCE_ENDS = b"\n\r", b"\n\r.!?"
PLACES = 4  # of 64 bits
SIGNS = 128  # of 16 bits, a multiple of 64
BYTES = 8 * PLACES + 2 * SIGNS
_AT_ONCE = 1 << 14


def add_fingerprints(docs: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """All rows and columns with a binary ``<name>_fingerprint`` for each text column.

    Equal texts have equal fingerprints, and so have texts whose paragraphs (lines with
    any character) are the same in another order. Null and empty texts have one of zeros.
    Input columns with the names of new ones are replaced.
    """
    names = [f"{c}_fingerprint" for c in columns]
    kept = docs.drop(*names)
    schema = StructType([*kept.schema.fields, *[StructField(n, BinaryType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, columns[0]):
            prints = [_fingerprints(batch.column(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *prints], [*batch.schema.names, *names])

    return kept.mapInArrow(run, schema)


def _fingerprints(texts: pa.Array) -> pa.Array:
    paragraphs, sentences = (find_words(texts, ends, fold=False) for ends in (PARAGRAPH_ENDS, SENTENCE_ENDS))
    own = paragraphs.hashes ^ mix((paragraphs.end - paragraphs.start).astype(np.uint64))
    places = _sums(paragraphs, np.uint64, PLACES, lambda at: np.column_stack([mix(own[at] + np.uint64(k)) for k in range(PLACES)]))
    signs = _sums(sentences, np.int16, SIGNS, lambda at: _signs(sentences.hashes[at]))
    both = np.ascontiguousarray(np.concatenate([places.view(np.uint8), signs.view(np.uint8)], axis=1))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(BYTES), len(texts), [None, pa.py_buffer(both)]).cast(pa.binary())


def _signs(hashes: np.ndarray) -> np.ndarray:
    """A row of 1 and -1 for each hash, from the bits of the hash mixed anew."""
    words = np.column_stack([mix(hashes + np.uint64(k + 1)) for k in range(SIGNS // 64)])
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int16) * 2 - 1


def _sums(pieces: Words, kind: type, width: int, vectors: Callable[[slice], np.ndarray]) -> np.ndarray:
    """The sum of the vectors of each text's pieces, wrapping around."""
    out = np.zeros((len(pieces.first) - 1, width), kind)
    for at in range(0, len(pieces.hashes), _AT_ONCE):
        to = min(at + _AT_ONCE, len(pieces.hashes))
        text = np.searchsorted(pieces.first, np.arange(at, to), "right") - 1
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        out[text[starts]] += np.add.reduceat(vectors(slice(at, to)), starts, axis=0, dtype=kind)
    return out


def _split(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(prints), np.uint8).reshape(len(prints), BYTES)
    return np.ascontiguousarray(rows[:, : 8 * PLACES]).view(np.uint64), np.ascontiguousarray(rows[:, 8 * PLACES :]).view(np.int16)


def _combined(a: pd.Series, b: pd.Series, sign: int) -> pd.Series:
    parts = [x + y if sign > 0 else x - y for x, y in zip(_split(a), _split(b), strict=True)]
    rows = np.concatenate([np.ascontiguousarray(p).view(np.uint8) for p in parts], axis=1)
    return pd.Series([row.tobytes() for row in rows], dtype=object)


def with_paragraphs(fingerprint: Column, added: Column) -> Column:
    """The fingerprint of a text after paragraphs with the fingerprint ``added`` went in."""

    @F.pandas_udf("binary")
    def plus(a: pd.Series, b: pd.Series) -> pd.Series:
        return _combined(a, b, 1)

    return plus(fingerprint, added)


def without_paragraphs(fingerprint: Column, removed: Column) -> Column:
    """The fingerprint of a text after paragraphs with the fingerprint ``removed`` were taken out."""

    @F.pandas_udf("binary")
    def minus(a: pd.Series, b: pd.Series) -> pd.Series:
        return _combined(a, b, -1)

    return minus(fingerprint, removed)


def likeness(a: Column, b: Column) -> Column:
    """About which part of their sentences two texts share, from 0 to 1; 1 for equal fingerprints.

    The estimate is off by about 0.09 for texts that share nothing.
    """

    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        (places_a, x), (places_b, y) = _split(a), _split(b)
        x, y = x.astype(np.float64), y.astype(np.float64)
        size = (x**2).sum(1) + (y**2).sum(1)
        part = np.where(size > 0, 2 * (x * y).sum(1) / np.maximum(size, 1), 0)
        equal = (places_a == places_b).all(1) & (x == y).all(1)
        return pd.Series(np.where(equal, 1.0, np.clip(part, 0, 1)))

    return share(a, b)
