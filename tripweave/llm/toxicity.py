"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of the embeddings of its hash and of the hashes of its
first letters, so that inflected and compound forms share what they begin with.
Filters of one to three words run over the whole text, each keeps its largest
value, and a linear layer turns these into a score. The model is trained with
numpy on a bounded sample of labelled documents; Spark scores all documents.

The cut between toxic and not is calibrated by language. The language is guessed
from frequent function words of the text itself, and the score is shifted so that
``CUT`` is the right cut in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripweave.llm.tables import written
from tripweave.llm.words import Words, find_words, small_batches, text_buffer

# Most labelled documents, and most bytes of their texts, that training reads.
TRAINING_DOCUMENTS = 6_000
TRAINING_BYTES = 40_000_000
CUT = 0.3
# Toxic texts are rarer in a corpus than in the sample: a false alarm counts as so many misses.
FALSE_ALARM = 4

NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
PREFIXES = (4, 6, 7)
BUCKETS = 1 << 16
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 16
CHUNK = 1 << 15

# Frequent function words that tell the language of a text.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with as on be at by this",
    "de": "der die und den von zu das mit sich des auf ist im dem nicht ein",
    "fr": "le la les et des une du est que dans qui pour pas sur au par",
    "es": "el los las y en que un una por con para del se su al lo",
}


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, k) for k, line in enumerate(FUNCTION_WORDS.values()) for w in line.split()]
    hashes = find_words(pa.array([w for w, _ in words])).hashes
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in words])[order]


def _languages(words: Words) -> np.ndarray:
    """For each text the language with most function words; one more for none."""
    table, language = _language_table()
    at = np.minimum(np.searchsorted(table, words.hashes), len(table) - 1)
    hit = table[at] == words.hashes
    n, kinds = len(words.first) - 1, len(FUNCTION_WORDS)
    owner = np.repeat(np.arange(n), np.diff(words.first))[hit]
    counts = np.bincount(owner * kinds + language[at[hit]], minlength=n * kinds).reshape(n, kinds)
    return np.where(counts.any(1), counts.argmax(1), kinds)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word, bounds of the texts, and their languages."""
    words = find_words(texts, NOT_LETTERS, PREFIXES)
    both = np.column_stack([words.hashes, words.prefixes])
    return (both & np.uint64(BUCKETS - 1)).astype(np.int32), words.first, _languages(words)


@dataclass
class ToxicityModel:
    """Weights of the network and the shift of each language."""

    embedding: np.ndarray
    filters: np.ndarray  # SIZE x (one slice of FILTERS for each word of each width)
    bias: np.ndarray
    output: np.ndarray
    offset: float
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def convolve(self, buckets: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Filter values at each word; ``left`` is how many words its text has from it on."""
        vectors = self.embedding[buckets].sum(1)
        parts = vectors @ self.filters
        out = np.empty((len(buckets), FILTERS * len(WIDTHS)), np.float32)
        column = 0
        for k, width in enumerate(WIDTHS):
            total = parts[:, column : column + FILTERS].copy()
            for step in range(1, width):
                shifted = parts[step:, column + step * FILTERS : column + (step + 1) * FILTERS]
                total[: len(shifted)] += shifted * (left[: len(shifted), None] > step)
            out[:, k * FILTERS : (k + 1) * FILTERS] = total
            column += width * FILTERS
        return out

    def pooled(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Largest value of each filter in each text, never below zero."""
        best = np.zeros((len(first) - 1, FILTERS * len(WIDTHS)), np.float32)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        left = first[owner + 1] - np.arange(len(owner))
        for at in range(0, len(buckets), CHUNK):
            to = min(len(buckets), at + CHUNK)
            more = min(len(buckets), to + max(WIDTHS) - 1)
            values = self.convolve(buckets[at:more], left[at:more])[: to - at] + self.bias
            starts = np.flatnonzero(np.diff(owner[at:to], prepend=-1))
            rows = owner[at:to][starts]
            best[rows] = np.maximum(best[rows], np.maximum.reduceat(values, starts))
        return best

    def scores(self, texts: pa.Array) -> np.ndarray:
        buckets, first, language = _features(texts)
        margin = self.pooled(buckets, first) @ self.output + self.offset - self.shifts[language]
        return 1 / (1 + np.exp(-np.clip(margin + np.log(CUT / (1 - CUT)), -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, epochs: int | None = None, seed: int = 7) -> ToxicityModel:
    """Fit the network to texts that fit in memory."""
    parts = [_features(texts[k : k + 100]) for k in range(0, len(texts), 100)] or [_features(texts)]
    buckets, language = (np.concatenate([p[k] for p in parts]) for k in (0, 2))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
    return train_on_buckets(buckets, first, language, labels, epochs, seed)


def train_on_buckets(
    buckets: np.ndarray, first: np.ndarray, language: np.ndarray, labels: np.ndarray, epochs: int | None = None, seed: int = 7
) -> ToxicityModel:
    """Fit the network; every fifth text only sets the cuts by language."""
    epochs = epochs or int(np.clip(80_000 / max(len(labels), 1), 12, 40))
    rng = np.random.default_rng(seed)
    wide = sum(WIDTHS) * FILTERS
    model = ToxicityModel(
        rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
        rng.normal(0, 0.3, (SIZE, wide)).astype(np.float32),
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        rng.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32),
        -1.0,
    )
    held = np.arange(len(labels)) % 5 == 4
    own = np.flatnonzero(~held)
    # Start from how much more often each bucket occurs in toxic texts, or rare languages are learned late.
    model.embedding[:, 0] = 0.5 * _leaning(buckets, first, own, labels)
    model.filters[0] = np.abs(model.filters[0]) + 0.3
    squares = {"embedding": np.full((BUCKETS, 1), 1e-3, np.float32), "rest": [np.full(w.shape, 1e-3, np.float32) for w in (model.filters, model.bias, model.output)]}
    for epoch in range(epochs if len(own) else 0):
        rate = 0.1 * (1 - epoch / epochs)
        rng.shuffle(own)
        for at in range(0, len(own), 32):
            _step(model, squares, buckets, first, own[at : at + 32], labels, rate)
    some = [slice(k, k + 100) for k in range(0, len(labels), 100)]
    pooled = [model.pooled(buckets[first[k.start] : first[min(k.stop, len(labels))]], first[k.start : k.stop + 1] - first[k.start]) for k in some]
    margin = np.concatenate([p @ model.output for p in pooled] or [np.zeros(0)]) + model.offset
    usual = _best_cut(margin[held], labels[held], 0.0)
    model.shifts[:] = usual
    for k in range(len(model.shifts)):
        these = held & (language == k)
        if labels[these].sum() >= 10:
            model.shifts[k] = _best_cut(margin[these], labels[these], usual)
    return model


def _leaning(buckets: np.ndarray, first: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of toxic to clean texts that hold each bucket, 0 where unseen."""
    texts = np.full((2, BUCKETS), 2.0)
    for row in rows:
        texts[labels[row], np.unique(buckets[first[row] : first[row + 1]])] += 1
    clean = (texts[0] - 2) * max(labels[rows].sum(), 1) / max((1 - labels[rows]).sum(), 1) + 2
    return np.log(texts[1] / clean)


def _best_cut(margin: np.ndarray, labels: np.ndarray, usual: float) -> float:
    """Of the cuts with the least weighted errors the middle one; ``usual`` without both kinds."""
    if len(margin) == 0 or labels.min() == labels.max():
        return usual
    order = np.argsort(margin)
    values, kinds = margin[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(kinds)]) + np.concatenate([FALSE_ALARM * np.cumsum((1 - kinds)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    ends = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    return float(0.5 * ends[best[0]] + 0.5 * ends[best[-1] + 1])


def _step(model: ToxicityModel, squares: dict, buckets, first, rows, labels, rate: float) -> None:
    """One update from a few texts; only the words that gave a maximum get a gradient."""
    size = FILTERS * len(WIDTHS)
    best, where = np.zeros((len(rows), size), np.float32), np.full((len(rows), size), -1)
    for k, row in enumerate(rows):
        a, b = first[row], first[row + 1]
        for at in range(a, b, CHUNK):
            to = min(b, at + CHUNK)
            more = min(b, to + max(WIDTHS) - 1)
            values = model.convolve(buckets[at:more], b - np.arange(at, more))[: to - at] + model.bias
            top = values.argmax(0)
            value = values[top, np.arange(size)]
            better = value > best[k]
            best[k, better], where[k, better] = value[better], top[better] + at
    margin = best @ model.output + model.offset
    error = (1 / (1 + np.exp(-margin)) - labels[rows]).astype(np.float32) / len(rows)
    error *= np.where(labels[rows] == 1, 2.0, 1.0)
    to_output = error @ best
    back = np.where(where >= 0, error[:, None] * model.output, 0).astype(np.float32)
    to_filters = np.zeros_like(model.filters)
    words, grads = [], []
    text, unit = np.nonzero(where >= 0)
    ends = first[rows + 1][text]
    column = 0
    for k, width in enumerate(WIDTHS):
        mine = unit // FILTERS == k
        for step in range(width):
            place = where[text[mine], unit[mine]] + step
            inside = place < ends[mine]
            t, u, place = text[mine][inside], unit[mine][inside], place[inside]
            col = column + step * FILTERS + u % FILTERS
            grad = back[t, u]
            vectors = model.embedding[buckets[place]].sum(1)
            np.add.at(to_filters.T, col, vectors * grad[:, None])
            words.append(buckets[place])
            grads.append(model.filters[:, col].T * grad[:, None])
        column += width * FILTERS
    for weights, grad, square in zip(
        (model.filters, model.bias, model.output), (to_filters, back.sum(0), to_output), squares["rest"], strict=True
    ):
        square += grad**2
        weights -= rate * 0.3 * grad / np.sqrt(square)
    model.offset -= rate * float(error.sum())
    if words:
        touched = np.concatenate(words)
        grad = np.repeat(np.concatenate(grads), touched.shape[1], axis=0)
        unique, index = np.unique(touched.ravel(), return_inverse=True)
        total = np.zeros((len(unique), SIZE), np.float32)
        np.add.at(total, index, grad)
        squares["embedding"][unique] += (total**2).mean(1, keepdims=True)
        model.embedding[unique] -= rate * total / np.sqrt(squares["embedding"][unique])


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the ids that never trains a model."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)).eqNullSafe(2)


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most ``TRAINING_DOCUMENTS`` labelled documents, a third of them toxic if there are as many.

    A text that would take the sample over ``TRAINING_BYTES`` is left out, and the next
    ones are taken as far as they fit. Repeated rows count once.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    order = F.xxhash64("_id", F.lit("train"))
    parts = [
        known.where(F.col("toxic") == kind).orderBy(order).limit(most)
        for kind, most in ((1, TRAINING_DOCUMENTS // 3), (0, TRAINING_DOCUMENTS * 2 // 3))
    ]
    texts = docs.select("doc_id", "text").where("text is not null")
    rows = texts.join(parts[0].unionByName(parts[1]), F.col("doc_id") == F.col("_id"))
    key = ["place", "text_key", "toxic"]
    rows = rows.select("text", "toxic", order.alias("place"), F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("bytes"))
    rows = written(rows.where(F.col("bytes") <= TRAINING_BYTES).dropDuplicates(key), "sample")
    chosen, left = [], TRAINING_BYTES
    for *row, size in rows.select(*key, "bytes").orderBy(*key).limit(TRAINING_DOCUMENTS).collect():
        if size <= left:
            chosen.append(tuple(row))
            left -= size
    chosen = docs.sparkSession.createDataFrame(chosen, "place long, text_key long, toxic int")
    return rows.join(chosen, key).orderBy(*key).select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents.

    Executors turn its texts into bucket numbers; only these come to the driver.
    """
    rows = training_sample(docs, labels).mapInArrow(_sample_features, "buckets binary, language int, toxic int").toArrow()
    language, toxic = (rows.column(c).to_numpy().astype(np.int64) for c in ("language", "toxic"))
    data, bounds = text_buffer(rows.column("buckets"))
    del rows
    per_word = 1 + len(PREFIXES)
    return train_on_buckets(data.view(np.uint16).reshape(-1, per_word), bounds // (2 * per_word), language, toxic)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        buckets, first, language = _features(batch.column("text"))
        bounds = pa.py_buffer((first * 2 * buckets.shape[1]).astype(np.int32))
        data = pa.py_buffer(buckets.astype(np.uint16).tobytes())
        packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, bounds, data])
        yield pa.record_batch([packed, pa.array(language.astype(np.int32)), batch.column("toxic")], ["buckets", "language", "toxic"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns with a ``toxicity`` between 0 and 1; from ``CUT`` on a text counts as toxic.

    Null and empty texts get the score of a text without words. An input column
    named ``toxicity`` is replaced.
    """
    kept = docs.drop("toxicity")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    schema = StructType([*kept.schema.fields, StructField("toxicity", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = shared.value.scores(batch.column("text")).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return kept.mapInArrow(run, schema)
