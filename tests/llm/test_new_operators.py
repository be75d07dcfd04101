"""Periodic runs, spelling variants and additive fingerprints against brute force.

All texts and words are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweave.llm.multiset_hash import BYTES, add_fingerprints, likeness, with_paragraphs, without_paragraphs
from tripweave.llm.periodic_runs import find_runs, runs_of_sequence
from tripweave.llm.spelling import group_spellings, letter_runs
from tripweave.llm.words import mix


def all_runs(words, least=12):
    """Every stretch with each period, compared word by word; the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            size = at - start + period
            if at > start and size >= max(2 * period, least):
                found.setdefault((start, size), period)
            at += 1
    return sorted((start, period, size) for (start, size), period in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_repetitive_sequences(seed):
    rng = random.Random(seed)
    for _ in range(80):
        size, kinds = rng.randrange(1, 240), rng.choice([1, 2, 3, 40])
        words = [rng.randrange(kinds) for _ in range(size)]
        for _ in range(rng.randrange(4)):
            start, period = rng.randrange(size), rng.randrange(1, 60)
            for at in range(start, rng.randrange(start, size)):
                words[at] = words[start + (at - start) % period]
        if rng.random() < 0.3:  # one period twice, with a break of phase between
            part = words[: rng.randrange(1, 30)]
            words = (part * size)[: size // 2] + (part[rng.randrange(len(part)) :] * size)[: size // 2]
        line = mix(np.array(words, np.uint64) + np.uint64(1))
        start, length, period = runs_of_sequence(line, len(line))
        assert list(zip(start, period, length, strict=True)) == all_runs(words)


def test_runs_of_odd_texts(spark):
    song = " ".join(["la le li"] * 5)
    texts = [None, "", " \n", "one", song, f"x  {song}\ny", song + " La", "wort " * 40_000]
    rows = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in find_runs(rows).collect()}
    assert [found[k]["runs"] for k in range(4)] == [[]] * 4
    assert [found[k]["collapsed"] for k in range(4)] == ["", "", "", "one"]
    assert [tuple(r) for r in found[4]["runs"]] == [(0, 15, 3)] and found[4]["collapsed"] == "la le li"
    assert [tuple(r) for r in found[5]["runs"]] == [(1, 15, 3)] and found[5]["collapsed"] == "x la le li y"
    assert found[6]["collapsed"] == "la le li La"
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 40_000, 1)] and found[7]["collapsed"] == "wort"
    assert find_runs(rows.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def test_spelling_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcéÿ") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    words = [w for w in stems for _ in range(rng.randrange(1, 30))]
    words += [w[: (k := rng.randrange(len(w)))] + rng.choice(["", "a", "é"]) + w[k + rng.randrange(2) :] for w in words]
    words += ["x" * 30_000] * 3 + ["x" * 29_999] * 9
    table = spark.createDataFrame([(w,) for w in words] + [(None,)] * 4, "word string").repartition(5)
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    rows = group_spellings(table).collect()
    assert len(rows) == len(counts)
    for r in rows:
        root = r["word"]
        while root in form:
            root = form[root]
        w = r["word"]
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (counts[w], len(near[w]), form.get(w), counts.get(form.get(w)), root)


def test_letter_runs(spark):
    docs = spark.createDataFrame([("Ab1c-ÉD",), (None,), ("",)], "text string")
    assert [r["word"] for r in letter_runs(docs).collect()] == ["ab", "c", "Éd"]
    assert group_spellings(letter_runs(docs)).count() == 0


def test_fingerprints_add_up(spark):
    rows = [(1, "a b.\nc\n\nd", "d\na b.\nc"), (2, "a\na\nb", "a\nb"), (3, None, ""), (4, "A", "a"), (5, "x\ny\nx", "x\nx\ny")]
    prints = add_fingerprints(spark.createDataFrame(rows, "id long, text string, other string"), ["text", "other"])
    found = {r["id"]: (bytes(r["text_fingerprint"]), bytes(r["other_fingerprint"])) for r in prints.collect()}
    assert [found[k][0] == found[k][1] for k in range(1, 6)] == [True, False, True, False, True]
    assert found[3][0] == bytes(BYTES)
    parts = add_fingerprints(spark.createDataFrame([("p\nq. r\ns", "p\ns", "q. r")], "text string, rest string, part string"), ["text", "rest", "part"])
    whole, rest, part = (F.col(f"{c}_fingerprint") for c in ("text", "rest", "part"))
    row = parts.select(whole, with_paragraphs(rest, part).alias("sum"), rest, without_paragraphs(whole, part).alias("left")).first()
    assert row["text_fingerprint"] == row["sum"] and row["rest_fingerprint"] == row["left"]


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(1)
    rows = []
    for k in range(200):
        sentences = [f"{rng.random()}".replace(".", "") for _ in range(80)]
        shared = k % 5 * 10
        rows.append((shared / 40, ". ".join(sentences[:40]), ". ".join(sentences[:shared] + sentences[40 : 80 - shared])))
    prints = add_fingerprints(spark.createDataFrame(rows, "part double, text string, other string"), ["text", "other"])
    near = prints.groupBy("part").agg(F.avg(likeness(F.col("text_fingerprint"), F.col("other_fingerprint"))).alias("near"))
    for r in near.collect():
        assert abs(r["near"] - r["part"]) < 0.06
