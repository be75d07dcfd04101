"""Operators on text collections against plain Python, on small made-up rows that
include null, empty, repeated and very short texts."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tripweave.llm import decontaminate, importance, mixing, pivot_index, queries, repeated_text, secrets, sharding, signature_tree, toxicity, url_filter, words
from tripweave.llm.components import merged_groups
from tripweave.llm.pivot_index import similar_vectors

SCHEMA = "doc_id long, text string, source string, _id string"


def word_list(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(words.WORD_PATTERN, lower)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "kalo miru seta vono piha".split() for b in "ne ra tik us oly em".split()]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    out = [None, "", " \t", "one two", "ONE  two", "short text of six words here"]
    for size in (30, 90, 200):
        base = make(size)
        out += [" ".join(base), " ".join(base)]
        for edits in (1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    passage = " ".join(make(90))
    out += [" ".join(make(20)) + " " + passage + " " + " ".join(make(30)) for _ in range(3)]
    return [*out, "ab " * 400, "ÄÖ " * 150]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, f"s{k % 4}" if k % 7 else None, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def empty(spark, schema=SCHEMA):
    return spark.createDataFrame([], schema)


def test_words_equal_the_pattern(texts):
    found = words.find_words(pa.array(texts))
    assert np.diff(found.first).tolist() == [len(word_list(t)) for t in texts]
    flat = [w for t in texts for w in word_list(t)]
    assert len(set(zip(flat, found.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(found.hashes.tolist()))


def test_word_longer_than_a_slice_and_small_batches():
    long_word = "a" * (words._SLICE * 2 + 5)
    found = words.find_words(pa.array([f"x {long_word} y", long_word]))
    assert found.hashes[1] == found.hashes[3] and len(found.hashes) == 4
    batch = pa.record_batch([pa.array(["ab", None, "cdefgh", ""])], ["text"])
    parts = list(words.small_batches([batch], most=3))
    assert [t for p in parts for t in p.column(0).to_pylist()] == ["ab", None, "cdefgh", ""]


def similar_groups(texts):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := word_list(t)) else set() for t in texts]
    group, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), g, n) for k, (s, g, n) in enumerate(zip(sets, group, links, strict=True))]


@pytest.mark.parametrize("block", [signature_tree.CLUSTER_BLOCK, 3])
def test_similar_documents_equal_all_pairs(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(signature_tree, "CLUSTER_BLOCK", block)
    want = similar_groups(texts)
    got = signature_tree.similarity_groups(docs).collect()
    assert sorted(map(tuple, got)) == want
    kept = signature_tree.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k, n, g, _ in want if g == k or not n)
    assert signature_tree.similarity_groups(empty(spark)).count() == 0


def test_texts_made_of_widespread_lines_stay_apart(spark, monkeypatch):
    """Texts that share lines with many others (all made up) are not compared unless they may link."""
    lines = [" ".join(f"w{line}x{k}" for k in range(60)) for line in range(12)]
    texts = ["\n".join(three) for three in itertools.combinations(lines, 3)]
    texts += [f"{t} end" for t in texts[:20]]
    compared, links = [], signature_tree._links
    monkeypatch.setattr(signature_tree, "_links", lambda t, clusters: compared.append(clusters.count()) or links(t, clusters))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, signature_tree.similarity_groups(docs).collect())) == similar_groups(texts)
    assert compared == [40]
    assert signature_tree.keep_one_of_each_group(docs).count() == 220
    assert compared == [40, 40]


def test_possible_links_connect_all_that_bitmaps_allow():
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 1 << 40, n).astype(np.uint64) for n in (3, 7, 9, 60, 70, 200, 250)]
    sets = [np.unique(np.where(rng.random(len(b)) < edits, rng.integers(0, 1 << 40, len(b)).astype(np.uint64), b)) for b in base for edits in (0, 0.02, 0.05, 0.3, 0.9)]
    sets.sort(key=len)
    size, bits = [len(s) for s in sets], [signature_tree._bitmap(s) for s in sets]
    want = [
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if size[a] * 100 >= 80 * size[b] and signature_tree.most_common(size[a], bits[a], size[b], bits[b]) * 180 >= 80 * (size[a] + size[b])
    ]
    got = signature_tree.possible_links(np.array(size), bits)
    alone = np.arange(len(sets))
    assert set(zip(*got.tolist(), strict=True)) <= set(want)
    groups = [merged_groups(alone, *np.array(pairs)).tolist() for pairs in (got, list(zip(*want, strict=True)))]
    assert groups[0] == groups[1] and 1 < len(set(groups[0])) < len(sets)


@pytest.mark.parametrize("left", [None, 0, 1, 90, 184])
@pytest.mark.parametrize("edits", [0.001, 0.02, 0.08])
def test_tree_join_finds_every_link(left, edits):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 9_000, 60)
    sets = [np.unique(np.where(rng.random(60) < edits, rng.integers(0, 9_000, 60), base)) for _ in range(180)]
    sets += [np.unique(rng.integers(0, 9_000, n)) for n in (1, 5, 60, 300)]
    sets = [sets[k] for k in rng.permutation(len(sets))]
    copies = rng.integers(1, 4, len(sets))
    links, group = [0] * len(sets), list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if (left is None or b < left <= a) and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                links[a], links[b] = links[a] + copies[b], links[b] + copies[a]
                group = [group[b] if g == group[a] else g for g in group]
    got, reached = signature_tree.tree_join(sets, copies, left)
    assert got.tolist() == links
    assert len(set(zip(group, reached.tolist(), strict=True))) == len(set(group)) == len(set(reached.tolist()))


def test_repeated_strings_equal_a_count_of_all_strings(spark, docs, texts, workdir):
    data = [(t or "").encode() for t in texts]
    n = repeated_text.LENGTH
    count = collections.Counter(b[i : i + n] for b in data for i in range(len(b) - n + 1))
    want, left_of = [], {}
    for k, b in enumerate(data):
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - n + 1):
            if count[b[i : i + n]] > 1:
                covered[i : i + n] = True
        left = bytes(np.frombuffer(b, np.uint8)[~covered])
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        left_of[k] = (left, bytes(np.frombuffer(b, np.uint8)[covered]))
        want.append((k, len(b), int(covered.sum()), spans, hashlib.sha256(left).hexdigest()))
    assert sum(w[2] > 0 for w in want) > 5
    docs.write.parquet(f"{workdir}/documents.parquet")
    assert sorted(map(tuple, queries.repeated_passages(spark, workdir).collect())) == want
    rows = repeated_text.remove_repeats(docs).collect()
    cut = lambda r: b"".join(data[r["doc_id"]][s["start"] : s["start"] + s["size"]] for s in r["removed"])
    assert {r["doc_id"]: (bytes(r["kept"]), cut(r)) for r in rows} == left_of
    assert repeated_text.remove_repeats(empty(spark)).count() == 0


def test_mix_meets_targets(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] and sum(r["taken_by_shard"]) == r["taken"] for r in rows)
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), [5, 2, 1, 5, 2], strict=True))
    full = {s for s in size if target[s] >= 3 * size[s] - 1e-6}
    level = {round(target[s] / weight[s], 6) for s in size if s not in full}
    assert len(level) == 1 and abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))
    assert mixing.mix_sources(empty(spark)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_shards_hold_every_row_once(spark, docs):
    doubled = docs.unionByName(docs)
    rows = sharding.shuffle_into_shards(doubled).collect()
    assert collections.Counter(r["doc_id"] for r in rows) == collections.Counter(r["doc_id"] for r in doubled.collect())
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(empty(spark)).count() == 0


def test_texts_without_copies_are_not_shuffled_to_drop_the_others(spark):
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(20))) for k in range(200)]
    rows += [(7, rows[7][1]), (300, rows[8][1]), (301, " "), (302, None)]
    kept = signature_tree.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    stay = [k for k in range(200) if k != 7]  # in the order of the input, then what was given twice
    assert [row.doc_id for row in kept.collect()] == [*stay, 301, 302, 7]


def test_copies_of_a_row_are_spread_like_other_rows(spark):
    """Of rows present twice about one pair in eight shares a shard, and as many stand side by side in none."""
    rows = spark.range(4_000).unionByName(spark.range(4_000))
    shards = sharding.shuffle_into_shards(rows).groupBy("id").agg(F.count_distinct("shard").alias("n")).where("n = 1").count()
    assert abs(shards - 500) < 100
    slots = collections.Counter(r["slot"] // 250 for r in sharding.shuffle_into_shards(rows).where("id < 400").collect())
    assert len(slots) == 4 and max(slots.values()) < 270


def test_shard_digests_describe_the_shuffled_documents(spark, docs, texts, workdir, monkeypatch):
    docs.write.parquet(f"{workdir}/documents.parquet")
    shuffled = []
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda rows: shuffled.append(sharding.shuffle_into_shards(rows)) or shuffled[0])
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in queries.document_shards(spark, workdir).collect()}
    assert got == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)}
    assert set(docs.columns) < set(shuffled[0].columns)


def test_benchmark_copies_are_found_and_others_left(spark, docs):
    item = "the quick heron painted nine small boats before the storm reached our quiet harbour town at dusk again"
    edited = item.replace("nine", "ten").replace("quiet ", "").upper()
    more = spark.createDataFrame(
        [(100, f"intro words {item} and more", "s", ""), (101, f"some text {edited} end", "s", ""), (102, "the storm at dusk reached our town", "s", "")], SCHEMA
    )
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two words"), (1, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_passages(docs.unionByName(more), bench).collect()}
    assert set(found) == {(100, 1), (101, 1)} and found[100, 1] == 1.0 and 0.7 < found[101, 1] < 1
    left = decontaminate.without_passages(docs.unionByName(more), bench)
    assert left.columns == docs.columns and left.count() == docs.count() + 1
    assert decontaminate.find_passages(empty(spark), bench).count() == 0


def test_benchmark_copies_without_their_rare_words_are_found(spark):
    item = "we went to zanzibar and saw the quagga by the old obelisk near the sea"
    copy = item.replace("zanzibar", "town").replace("quagga", "horse").replace("obelisk", "house")
    usual = " ".join(w for w in copy.split() for _ in range(9))
    rows = [(1, f"last year {copy} again"), *((k, usual) for k in range(2, 30))]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 1)] and 0.6 < found[0]["score"] < 0.8


def test_edited_copies_are_found_as_by_aligning_all_pairs(spark):
    rng = random.Random(11)
    usual, unusual = [f"w{k}" for k in range(40)], [f"x{k}" for k in range(3_000)]
    make = lambda n: [rng.choice(usual if rng.random() < 0.7 else unusual) for _ in range(n)]
    items = [make(rng.randrange(12, 40)) for _ in range(40)]
    texts = []
    for k in range(400):
        copy = [w for w in items[k % 40] for w in ([w] if rng.random() > 0.04 * (k % 9) else rng.choice([[], make(1), [w, *make(1)]]))]
        texts.append(make(rng.randrange(60)) + (copy if k % 2 else []) + make(rng.randrange(60)))
    hashed = lambda rows: decontaminate._padded(pa.array([[hash(w) for w in r] for r in rows], pa.list_(pa.int64())), 0)
    want = set()
    for i, item in enumerate(items):
        scores = decontaminate.local_alignment(hashed([item] * len(texts)), hashed([t or ["-"] for t in texts]))
        want |= {(int(d), i) for d in np.flatnonzero(scores >= decontaminate.LEAST_SCORE)}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(docs, bench).collect()}
    assert len(want) > 150 and got <= want and len(got) >= 0.95 * len(want)


def test_merged_groups_are_the_connected_ones():
    rng = np.random.default_rng(8)
    for n in (0, 30, 60, 200):
        pairs, want = rng.integers(0, 100, (n, 2)), list(range(100))
        for a, b in pairs:
            low, high = sorted((want[a], want[b]))
            want = [low if g == high else g for g in want]
        half = merged_groups(np.arange(100), *pairs[: n // 2].T)
        assert merged_groups(half, *pairs[n // 2 :].T).tolist() == want


@pytest.mark.parametrize("block", [pivot_index.LIST_BLOCK, 20])
def test_vectors_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(pivot_index, "LIST_BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(k, (centres[k % 12] + rng.normal(size=16) * 0.08).tolist()) for k in range(200)] + [(k, rng.normal(size=16).tolist()) for k in range(200, 260)]
    rows += [(260, rows[0][1]), (261, [v * 1e30 for v in rows[0][1]]), (262, None), (263, [0.0] * 16), (264, [float("nan")] + [1.0] * 15), (265, [None] + [1.0] * 15), (266, [])]
    good = np.array([v for _, v in rows[:262]])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    links = (good @ good.T >= 0.9).sum(1) - 1
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows) and all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(262, 267))
    mine = np.array([got[k]["n_links"] for k in range(262)])
    assert (mine <= links).all() and mine.sum() >= 0.9 * links.sum() > 0
    assert all(r["component_id"] <= k and r["kept"] == (r["component_id"] == k) for k, r in got.items())


def test_resampling_prefers_good_text_and_keeps_the_share(spark):
    rows = [(k, " ".join(["good", "calm", "text"] * 90) if k % 2 else " ".join(["%%", "$$", "spam"] * 90)) for k in range(60)] + [(60, None), (61, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 40)] + [(None, 1), (50, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in importance.resample(docs, labels, share=0.5).collect()}
    assert sum(r["kept"] for r in got.values()) == 31 and all(got[k]["kept"] for k in range(1, 60, 2))
    assert got[60]["log_ratio"] == got[61]["log_ratio"] == 0
    assert importance.resample(docs.limit(0), labels).count() == 0


def test_toxicity_on_held_out_texts():
    rng = random.Random(2)
    plain, bad = [f"word{chr(97 + k)}{chr(97 + k % 5)}" for k in range(26)], ["vilefoo", "nastybar"]
    rows = [(" ".join(rng.choice(plain) for _ in range(40)) + (f" {rng.choice(bad)} {rng.choice(plain)}" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(500)]
    model = toxicity.train(pa.array([t for t, _ in rows[:400]]), np.array([y for _, y in rows[:400]]), epochs=15)
    scores = model.scores(pa.array([t for t, _ in rows[400:]]))
    assert ((scores >= toxicity.CUT) == np.array([y for _, y in rows[400:]])).mean() > 0.95
    odd = model.scores(pa.array([None, "", "x " * 70_000]))
    assert ((odd >= 0) & (odd <= 1)).all()
    untrained = toxicity.train(pa.array([], pa.string()), np.zeros(0, int))
    assert np.isfinite(untrained.scores(pa.array(["a b"]))).all()


def test_training_leaves_out_only_texts_that_do_not_fit(spark, monkeypatch):
    rows = [(k, f"text {k} " + "long " * (400 if k % 3 == 0 else 0)) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, toxic int")
    usable = {r["doc_id"] for r in labels.where(~toxicity.held_out(labels["doc_id"])).collect()}
    monkeypatch.setattr(toxicity, "TRAINING_BYTES", 1_500)
    sample = toxicity.training_sample(docs, labels)
    assert dict(map(tuple, sample.collect())) == {t: k % 2 for k, t in rows if k in usable and k % 3}
    table = sample.toArrow()
    here = toxicity.train(table.column("text").combine_chunks(), table.column("toxic").to_numpy())
    some = pa.array([t for _, t in rows])
    assert (toxicity.fit_toxicity(docs, labels).scores(some) == here.scores(some)).all()


def test_urls_follow_the_longest_rule_then_the_list(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("http://www.bad.org/x/?q=1",), (None,)], "url string")
    want = {
        "https://m.EXAMPLE.com/en/1#a": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1?b": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://bad.org/x": ("bad.org", "/x", None, "block"),
        "http://bad.org/x2": ("bad.org", "/x2", None, "allow"),
        "http://shop.com": ("shop.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(want), *enumerate(want)], "page_id int, url string")
    pages = pages.withColumns({"best": F.lit("x"), "hits": F.lit(1)})
    got = url_filter.judge_urls(pages, listed, rules).collect()
    assert len(got) == 2 * len(want) and {r["page_id"]: tuple(r)[1:] for r in got} == dict(enumerate(want.values()))


def test_secrets_are_told_from_words_and_numbers(spark):
    """All values are made up: hashes of small numbers, or words."""
    spark.range(1).observe(Observation("rows"), F.count("*").alias("n")).collect()  # leaves a session that cannot be sent
    def row(k):
        key = hashlib.sha1(str(k).encode()).hexdigest()
        value, text = (key, f'then token = "{key}" came') if k % 2 else ("thelongwordlongword" + "abcdef"[k % 6], "then thelongwordlongword" + "abcdef"[k % 6] + " came")
        return k, text, value, k % 2

    rows = [row(k) for k in range(300)]
    model = secrets.fit_secret_model(spark.createDataFrame(rows[:200], "doc_id long, text string, value string, secret int"))
    docs = spark.createDataFrame([r[:2] for r in rows[200:]] + [(900, None), (901, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["secret"] for r in secrets.find_secrets(docs, model).collect()}
    assert got == {k: bool(y) for k, _, _, y in rows[200:]}


def test_every_place_of_a_value_is_judged(spark):
    """All values are made up: hashes of small numbers."""
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    line = lambda k, secret: f'then token = "{key(k)}" came' if secret else f"then commit {key(k)} came"
    rows = [(line(k, k % 2), key(k), k % 2) for k in range(200)]
    model = secrets.fit_secret_model(spark.createDataFrame(rows, "text string, value string, secret int"))
    texts = [f"{line(900, 0)} Ä\U0001f600 x{key(900)} {line(900, 1)} {line(901, 0)}", " ".join(key(k)[:16] for k in range(12)), key(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(d, m[0], m.start() + 1, t[max(0, m.start() - 60) : m.start()], t[m.end() :][:60]) for d, t in enumerate(texts) for m in re.finditer(r"[A-Za-z0-9+/_=-]{16,}", t)]
    got = secrets.find_candidates(docs).select("doc_id", "value", "place", "before", "after").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == want
    judged = {r["place"]: (r["times"], r["secret"]) for r in secrets.find_secrets(docs.where("doc_id = 0"), model).collect()}
    assert judged[texts[0].index(key(900)) + 1] == (2, False)
    assert judged[texts[0].index(f'{key(900)}"') + 1] == (2, True)


def test_a_text_with_very_many_candidates(spark):
    """The time must not grow with the square of a text. All values are made up: hashes of small numbers."""
    values = [hashlib.md5(str(k % 60_000).encode()).hexdigest() for k in range(100_000)]
    docs = spark.createDataFrame([(1, " ".join(values))], "doc_id long, text string")
    found = secrets.find_candidates(docs).select(F.sum("times"), F.max("place"), F.count("*"), F.max(F.length("before")), F.max(F.length("after"))).first()
    assert tuple(found) == (2 * 80_000 + 20_000, 33 * 99_999 + 1, 100_000, 60, 60)
