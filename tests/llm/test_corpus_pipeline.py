"""All stages of the corpus preparation over the smallest tables, with a few planted texts."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables_dir
from tripweave.llm.decontaminate import find_passages
from tripweave.llm.signature_tree import similarity_groups


def test_every_stage_takes_effect(spark, workdir):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    item = benchmark.where(F.length("text") > 80).orderBy("item_id").first()["text"]
    # Made-up texts: three copies of one, and one that quotes a benchmark item.
    story = " ".join(f"word{k} follows{k % 7}" for k in range(60))
    planted = [(900_001, story), (900_002, story), (900_003, story + " end"), (900_004, f"before that {item} and after")]
    rows = spark.createDataFrame(planted, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    docs.unionByName(rows, allowMissingColumns=True).write.parquet(f"{workdir}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")

    result = corpus_pipeline.run(spark, workdir)
    assert result.columns == [*docs.columns, "shard", "slot"]
    kept = result.select(docs.columns).distinct()
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & {900_001, 900_002, 900_003}) <= 1 and 900_004 not in ids
    assert len(ids) > 0.4 * docs.count()
    assert find_passages(kept, benchmark).count() == 0
    assert all(r["component_id"] == r["doc_id"] for r in similarity_groups(kept).collect())
    slots = defaultdict(list)
    for r in result.collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(Counter(r["doc_id"] for r in result.collect()).values()) <= 3
