"""Secrets in texts: long tokens judged by a random forest.

A pattern finds candidates; most are long words, numbers or paths. A forest trained
on labelled findings tells them apart by length, changes between kinds of characters,
how much of the value dictionary words cover, whether it is part of a path, and the
words around it. Everything runs as DataFrame operations and Spark's own forest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.tables import written

CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"
AROUND = 60
# Most labelled findings that training reads, and the number of dictionary words.
TRAINING_FINDINGS = 20_000
DICTIONARY = 400
CUT = 0.5

KINDS = {"digits": "[0-9]", "capitals": "[A-Z]", "small": "[a-z]", "vowels": "[aeiouAEIOU]", "hex": "[0-9a-f]"}
CHANGES = "(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])"


@dataclass
class SecretModel:
    """A fitted forest and the dictionary that its coverage feature uses."""

    forest: PipelineModel
    dictionary: list[str]


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``value``, ``place`` (first character, from 1), ``times``, ``before`` and ``after``.

    One row for every place where a value stands; ``times`` is how often the document has
    the value. Null and empty texts have none.
    """
    values, gaps = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE, -1)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), values.alias("values"), gaps.alias("gaps"), F.monotonically_increasing_id().alias("row"))

    def near(places: list[tuple[str, Column]], cut: Callable[[Column, Column], Column]) -> Column:
        """The pieces of the text at the given places, each cut to what can be near."""
        pieces = [cut(F.coalesce(F.get(name, k), F.lit("")), F.lit(AROUND)) for name, k in places]
        return cut(F.concat(*pieces), F.lit(AROUND))

    def candidate(value: Column, k: Column) -> Column:
        """A value with what four values before and after it, all longer than a quarter of AROUND, enclose."""
        before = [piece for i in (4, 3, 2, 1) for piece in (("values", k - i), ("gaps", k - i + 1))]
        after = [piece for i in (1, 2, 3, 4) for piece in (("gaps", k + i), ("values", k + i))]
        step = F.length(F.get("gaps", k)) + F.length(value)
        return F.struct(k.alias("k"), value.alias("value"), step.alias("step"), near(before, F.right).alias("before"), near(after, F.left).alias("after"))

    found = found.where(F.size("values") > 0).select("doc_id", "row", F.inline(F.transform("values", candidate)))
    upto = F.sum("step").over(Window.partitionBy("row").orderBy("k"))
    return found.select(
        "doc_id",
        "value",
        F.count("*").over(Window.partitionBy("row", "value")).cast("int").alias("times"),
        (upto - F.length("value") + 1).alias("place"),
        "before",
        "after",
    )


def _context() -> list[Column]:
    """Place and neighbours of a labelled value, which comes without its place."""
    place = F.expr("locate(value, text)")
    start = F.greatest(F.lit(1), place - AROUND)
    before = F.substring(F.col("text"), start, place - start)
    after = F.substring(F.col("text"), place + F.length("value"), F.lit(AROUND))
    return [place.alias("place"), before.alias("before"), after.alias("after")]


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    size = F.greatest(F.length("value"), F.lit(1))
    columns = {f"f_{name}": F.regexp_count("value", F.lit(kind)) / size for name, kind in KINDS.items()}
    columns["f_length"] = F.length("value").cast("double")
    columns["f_changes"] = F.regexp_count("value", F.lit(CHANGES)) / size
    columns["f_different"] = F.size(F.array_distinct(F.split("value", ""))) / size
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    columns["f_covered"] = 1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / size
    path = F.col("before").rlike(r"[/\\.]$") | F.col("after").rlike(r"^(\.\w|[/\\])") | F.col("value").rlike("^/|/.*/")
    columns["f_path"] = path.cast("double")
    columns["f_assigned"] = F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double")
    columns["f_quoted"] = F.col("before").rlike("""["']$""").cast("double")
    near = F.slice(F.reverse(F.regexp_extract_all(F.lower("before"), F.lit("[a-z]+"), F.lit(0))), 1, 2)
    return found.withColumns(columns | {"near": near})


def fit_secret_model(findings: DataFrame, seed: int = 1) -> SecretModel:
    """Train on labelled findings: ``text``, ``value`` (part of the text) and ``secret`` (0 or 1).

    At most ``TRAINING_FINDINGS`` are read; rows with nulls are left out. The same rows and
    seed give the same forest.
    """
    order = F.xxhash64("text", "value")
    rows = findings.dropna(subset=["text", "value", "secret"]).select("text", "value", "secret")
    rows = written(rows.orderBy(order, "value").limit(TRAINING_FINDINGS), "findings")
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word")
    common = rows.select(word).groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY)
    dictionary = [r[0] for r in common.where(F.length("word") < 16).collect()]
    table = _features(rows.select("value", F.col("secret").cast("double").alias("label"), *_context()), dictionary)
    table = table.repartition(8, F.xxhash64("value"))
    inputs = sorted(c for c in table.columns if c.startswith("f_"))
    words = HashingTF(inputCol="near", outputCol="near_words", numFeatures=64)
    together = VectorAssembler(inputCols=[*inputs, "near_words"], outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed, featureSubsetStrategy="sqrt")
    ready = together.transform(words.transform(table))
    # The copy lacks the training summary, which holds the session and so cannot always be sent to executors.
    return SecretModel(PipelineModel([words, together, forest.fit(ready).copy()]), dictionary)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Every place of every candidate with the forest's ``probability`` and whether it is a ``secret``.

    Values are returned as hashes and places, never in clear.
    """
    judged = model.forest.transform(_features(find_candidates(docs), model.dictionary))
    probability = F.element_at(vector_to_array("probability"), 2)
    return judged.select(
        "doc_id",
        F.col("place").cast("int").alias("place"),
        F.length("value").alias("length"),
        "times",
        F.sha2("value", 256).alias("value_sha256"),
        probability.alias("probability"),
        (probability >= CUT).alias("secret"),
    )
