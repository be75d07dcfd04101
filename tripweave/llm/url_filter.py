"""Allow or block URLs by listed pages and by host and path rules.

Every URL gives a few lookup keys: its canonical form, and one for each shape of rule
that could fit it. A blocked Bloom filter of all listed keys lets possible hits pass,
and an exact join with the list then removes the false ones. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.tables import written

# Blocks of eight 64-bit words: the filter never has more than MOST_BLOCKS * 64 bytes (2 MB).
MOST_BLOCKS = 1 << 15
KEYS_PER_BLOCK = 32
WORDS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and path without a last slash; scheme, query and fragment do not count."""
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/$", ""))


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``blocked`` lists pages by ``url``. ``rules`` has ``host``, ``path`` and ``verdict``: a rule
    fits its host and all subdomains if the path starts with the rule's; the longest
    one decides. Without a rule, listed pages are blocked and others allowed. Null
    URLs and those without ``://`` have an empty host and path, fit nothing and are
    allowed. Repeated rows are judged alike.
    """
    shape = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    shapes = shape.distinct().collect()  # few: bounded by how long hosts and paths are
    listed = blocked.where(F.col("url").contains("://")).select(F.concat(F.lit("page "), canonical_url(F.col("url"))).alias("key"))
    entries = listed.distinct().select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
    rule = F.concat("host", "path")
    entries = entries.unionByName(rules.select(F.concat(F.lit("rule "), rule).alias("key"), rule.alias("rule"), "verdict").distinct())
    entries = written(entries, "entries")

    urls = pages.select("url").where(F.col("url").contains("://")).distinct()
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    keys = [F.concat(F.lit("page "), canonical_url(F.col("url")))]
    for labels, chars in shapes:
        fits = (F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= chars)
        keys.append(F.when(fits, F.concat(F.lit("rule "), F.substring_index(host, ".", -labels), F.substring(path, 1, chars))))
    lookups = urls.select("url", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    hits = possible_hits(lookups, entries).join(entries, "key")
    order = F.struct(F.length("rule").alias("length"), "rule", "verdict")
    judged = hits.groupBy("url").agg(F.max(order).alias("best"), F.count("*").alias("hits"))
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )


def possible_hits(lookups: DataFrame, entries: DataFrame) -> DataFrame:
    """The lookups whose ``key`` a blocked Bloom filter of the entries' keys does not rule out."""
    blocks, count = 1, entries.count()
    while blocks < MOST_BLOCKS and blocks * KEYS_PER_BLOCK < count:
        blocks *= 2

    def bits(k: int) -> Column:
        """The bit of a key in word k of its block."""
        return F.expr(f"shiftleft(1L, cast(shiftright(_bits, {6 * k}) & 63 as int))")

    def hashed(df: DataFrame) -> DataFrame:
        block = F.xxhash64("key").bitwiseAND(F.lit(blocks - 1))
        return df.withColumns({"_block": block, "_bits": F.xxhash64("key", F.lit("bits"))})

    bloom = hashed(entries).groupBy("_block").agg(*(F.bit_or(bits(k)).alias(f"_word{k}") for k in range(WORDS)))
    found = hashed(lookups).join(F.broadcast(bloom), "_block")
    for k in range(WORDS):
        found = found.where(F.col(f"_word{k}").bitwiseAND(bits(k)) != 0)
    return found.select(lookups.columns)
