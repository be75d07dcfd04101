"""Regions that requests with an unknown region text probably meant.

The requested texts that match no trip are few and are compared with every distinct
spelling of a region, held in blocks of about ``BLOCK`` spellings. Each text meets each
block once and keeps only the nearest spelling of it, so neither pairs of texts nor all
regions at once are ever held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.text import canonical_region

BLOCK = 1_000


def suggest_requested_regions(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """``requested``, ``requests``, ``distance`` and ``suggestion`` of each unknown region text.

    ``distance`` is the smallest number of edited characters between the canonical forms
    of the text and of a region with trips; it is null without any such region. The
    suggestion is the region at that distance with the most trips, then the smaller
    name; there is none when more than a third of the text would have to change.
    """
    known = trips.where("region IS NOT NULL").groupBy("region").agg(F.count("*").alias("trips"))
    asked = requests.where("region IS NOT NULL").groupBy("region").agg(F.count("*").alias("requests"))
    asked = asked.join(known.select("region"), "region", "left_anti")
    asked = asked.withColumn("form", canonical_region(F.col("region")))

    forms = known.withColumn("form", canonical_region(F.col("region"))).groupBy("form")
    forms = forms.agg(F.min(F.struct((-F.col("trips")).alias("order"), "region")).alias("best"))
    count = max(1, -(-forms.count() // BLOCK))
    blocks = forms.groupBy(F.pmod(F.xxhash64("form"), F.lit(count)).alias("block"))
    blocks = blocks.agg(F.collect_list(F.struct(F.col("form").alias("known"), "best")).alias("forms"))

    nearest = F.array_min(
        F.transform("forms", lambda f: F.struct(F.levenshtein(F.col("form"), f["known"]).alias("distance"), f["best"].alias("best")))
    )
    met = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    met = met.join(blocks, "block", "left").groupBy("region", "requests", "form").agg(F.min(nearest).alias("nearest"))
    distance = F.col("nearest.distance")
    return met.select(
        F.col("region").alias("requested"),
        "requests",
        distance.alias("distance"),
        F.when(distance * 3 <= F.char_length("form"), F.col("nearest.best.region")).alias("suggestion"),
    )
