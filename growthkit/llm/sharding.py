"""Packing documents into shards that are level in bytes, words and rows at once.

Copies of a text form a group that should stay together.  Groups are far too
many to be packed one by one, so all but the largest are dealt by their hash
into a fixed number of bundles.  What is packed, bundles and large groups, is
bounded in number whatever the size of the corpus; a group that exceeds a
shard's share is first split into equal parts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm.storage import saved
from growthkit.sources.tables import read_table

#: Bundles for each shard.  A group larger than a bundle's share is packed by itself, so
#: there are at most three times as many of those (one of its three sizes must exceed it).
BUNDLES = 2048
SIZES = ["size", "words", "rows"]


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each item (a row of sizes): the one whose remaining room points most its way.

    Largest items come first.  Room and items are measured in shares of a
    shard's capacity, which is an equal part of the whole.
    """
    capacity = np.maximum(items.sum(axis=0) / shards, 1)
    parts = items / capacity
    room = np.ones((shards, items.shape[1]))
    found = np.zeros(len(items), np.int64)
    for i in np.argsort(-parts.max(axis=1), kind="stable"):
        found[i] = np.argmax(room @ parts[i])
        room[found[i]] -= parts[i]
    return found


def shard_documents(docs: DataFrame, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """(doc_id, size, text_crc32, words, shard, slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the text's number of UTF-8 bytes and one more; a null text has
    none and counts as a copy of the empty text.  Shards get nearly equal sums
    of sizes, words and rows.  Equal texts go to one shard, unless they are more than its share.  ``slot``
    numbers a shard's rows from 0 without gaps, in no particular order.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("words"),
    )
    rows = saved(rows.withColumn("rows", F.lit(1)), "sizes")
    placed = _numbered(_placed(rows, shards, bundles))
    return placed.select("doc_id", "size", "text_crc32", "words", "shard", "slot")


def _placed(rows: DataFrame, shards: int, bundles: int) -> DataFrame:
    sums = [F.sum(c).cast("double").alias(c) for c in SIZES]
    whole = rows.agg(*[F.coalesce(s, F.lit(0.0)).alias(c) for s, c in zip(sums, SIZES, strict=True)]).first()
    group = ["text_hash", "text_crc32"]
    share = F.greatest(*[F.col(c) * shards / max(whole[c], 1.0) for c in SIZES])
    large = rows.groupBy(*group).agg(*sums).withColumn("share", share).where(F.col("share") * bundles > 1)
    large = large.where("rows > 1").select(*group, F.ceil("share").cast("int").alias("parts"))

    bundle = F.pmod("text_hash", F.lit(shards * bundles))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts"))
    items = (
        rows.join(F.broadcast(large), group, "left")
        .withColumn("item", F.when(F.col("parts").isNull(), F.concat(F.lit("b"), bundle)).otherwise(
            F.concat_ws("-", "text_hash", "text_crc32", part)))
    )
    table = items.groupBy("item").agg(*sums).orderBy("item").toPandas()
    table["shard"] = pack(table[SIZES].to_numpy(float).reshape(-1, len(SIZES)), shards)
    spark = rows.sparkSession
    where = spark.createDataFrame(table[["item", "shard"]], "item string, shard int")
    return items.join(F.broadcast(where), "item").drop("item", "parts")


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``: rows are numbered within each written part, after those of the parts before it."""
    rows = saved(rows.withColumn("part", F.spark_partition_id()), "placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1
    )


def document_shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of all documents, level in bytes."""
    return shard_documents(read_table(spark, base_dir, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
