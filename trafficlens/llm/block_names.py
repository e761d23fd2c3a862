"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size. The distinct blocks are sorted, and their order gives each
one an integer name; equal names mean equal bytes. Names of neighbouring blocks are then paired and
the distinct pairs named in the same way, until one name is left per document. Unlike a hash, this
identity cannot collide.

A text whose length and 64-bit fingerprint no other text shares has no copy. Only the others move.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, stored

BLOCK_BYTES = 16_384


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sorted_names(values: DataFrame) -> DataFrame:
    """The distinct rows of ``values`` with ``name``, an integer that follows their sort order.

    They are sorted by hash first, so that Spark's driver samples hashes and no blocks to divide them. The names are
    written down at once, so that a repeated task cannot change them.
    """
    distinct = values.distinct().withColumn("place", F.xxhash64(*values.columns))
    ordered = distinct.repartitionByRange("place").sortWithinPartitions("place", *values.columns).drop("place")
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), "block-names")


def name_texts(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``texts`` (key, text) as key, level, name: two texts are equal where level and name are."""
    data = F.col("text").cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.octet_length("text") - 1) / block_bytes)).cast("int")
    blocks = texts.select("key", data.alias("data"), F.explode(F.sequence(F.lit(0), last)).alias("at"), last.alias("last"))
    blocks = blocks.select("key", "at", "last", F.substring("data", F.col("at") * block_bytes + 1, F.lit(block_bytes)).alias("block"))
    names = stored(blocks.join(sorted_names(blocks.select("block")), "block").select("key", "at", "last", "name"), "block-names")
    whole, level = [], 0
    while True:
        whole.append(names.where("last = 0").select("key", F.lit(level).alias("level"), "name"))
        names = names.where("last > 0")
        if names.isEmpty():
            return reduce(DataFrame.unionAll, whole)
        half = F.floor(F.col("at") / 2).cast("int").alias("at")
        pairs = names.groupBy("key", half, F.floor(F.col("last") / 2).cast("int").alias("last")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        named = pairs.join(sorted_names(pairs.select("left", "right")), ["left", "right"])
        names, level = stored(named.select("key", "at", "last", "name"), "block-names"), level + 1


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Columns: doc_id,
    keep_id (the largest doc_id of the group, which stays), group_size, kept, text_sha256. A row that
    repeats both doc_id and text counts as the same document.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    marks = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes"),
                         F.xxhash64("text").alias("mark"))
    profile = stored(marks.distinct(), "text-profile")
    shared = profile.groupBy("n_bytes", "mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    moving = texts.select(F.struct("doc_id", F.sha2("text", 256).alias("text_sha256")).alias("key"), "text",
                          F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("mark"))
    named = stored(name_texts(moving.join(shared, ["n_bytes", "mark"], "left_semi").select("key", "text"), block_bytes)
                   .distinct(), "text-names")
    groups = named.groupBy("level", "name").agg(F.max("key.doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    members = named.join(groups, ["level", "name"]).select(
        F.col("key.doc_id").alias("member"), F.col("key.text_sha256").alias("digest"), "keep_id", "group_size")
    same = F.col("doc_id").eqNullSafe(F.col("member")) & (F.col("text_sha256") == F.col("digest"))
    return profile.join(members, same, "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents, and which of them stays."""
    return exact_duplicates(documents(spark, tables))
