"""From raw documents to packed training sequences.

Toxic documents go first, then repeated lines, all but one of near-duplicate documents, and passages
that occur more than once. What is left is packed. Each stage is written as Parquet below the shared
checkpoint folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import near_duplicates, packing, repeated_passages, similar_lines, toxicity
from trafficlens.llm.corpus import documents, stored
from trafficlens.llm.vocabulary import tokenizer_folder


def keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``chosen``; those without a doc_id cannot be judged and stay."""
    return docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    network = toxicity.train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep(docs, toxicity.score_toxicity(docs, network).groupBy("doc_id").agg(F.max("score").alias("score")).where("score < 0.5"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document of which nothing is left was a copy of earlier ones and goes."""
    cut = similar_lines.remove_repeated_lines(docs).where("n_removed_lines = 0 or trim(text) != ''")
    return with_text(docs, cut, F.col("text"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep(docs, near_duplicates.near_duplicates(docs).where("kept"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts may split a character; its remaining bytes go with the passage."""
    cut = repeated_passages.cut_documents(docs).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    return with_text(docs, cut, text, "row")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(tokenizer_folder(None), packing.VOCABULARY))


def with_text(docs: DataFrame, cut: DataFrame, text: Column, row: str | None = None) -> DataFrame:
    """The columns of ``docs``, found in ``cut`` or its column ``row``, with another text; n_chars follows it."""
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*(changed.get(c, F.col(row)[c] if row else F.col(c)).alias(c) for c in docs.columns))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the raw documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
