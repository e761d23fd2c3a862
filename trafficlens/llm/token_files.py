"""Corpus of token ids in coded files, in document order.

A file row is a segment: some whole documents, their lengths, and their ids coded in blocks that
``range_coder`` can check and decode one by one. Spark's writer commits the files, so a lost
executor never leaves half a corpus behind, and any reader of Parquet can find a document's segment.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, text_groups
from trafficlens.llm.range_coder import decode_ids, encode_ids
from trafficlens.llm.vocabulary import load_encoder, tokenizer_folder
from trafficlens.session import scratch_folder

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

SEGMENTS = "part int, segment long, doc_ids array<long>, lengths array<long>, n_ids long, coded binary"
LOCATED = "part int, segment long, doc_id long, before long, ids binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode whole texts, each followed by ``end_id``, and write them in ascending doc_id order.

    A null or empty text is ``end_id`` alone; rows without doc_id come first; rows with equal doc_id
    follow each other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, segment = load_encoder(vocabulary), np.array([end_id], np.uint32), 0
        for doc_ids, texts in text_groups(batches):
            parts = [np.concatenate([encoder.encode(text), end]) for text in texts]
            ids = np.concatenate(parts)
            yield pa.RecordBatch.from_pydict({
                "segment": [segment], "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [[len(p) for p in parts]], "n_ids": [len(ids)], "coded": [encode_ids(ids)]})
            segment += 1

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SEGMENTS.split(", ", 1)[1])
     .select(F.spark_partition_id().alias("part"), "*").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written token files: part, segment, doc_id, before (ids of the segment before it), ids.

    ``ids`` are little-endian unsigned 32-bit integers. Damaged blocks raise an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, doc_ids, lengths, coded = (batch.column(c)[row].as_py() for c in columns)
                plain = decode_ids(coded).astype("<u4").tobytes()
                stops = np.cumsum(lengths)
                starts = stops - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(doc_ids), pa.int32()), pa.array([segment] * len(doc_ids), pa.int64()),
                    pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                    pa.array([plain[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
                ], ["part", "segment", "doc_id", "before", "ids"])

    columns = ["part", "segment", "doc_ids", "lengths", "coded"]
    return spark.read.schema(SEGMENTS).parquet(path).select(columns).mapInArrow(decode, LOCATED)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids before each segment: part, segment, segment_start. Reads no coded ids."""
    sizes = spark.read.schema(SEGMENTS).parquet(path).select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids")).select(
        "part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("inside")).alias("segment_start"))


def token_file_index(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Write all documents as token files and list, from the files, where each one starts.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id), ids_crc32.
    """
    path = os.path.join(scratch_folder(spark, "token-files"), uuid.uuid4().hex[:8])
    write_token_files(documents(spark, tables), path, os.path.join(tokenizer_folder(vocabularies), VOCABULARY))
    found = read_token_files(spark, path).select(
        "part", "segment", "doc_id", "before", F.crc32("ids").alias("ids_crc32"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    return found.join(segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
