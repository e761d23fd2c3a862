"""Byte-level BPE encoding of documents to token ids, and decoding of ids to bytes.

Both directions run as Arrow batches in the tasks that hold the documents, without a shuffle.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, text_groups
from trafficlens.llm.vocabulary import load_encoder, tokenizer_folder

RANKED_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts).astype(kind.to_pandas_dtype())))


def encode_documents(docs: DataFrame, vocabulary: str, spans: bool = False) -> DataFrame:
    """Token ids of each whole text.

    Columns: doc_id, ids; with ``spans`` also first and last, the characters where each token
    starts and ends (past the end). Tokens that hold parts of one character all cover it. A null
    or empty text has no ids. Repeated rows are encoded like any others.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for doc_ids, texts in text_groups(batches):
            ids = [encoder.encode(text) for text in texts]
            columns = [pa.array(doc_ids, kind), _lists(ids, pa.int32())]
            if spans:
                found = [encoder.spans(text or "", i) for text, i in zip(texts, ids)]
                columns += [_lists([f[k] for f in found], pa.int32()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "ids"] + ["first", "last"] * spans
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = pa.int64() if key == "bigint" else pa.int32() if key == "int" else pa.string()
    schema = f"doc_id {key}, " + ", ".join(f"{n} array<int>" for n in names[1:])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``decoded``: the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(load_encoder(vocabulary).token_bytes, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            # The bytes of all tokens stand one after another; each text only needs its bounds there.
            joined = tokens.take(ids.flatten())
            _, bounds, data = joined.buffers()
            ends = np.cumsum(np.r_[0, ids.value_lengths().fill_null(0).to_numpy(False)])
            starts = np.frombuffer(bounds, np.int32)[ends] if len(joined) else ends.astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), data])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(decode, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                                   "ids array<int>, decoded binary")


def decode_stream(chunks: Iterable[Iterable[int]], vocabulary: str) -> Iterator[str]:
    """Text of ids that arrive in chunks; a character split between chunks comes out with the later one."""
    encoder, text = load_encoder(vocabulary), codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield text.decode(encoder.decode(chunk))
    yield text.decode(b"", final=True)


def encoded_document_digests(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Round trip of every document: token count, digest of the ids and digest of the decoded bytes.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256.
    Equal digests before and after a change show that stored ids stay valid.
    """
    vocabulary = os.path.join(tokenizer_folder(vocabularies), RANKED_VOCABULARY)
    decoded = decode_documents(encode_documents(documents(spark, tables), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
