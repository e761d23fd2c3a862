"""Packing token ids of documents into training sequences by minimum bin slack.

A document longer than a sequence is cut into full sequences and a remainder. For the remainders
a subset-sum search finds, for each sequence, the lengths that fill it best: the longest remaining
one is set, and a bitset of reachable sums tells which others complete it. Work is done on counts
per length, so the search does not slow down with the number of documents.

Each task packs its own documents, a bounded amount of text at a time. Nothing is shuffled, and a
repeated task gives the same sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, text_groups
from trafficlens.llm.vocabulary import load_encoder, tokenizer_folder

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def fullest_window(counts: dict[int, int], lengths: list[int], capacity: int) -> list[int]:
    """Lengths, repeated as taken, whose sum comes closest to ``capacity`` without exceeding it.

    ``lengths`` (descending) are the keys of ``counts``; the first that fits is always taken. Bit s
    of ``sums`` says that sum s can be reached. The bitsets before each item are kept, and walking
    them backwards from the best sum tells which items it is made of.
    """
    longest = next((n for n in lengths if n <= capacity), None)
    if longest is None:
        return []
    room = capacity - longest
    within, sums, steps = (1 << room + 1) - 1, 1, []
    for n in lengths:
        if n > room:
            continue
        for _ in range(min(counts[n] - (n == longest), room // n)):
            steps.append((n, sums))
            wider = sums | sums << n & within
            if wider == sums:
                steps.pop()
                break
            sums = wider
        if sums >> room:
            break
    best, taken = sums.bit_length() - 1, [longest]
    for n, before in reversed(steps):
        if not before >> best & 1:
            taken.append(n)
            best -= n
    return taken


def plan_sequences(n_tokens: list[int], capacity: int = SEQUENCE_TOKENS) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences for documents of ``n_tokens`` tokens, each a list of (document, start, length).

    Every token lies in exactly one piece. A window that no set of lengths fills exactly is
    completed with a piece cut from the longest remaining length. What is left at the end and
    cannot fill a window is cut at powers of two, which need no padding either.
    """
    waiting: dict[int, list[tuple[int, int]]] = {}
    for document, n in enumerate(n_tokens):
        full = n - n % capacity
        yield from ([(document, start, capacity)] for start in range(0, full, capacity))
        if n > full:
            waiting.setdefault(n - full, []).append((document, full))
    counts = {n: len(pieces) for n, pieces in waiting.items()}
    lengths = sorted(counts, reverse=True)

    def take(n: int) -> tuple[int, int]:
        counts[n] -= 1
        if not counts[n]:
            del counts[n]
            lengths.remove(n)
        return waiting[n].pop()

    def put(n: int, document: int, start: int) -> None:
        waiting.setdefault(n, []).append((document, start))
        counts[n] = counts.get(n, 0) + 1
        if counts[n] == 1:
            lengths.append(n)
            lengths.sort(reverse=True)

    left = sum(n * c for n, c in counts.items())
    while left:
        size = capacity if left >= capacity else 1 << left.bit_length() - 1
        window, filled = [], 0
        for n in fullest_window(counts, lengths, size):
            window.append((*take(n), n))
            filled += n
        if filled < size:
            n = lengths[0]
            document, start = take(n)
            window.append((document, start, size - filled))
            put(n - size + filled, document, start + size - filled)
        left -= size
        yield window


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``capacity`` tokens.

    Each document is encoded and gets ``end_id`` at its end; a null or empty text is that id alone.
    Columns: doc_id, start (tokens of the document before the piece), length, ids, doc_tokens,
    sequence_id, offset (place in the sequence). Rows with equal doc_id are separate documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = load_encoder(vocabulary), None
        end = np.array([end_id], np.uint32)

        def keep_task(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for batch in rows:
                if sequence is None and batch.num_rows:
                    sequence = batch.column("task")[0].as_py() << 40
                yield batch

        for doc_ids, texts in text_groups(keep_task(batches)):
            ids = [np.concatenate([encoder.encode(text), end]) for text in texts]
            rows = []
            for window in plan_sequences([len(i) for i in ids], capacity):
                offset = 0
                for document, start, length in window:
                    rows.append((doc_ids[document], start, length,
                                 ids[document][start:start + length].tobytes(), len(ids[document]),
                                 sequence, offset))
                    offset += length
                sequence += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("task")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = pack_documents(documents(spark, tables), os.path.join(tokenizer_folder(vocabularies), VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
