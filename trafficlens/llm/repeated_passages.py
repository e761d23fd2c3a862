"""Removal of long byte strings that occur more than once in the corpus.

Every string of the given length belongs to an anchor: of the 32-byte windows in it, the one with
the smallest hash. Neighbouring strings mostly share their anchor, and together they form a segment.
Equal strings have equal anchors wherever they occur, so they can be found in exact steps:

1. Segments that occur twice as a whole are repeated throughout. This settles copies and the inside
   of shared passages with one row for some two hundred strings.
2. Where different segments have the same anchor, one specimen of each is cut into blocks of strings,
   laid out from the anchor. All strings of a block share a core. A core that occurs once rules out
   the whole block, and a block that occurs twice is repeated throughout.
3. Only where different blocks have the same core, at the edges of shared passages, are single strings
   listed and counted.

Keys are hashes of texts, never positions in a group, so a passage that a third of all documents
share is counted in partial sums like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, stored, text_groups
from trafficlens.llm.hashing import BYTE_VALUES, mix

PASSAGE_BYTES = 400
ANCHOR_BYTES = 32
PIECE_BYTES = 1 << 18
BLOCK_STRINGS = 32
ROWS_AT_ONCE = 1000

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(PIECE_BYTES, _BASE, np.uint64)])
_INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(PIECE_BYTES, pow(_BASE, -1, 2**64), np.uint64)])


class _Piece:
    """Hashes of any substring of a piece of text, from sums of its bytes times powers of a base."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * _POWERS[:len(data)])])

    def hashes(self, start, stop) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * _INVERSE[start])


def _pieces(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces that together hold each string of ``length`` bytes once, with their places in the text."""
    step = PIECE_BYTES - length + 1
    for start in range(0, max(0, len(data) - length + 1), step):
        yield start, data[start:start + PIECE_BYTES]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def split_segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of strings, hash and anchor hash of each segment of a text."""
    found = []
    for place, piece in _pieces(data, length):
        text = _Piece(piece)
        at = np.arange(len(piece) - ANCHOR_BYTES + 1)
        windows = text.hashes(at, at + ANCHOR_BYTES)
        ranked = windows >> np.uint64(18) << np.uint64(18) | at.astype(np.uint64)
        anchor = (_sliding_minimum(ranked, length - ANCHOR_BYTES + 1) & np.uint64(2**18 - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        n = np.diff(first, append=len(anchor))
        found.append((first + place, n, text.hashes(first, first + n + length - 1).view(np.int64),
                      windows[anchor[first]].view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _long(values) -> pa.Array:
    return pa.array(np.asarray(values).view(np.int64) if len(values) else [], pa.int64())


def document_segments(docs: DataFrame, length: int) -> DataFrame:
    """All segments of all texts: place (doc_id, mark, first, n), group (anchor) and part (hash of the segment)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_groups(batches):
            found = [split_segments(_bytes(text), length) for text in texts]
            owner = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i]["doc_id"] for i in owner], pa.int64()), pa.array([keys[i]["mark"] for i in owner], pa.int64()),
                 *(_long(np.concatenate([f[c] for f in found])) for c in range(4))], names)

    names = ["doc_id", "mark", "first", "n", "part", "group"]
    return docs.select("key", "text").mapInArrow(split, ", ".join(f"{n} long" for n in names)).select(
        F.struct(*names[:4]).alias("place"), "group", "part")


def split_blocks(data: np.ndarray, n: int, length: int, step: int) -> tuple[np.ndarray, ...]:
    """Blocks of at most ``step`` of the ``n`` strings in a part of a segment: at, n, hash of the core, hash.

    Blocks are counted from the anchor, so the same string is in the same block wherever it occurs.
    """
    text = _Piece(data)
    windows = np.arange(length - ANCHOR_BYTES + 1)
    anchor = int(np.argmin(text.hashes(windows, windows + ANCHOR_BYTES) >> np.uint64(18)))
    block = (anchor - np.arange(n)) // step
    at = np.flatnonzero(np.diff(block, prepend=-1))
    size, last = np.diff(at, append=n), anchor - block[at] * step
    return (at, size, text.hashes(last, last - step + 1 + length).view(np.int64),
            text.hashes(at, at + size - 1 + length).view(np.int64))


def document_blocks(specimens: DataFrame, length: int, step: int) -> DataFrame:
    """Blocks of the ``parts`` (first, n, part) of texts: owner (part it belongs to), at, place, group (core), part."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_groups(batches):
            owners, found = [], []
            for key, text in zip(keys, texts):
                data = _bytes(text)
                for first, n, part in zip(key["first"], key["n"], key["part"]):
                    owners.append((part, key["mark"], key["doc_id"], first))
                    found.append(split_blocks(data[first:first + n + length - 1], n, length, step))
            each = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            owner, mark, doc_id, first = (pa.array(c, pa.int64()).take(pa.array(each)) for c in zip(*owners))
            at, size, core, block = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [owner, mark, doc_id, _long(at), _long(first.to_numpy() + at), *map(_long, (size, core, block))], names)

    names = ["owner", "mark", "doc_id", "at", "first", "n", "group", "part"]
    return specimens.selectExpr("struct(key.doc_id, key.mark, parts.first as first, parts.n as n, parts.part as part) as key", "text").mapInArrow(
        split, ", ".join(f"{n} long" for n in names)).select(
        "owner", "at", F.struct("doc_id", "mark", "first", "n").alias("place"), "group", "part")


def with_parts(keyed: DataFrame, parts: DataFrame, how: str) -> DataFrame:
    """Texts with the ``parts`` listed for them.

    The lists are written first, so that Spark knows their size and can spare the texts a shuffle where they are small.
    """
    own = stored(parts, "parts").select(F.col("key.mark").alias("mark"), F.col("key.doc_id").alias("owner"), "parts")
    same = (keyed["key.mark"] == own["mark"]) & keyed["key.doc_id"].eqNullSafe(own["owner"])
    return keyed.join(own, same, how).select(keyed["*"], "parts")


def repeated_runs(keyed: DataFrame, parts: DataFrame, length: int, steps: tuple[int, ...]) -> DataFrame:
    """Which strings of each distinct part occur again: part, runs (at, n).

    Parts that occur once, in a group with others, are cut into blocks of ``steps[0]`` strings and
    these are judged in the same way.
    """
    if not steps:
        return parts.groupBy("part").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(
            "part", F.expr("array(struct(0L as at, 1L as n)) as runs"))
    distinct = stored(parts.groupBy("group", "part").agg(
        F.count(F.lit(1)).alias("times"), F.min("place").alias("place")), "distinct-parts")
    unsettled = distinct.groupBy("group").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least")).where(
        "kinds > 1 and least = 1").select("group")
    specimens = distinct.join(unsettled, "group", "left_semi").groupBy(
        F.struct("place.doc_id", "place.mark").alias("key")).agg(
        F.collect_list(F.struct("place.first", "place.n", "part")).alias("parts"))
    blocks = stored(document_blocks(with_parts(keyed, specimens, "inner"), length, steps[0]), "blocks")
    inner = blocks.join(repeated_runs(keyed, blocks, length, steps[1:]), "part").groupBy(F.col("owner").alias("part")).agg(
        F.flatten(F.collect_list(F.expr("transform(runs, r -> struct(r.at + at as at, r.n as n))"))).alias("runs"))
    return distinct.where("times > 1").select("part", F.expr("array(struct(0L as at, place.n as n)) as runs")).unionByName(
        distinct.where("times = 1").select("part").join(inner, "part"))


def cut_repeats(found: DataFrame, length: int) -> DataFrame:
    """``row``, ``text``, and n_bytes, n_removed, n_spans, kept: the bytes left without the strings in ``parts`` (first, n)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, ROWS_AT_ONCE) for b in batches for start in range(0, b.num_rows, ROWS_AT_ONCE)):
            cuts = []
            for text, *runs in zip(*(batch.column(c) for c in range(1, 4))):
                data = _bytes(text.as_py())
                first, n = (np.array(r.as_py() or [], np.int64) for r in runs)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + n - 1 + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = np.diff(gone.astype(np.int8), prepend=0) == 1
                cuts.append((len(data), int(gone.sum()), int(spans.sum()), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(zip(*cuts), kinds))], schema.names)

    kinds = [*[pa.int64()] * 3, pa.binary()]
    rows = found.selectExpr("row", "text", "parts.first as first", "parts.n as n")
    schema = rows.select("row", "text").schema.add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("kept", "binary")
    return rows.mapInArrow(cut, schema)


def cut_documents(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """All rows of ``docs`` with what is left of their texts.

    Columns: row (the columns other than text), text, and the results of ``remove_repeated_passages``.
    """
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"))
    keyed = docs.select(key.alias("key"), F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    segments = stored(document_segments(keyed, length), "segments")
    repeated = repeated_runs(keyed, segments, length, (BLOCK_STRINGS, 1))
    parts = segments.join(repeated, "part").groupBy(F.struct("place.doc_id", "place.mark").alias("key")).agg(
        F.flatten(F.collect_list(F.expr("transform(runs, r -> struct(place.first + r.at as first, r.n as n))"))).alias("parts"))
    return cut_repeats(with_parts(keyed, parts, "left"), length)


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which also starts anywhere else.

    Texts are UTF-8 bytes, null counts as empty, and strings never cross documents. Overlapping
    occurrences count, and strings are judged on the input. All occurrences go, the first included.
    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (binary). Repeated rows
    are copies of each other.
    """
    return cut_documents(docs, length).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    return remove_repeated_passages(documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
