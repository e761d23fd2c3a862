"""Corpus-wide totals of hashed items, such as n-grams, exchanged as sorted arrays instead of rows.

Texts are held in blocks. Each block sends every distinct hash once, with its count, to the bucket that the
hash falls into. The bucket adds up the counts of all blocks and answers each with the totals, in the order
asked, so no hash travels back. A hash that occurs everywhere reaches its bucket once per block at most.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKET_HASHES = 4_000_000
HASH_BITS = 56  # among 10^13 distinct items, fewer than one in 5,000 shares its hash with another


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers by byte, lowest bytes first, compressed, without high bytes that are zero in all of them."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    return np.array([len(values), width], "<u4").tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    count, width = np.frombuffer(packed, "<u4", 2).tolist()
    planes = np.frombuffer(pa.decompress(packed[8:], count * width, "zstd", asbytes=True), np.uint8)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = planes.reshape(width, count).T
    return values.view("<u8").ravel()


def distinct(hashes: np.ndarray, **wanted: bool) -> tuple[np.ndarray, ...]:
    """``np.unique`` of 64-bit hashes cut to the bits that are exchanged."""
    return np.unique(hashes >> np.uint64(64 - HASH_BITS), **wanted)


def _add_up(asked: pa.Table) -> pa.Table:
    hashes = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in asked["steps"]]
    counts = np.concatenate([unpack(x.as_py()) for x in asked["counts"]])
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(at, weights=counts).astype(np.uint64)[at]
    ends = np.cumsum([len(h) for h in hashes])
    return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                     "totals": pa.array([pack(t) for t in np.split(totals, ends[:-1])], pa.binary())})


def hash_totals(blocks: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray], n_hashes: int) -> DataFrame:
    """block, bucket, totals: how often the whole corpus has each ``distinct`` hash of a block.

    ``hashes_of`` lists the hashes (unsigned 64-bit, with repeats) of all rows of a block, ``n_hashes`` is about
    how many there are in all blocks. ``joined_totals`` puts the answers to a block together.
    """
    n_buckets = n_hashes // BUCKET_HASHES + 1
    edges = np.array([(i << HASH_BITS) // n_buckets for i in range(1, n_buckets)], np.uint64)

    def ask(rows: pa.Table) -> pa.Table:
        hashes, counts = distinct(hashes_of(rows), return_counts=True)
        cuts = np.searchsorted(hashes, edges)
        parts = [(b, pack(np.diff(h, prepend=np.uint64(0))), pack(c)) for b, (h, c) in enumerate(
            zip(np.split(hashes, cuts), np.split(counts, cuts))) if len(h)]
        buckets, steps, sizes = zip(*parts) if parts else ((), (), ())
        return pa.table({"block": pa.array([rows["block"][0].as_py()] * len(parts), pa.int64()), "bucket": pa.array(buckets, pa.int32()),
                         "steps": pa.array(steps, pa.binary()), "counts": pa.array(sizes, pa.binary())})

    asked = blocks.groupBy("block").applyInArrow(ask, "block long, bucket int, steps binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(_add_up, "block long, bucket int, totals binary")


def joined_totals(answers: pa.Table) -> np.ndarray:
    """The totals of one block's distinct hashes, in ascending order of the hashes."""
    parts = sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist())) if answers.num_rows else []
    return np.concatenate([np.empty(0, np.uint64), *(unpack(totals) for _, totals in parts)]).astype(np.int64)
