"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles. Its sketch has a fixed number of coordinates. In
each round every shingle is hashed to one coordinate and the smallest hash stays; later rounds only
fill what is still empty, and the last rounds visit each coordinate in turn, so none stays empty.
Two sketches agree in a coordinate with a probability equal to the similarity of the sets, and the
estimate is as concentrated as with independent hashes, at a fraction of their cost.

Documents that agree in a whole band of coordinates are candidates. A link is only made after the
full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, stored, text_groups
from trafficlens.llm.hashing import mix, shingle_sets
from trafficlens.operators.graph import connected_components

SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 60, 6  # a pair at the threshold misses all bands once in 100,000 times

_EMPTY = np.uint64(2**64 - 1)


def sketches(sets: list[np.ndarray], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``size`` coordinates per set; an empty set keeps the largest value everywhere."""
    found = np.full((len(sets), size), _EMPTY)
    flat, owner = found.ravel(), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate([np.empty(0, np.uint64), *sets])
    for turn in range(2 * size):
        hashed = mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else turn - size
        value = np.uint64(turn) << np.uint64(52) | mix(hashed) >> np.uint64(12)
        np.minimum.at(flat, owner * size + np.asarray(place).astype(np.int64), value)
        open_sets = (found == _EMPTY).any(1)[owner]
        shingles, owner = shingles[open_sets], owner[open_sets]
        if not len(shingles):
            break
    return found


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    bands = sketch.reshape(len(sketch), BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(sketch), 0)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    return keys.view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows).view(np.int64)))


def profile_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two digests of the shingle set, and its band keys (none for an empty set)."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_groups(batches):
            sets = shingle_sets(texts)
            keys = band_keys(sketches(sets))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(mix(s + np.uint64(1)).sum().view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s ^ _EMPTY)).view(np.int64)) for s in sets], pa.int64()),
                _lists([k if len(s) else k[:0] for s, k in zip(sets, keys)])], names)

    names = ["doc_id", "n_shingles", "digest_a", "digest_b", "bands"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>")


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id and shingles: the sorted shingle hashes of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_groups(batches):
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), _lists(shingle_sets(texts))],
                                             ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets reach the similarity."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(two, "b").where(
        100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def pairs_between_components(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents in different components whose sets may reach the similarity: a, b.

    Shingles are ordered from rare to frequent. Two similar sets share a shingle so early in this order
    that enough of both sets is left to reach the overlap they need; pairs that only have a widespread
    passage in common do not. Frequent shingles of one large component are not paired with each other.
    """
    shingles = sets.join(placed.select("doc_id", "component").distinct(), "doc_id").select(
        "doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequency = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("doc_id").orderBy("frequency", "shingle")
    early = stored(shingles.join(frequency, "shingle").withColumn("left", F.col("n") - F.row_number().over(order) + 1)
                   .where(f"frequency > 1 and 100 * left >= {percent} * n").drop("frequency"), "early-shingles")
    main = early.groupBy("shingle").agg(F.mode("component").alias("main"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).where("low < high").select("shingle", "main")
    other = early.join(main, "shingle").where("component != main").select(
        "shingle", F.col("doc_id").alias("b"), F.col("component").alias("component_b"), F.col("n").alias("n_b"),
        F.col("left").alias("left_b"))
    enough = F.expr(f"{100 + percent} * least(left, left_b) >= {percent} * (n + n_b)")
    same = early["shingle"] == other["shingle"]
    return early.join(other, same & enough & (F.col("component") != F.col("component_b"))).select(
        F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()


def link_candidates(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of documents that share a band and are similar: node, component.

    ``members`` holds band, doc_id, n_shingles. First each document is compared with the one that most of
    its bands name, another one in each round, which joins large groups of copies without listing their pairs.
    When a round links few of its pairs, what may still link different components is
    searched in full.
    """
    labels, links, turn, last = None, None, 0, False
    while True:
        placed = members.withColumn("component", F.col("doc_id")) if labels is None else members.join(
            labels, F.col("doc_id") == F.col("node"), "left").select(
            *members.columns, F.coalesce("component", "doc_id").alias("component"))
        hub = F.struct("doc_id", "n_shingles", "component")
        rank = F.xxhash64("doc_id", F.lit(turn))
        open_bands = placed.groupBy("band").agg(F.min_by(hub, rank).alias("hub"), F.min("component").alias("low"),
                                                F.max("component").alias("high")).where("low < high")
        if last:
            pairs = pairs_between_components(placed.join(open_bands, "band", "left_semi"), sets, percent)
        else:
            near = f"100 * least(n_shingles, hub.n_shingles) >= {percent} * greatest(n_shingles, hub.n_shingles)"
            pairs = placed.join(open_bands, "band").where("component != hub.component").where(near).groupBy(
                "doc_id").agg(F.mode("hub.doc_id").alias("hub"))
            pairs = pairs.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
        pairs = stored(pairs, "candidate-pairs")
        found = stored(similar_pairs(pairs, sets, percent), "similar-pairs")
        n_found = found.count()
        if n_found:
            links = found if links is None else links.unionAll(found)
            labels = connected_components(links)
        if last:
            return labels if labels is not None else connected_components(found)
        turn, last = turn + 1, 40 * n_found <= pairs.count()


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The component of near-duplicates of each document.

    Columns: doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept (this
    document is that one). A text with fewer than five words is one shingle; without words it links
    with nothing. Repeated rows are reported once; rows that share a doc_id are one document with
    several texts.
    """
    profile = stored(profile_documents(docs), "sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    equal = profile.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    equal = stored(equal, "distinct-sets")
    in_bands = equal.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(in_bands.join(shared, "band", "left_semi"), "shared-bands")
    candidates = members.select("doc_id").distinct()
    sets = stored(document_sets(docs.select(F.col("doc_id").cast("long"), "text").join(
        candidates, "doc_id", "left_semi")).distinct(), "candidate-sets")
    labels = link_candidates(members, sets, percent)
    component = equal.join(labels, F.col("first_id") == F.col("node"), "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id"))
    return profile.select("doc_id", *digest).distinct().join(component, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all documents, and the document of each component that stays."""
    return near_duplicates(documents(spark, tables))
