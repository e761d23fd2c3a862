"""Removal of repeated lines, including those in which a few words differ.

Edits are counted in words, and longer lines may differ in more of them. A line is cut into one segment more
than the edits allowed, so a similar line holds at least one segment unchanged, at a place that the edits before
and behind it bound. Every line is indexed by its segments and looks for those of lines of about its length
among its own substrings. What meets is verified by edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, stored, text_groups
from trafficlens.llm.hash_totals import pack, unpack
from trafficlens.llm.hashing import mix, word_hashes
from trafficlens.operators.graph import connected_components

MOST_EDITS = 3

# Thai, Lao, Khmer, Chinese and Japanese are written without spaces; each of their characters counts as a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")

_STEP = 0x9E3779B97F4A7C15

MOST_LOOKUPS = 26  # of a line
BUCKET_KEYS = 1_000_000
KEY_BITS = 48  # lines that share a key by chance are told apart when compared


@cache
def allowed_edits(words: int) -> int:
    """How many words may differ between a line of ``words`` words and one that is no shorter: about one in eight."""
    return min(MOST_EDITS, (words + 3) // 8)


def _spaced(line: str) -> str:
    return line if line.isascii() else UNSPACED.sub(r" \1 ", line)


def line_words(line: str) -> list[bytes]:
    """The words by which lines are compared. The case of A-Z doesn't count, nor does white space."""
    return _spaced(line).encode().lower().split()


def within_edits(a: Sequence, b: Sequence, most: int) -> bool:
    """Whether ``most`` insertions, deletions and substitutions of items turn ``a`` into ``b``.

    Bit ``most + d`` of ``reached[e]`` tells whether e edits turn the items of ``a`` read so far into the
    first items of ``b``, d more than were read. Only the band of ``most`` items to either side is kept.
    """
    if abs(len(a) - len(b)) > most:
        return False
    places: dict = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j + most
    band = (1 << 2 * most + 1) - 1
    reached = [(1 << e + 1) - 1 << most for e in range(most + 1)]
    for i, item in enumerate(a):
        same = places.get(item, 0) >> i & band
        before = reached[0]
        reached[0] &= same
        for e in range(1, most + 1):
            now = reached[e] & same | before | before >> 1 | reached[e - 1] << 1 & band
            before, reached[e] = reached[e], now
        if not reached[most]:
            return False
    return bool(reached[most] >> most + len(b) - len(a) & 1)


@cache
def _lookups(words: int) -> list[tuple[int, int, int, int, int]]:
    """Substrings by which a line of ``words`` words is found or finds others: salt, start, size, edits, and 0 for its own segments.

    For each length that a similar, no longer line can have, these are the places where that line's
    segments can stand if the edits before and behind them are counted apart.
    """
    found = []
    for length in range(max(1, words - MOST_EDITS), words + 1):
        edits, ahead = allowed_edits(length), words - length
        if not edits or ahead > edits:
            continue
        for i in range(edits + 1):
            start, end = i * length // (edits + 1), (i + 1) * length // (edits + 1)
            low = max(0, start - i, start + ahead - (edits - i))
            high = min(words - (end - start), start + i, start + ahead + (edits - i))
            found += [((length * (MOST_EDITS + 1) + i) * _STEP % 2**64, at, end - start, edits, int(ahead > 0 or at != start))
                      for at in range(low, high + 1)]
    return found


def line_keys(lines: DataFrame, n_lines: int) -> DataFrame:
    """bucket, steps, line_ids, other: the hashed substrings of ``lines`` (line_id, line), as one row per bucket for some text at a time.

    The rows hold sorted arrays, as a line has some 25 substrings; ``other`` is 0 for its own segments. The two
    lowest bits of a key are the number of edits allowed between the lines that it brings together.
    """
    n_buckets = n_lines * MOST_LOOKUPS // BUCKET_KEYS + 1
    edges = np.array([(i << KEY_BITS) // n_buckets for i in range(1, n_buckets)], np.uint64)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches):
            ids, texts = zip(*dict(zip(ids, texts)).items())
            words, counts = word_hashes([_spaced(text or "") for text in texts])
            starts, line_ids = np.cumsum(counts) - counts, np.array(ids, np.int64)
            place = np.arange(len(words)) - np.repeat(starts, counts)
            longest = int(counts.max()) + 1
            powers = np.cumprod(np.full(longest, _STEP, np.uint64))
            inverse = np.cumprod(np.full(longest, pow(_STEP, -1, 1 << 64), np.uint64))
            sums = np.r_[np.uint64(0), np.cumsum(words * powers[place])]
            order = np.argsort(counts, kind="stable")
            lengths, first = np.unique(counts[order], return_index=True)
            keys, owners, others = [], [], []
            for length, rows in zip(lengths.tolist(), np.split(order, first[1:])):
                for salt, at, size, edits, other in _lookups(length):
                    found = mix((sums[starts[rows] + at + size] - sums[starts[rows] + at]) * inverse[at] + np.uint64(salt))
                    keys.append(found >> np.uint64(66 - KEY_BITS) << np.uint64(2) | np.uint64(edits))
                    owners.append(rows)
                    others.append(np.full(len(rows), other, np.uint8))
            if not keys:
                continue
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(keys)
            keys, owners, others = keys[order], owners[order], np.concatenate(others)[order]
            cuts = np.searchsorted(keys, edges)
            parts = [(i, pack(np.diff(k, prepend=np.uint64(0))), line_ids[o].tobytes(), pack(x)) for i, (k, o, x) in enumerate(
                zip(*(np.split(x, cuts) for x in (keys, owners, others)))) if len(k)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), kinds)], ["bucket", "steps", "line_ids", "other"])

    kinds = [pa.int32(), *[pa.binary()] * 3]
    return lines.select("line_id", "line").mapInArrow(pick, "bucket int, steps binary, line_ids binary, other binary")


def _meet(rows: pa.Table) -> pa.Table:
    """The keys of a bucket that different lines share, with a line to compare the others with: the most widespread."""
    keys = np.concatenate([np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in rows["steps"]])
    lines = np.frombuffer(b"".join(rows["line_ids"].to_pylist()), np.int64)
    other = np.concatenate([unpack(x.as_py()).astype(np.uint8) for x in rows["other"]])
    order = np.argsort(keys)
    again = np.diff(keys[order]) == 0
    order = order[np.r_[again, False] | np.r_[False, again]]
    order = order[np.lexsort((other[order], lines[order], keys[order]))]
    keys, lines, other = keys[order], lines[order], other[order]
    first = np.flatnonzero(np.r_[True, (np.diff(keys) != 0) | (np.diff(lines) != 0)][:len(keys)])
    times = np.diff(first, append=len(keys))
    order = first[np.lexsort((lines[first], -times, other[first], keys[first]))]
    keys, lines, other = keys[order], lines[order], other[order]
    start = np.flatnonzero(np.r_[True, np.diff(keys) != 0][:len(keys)])
    size = np.diff(start, append=len(keys))
    lead = np.repeat(start, size)
    shared = (np.repeat(size, size) > 1) & (other[lead] == 0)
    return pa.table([x[shared] for x in (keys.view(np.int64), lines, other == 0, lines[lead])], ["key", "line_id", "own", "lead"])


def shared_keys(lines: DataFrame, n_lines: int) -> DataFrame:
    """key, line_id, own, lead: the substrings by which different ``lines`` (line_id, line) meet.

    ``own`` tells whether the key is a segment of the line, ``lead`` is one of the lines of which it is.
    ``n_lines`` is about how many lines there are.
    """
    return line_keys(lines, n_lines).groupBy("bucket").applyInArrow(_meet, "key long, line_id long, own boolean, lead long")


def line_marks(lines: DataFrame) -> DataFrame:
    """line_id, mark: the number of words, and 256 bits that each tell whether an odd number of the words hash to them.

    Replacing a word changes two bits at most, and adding or removing one changes the number and one bit.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches):
            words, counts = word_hashes([_spaced(text or "") for text in texts])
            ends = np.cumsum(counts)
            bits = np.uint64(1) << words % np.uint64(64)
            odd = [np.r_[np.uint64(0), np.bitwise_xor.accumulate(np.where(words >> np.uint64(62) == i, bits, np.uint64(0)))] for i in range(4)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(
                pa.array((x[ends] ^ x[ends - counts]).view(np.int64)) for x in odd), pa.array(counts, pa.int64())], ["line_id", *"abcd", "n"])

    return lines.select("line_id", "line").mapInArrow(mark, "line_id long, a long, b long, c long, d long, n long").select(
        "line_id", F.struct(*"abcd", "n").alias("mark"))


def may_be_similar(key: str, mark: str, other: str) -> Column:
    """Whether the marks of two lines that share a key differ by no more than the allowed edits can change."""
    apart = sum((F.bit_count(F.col(f"{mark}.{i}").bitwiseXOR(F.col(f"{other}.{i}"))) for i in "abcd"), F.abs(F.col(f"{mark}.n") - F.col(f"{other}.n")))
    return apart <= 2 * F.col(key).bitwiseAND(MOST_EDITS)


def pairs_across(some: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs (a, b) of a line in ``some`` and one in ``keys`` (key, line_id, own, mark, group) that may be similar, of different groups."""
    return some.alias("x").join(keys.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group")) & (
        F.col("x.own") | F.col("y.own")) & may_be_similar("x.key", "x.mark", "y.mark")).select(
        F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b")).distinct()


def line_pairs(lines: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``lines`` (line_id, line) that share a segment and may be similar. No line may repeat."""
    keys = stored(shared_keys(lines, lines.count()), "line-keys").join(line_marks(lines), "line_id").withColumn("group", F.col("line_id"))
    return pairs_across(keys, keys)


def confirmed(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``lines`` (line_id, line) are within the allowed edits of each other."""
    both = pairs.join(lines.select(F.col("line_id").alias("a"), F.col("line").alias("line_a")), "a").join(
        lines.select(F.col("line_id").alias("b"), F.col("line").alias("line_b")), "b")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [(line_words(x), line_words(y)) for x, y in zip(frame.line_a, frame.line_b)]
            yield frame.loc[[within_edits(x, y, allowed_edits(min(len(x), len(y)))) for x, y in words], ["a", "b"]]

    return both.select("a", "b", "line_a", "line_b").mapInPandas(verify, "a long, b long")


def similar_line_groups(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """node, component: the groups that ``lines`` (line_id, line) form by links between similar ones. Lines may repeat.

    Many variants of one line have links between nearly all of them. So of the lines that share a segment, each is
    first compared with one. Of the other pairs, only those between different groups are left to compare.
    """
    keys = stored(shared_keys(lines, lines.count() if n_lines is None else n_lines), "line-keys")
    # Stored, so that Spark knows its size: if small, the lines needn't be shuffled to find the paired ones.
    paired = stored(keys.select("line_id").distinct(), "paired-lines")
    texts = stored(lines.join(paired, "line_id", "left_semi").groupBy("line_id").agg(F.min("line").alias("line")), "line-texts")
    marks = stored(line_marks(texts), "line-marks")
    keys = stored(keys.join(marks, "line_id").join(marks.select(
        F.col("line_id").alias("lead"), F.col("mark").alias("lead_mark")), "lead"), "marked-keys")
    leads = keys.where((F.col("line_id") != F.col("lead")) & may_be_similar("key", "mark", "lead_mark"))
    links = stored(confirmed(leads.select(
        F.least("line_id", "lead").alias("a"), F.greatest("line_id", "lead").alias("b")).distinct(), texts), "line-links")
    groups = stored(connected_components(links), "line-groups")
    for line, group in (("line_id", "group"), ("lead", "lead_group")):
        keys = keys.join(groups.select(F.col("node").alias(line), F.col("component").alias(group)), line, "left").withColumn(
            group, F.coalesce(group, line))
    keys = stored(keys, "grouped-keys")
    pairs = pairs_across(keys.where(F.col("group") != F.col("lead_group")), keys)
    return connected_components(links.unionByName(stored(confirmed(pairs, texts), "line-links")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines taken out of ``text`` that occur earlier in the corpus, or nearly so.

    Lines are what stands between line feeds. Of lines that are equal or linked by a few words, the
    first by doc_id and place stays. Lines of fewer than five words go only if they are equal to an
    earlier one. Blank lines, which part paragraphs, always stay. Two columns are added: n_lines
    and n_removed_lines. A null text stays null and has no lines. Rows that repeat both
    doc_id and text are one document and lose the same lines.
    """
    own = F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("mark"))
    spread = docs.where("text is not null").select(own.alias("owner"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    spread = spread.where(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))
    places = stored(spread.select("owner", "at", "line_id"), "line-places")
    labels = similar_line_groups(spread.select("line_id", "line"), places.count())
    place = F.struct(F.col("owner.doc_id").alias("doc_id"), F.col("owner.mark").alias("mark"), "at")
    first = places.groupBy("line_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
    first = first.join(labels, F.col("line_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "line_id"))
    group = first.groupBy("group").agg(F.min("first").alias("first"), F.sum("times").alias("times")).where("times > 1")
    repeated = first.select("line_id", "group").join(group, "group").select("line_id", "first")
    gone = places.join(repeated, "line_id").where(place != F.col("first")).groupBy("owner").agg(F.collect_set("at").alias("gone"))
    gone = stored(gone.select(F.col("owner.doc_id").alias("owner_id"), F.col("owner.mark").alias("owner_mark"), "gone"), "gone-lines")
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(F.col("owner_id")) & (F.xxhash64(docs["text"]) == F.col("owner_mark")), "left")
    parts = F.split(docs["text"], "\n")
    left = F.filter(parts, lambda line, at: ~F.array_contains("gone", at))
    text = F.when(F.col("gone").isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
                         F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed_lines"))


def repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and a digest of the text without them."""
    return remove_repeated_lines(documents(spark, tables).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed_lines", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
