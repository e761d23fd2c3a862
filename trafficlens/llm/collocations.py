"""Phrase collocations: word sequences that occur together far more often than their parts suggest.

Phrases are mined length by length over a stored relation of word occurrences, sorted by piece and position.
Its neighbours are the matches of a merge join by piece and adjacent position, so extending a phrase by a
word needs no shuffle. Phrases are counted in groups, and the relation is reduced to the occurrences of
frequent ones before the next length.

That semi-join uses a bit map of fixed size, built on the executors. Where other phrases share the bit of a
frequent one, a few occurrences too many stay, which costs work but changes no count. While counting, phrases
are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, stored, text_groups
from trafficlens.llm.hashing import BYTE_VALUES, mix

LONGEST = 5
MIN_COUNT = 100
LONGER_SHARE = 100
TOP = 2000
BIT_MAP_WORDS = 1 << 20  # of 64 bits
SPELLED_SHARE = 64
RELATION_GROUP_ROWS = 4  # rows of the relation that a task reads at once; each may hold a million words

ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = BYTE_VALUES[:LONGEST]
GAP = -1

# A row holds the occurrences of one language in a task's share of text. ``words`` lists them in order as places in
# ``spelling`` and ``hashes``, with GAP between pieces and for words left out. ``keys`` and ``phrases`` spell
# one in SPELLED_SHARE of the frequent phrases found there, each row others.
RELATION = ("lang string, spelling array<string>, hashes array<long>, words array<int>, keys array<long>, phrases array<string>")


def _words(texts: list[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one string of bytes, with each word's start, its hash and whether it begins a piece."""
    text = b"\n".join([*((t or "").encode().lower() for t in texts), b""])
    data = np.frombuffer(text, np.uint8)
    blank = ENDS_WORD[data]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return text, starts, np.empty(0, np.uint64), np.empty(0, bool)
    place = np.arange(starts[0], len(data), dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    values = BYTE_VALUES[data[starts[0]:]]
    values *= powers[place]
    values[blank[starts[0]:]] = 0
    piece = np.cumsum(ENDS_PIECE[data], dtype=np.int32)[starts]
    return text, starts, mix(np.add.reduceat(values, starts - starts[0])), np.diff(piece, prepend=-1) > 0


def phrase_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the phrase of ``length`` words that starts at each word."""
    n = max(0, len(hashes) - length + 1)
    return mix(sum((hashes[i:i + n] * _PLACES[i] for i in range(length)), np.uint64(length)))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None]]]:
    for langs, texts in text_groups(batches):
        groups: dict[str, list[str | None]] = {}
        for lang, text in zip(langs, texts):
            groups.setdefault(lang, []).append(text)
        yield from groups.items()


def _counted(lang: str, keys: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                                      ["lang", "key", "n"])


def _grouped(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "key").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, key, n of every word of ``docs`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            yield _counted(lang, phrase_keys(_words(texts)[2], 1))

    return _grouped(docs.mapInArrow(count, "lang string, key long, n long"))


def phrase_counts(relation: DataFrame, length: int) -> DataFrame:
    """lang, key, n of every phrase of ``length`` words that the relation still has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, hashes, words in zip(*batch.columns):
                words = words.values.to_numpy()
                joined = _joined(words, length)
                yield _counted(lang.as_py(), phrase_keys(hashes.values.to_numpy().view(np.uint64)[words], length)[joined])

    return _grouped(relation.select("lang", "hashes", "words").mapInArrow(count, "lang string, key long, n long"))


def _joined(words: np.ndarray, length: int) -> np.ndarray:
    """Whether each word and those after it, up to ``length``, are neighbours without a gap."""
    n = max(0, len(words) - length + 1)
    return np.logical_and.reduce([words[i:i + n] != GAP for i in range(length)])


def bit_map(keys: DataFrame) -> np.ndarray:
    """A bit map of fixed size with the bit of each ``key`` set."""
    at = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(BIT_MAP_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(F.lit(63)).cast("int"))
    rows = keys.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(BIT_MAP_WORDS, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return bits[keys >> np.uint64(6) & np.uint64(len(bits) - 1)] >> (keys & np.uint64(63)) & np.uint64(1) == 1


def _spelled(spelling: list[str], words: np.ndarray, keys: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, list[str]]:
    """The distinct ``keys`` of the phrases at the places ``at`` of ``words``, and their text."""
    keys, first = np.unique(keys, return_index=True)
    return keys.view(np.int64), [" ".join(spelling[w] for w in words[i:i + length]) for i in at[first].tolist()]


def _relation_row(lang: str, spelling: list[str], hashes: np.ndarray, words: np.ndarray, bits: np.ndarray,
                  length: int) -> pa.RecordBatch:
    """The occurrences of frequent phrases of ``length`` words; all other words become gaps, and gaps in a row one gap."""
    keys = phrase_keys(hashes[words], length)
    frequent = np.flatnonzero(_has(bits, keys) & _joined(words, length))
    stays = np.zeros(len(words), bool)
    for i in range(length):
        stays[frequent + i] = True
    keys = keys[frequent]
    own = mix(keys ^ np.bitwise_xor.reduce(keys)) % np.uint64(SPELLED_SHARE) == 0
    keys, phrases = _spelled(spelling, words, keys[own], frequent[own], length)
    words = np.where(stays, words, GAP)[stays | np.r_[False, stays[:-1]]]
    used, words_used = np.unique(words[words != GAP], return_inverse=True)
    words[words != GAP] = words_used
    columns = [[lang], [[spelling[w] for w in used]], [hashes[used].view(np.int64)], [words.astype(np.int32)],
               [keys], [phrases]]
    types = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()),
             pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["lang", "spelling", "hashes", "words", "keys", "phrases"])


def word_relation(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The occurrences of frequent words in ``docs`` (lang, text)."""

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            text, starts, hashes, begins = _words(texts)
            kept = _has(bits, phrase_keys(hashes, 1))
            known, first, codes = np.unique(hashes[kept], return_index=True, return_inverse=True)
            spelling = []
            for start in starts[kept][first].tolist():
                end = start + 1
                while not ENDS_WORD[text[end]]:
                    end += 1
                spelling.append(text[start:end].decode())
            words = np.full(len(hashes), GAP)
            words[kept] = codes
            # A gap in front of each piece.
            words = np.insert(words, np.flatnonzero(begins), GAP)
            yield _relation_row(lang, spelling, known, words, bits, 1)

    return docs.mapInArrow(relate, RELATION)


def reduced(relation: DataFrame, bits: np.ndarray, length: int) -> DataFrame:
    """The occurrences that belong to frequent phrases of ``length`` words."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, spelling, hashes, words in zip(*batch.columns):
                yield _relation_row(lang.as_py(), spelling.as_py(), hashes.values.to_numpy().view(np.uint64),
                                    words.values.to_numpy(), bits, length)

    return relation.select("lang", "spelling", "hashes", "words").mapInArrow(reduce_rows, RELATION)


def stored_relation(relation: DataFrame) -> DataFrame:
    """``relation`` in files that take the same memory to read however much text a task has."""
    return stored(relation, "occurrences", RELATION_GROUP_ROWS)


def spelled_phrases(relation: DataFrame, counts: DataFrame, length: int) -> DataFrame:
    """``counts`` (lang, key, n) with each phrase's text.

    A frequent phrase occurs in many rows of the relation, and a few of them spell it. The phrases that none of
    their rows spells are looked up in all.
    """
    ready = relation.select("lang", F.explode(F.arrays_zip("keys", "phrases")).alias("p")).select(
        "lang", F.col("p.keys").alias("key"), F.col("p.phrases").alias("phrase")).distinct()
    known = stored(counts.join(ready, ["lang", "key"], "left"), "spelled-phrases")
    lost = known.where("phrase is null").drop("phrase")
    if lost.isEmpty():
        return known
    bits = bit_map(lost)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, spelling, hashes, words in zip(*batch.columns):
                words = words.values.to_numpy()
                keys = phrase_keys(hashes.values.to_numpy().view(np.uint64)[words], length)
                at = np.flatnonzero(_has(bits, keys) & _joined(words, length))
                if len(at):
                    keys, phrases = _spelled(spelling.as_py(), words, keys[at], at, length)
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(keys), pa.string()), pa.array(keys),
                                                      pa.array(phrases, pa.string())], ["lang", "key", "phrase"])

    found = relation.select("lang", "spelling", "hashes", "words").mapInArrow(spell, "lang string, key long, phrase string")
    return known.where("phrase is not null").unionByName(lost.join(found.distinct(), ["lang", "key"]))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with ``min_count`` occurrences or more, and the words of each language.

    Columns: lang, phrase (words joined by spaces), length, a (occurrences); and lang, n.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(texts), "word-counts")
    counts, relation, found = words.where(F.col("n") >= min_count), None, []
    for length in range(1, longest + 1):
        if relation is not None:
            counts = stored(phrase_counts(relation, length).where(F.col("n") >= min_count), "phrase-counts")
        bits = bit_map(counts)
        relation = stored_relation(word_relation(texts, bits) if relation is None else reduced(relation, bits, length))
        found.append(spelled_phrases(relation, counts, length).select(
            "lang", "phrase", F.lit(length).alias("length"), F.col("n").alias("a")))
    return stored(reduce(DataFrame.unionAll, found), "frequent-phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longer_share: int = LONGER_SHARE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` has lang and text. A-Z count as lower case, null lang as ``und``. A phrase is two to five words of one
    piece; pieces end at ``.,;:!?`` and line ends. Cut in two parts that occur l and r times, a phrase that occurs a
    times among n words scores 1000 a n / (l r), rounded down; its lowest-scoring cut counts, of equal ones the first.
    A phrase goes if a longer one holds it and occurs at least ``longer_share`` percent as often.

    Columns: lang, rank (from 1; by score, then a, then phrase), phrase, a, l, r, n, score.
    """
    phrases, totals = frequent_phrases(docs, min_count)
    words = F.split("phrase", " ")
    rest = F.col("length") - 1
    # Whatever lies in a longer phrase also lies in one that is a word longer and at least as frequent.
    held = phrases.where("length > 2").select(
        "lang", F.explode(F.array(_part(words, 1, rest), _part(words, 2, rest))).alias("phrase"), F.col("a").alias("longer"))
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    candidates = phrases.where("length > 1").join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * longer_share))
    cuts = candidates.select("lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), rest)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(words, 1, F.col("cut")).alias("left"),
                       _part(words, F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(
        "(1000 * cast(a as decimal(38, 0)) * cast(n as decimal(38, 0))) div (cast(l as decimal(38, 0)) * cast(r as decimal(38, 0)))"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s")).select(
        "lang", "phrase", "a", "s.l", "s.r", "n", "s.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranked in shares first, so that no task gets all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", share], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(documents(spark, tables))
