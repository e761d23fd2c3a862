"""Benchmark decontamination: which documents contain passages of benchmark items, and where.

An item's passages are its windows of ten words. A document that contains a window contains each of
its three-word shingles, so looking for one of them is enough: the window's rarest, by occurrences in
all documents. A match fixes where the window would have to start. It counts if the window fits
between the document's ends there and the words are the same.

Everything is built from DataFrame functions. Documents are never shuffled: windows are broadcast in
blocks of a bounded number of rows, each block against all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.block_names import normalised
from trafficlens.llm.corpus import documents, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_ROWS = 1_000_000  # of about 100 bytes each

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(normalised(text), NO_WORD), "")


def _shingle(words: Column, at: Column, size: Column | int) -> Column:
    return F.xxhash64(F.slice(words, at + 1, size))


def _digest(words: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(" ", words), 256))


def _blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """``table`` in parts of about ``BROADCAST_ROWS`` rows or fewer, each ready to be broadcast."""
    n = -(-table.count() // BROADCAST_ROWS)
    return [F.broadcast(table if n == 1 else table.where(F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n)) == i))
            for i in range(n)]


def _places(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``docs`` with its column ``words``, a row for each place ``at`` and the ``shingle`` of each size that starts there."""
    places = docs.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")
    shingles = [_shingle(F.col("words"), F.col("at"), size) for size in sizes]
    return places.withColumn("shingle", shingles[0] if len(sizes) == 1 else F.explode(F.array(*shingles)))


def rarest_shingles(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every window of the items with its rarest shingle.

    Columns: shingle, before (words of the window before it), length (of the window), window (its
    digest) and item_id. An item of fewer than ten words is one window; one without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    size, length = F.least(F.size("words"), F.lit(SHINGLE_WORDS)), F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = items.select("item_id", "words", size.alias("size"), length.alias("length"),
                           F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    windows = windows.select("item_id", "size", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    parts = stored(windows.distinct().select(
        "item_id", "size", "length", _digest(F.col("words")).alias("window"), "words",
        F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))).alias("before"),
    ).withColumn("shingle", _shingle(F.col("words"), F.col("before"), F.col("size"))).drop("words"), "benchmark-shingles")

    sizes = [row[0] for row in parts.select("size").distinct().collect()]
    if not sizes:
        return parts.drop("size")
    counts = None
    for block in _blocks(stored(parts.select("shingle").distinct(), "benchmark-shingles"), "shingle"):
        found = _places(docs, sizes).join(block, "shingle").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
        counts = found if counts is None else counts.unionAll(found)
    rarest = F.min(F.struct("n", "before", "shingle")).alias("rarest")
    # A shingle that no document has rules its window out.
    known = parts.join(counts, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return stored(known.groupBy("item_id", "window", "length").agg(rarest).where("rarest.n > 0").select(
        "rarest.shingle", "rarest.before", "length", "window", "item_id"), "benchmark-windows")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The passages of ``benchmark`` (item_id, text) in every document of ``docs`` (doc_id, text).

    Columns: doc_id, n_words, n_hit (words inside any passage), spans (array of start and end, in
    words, of the passages found) and item_ids (array, sorted as text).

    Null and empty texts have no words. Rows that repeat both doc_id and text count as one document. An
    item without item_id hits words but isn't listed.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("mark"), words_of(F.col("text")).alias("words"))
    windows = rarest_shingles(texts.select("words"), benchmark)
    item = F.col("item_id").cast("string")
    span = F.struct(F.col("start"), (F.col("start") + F.col("length")).alias("end"))
    found = texts.select("doc_id", "mark", F.size("words").alias("n_words"), F.lit(None).cast("string").alias("item"),
                         F.lit(None).cast("struct<start: int, end: int>").alias("span"))
    sizes = [min(row[0], SHINGLE_WORDS) for row in windows.select("length").distinct().collect()]
    for block in _blocks(windows, "shingle") if sizes else []:
        start = F.col("at") - F.col("before")
        fits = _places(texts, sorted(set(sizes))).join(block, "shingle").withColumn("start", start).where(
            (F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("words")))
        same = fits.where(_digest(F.slice("words", F.col("start") + 1, F.col("length"))) == F.col("window"))
        found = found.unionAll(same.select("doc_id", "mark", F.size("words"), item, span))
    joined = found.groupBy("doc_id", "mark").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("item_ids"))
    hit = F.aggregate(
        "spans", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda seen, s: F.struct(F.greatest(seen["upto"], s["end"]).alias("upto"),
                                 (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["upto"], s["start"]))).alias("n")),
        lambda seen: seen["n"])
    return joined.select("doc_id", F.col("n_words").cast("long"), hit.cast("long").alias("n_hit"), "spans", "item_ids")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of the items' ids."""
    found = find_passages(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
