"""Language-model scores of documents from n-gram counts of the whole corpus, with stupid backoff.

A word scores the share of its two predecessors' occurrences that it follows. Where no other text has the
three words together, it backs off to the pair with its predecessor, and then to its own share of the corpus,
each time at a constant factor.

Counts of words, pairs and triples cover the whole corpus. They are added up in tables
partitioned by hash, joined to the n-grams of each block of texts, and summed per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import ROW_BYTES, TEXT_BYTES_AT_ONCE, documents
from trafficlens.llm.hash_totals import distinct, hash_totals, joined_totals
from trafficlens.llm.hashing import mix, word_hashes

BACKOFF = 0.4


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, then pairs, then triples of ``texts``; the text of each word; where pairs and triples end."""
    words, lengths = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    second, third = np.flatnonzero(place >= 1), np.flatnonzero(place >= 2)
    pairs = np.zeros_like(words)
    pairs[second] = mix(words[second - 1] + np.uint64(1)) ^ words[second]
    triples = mix(pairs[third - 1] + np.uint64(1)) ^ words[third]
    return np.concatenate([words, pairs[second], triples]), text, second, third


def _text_scores(texts: list[str | None], totals: np.ndarray, corpus_words: int, backoff: float) -> tuple[np.ndarray, np.ndarray]:
    """Scored words and sum of log2 scores of each text; ``totals`` belong to the distinct n-grams of all ``texts``."""
    ngrams, text, second, third = _ngrams(texts)
    at = distinct(ngrams, return_inverse=True)[1]
    owner = np.concatenate([text, text[second], text[third]])
    _, same, own = np.unique(owner * max(1, len(totals)) + at, return_inverse=True, return_counts=True)
    total = totals[at]
    other_words, other_pairs, other_triples = np.split(total - own[same], [len(text), len(text) + len(second)])
    pairs = np.zeros(len(text), np.int64)
    pairs[second] = other_pairs
    score = np.zeros(len(text))
    score[second] = np.log2(backoff * total[second] / max(1, corpus_words))
    known = second[other_pairs > 0]
    score[known] = np.log2(pairs[known] / other_words[known - 1])
    score[third] += np.log2(backoff)
    known = third[other_triples > 0]
    score[known] = np.log2(other_triples[other_triples > 0] / pairs[known - 1])
    return np.bincount(text[second], minlength=len(texts)), np.bincount(text, score, len(texts)).astype(float)


def score_documents(docs: DataFrame, backoff: float = BACKOFF) -> DataFrame:
    """doc_id, n_pairs, log2_score (sum over all words but the first) and perplexity.

    Counts leave out the text's own occurrences, except in a word's own share of the corpus. Texts with fewer
    than two words have no pairs, score 0 and no perplexity. Rows that share a doc_id are summed.

    A text's block follows from its own hash, so counting and scoring see the same blocks even where a lost
    executor's rows come back in another order.
    """
    size, corpus_words = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES),
                                  F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()
    corpus_words = corpus_words or 0
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    block = F.pmod(F.xxhash64(doc_id, "text"), F.lit((size or 0) // TEXT_BYTES_AT_ONCE + 1)).alias("block")
    blocks = docs.select(block, doc_id, "text")
    totals = hash_totals(blocks, lambda rows: _ngrams(rows["text"].to_pylist())[0], 3 * corpus_words)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        n_pairs, scores = _text_scores(rows["text"].to_pylist(), joined_totals(answers), corpus_words, backoff)
        return pa.table({"doc_id": rows["doc_id"], "n_pairs": n_pairs, "log2_score": scores})

    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, "doc_id long, n_pairs long, log2_score double")
    sums = scored.groupBy("doc_id").agg(F.sum("n_pairs").alias("n_pairs"), F.sum("log2_score").alias("log2_score"))
    perplexity = F.when(F.col("n_pairs") > 0, F.pow(F.lit(2.0), -F.col("log2_score") / F.col("n_pairs")))
    return sums.withColumn("perplexity", perplexity)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well each document's wording follows that of the whole corpus."""
    return score_documents(documents(spark, tables))
