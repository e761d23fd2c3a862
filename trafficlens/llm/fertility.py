"""Document quality from how public vocabularies tokenise a text.

Vocabularies are fitted to ordinary writing. Text that they cut into unusually short or long
tokens, that falls back to single bytes, or that repeats few tokens or none is seldom prose. Each
measure has a band per language or script; a document outside a band is rejected. Plain length and repetition
checks come first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, text_groups
from trafficlens.llm.vocabulary import tokenizer_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
FALLBACK_VOCABULARY = "piece_bpe_32k.model"

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
# How the ranked vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FEWEST_WORDS = 50

# First code point of each range of scripts; characters below the second entry are Latin.
SCRIPTS = {"latin": 0, "greek": 0x370, "cyrillic": 0x400, "semitic": 0x530, "indic": 0x900,
           "southeast_asian": 0xE00, "other": 0x10A0, "latin_extended": 0x1E00, "east_asian": 0x2E80,
           "symbols": 0xFB00}


@dataclass(frozen=True)
class Band:
    """Accepted values of one language or script.

    Characters are those of words, without symbols. Entropy is in bits per token, as a share of what
    the length allows.
    """

    characters_per_token: tuple[float, float]
    most_fallback: float
    least_entropy: float


BANDS = {
    # By language, for texts marked with one of these.
    "en": Band((1.93, 8.0), 0.05, 0.35),
    "de": Band((1.82, 8.0), 0.05, 0.35),
    "fr": Band((1.667, 8.0), 0.05, 0.35),
    "es": Band((1.58, 8.0), 0.05, 0.35),
    # By script, for all others.
    "latin": Band((1.2, 8.0), 0.05, 0.35),
    "greek": Band((0.5, 6.0), 0.30, 0.35),
    "cyrillic": Band((0.5, 6.0), 0.30, 0.35),
    "semitic": Band((0.4, 6.0), 0.60, 0.30),
    "indic": Band((0.3, 6.0), 0.80, 0.25),
    "southeast_asian": Band((0.3, 6.0), 0.80, 0.25),
    "east_asian": Band((0.3, 4.0), 0.80, 0.30),
}
ANY_SCRIPT = Band((0.3, 8.0), 0.90, 0.25)


@lru_cache(maxsize=1)
def token_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a file of base64 tokens and merge ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def spelled_characters(path: str) -> frozenset[str]:
    """Characters that a vocabulary with byte fallback has a piece for; it writes all others as single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i))
    return frozenset(piece for piece in pieces if len(piece) == 1)


def fallback_share(text: str, characters: int, spelled: frozenset[str]) -> float:
    """Share of a text's word ``characters`` that fall back to bytes."""
    lost = [c for c in set(text).difference(spelled) if WORD.match(c)]
    return sum(map(text.count, lost)) / max(1, characters)


def main_script(text: str) -> str:
    """The script of most characters outside ASCII if these are a third of the text, else Latin."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(np.searchsorted([*SCRIPTS.values()], points, "right") - 1, minlength=len(SCRIPTS))
    best = int(counts[1:].argmax()) + 1
    return [*SCRIPTS][best] if 3 * counts[best] >= len(points) else "latin"


def repeated_words(words: list[str]) -> int:
    """Words that lie in three-word windows found twice or more in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(words) + 2, bool)
    again[2:-2] = counts[windows] > 1
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def entropy_share(ids: np.ndarray) -> float:
    """Entropy of the token distribution over the highest that as many tokens could have (1 for one token)."""
    if len(ids) < 2:
        return 1.0
    part = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(-(part * np.log2(part)).sum() / np.log2(min(len(ids), 4096)))


MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "lang string, script string, chars_per_token double, fallback_share double, entropy_share double")


def measure_documents(docs: DataFrame, byte_vocabulary: str, fallback_vocabulary: str) -> DataFrame:
    """Length, repetition and tokenisation measures of each whole text.

    A null or empty text has no words; its token measures are those of no tokens (0, 0 and 1).
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, spelled = token_encoder(byte_vocabulary), spelled_characters(fallback_vocabulary)
        for keys, texts in text_groups(batches):
            rows = []
            for key, text in zip(keys, texts):
                text = text or ""
                words = WORD.findall(text)
                lines = [line for line in text.split("\n") if WORD.search(line)]
                ids = np.array(encoder.encode_ordinary(text))
                characters, symbols = sum(map(len, words)), sum(map(text.count, SYMBOLS))
                rows.append((key["doc_id"], len(words), characters, symbols,
                             len(lines) - len(set(lines)), repeated_words(words), key["lang"], main_script(text),
                             (characters - symbols) / max(1, len(ids)), fallback_share(text, characters, spelled), entropy_share(ids)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)

    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    schema = pa.schema([(n, kinds[k]) for n, k in (column.split() for column in MEASURES.split(", "))])
    names = schema.names
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), language.alias("lang"))
    return docs.select(key.alias("key"), "text").mapInArrow(measure, MEASURES)


def judge(measures: DataFrame, bands: dict[str, Band] | None = None) -> DataFrame:
    """Add base_failed (too short, or mostly repeated) and kept (passed that and the bands of its language or script)."""
    def inside(band: Band) -> Column:
        return (F.col("chars_per_token").between(*band.characters_per_token)
                & (F.col("fallback_share") <= band.most_fallback) & (F.col("entropy_share") >= band.least_entropy))

    verdicts = [F.when((F.col("lang") == name) | (F.col("script") == name), inside(band))
                for name, band in (bands or BANDS).items()]
    accepted = F.coalesce(*verdicts, inside(ANY_SCRIPT))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & accepted)


def tokenizer_fertility_quality(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    folder = tokenizer_folder(vocabularies)
    return judge(measure_documents(documents(spark, tables), os.path.join(folder, BYTE_VOCABULARY),
                                   os.path.join(folder, FALLBACK_VOCABULARY)))
