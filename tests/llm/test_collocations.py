"""Collocations against a brute-force count in texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from trafficlens.llm import collocations as co


def expected(docs, min_count, share, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        held = {p[i:i + n] for p, b in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * b >= share * candidates[p[i:i + n]]}
        rows = []
        for p, a in candidates.items():
            if p not in held:
                score, cut = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out |= {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def docs():
    r = random.Random(9)
    words = ["The", "of", "é", "É", "new york", "new york city", "hot\tdog", "a", "a a a", "x\x00y", "東京 タワー"]
    texts = [None, "", " \t", ".,;:", "a" * 3000, "end of line\nnext line\r\vmore"]
    texts += ["".join(r.choice(words) + r.choice([" ", " ", " ", ", ", "!", "\n"]) for _ in range(r.randint(1, 60))) for _ in range(150)]
    return [(r.choice(["en", "fr", None]), t) for t in texts] + [("de", None), ("und", "of of of of of of")]


@pytest.mark.parametrize("min_count,share,top", [(5, 100, 2000), (20, 60, 7)])
def test_collocations_equal_brute_force(spark, docs, min_count, share, top):
    frame = spark.createDataFrame([(i, *d, "1", "2") for i, d in enumerate(docs)],
                                  "doc_id long, lang string, text string, phrase string, n string").repartition(5)
    got = [tuple(r) for r in co.collocations(frame, min_count, share, top).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(docs, min_count, share, top)


def test_full_bit_map_changes_no_result(spark, docs, monkeypatch):
    monkeypatch.setattr(co, "BIT_MAP_WORDS", 1)
    frame = spark.createDataFrame(docs, "lang string, text string")
    assert {tuple(r) for r in co.collocations(frame, 5).collect()} == expected(docs, 5, 100, 2000)


def test_a_task_reads_few_rows_of_the_relation_at_once(spark):
    frame = spark.createDataFrame([(f"l{i}", "of of") for i in range(30)], "lang string, text string").coalesce(1)
    relation = co.stored_relation(co.word_relation(frame, np.full(1, 2**64 - 1, np.uint64)))
    assert relation.count() == 30
    for file in relation.inputFiles():
        groups = pq.ParquetFile(file.removeprefix("file://")).metadata
        assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= co.RELATION_GROUP_ROWS


def test_scores_beyond_64_bits(spark, monkeypatch):
    phrases = spark.createDataFrame([("en", "a", 1, 4 * 10**12), ("en", "b", 1, 3 * 10**12), ("en", "a b", 2, 2 * 10**12)],
                                    "lang string, phrase string, length int, a long")
    totals = spark.createDataFrame([("en", 9 * 10**12 + 7)], "lang string, n long")
    monkeypatch.setattr(co, "frequent_phrases", lambda docs, min_count: (phrases, totals))
    row = co.collocations(phrases).first()
    assert row.score == 1000 * 2 * 10**12 * (9 * 10**12 + 7) // (4 * 10**12 * 3 * 10**12)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
