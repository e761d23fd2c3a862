"""Passages of benchmark items in documents, against a brute-force search in texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from trafficlens.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, start string, n string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    passages = {}
    for item, text in items:
        words = words_of(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            passages.setdefault(tuple(words[i:i + n]), set()).add(item)
    out = {}
    for doc, text in docs:
        words, spans, found = words_of(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in passages:
                    spans.add((i, i + n))
                    found |= passages[tuple(words[i:i + n])]
        hit = {i for a, b in spans for i in range(a, b)}
        out[doc] = (len(words), len(hit), sorted(spans), sorted(str(x) for x in found if x is not None))
    return out


@pytest.fixture(scope="module")
def tables():
    r = random.Random(3)
    vocabulary = ["the", "of", "Éa", "K2", "ß", "x", "İ", "one", "two", "three"]

    def prose(n):
        return " ".join(r.choice(vocabulary) for _ in range(n))

    items = [(i, prose(r.randint(8, 30))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "zz"), (23, "zz yy"), (24, "..."), (None, prose(15)), (0, prose(12)), (1, items[1][1])]
    docs = [(0, None), (1, ""), (2, "ZZ"), (3, "yy,zz. YY"), (4, prose(3000)), (5, "w" * 5000)]
    for i in range(6, 40):
        passage = r.choice(items)[1] or ""
        cut = passage.split(" ")[r.randint(0, 4):]
        docs.append((i, prose(r.randint(0, 20)) + "\n" + "--".join(cut).upper().replace("ß".upper(), "ß") + " " + prose(5)))
    return docs, items


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 20])
def test_passages_equal_brute_force(spark, tables, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    docs, items = tables
    frame = spark.createDataFrame([(d, t, "a", "b", "c") for d, t in [*docs, docs[7]]], DOCS)
    benchmark = spark.createDataFrame([(i, t, "a") for i, t in items], "item_id long, text string, words string")
    got = decontamination.find_passages(frame, benchmark).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_hit, [tuple(s) for s in r.spans], r.item_ids) for r in got} == expected(docs, items)


def test_empty_tables(spark, tables):
    docs, items = tables
    some = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.find_passages(some.limit(0), benchmark).count() == 0
    clean = decontamination.find_passages(some, benchmark.limit(0)).collect()
    assert len(clean) == len(docs) and all(r.n_hit == 0 and r.item_ids == [] for r in clean)
