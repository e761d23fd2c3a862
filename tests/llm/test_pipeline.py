"""Stages of the corpus pipeline on invented documents with nulls, copies and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string, n_removed string"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    words = ["".join(r.choice("abcdeghilnorst") for _ in range(r.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(r.choice(words) for _ in range(n))

    shared, original = prose(120), prose(200)
    # Made up; the replacement character in 7 is part of its text and must stay.
    return {1: original, 2: original + " changed", 3: prose(40) + " " + shared + " " + prose(40), 4: prose(50) + " " + shared,
            5: None, 6: "", 7: "clean � sign", 8: prose(150)}, shared


def frame(spark, texts):
    return spark.createDataFrame([(d, t, "en", "web", len(t or ""), "r", "k", "n") for d, t in texts.items()], SCHEMA)


def test_near_duplicates_and_passages_go(spark, texts):
    texts, shared = texts
    docs = frame(spark, texts)
    left = cp.without_near_duplicates(spark, cp.without_repeated_lines(spark, docs, ""), "")
    assert left.columns == docs.columns
    assert {x.doc_id for x in left.collect()} == set(texts) - {2}
    cut = cp.without_repeated_passages(spark, left, "")
    assert cut.columns == docs.columns
    got = {x.doc_id: x for x in cut.collect()}
    assert {d: got[d].text for d in (1, 5, 6, 7, 8)} == {d: texts[d] for d in (1, 5, 6, 7, 8)}
    for d in (3, 4):
        assert shared not in got[d].text and got[d].n_chars == len(got[d].text) <= len(texts[d]) - len(shared)
        assert (got[d].row, got[d].kept, got[d].n_removed) == ("r", "k", "n")
    assert {x.doc_id for x in cp.packed(spark, cut, "").collect()} == set(got)


def test_stages_on_an_empty_table(spark):
    docs = frame(spark, {1: "x"}).where("doc_id is null")
    for stage in (cp.without_repeated_lines, cp.without_near_duplicates, cp.without_repeated_passages, cp.packed):
        assert stage(spark, docs, "").count() == 0
