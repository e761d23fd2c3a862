"""Training-data operators against brute-force versions, on small tables made up for the tests.

Every table holds null and empty texts, repeated texts and ties.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from trafficlens.llm import (block_names, byte_pairs, fertility, hash_totals, language_model, near_duplicates, packing,
                             range_coder, repeated_passages, similar_lines, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, ids string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus():
    """Invented prose with edited copies and a shared passage; the extra columns clash with results' names."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdeghilnorst") for _ in range(r.randint(2, 8))) for _ in range(300)]

    def prose(n):
        return " ".join(r.choice(words) for _ in range(n))

    shared = prose(90)
    texts = [None, "", " ", "one", "One", "a b\nc", "x" * 900, prose(3000)]
    for _ in range(60):
        kind = r.random()
        if kind < 0.4 and len(texts) > 12:
            copy = (r.choice(texts[7:]) or "").split(" ")
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = "Edited"
            texts.append(" ".join(copy))
        else:
            texts.append(prose(r.randint(1, 120)) + ("\n" + shared if kind > 0.8 else "") + "\n" + prose(20))
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(d, t, "en", "extra", "extra") for d, t in corpus], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs, empty, corpus):
    lower = {d: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for d, t in corpus}
    groups = Counter(lower.values())
    last = {t: d for d, t in lower.items()}
    got = block_names.exact_duplicates(docs, block_bytes=16).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        d: (last[t], groups[t], last[t] == d) for d, t in lower.items()}
    assert block_names.exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, empty, corpus):
    sets = {}
    for d, t in corpus:
        w = WORD.findall((t or "").lower())
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), root[d]) for d, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty, corpus):
    length = 60
    data = {d: (t or "").encode() for d, t in corpus}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    expected = {}
    for d, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[d] = (sum(gone), bytes(x for x, g in zip(b, gone) if not g))
    got = repeated_passages.remove_repeated_passages(docs, length).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edits_between_sequences():
    r = random.Random(2)
    for _ in range(3000):
        a, b = ([r.choice("abc") for _ in range(r.randint(0, 9))] for _ in range(2))
        assert [similar_lines.within_edits(a, b, k) for k in range(5)] == [edit_distance(a, b) <= k for k in range(5)]


def test_similar_lines_are_found(spark):
    """Lines of all lengths with up to one edit too many, at the edges and in runs of one word as well."""
    r = random.Random(4)
    lines = ["河川と湖の状態に関する年次報告", "河川と池の状態に関する年次報告", "No spaces: 河川と湖", "a b c d", "a b c x"]
    for n in [*range(4, 45), 90, 400]:
        for words in ("ab", "a", [f"w{k}" for k in range(200)]):
            line = [r.choice(words) for _ in range(n)]
            lines.append(" ".join(line))
            for extra in (0, 0, 1):
                copy = list(line)
                for _ in range(similar_lines.allowed_edits(n) + extra):
                    at = r.choice([0, len(copy) - 1, r.randrange(len(copy))])
                    copy[at:at + 1] = r.choice([[], ["X"], [copy[at], "Y"], ["Z", copy[at]]])
                lines.append(" ".join(copy))
    lines = [*dict.fromkeys(lines)]
    words = [re.findall(r"[⺀-鿿]|[^ ⺀-鿿]+", line.lower()) for line in lines]
    expected = set()
    for j, b in enumerate(words):
        for i, a in enumerate(words[:j]):
            most = similar_lines.allowed_edits(min(len(a), len(b)))
            if most and abs(len(a) - len(b)) <= most and edit_distance(a, b) <= most:
                expected.add((i, j))
    table = spark.createDataFrame([*enumerate(lines)], "line_id long, line string")
    links = similar_lines.confirmed(similar_lines.line_pairs(table), table).collect()
    assert (0, 1) in expected and {tuple(x) for x in links} == expected
    group = [*range(len(lines))]
    for i, j in sorted(expected) * 8:
        group[i] = group[j] = min(group[i], group[j])
    assert all(group[i] == group[j] for i, j in expected)
    linked = {i for link in expected for i in link}
    assert {x.node: x.component for x in similar_lines.similar_line_groups(table).collect()} == {i: group[i] for i in linked}


def test_variants_of_one_line_are_not_compared_in_all_pairs(spark, monkeypatch):
    line = [f"w{k}" for k in range(30)]
    lines = [" ".join([*line[:i % 30], f"x{i}", *line[i % 30 + 1:]]) for i in range(240)]
    rows, write = [], similar_lines.stored

    def counted(*arguments):
        frame = write(*arguments)
        rows.append(frame.count())
        return frame

    monkeypatch.setattr(similar_lines, "stored", counted)
    groups = similar_lines.similar_line_groups(spark.createDataFrame([*enumerate(lines)], "line_id long, line string")).collect()
    assert {x.node: x.component for x in groups} == dict.fromkeys(range(240), 0)
    assert max(rows) <= similar_lines.MOST_LOOKUPS * len(lines)


def test_repeated_lines_go(spark, docs, empty):
    small = spark.createDataFrame([
        (1, "the first line stands here\nown text"), (3, None), (4, ""),
        (2, "the first line stood here\nother words\nThe  first line stands here\nthe first line stands here")], "doc_id long, text string")
    got = {x.doc_id: (x.text, x.n_lines, x.n_removed_lines) for x in similar_lines.remove_repeated_lines(small).collect()}
    assert got == {1: ("the first line stands here\nown text", 2, 0), 2: ("other words", 4, 3), 3: (None, 0, 0), 4: ("", 1, 0)}
    assert similar_lines.remove_repeated_lines(docs).count() == docs.count()
    assert similar_lines.remove_repeated_lines(empty).count() == 0


def test_short_lines_repeat_only_if_equal(spark):
    rows = [(1, "Menu\n\nfirst text"), (2, "Menu\n\nMenus\n \nsecond one"), (3, "Menu")]
    got = similar_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.text, x.n_removed_lines) for x in got} == {
        1: ("Menu\n\nfirst text", 0), 2: ("\nMenus\n \nsecond one", 1), 3: ("", 1)}


def test_range_coder_round_trip_and_checksum():
    r = np.random.default_rng(1)
    for n in (0, 1, range_coder.BLOCK_IDS, 2 * range_coder.BLOCK_IDS + 7):
        for most in (1, 40, 65536):
            ids = r.integers(0, most, n).astype(np.uint32)
            assert (range_coder.decode_ids(range_coder.encode_ids(ids)) == ids).all()
    coded = bytearray(range_coder.encode_ids(ids))
    coded[-200] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_ids(bytes(coded))


def test_tokens_match_the_library(spark, docs, empty, corpus, scratch_dir):
    import base64

    import tiktoken
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    token_files.write_token_files(docs, scratch_dir + "/files", vocabulary("byte_bpe_50k.json"))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, scratch_dir + "/files").collect()}
    assert got == {d: plain.encode(t or "", add_special_tokens=False).ids + [2] for d, t in corpus}

    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = [*corpus, (900, "  two  spaces \n and\ttabs "), (901, "don't 日本語 é 😀 x"), (902, "<|endoftext|>")]
    frame = spark.createDataFrame(odd, "doc_id long, text string")
    ranked = vocabulary("byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(frame, ranked, spans=True), ranked).collect()
    assert {r.doc_id: (list(r.ids), bytes(r.decoded)) for r in rows} == {
        d: (other.encode_ordinary(t or ""), (t or "").encode()) for d, t in odd}
    assert "".join(byte_pairs.decode_stream(([i] for i in other.encode_ordinary("日本😀")), ranked)) == "日本😀"
    assert byte_pairs.encode_documents(empty, ranked).count() == 0


def test_packing_covers_every_token_once(docs, empty):
    r = random.Random(3)
    lengths = [r.choice([r.randint(1, 90), r.randint(1, 900)]) for _ in range(400)]
    filled, next_start = [], Counter()
    for window in packing.plan_sequences(lengths, 256):
        filled.append(sum(n for _, _, n in window))
        for document, start, n in sorted(window):
            next_start[document] += n
            assert start + n <= lengths[document]
    assert [next_start[i] for i in range(len(lengths))] == lengths
    assert all(n == 256 or n & (n - 1) == 0 for n in filled)
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert {x.doc_id for x in rows} == set(range(1, docs.count() + 1))
    assert packing.pack_documents(empty, vocabulary("byte_bpe_50k.json")).count() == 0


def test_fertility_keeps_prose_and_rejects_symbols(spark, empty):
    prose = ("The old harbour was quiet that evening and only a few boats had come back with fish for the market. "
             "People walked along the wall, talked about the weather, and went home before the rain began to fall. "
             "Nobody knew why the lights on the hill had gone out, or when the road to the north would open again.")
    noisy = " ".join(w + "%%%$$$" for w in prose.split())
    frame = spark.createDataFrame([(1, prose, "en"), (2, noisy, "en"), (3, None, None), (4, "short", "xx")],
                                  "doc_id long, text string, lang string")
    files = vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")
    got = {r.doc_id: (r.base_failed, r.kept) for r in fertility.judge(fertility.measure_documents(frame, *files)).collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False)}
    assert fertility.repeated_words("a b c d a b c e".split()) == 6
    assert fertility.fallback_share("a 龘 é\n", 3, fertility.spelled_characters(files[1])) == 1 / 3
    assert fertility.measure_documents(empty, *files).count() == 0


def test_base_measures_equal_brute_force(spark, docs, corpus):
    files = vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")
    r = random.Random(8)
    texts = dict(corpus) | {1000 + i: "".join(r.choice(["a b c", "é", "#", "\n", " ", "\x1c", "\u3000", "<x>"]) for _ in range(40))
                            for i in range(60)}
    frame = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {m.doc_id: (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
           for m in fertility.measure_documents(frame, *files).collect()}
    for doc_id, text in texts.items():
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert got[doc_id] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                               sum(line in lines[:i] for i, line in enumerate(lines)), len(again))


def test_language_model_prefers_frequent_wording(spark, empty):
    rows = [(1, "the cat sat"), (2, "the cat sat"), (3, "sat zebra the"), (4, None), (5, "word")]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].perplexity == got[2].perplexity < got[3].perplexity
    assert (got[4].n_pairs, got[5].n_pairs, got[5].perplexity) == (0, 0, None)
    assert language_model.score_documents(empty).count() == 0


def test_language_model_scores_follow_exact_counts(spark, corpus, monkeypatch):
    """The last text holds so many rare words that any sharing of counts between words would show."""
    monkeypatch.setattr(hash_totals, "BUCKET_HASHES", 5000)
    monkeypatch.setattr(language_model, "TEXT_BYTES_AT_ONCE", 20_000)
    rows = [*corpus, (len(corpus) + 1, " ".join(f"rare{i}" for i in range(6000)) + " one a b")]
    texts = {d: WORD.findall((t or "").lower()) for d, t in rows}

    def ngrams(words):
        return Counter(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))

    every = sum((ngrams(t) for t in texts.values()), Counter())
    n_words, steps = sum(map(len, texts.values())), Counter()
    for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        words, own, score = texts[r.doc_id], ngrams(texts[r.doc_id]), 0
        for i in range(1, len(words)):
            factor = 1
            for n in (3, 2):
                gram = tuple(words[i + 1 - n:i + 1]) if i + 1 >= n else None
                if gram and every[gram] > own[gram]:
                    score += np.log2(factor * (every[gram] - own[gram]) / (every[gram[:-1]] - own[gram[:-1]]))
                    break
                factor *= 0.4 if gram else 1
            else:
                n = 1
                score += np.log2(factor * every[words[i],] / n_words)
            steps[n] += 1
        assert (r.n_pairs, r.log2_score) == (max(0, len(words) - 1), pytest.approx(score, rel=1e-9))
    assert min(steps[n] for n in (1, 2, 3)) > 100


def test_packed_integers_come_back():
    for values in ([], [0], [0, 255, 256], [3, 2**63, 2**64 - 1]):
        values = np.array(values, np.uint64)
        assert (hash_totals.unpack(hash_totals.pack(values)) == values).all()


def test_toxicity_on_unseen_documents(spark, empty):
    r = random.Random(8)
    words = ["".join(r.choice("abcdeghilnorst") for _ in range(r.randint(2, 7))) for _ in range(200)]
    texts, labels = [], []
    for i in range(300):  # made up: mild insults stand for toxic text
        text = [r.choice(words) for _ in range(r.randint(5, 120))]
        labels.append(i % 3 == 0)
        if labels[-1]:
            text[r.randrange(len(text))] = r.choice(["nitwit", "blockhead"])
        texts.append(" ".join(text))
    network = toxicity.train(texts[:240], np.array(labels[:240], np.float32))
    rows = [*enumerate(texts[240:]), (98, None), (99, "")]
    got = {x.doc_id: x.score for x in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert np.mean([(got[i] >= 0.5) == labels[240 + i] for i in range(60)]) >= 0.95
    assert got[98] == got[99] < 0.5
    assert toxicity.score_toxicity(empty, network).count() == 0


def test_toxicity_without_labels(spark, docs, empty):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    for given, known in ((docs, labels), (docs, labels.limit(0)), (empty, labels)):
        network = toxicity.train_on(given, known)
        scores = toxicity.score_toxicity(docs, network).collect()
        assert len(scores) == docs.count() and all(0 <= r.score < 0.5 for r in scores)
