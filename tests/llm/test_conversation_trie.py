"""The prefix trie of conversations against one built in memory, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from trafficlens.llm import conversation_trie as ct

TURNS = "conv_id long, turn long, role string, text string, depth string, node string"


def trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    says = [("user", "hi"), ("assistant", "hello 👋"), ("user", None), (None, "hm"), ("user", ""), ("", "hi")]
    out = []
    for conv_id in range(60):
        out += [(conv_id, turn, *(says[0] if turn < 3 else r.choice(says))) for turn in range(r.choice([1, 3, 5, 9]))]
    out += [(100, turn, *says[turn % 2]) for turn in range(70)] + [(101, turn, *says[turn % 2]) for turn in range(64)]
    # Without a number, with the same number, repeated, and without a conversation.
    out += [(102, None, "user", "b"), (102, None, "user", "a"), (102, 0, "user", "c"), (102, 0, "user", "c"), (None, 1, "user", "lost")]
    r.shuffle(out)
    return out


@pytest.mark.parametrize("band,slice_turns,ids", [(16, 4096, 65_536), (2, 5, 7), (4, 3, 1)])
def test_trie_equals_one_in_memory(spark, rows, monkeypatch, band, slice_turns, ids):
    for name, value in (("BAND", band), ("SLICE_TURNS", slice_turns), ("IDS_AT_ONCE", ids)):
        monkeypatch.setattr(ct, name, value)
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((-1 if turn is None else turn, (role or "").encode(), (text or "").encode()))
    known = {c: [(role.decode(), text.decode()) for _, role, text in sorted(t)] for c, t in turns.items()} | {200: [], 201: []}
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS).repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*known, 200, None]], "conv_id long")
    got = [tuple(row) for row in ct.prefix_trie(ct.number_turns(frame), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == trie(known)


def test_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    numbered = ct.number_turns(none)
    assert ct.prefix_trie(numbered, none.select("conv_id")).count() == 0
    only_root = ct.prefix_trie(numbered, spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(4, 0, None, 2, 0, 1, 0)]
