"""The trie of conversations equals one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from hopgraph.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children, totals = defaultdict(list), defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(str(c))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = set()
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + own)
        ids = ",".join(sorted(ends[node], key=int))
        parent = min(members[node[:-1]]) if node else None
        counts = (len(members[node]), len(children[node]), *totals[node])
        rows.add((min(members[node]), len(node), parent, *counts, hashlib.sha256(ids.encode()).hexdigest()))
    return rows


def trie(spark, rows, extra=()):
    df = spark.createDataFrame(rows, SCHEMA)
    turns = prefix_trie.coded_turns(df)
    ids = turns.select("conv_id").union(spark.createDataFrame([(i,) for i in extra], "conv_id long"))
    return [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]


def test_random_and_long_conversations(spark, monkeypatch):
    """Made-up turns: few different ones, so that many conversations start alike; one is long, some are copies."""
    monkeypatch.setattr(prefix_trie, "BLOCK", 3)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 4)
    draw = random.Random(5)
    talks = {c: [("user", draw.choice(["a", "bé", "c\n"])) for _ in range(draw.randrange(1, 7))] for c in range(60)}
    talks[60] = [("user", "a")] * 40
    talks |= {c: talks[60][: c - 60] for c in range(61, 75)}
    talks |= {-c: talks[60] for c in range(1, 12)}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    got = trie(spark, rows, extra=[500, 501])
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(talks | {500: [], 501: []})


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 5, "user", "b"), (2, 5, "user", "b"), (None, 0, "user", "x")]
    want = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]}
    assert set(trie(spark, rows)) == plain_trie(want)


def test_role_and_text_are_told_apart(spark):
    got = trie(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "", "ab\nc")])
    assert len(got) == 4


@pytest.mark.parametrize("extra, nodes", [((), 0), ((7, 7), 1)])
def test_without_turns_only_the_root_can_exist(spark, extra, nodes):
    assert len(trie(spark, [], extra)) == nodes
