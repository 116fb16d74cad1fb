"""The trie of openings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from channelsync.llm.prefix_trie import conversation_trie
from channelsync.session import new_work_dir

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(convs):
    """Nodes of {conv_id: [(role, text), ...]}, as a set of rows."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
    return {
        (min(cs), len(path), min(members[path[:-1]]) if path else None, len(cs), len(children[path]), leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c in sorted(cs) if len(convs[c]) == len(path)).encode()).hexdigest())
        for path, cs in members.items()
    }


def nodes(spark, convs, **how):
    """The operator's nodes of the same conversations, which it gets turn by turn."""
    rows = [(c, k, role, text) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), new_work_dir(spark, "trie"), ids, **how).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("shard_turns", [1 << 18, 150, 20])
def test_random_conversations(spark, shard_turns):
    """Invented chat turns from few texts, with many equal openings, copies and empty conversations."""
    rng = random.Random(shard_turns)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "yes", "no  no\tno", "well, yes ")]
    convs = {rng.randint(0, 10**6): rng.choices(turns[: rng.choice([1, 2, 8])], k=rng.choice([0, 1, 2, 3, 5])) for _ in range(250)}
    assert nodes(spark, convs, shard_turns=shard_turns) == plain(convs)


@pytest.mark.parametrize("shard_turns", [1 << 18, 100])
def test_long_conversations(spark, shard_turns):
    """Invented chats that part, end or go on at and around the edge of a matrix."""
    turn = ("user", "again and again")
    convs = {k: [turn] * n for k, n in enumerate([31, 32, 33, 64, 64, 65, 100])}
    convs |= {10 + k: [turn] * n + [("assistant", f"stop {k % 3}")] * 40 for k, n in enumerate([31, 32, 33, 63, 64, 64, 1])}
    assert nodes(spark, convs, shard_turns=shard_turns) == plain(convs)


def test_odd_rows(spark):
    """Invented turns with nulls everywhere, repeated rows and a further column; an order with null first."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "b"), (None, 1, "user", "x"), (3, 1, "user", "c"), (3, 1, "user", "c")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "turn as depth")
    got = conversation_trie(turns, new_work_dir(spark, "trie")).collect()
    convs = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "c")] * 2}
    assert {tuple(r) for r in got} == plain(convs)
    assert conversation_trie(turns.limit(0), new_work_dir(spark, "trie")).count() == 0


def test_conversations_without_turns(spark):
    assert nodes(spark, {5: [], 3: []}) == plain({5: [], 3: []})
