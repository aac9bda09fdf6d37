"""The prefix trie against one built from lists. All conversations are made up."""

import hashlib
import random

import pytest

from railyard.llm.turn_trie import conversation_trie


def _expected(convs):
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((
        min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children.get(node, [])), leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items())


def _rows(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *tuple(r)[3:]) for r in df.collect())


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_against_lists(spark, block_turns):
    rng = random.Random(1)
    convs = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "é\U0001F600", ""])) for _ in range(rng.choice([0, 1, 2, 5, 9]))]
             for c in range(60)}
    convs |= {100 + c: [("user", "same")] * (c % 3 + 7) for c in range(30)} | {5000: [("user", "x")] * 40, 9000: [("user", "x")] * 39}
    turns = spark.createDataFrame([(c, k, *t, 1) for c, ts in convs.items() for k, t in enumerate(ts)],
                                  "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert _rows(conversation_trie(turns, ids, block_turns)) == _expected(convs)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 0, None, None), (1, None, "user", "b"), (2, 4, "user", "b"), (2, 4, "user", "b")], schema)
    assert _rows(conversation_trie(turns)) == _expected({1: [("user", "b"), ("", "")], 2: [("user", "b")] * 2})
    assert conversation_trie(turns.limit(0)).count() == 0
