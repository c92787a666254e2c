"""The prefix trie against one that is built from every beginning, on made-up chat turns."""

import hashlib
import random

import pytest

from surveycal.llm.conversation_trie import prefix_trie, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string, digest int"


def expected(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, leaves, saved = {}, {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    out = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed):
    """Conversations that share beginnings, copies of one, one that is very long, and some without turns."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "tell me more", "a  b\n c"]))
    conversations = {i: [("system", "be brief")] * (i % 3 > 0) + [turn() for _ in range(rng.randrange(6))] for i in range(200)}
    copied = [turn() for _ in range(4)]
    conversations |= {i: copied for i in range(1_000, 1_100)}
    return conversations | {5_000: [turn() for _ in range(300)], 5_001: []}


@pytest.mark.parametrize("chunk_turns", [1, 40, 500_000])
def test_nodes_equal_those_of_every_beginning(spark, chunk_turns):
    conversations = made_up(chunk_turns)
    rows = [(i, n, role, text, 0) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    lists = turn_lists(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA))
    no_turns = spark.createDataFrame([(i, []) for i, turns in conversations.items() if not turns], lists.schema)
    got = [tuple(r) for r in prefix_trie(lists.unionByName(no_turns), chunk_turns).collect()]
    assert sorted(got, key=str) == expected(conversations)


def test_odd_rows(spark):
    # A null turn comes first, nulls are like empty texts, a repeated row counts again, rows without a conversation are left out.
    rows = [(1, None, None, None, 0), (1, 0, "user", "hi there", 0), (2, 5, "", "", 0), (2, 6, "user", "hi there", 0), (2, 6, "user", "hi there", 0), (None, 0, "user", "x", 0)]
    got = [tuple(r) for r in prefix_trie(turn_lists(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert sorted(got, key=str) == expected({1: [("", ""), ("user", "hi there")], 2: [("", ""), ("user", "hi there"), ("user", "hi there")]})
    assert prefix_trie(turn_lists(spark.createDataFrame([], SCHEMA))).count() == 0
