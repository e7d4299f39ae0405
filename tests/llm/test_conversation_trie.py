"""The conversation trie on small made-up chats, against counting all beginnings in Python."""

import hashlib
import random

import pytest

from strata.llm import conversation_trie
from strata.llm.radix import Node, insert

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected_nodes(chats):
    """chats: conv_id -> list of (role, text)."""
    members, below = {}, {}
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(chat)
    for start in members:
        if start:
            below.setdefault(start[:-1], []).append(start)
    nodes = []
    for start, held in members.items():
        subtree = [s for s in members if s[:len(start)] == start]
        saved = sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in subtree if s)
        ends = ",".join(str(c) for c in sorted(held) if len(chats[c]) == len(start))
        nodes.append((min(held), len(start), min(members[start[:-1]]) if start else -1, len(held), len(below.get(start, [])),
                      sum(s not in below for s in subtree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes)


def found_nodes(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@pytest.fixture(scope="module")
def chats():
    random.seed(4)
    made_up = {c: [(random.choice("ua"), random.choice(["hi", "no", "é"])) for _ in range(random.randrange(5))]
               for c in range(60)}
    made_up[60] = [("u", "hi")] * 300
    made_up[61] = [("u", "hi")] * 299 + [("a", "")]
    return made_up


@pytest.mark.parametrize("run_rows", [1, 4, 1000])
def test_nodes_equal_a_plain_count(spark, chats, run_rows, monkeypatch):
    monkeypatch.setattr(conversation_trie, "RUN_ROWS", run_rows)
    turns = spark.createDataFrame([(c, i, *turn, None) for c, listed in chats.items() for i, turn in enumerate(listed)], SCHEMA)
    every = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert found_nodes(conversation_trie.prefix_trie(turns, every)) == expected_nodes(chats)


def test_null_values_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, "a", None), (1, 0, "u", None, None), (2, 5, "", "a", None), (2, 6, "u", "", None), (2, 6, "u", "", None),
            (None, 1, "u", "a", None)]
    chats = {1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", ""), ("u", "")]}
    assert found_nodes(conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected_nodes(chats)
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_tree_keeps_every_key_in_order():
    random.seed(1)
    keys = sorted({bytes(random.randrange(256) for _ in range(random.randrange(1, 4))) for _ in range(3000)} | {b"", b"abc" * 50})
    root = Node(b"", [])
    for key in random.sample(keys, len(keys)):
        insert(root, key, key)
    listed, todo = [], [(root, b"")]
    while todo:
        node, start = todo.pop()
        assert all(value == start + node.path for value in node.values)
        listed += node.values
        todo.extend((below, start + node.path) for below in reversed(list(node.branches or ())))
    assert listed == keys
