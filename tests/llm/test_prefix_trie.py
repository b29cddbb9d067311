"""The conversation trie against a brute-force one; all turns are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest

from paylens.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth string, node int, saved int"


def brute_force(rows, conversations=()):
    talks = defaultdict(list, {conv: [] for conv in conversations if conv is not None})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in talks.items():
        turns = [turn[2:] for turn in sorted(turns)]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, depth == len(turns)))
    found = set()
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(conv) for conv, ended in sorted(inside) if ended)
        parent = min(members[node[:-1]])[0] if node else None
        found.add(
            (min(inside)[0], len(node), parent, len(inside), len(children), len(leaves), saved,
             hashlib.sha256(ends.encode()).hexdigest())
        )
    return found


def trie(spark, rows, conversations=None, walked_arcs=60):
    turns = spark.createDataFrame([(*row, "own", 1, 2) for row in rows], COLUMNS).repartition(5)
    ids = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_trie(turns, ids, walked_arcs).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


def test_trie_equals_brute_force(spark):
    rows = [(conv, turn, "user", "abé"[(conv >> turn) % 3] * 2) for conv in range(-4, 26) for turn in range(conv % 7)]
    rows += [(conv, 0, "user", f"only {conv}") for conv in range(70_000, 70_020)]
    rows += [(30, turn, "user", "deep") for turn in range(40)]
    assert trie(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "left out"),
        (1, None, None, None),
        (1, 3, "user", "x" * 50_000),
        (2, 0, "", ""),
        (2, 1, "user", "x" * 50_000),
        (3, 5, "user", "same"),
        (3, 5, "user", "same"),
        (4, 5, "user", "same"),
        (5, 5, "us", "ersame"),
    ]
    conversations = [4, 9, 9, -1, None]
    assert trie(spark, rows, conversations) == brute_force(rows, conversations)


@pytest.mark.parametrize("conversations", [None, [], [8, 3]])
def test_no_turns(spark, conversations):
    assert trie(spark, [], conversations) == brute_force([], conversations or ())
