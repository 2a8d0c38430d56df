"""The trie of conversation beginnings against one built from plain lists.  All turns are made up for the test."""

import hashlib
import random

import numpy as np

from ledgerlane.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, at string"


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {p: [q for q in members if q and q[:-1] == p] for p in members}

    def leaves(p):
        return sum(map(leaves, children[p])) or 1

    def saved(p):
        return (len(members[p]) - 1) * len(p[-1][1] if p else "") + sum(map(saved, children[p]))

    def ended(p):
        return hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p)).encode()).hexdigest()

    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves(p), saved(p), ended(p))
        for p, m in members.items()
    )


def rows_of(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def made_up(count):
    rng = random.Random(2)
    lines = [("user", "a"), ("user", ""), ("assistant", "bé"), ("assistant", "ccc"), ("", "dd")]
    found = {c: [rng.choice(lines) for _ in range(rng.randint(1, 7))] for c in range(count)}
    found.update({1000 + k: [("user", "the same")] * 9 for k in range(20)})
    found[2000] = [("user", f"long {k}") for k in range(500)]
    found[2001] = found[2000][:450] + [("user", "other end")]
    return found


def test_every_node(spark):
    given = made_up(400)
    rows = [(c, k, role or None, text or None, "x", "y") for c, turns in given.items() for k, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert rows_of(prefixes.describe_trie(frame)) == plain_trie(given)
    silent = spark.createDataFrame([(5000,), (3,)], "conv_id long")
    assert rows_of(prefixes.describe_trie(frame, silent)) == plain_trie(given | {5000: []})


def test_many_blocks(spark):
    given = {c: [("user", str(c % 7)), ("assistant", str(c % 2000))] for c in range(2 * prefixes.BLOCK_ROWS)}
    frame = spark.range(2 * prefixes.BLOCK_ROWS).selectExpr(
        "id conv_id", "explode(array(0, 1)) turn", "if(turn = 0, 'user', 'assistant') role",
        "cast(if(turn = 0, id % 7, id % 2000) as string) text",
    )
    members = {}
    for conv, turns in given.items():
        for depth in range(3):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes, _ = prefixes.prefix_trie(frame)
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == sorted((min(m), len(p), len(m)) for p, m in members.items())


def test_no_conversations_and_no_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefixes.describe_trie(empty).count() == 0
    alone = spark.createDataFrame([(None, None, None, None, "x", "y"), (None, 1, "user", "b", "x", "y")], SCHEMA)
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in prefixes.describe_trie(alone).collect()) == [(0, None, 1), (1, None, 1), (2, None, 1)]


def test_extents():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 5, 60)
    shared[0] = -1
    rows, depths = rng.integers(0, 60, 300), rng.integers(0, 6, 300)
    for row, depth, first, last in zip(rows, depths, *prefixes.extents(prefixes._minima(shared), rows, depths)):
        assert all(shared[first + 1 : row + 1] >= depth) and shared[first] < depth
        assert all(shared[row + 1 : last + 1] >= depth) and (last == 59 or shared[last + 1] < depth)
