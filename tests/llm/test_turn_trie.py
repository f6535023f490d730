"""The prefix tree of conversations: equal to plain grouping, however the conversations are cut into blocks."""

import hashlib
import random

import numpy as np
import pytest

from mercato.llm.turn_trie import DoubleArray, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_nodes(conversations: dict[int, tuple]) -> set[tuple]:
    """All nodes by listing every opening of every conversation."""
    members, ends, children = {}, {}, {}
    for c in sorted(conversations):
        turns = conversations[c]
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        out.add((members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return out


def test_double_array_finds_every_sequence():
    rng = random.Random(4)
    for _ in range(100):
        texts = sorted(tuple(rng.choices(range(rng.randint(1, 30)), k=rng.randint(0, 6))) for _ in range(rng.randint(1, 60)))
        first = np.cumsum([0, *map(len, texts)])
        trie = DoubleArray(np.array([t for text in texts for t in text], np.int64), first)
        for text, end in zip(texts, trie.end):
            state = 0
            for turn in text:
                following = trie.base[state] + turn
                assert following and trie.check[following] == state
                state = following
            assert state == end
        assert sum(map(len, trie.levels)) == len({t[:d] for t in texts for d in range(len(t) + 1)})


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_nodes_match_plain_grouping(spark, partitions):
    # Invented chat turns: a third of the conversations are equal, and many share an opening.
    rng = random.Random(partitions)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hello", "é🎉", "", None, "tell me more"]))
    common = [("system", "be kind"), ("user", "hello")]
    rows, ids, want = [], [(i * 3,) for i in range(300)], {}
    for i, in ids:
        turns = common if i % 9 == 0 else [*common[: rng.randint(0, 2)], *[say() for _ in range(rng.randint(0, 5))]]
        want[i] = tuple((r or "", t or "") for r, t in turns)
        rows += [(i, d or None, r, t, "other") for d, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, keys string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = [tuple(r) for r in prefix_nodes(table, spark.createDataFrame(ids, "conv_id long")).select(COLUMNS).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = plain_nodes(want)
    assert len(got) == len(expected) and set(got) == expected


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
