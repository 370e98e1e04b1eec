"""The chat turns in these tests are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cinetally.llm import prefix_trie
from cinetally.llm.prefix_trie import prefix_nodes, sorted_keys, turn_lists, with_digests

SCHEMA = "conv_id long, turn int, role string, text string, node string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    whole = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for c, ts in whole.items():
        for depth in range(len(ts) + 1):
            members[ts[:depth]].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        size = len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * size
    return Counter(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found_trie(spark, rows):
    keys = sorted_keys(turn_lists(spark.createDataFrame(rows, SCHEMA)))
    return Counter(tuple(r) for r in with_digests(prefix_nodes(keys), keys).select(*COLUMNS).collect())


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_equals_a_plain_trie(spark, batch):
    rng = random.Random(batch)
    rows = []
    for conv in range(400):
        start = "hot" if rng.random() < 0.4 else f"start {rng.randint(0, 5)}"
        texts = [start, *[rng.choice(["yes", "no", "Grüße", ""]) for _ in range(rng.randint(0, 5))]]
        rows += [(conv, i, "user" if i % 2 else None, t, "mine") for i, t in enumerate(texts)]
    rows += [(500 + i, j, "user", f"only {i}", "mine") for i in range(90) for j in range(2)]  # a wide branching
    rows += [(600 + i, j, "user", "again", "mine") for i in range(60) for j in range(i)]  # each one a turn longer
    rows += [(700, None, "user", "first", "mine"), (700, 1, None, None, "mine"), (None, 1, "user", "lost", "mine")]
    rows += [(701, 0, "user", "long " * 100_000, "mine"), (701, 0, "user", "long " * 100_000, "mine")]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert found_trie(spark, rows) == plain_trie(rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_no_conversations(spark):
    assert found_trie(spark, []) == Counter()


def test_steps_grow_and_split():
    root = prefix_trie._Step(b"", [])
    keys = [bytes([a, 0, 1, b]) for a in range(256) for b in (3, 9)]
    for key in keys:
        prefix_trie.insert(root, key, [1], 1, key[0])
    assert root.table is not None and len(root.children()) == 256
    assert all(s.path == bytes([i, 0, 1]) and s.table is None and len(s.steps) == 2 for i, s in enumerate(root.children()))
