"""The trie of made-up conversations equals one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from earshot.llm.prefix_trie import SlotTable, conversation_trie


def test_slots_are_dense_and_verified():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50_000):
        high, low = rng.integers(0, 50, n, dtype=np.uint64), rng.permutation(n).astype(np.uint64)
        table = SlotTable(high, low)
        assert sorted(table.slots(high, low).tolist()) == list(range(n))
        with pytest.raises(KeyError):
            table.slots(np.array([99], np.uint64), np.array([n], np.uint64))


def plain_trie(conversations):
    """``conversations``: id to its list of (role, text)."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    rows = []
    for node, who in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        rows.append((
            min(who), len(node), min(members[node[:-1]]) if node else None, len(who),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_equals_plain_trie(spark, batch):
    rng = random.Random(8)
    texts = ["", "one", "one two", " \t", "é x\ny"]
    made = {c: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 1, 2, 4, 9]))] for c in range(-20, 180)}
    made[9000] = [("user", "one")] * 300  # a long one
    for c in range(5000, 5040):  # copies, over two ranges of ids
        made[c * 7] = [("user", "one"), ("user", "same")]
    rows = [(c, i if i else None, role or None, text or None, 1) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", 1)], "conv_id long, turn int, role string, text string, slot int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = sorted((tuple(r) for r in conversation_trie(turns, ids).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == plain_trie(made)


def test_no_conversations_no_rows(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
