"""Links between shingle sets, against comparing every pair."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from earshot.llm import joins
from earshot.llm.components import connected_components
from earshot.llm.near_duplicates import _classes, _ties, near_duplicates


def groups(texts: list, width: int, percent: int) -> list[tuple]:
    sets = []
    for text in texts:
        w = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    lowest = list(range(len(sets)))

    def root(i: int) -> int:
        while lowest[i] != i:
            i = lowest[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                lowest[high] = low
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("width, percent, region", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 600)])
def test_groups(docs, texts, width, percent, region):
    found = near_duplicates(docs, width=width, percent=percent, region_shingles=region)
    want = groups(texts, width, percent)
    assert sum(i != c for i, _, c in want) > 3
    assert sorted(map(tuple, found.collect())) == want


def test_a_common_passage_ties_nothing(spark):
    passage = " ".join(f"p{i}" for i in range(120))
    own = [" ".join(f"d{d}w{i}" for i in range(180)) for d in range(40)]
    texts = [(f"{passage} {o}",) for o in own] + [(f"{passage} {own[0]} more",), ("",), (None,)]
    classes = spark.createDataFrame(texts, "text string").mapInArrow(_classes(5, 0.8), "set_id long, class long, spare int")
    assert _ties(classes).count() == 1


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("least", [joins.LEAST_SPLIT, 5])
def test_components_of_chains_and_stars(spark, monkeypatch, least):
    monkeypatch.setattr(joins, "LEAST_SPLIT", least)
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(50, 50)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_frequent_keys_are_split_without_changing_a_join(spark, monkeypatch):
    rows = spark.createDataFrame([("a", i) for i in range(40)] + [("b", 1), ("c", 2), (None, 3)], "k string, v long")
    counted = rows.filter("k in ('a', 'b')").groupBy("k").agg(F.count("*").alias("n"))

    def joined(how):
        return sorted(map(str, joins.join_counted(rows, counted, ["k"], "n", ["v"], how).collect()))
    plain = {how: joined(how) for how in ("inner", "left")}
    assert len(plain["inner"]) == 41 and len(plain["left"]) == 43
    monkeypatch.setattr(joins, "LEAST_SPLIT", 7)
    assert {how: joined(how) for how in plain} == plain
