"""The language model: exact counts, probabilities that add up, gradients, held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from earshot.llm import recurrent_lm as lm
from earshot.llm import tallies

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) + [None]


@pytest.mark.parametrize("largest", [1 << 20, 50])
def test_counts_equal_plain_ones(spark, docs, monkeypatch, largest):
    monkeypatch.setattr(tallies.most_frequent, "__defaults__", (largest,))
    monkeypatch.setattr(lm, "LEAST_TOKENS", 1000)
    learned = docs.where("doc_id % 3 > 0")
    counts = Counter(t for r in learned.collect() for t in tokens(r.text))
    total, distinct = counts.total(), len(counts)
    got = {r.doc_id: r for r in lm.score_texts(docs, learned).collect()}
    rows = docs.collect()
    assert len(got) == len(rows)
    for row in rows:
        mine, r = tokens(row.text), got[row.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(t in counts for t in mine), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in mine), rel_tol=1e-9)
        assert -1e6 < r.score < 0


def network(words=130):
    made = lm.Network(words)
    rng = np.random.default_rng(2)
    for name, w in made.weights.items():
        made.weights[name] = rng.normal(0, 0.5, w.shape)
    return made


def test_probabilities_add_up_to_one():
    made = network()
    targets = np.arange(made.words + lm.FORMS)
    states = np.repeat(np.random.default_rng(1).normal(size=(1, lm.HIDDEN)), len(targets), axis=0)
    assert math.isclose(np.exp(made.log_probabilities(states, targets)[0]).sum(), 1, rel_tol=1e-6)


def test_gradients_equal_differences():
    made = network()
    rng = np.random.default_rng(3)
    ids, bounds = rng.integers(0, made.words + lm.FORMS, 60), np.array([0, 9, 10, 31, 60])
    start = made.words + lm.FORMS
    window, = lm.in_lanes(ids, bounds, start, 3, 100)
    inputs, places, fresh = window
    real = places >= 0

    def loss(gradients=None):
        # In double precision, unlike training, so that small differences show.
        states, steps = made.run(inputs, fresh, np.zeros((inputs.shape[1], lm.HIDDEN)))
        states = states.astype(np.float64)
        logs, off = made.log_probabilities(states[real], ids[places[real]], gradients)
        if gradients is not None:
            back = np.zeros_like(states)
            back[real] = off
            made.backward(inputs, fresh, steps, back, gradients)
        return -logs.sum()
    gradients: dict = {}
    loss(gradients)
    rows, read = gradients.pop("read")
    gradients["read"] = np.zeros_like(made.weights["read"])
    gradients["read"][rows] = read
    for name, gradient in gradients.items():
        for at in np.argsort(-np.abs(gradient), axis=None)[:4]:
            place = np.unravel_index(at, gradient.shape)
            value = made.weights[name][place]
            made.weights[name][place] = value + 1e-2
            up = loss()
            made.weights[name][place] = value - 1e-2
            down = loss()
            made.weights[name][place] = value
            assert math.isclose((up - down) / 2e-2, gradient[place], rel_tol=0.02, abs_tol=1e-2), name


def test_state_runs_through_whole_texts():
    made, rng = network(), np.random.default_rng(4)
    ids = rng.integers(0, made.words, 3000)
    bounds = np.array([0, 2500, 2501, 2700, 3000])
    together = lm.whole_text_logs(made, ids, bounds)
    alone = np.concatenate([lm.whole_text_logs(made, ids[a:b], np.array([0, b - a])) for a, b in zip(bounds[:-1], bounds[1:])])
    assert np.allclose(together, alone, atol=1e-4)


def test_held_out_texts_are_likelier_than_by_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "LEAST_TOKENS", 400_000)
    rng = random.Random(5)
    # Made-up texts of two kinds that share no words but the first.
    rows = [(i, " ".join(["start", *(f"{'ab'[i % 2]}{rng.randrange(150)}" for _ in range(80))])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    found = lm.score_texts(docs.where("doc_id >= 300"), docs.where("doc_id < 300")).collect()
    assert sum(r.score for r in found) / sum(r.n_tokens for r in found) > 0.15 + sum(r.base_score for r in found) / sum(
        r.n_tokens for r in found)


def test_network_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(lm, "LEAST_TOKENS", 1)
    texts = spark.createDataFrame([(f"made up text {i}",) for i in range(300)], "text string")
    known = lm.gather_vocabulary(lm.count_words(texts))
    read = []
    monkeypatch.setattr(lm, "train_round", lambda some, *_: read.extend(r.text for r in some.collect()))
    lm.train(texts, spark.sparkContext.broadcast(known))
    assert sorted(read) == sorted(r.text for r in texts.collect())


def test_nothing_to_learn_from(spark, docs):
    rows = lm.score_texts(docs, docs.limit(0)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in rows} == {(0, 0, 0.0)}
    assert all(r.score < 0 for r in rows)
    assert lm.score_texts(docs.limit(0), docs.limit(0)).count() == 0
