"""Repeated strings and passages, against comparing every window with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from earshot.llm.repeats import keyed, repeated_ranges
from earshot.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages, repeated_by_automaton, word_units
from earshot.llm.suffix_dedup import remove_repeated_bytes, suffix_array


def cut(sequences: dict, width: int) -> dict:
    """For each sequence, which of its places lie in a window that occurs more than once."""
    seen = Counter(tuple(s[i:i + width]) for s in sequences.values() for i in range(len(s) - width + 1))
    gone = {}
    for key, s in sequences.items():
        flags = [False] * len(s)
        for i in range(len(s) - width + 1):
            if seen[tuple(s[i:i + width])] > 1:
                flags[i:i + width] = [True] * width
        gone[key] = flags
    return gone


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for _ in range(200):
        a = np.array([rng.randint(1, 3) for _ in range(rng.randint(0, 60))], np.int64)
        assert suffix_array(a).tolist() == sorted(range(len(a)), key=lambda i: a[i:].tolist())


def test_automaton_counts_every_substring():
    rng = random.Random(3)
    sequences = [[rng.randint(0, 2) for _ in range(rng.randint(3, 25))] for _ in range(6)]
    automaton = SuffixAutomaton()
    for s in sequences:
        automaton.add(s, 2)
    automaton.finish()
    for width in (1, 2, 3):
        seen = Counter(tuple(s[i:i + width]) for s in sequences for i in range(len(s) - width + 1))
        for s in sequences:
            assert automaton.occurrences(s, width) == [
                2 * seen[tuple(s[i:i + width])] for i in range(len(s) - width + 1)]


def test_repeated_bytes(docs, texts):
    sequences = {i: (t or "").encode() for i, t in enumerate(texts)}
    gone = cut(sequences, 100)
    rows = remove_repeated_bytes(docs, width=100).collect()
    assert len(rows) == len(texts) and rows[0]["made"] == "x" and rows[0]["row"] == "row"
    for row in rows:
        text, flags, got = sequences[row["doc_id"]], gone[row["doc_id"]], row["without_repeats"]
        assert got["kept"] == bytes(b for b, g in zip(text, flags) if not g)
        assert (got["n_bytes"], got["n_removed"]) == (len(text), sum(flags))
        assert got["n_spans"] == sum(g and not (i and flags[i - 1]) for i, g in enumerate(flags))


def test_repeated_passages(docs, texts):
    sequences = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    gone = cut(sequences, 35)
    assert any(map(any, gone.values()))
    for row in remove_repeated_passages(docs).collect():
        words, flags, got = sequences[row["doc_id"]], gone[row["doc_id"]], row["without_repeats"]
        assert re.findall(r"[^\x20\x09-\x0D]+", got["kept"]) == [w for w, g in zip(words, flags) if not g]
        assert (got["n_words"], got["n_removed"]) == (len(words), sum(flags))


def test_crowded_grams_give_the_same_ranges(docs):
    def covered(crowd: int) -> dict:
        found = repeated_ranges(keyed(docs, "doc_id", "text"), "text", word_units, repeated_by_automaton, 35, 6, crowd)
        return {r["text_key"]: {i for a, b in r["ranges"] for i in range(a, b)} for r in found.collect()}
    assert covered(2) == covered(1000)


def test_repeated_rows_repeat_each_other_and_empty_tables_stay_empty(docs, no_docs, texts):
    twice = docs.filter(docs["doc_id"] == next(i for i, t in enumerate(texts) if t and len(t) > 300))
    rows = remove_repeated_passages(twice.union(twice)).collect()
    assert len(rows) == 2 and all(r["without_repeats"]["kept"].split() == [] for r in rows)
    assert remove_repeated_passages(no_docs).count() == 0 == remove_repeated_bytes(no_docs).count()
