"""Removing passages that repeat across or within documents, word by word.

Candidate passages are routed by content (``repeats``) to shards. Each shard's reference
text becomes a suffix automaton with occurrence counts; streaming a passage through it
gives, at each word, the longest match that ends there and how often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import NOT_SPACE, Texts, split_words, text_slices
from earshot.llm.repeats import covered_units, keyed, kept_bytes, repeated_ranges

GRAM_WORDS = 6


class SuffixAutomaton:
    """All substrings of some sequences, each with the number of places where it ends."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.length) - 1

    def _split(self, p: int, symbol, q: int) -> int:
        """The state for the strings of ``q`` that ``p`` followed by ``symbol`` reaches."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(symbol) == q:
            self.next[p][symbol] = copy
            p = self.link[p]
        return copy

    def add(self, sequence: list, copies: int = 1) -> None:
        last = 0
        for symbol in sequence:
            known = self.next[last].get(symbol)
            if known is not None:
                last = self._split(last, symbol, known)
            else:
                p, last = last, self._state(self.length[last] + 1, {}, 0)
                while p >= 0 and symbol not in self.next[p]:
                    self.next[p][symbol] = last
                    p = self.link[p]
                if p >= 0:
                    # The target is set first: splitting may add a state.
                    self.link[last] = self._split(p, symbol, self.next[p][symbol])
            self.count[last] += copies

    def finish(self) -> None:
        """Let each string count where the longer strings that end with it occur."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def occurrences(self, sequence: list, width: int) -> list[int]:
        """For each window of ``width`` symbols of the sequence, how often it occurs."""
        state, matched, found = 0, 0, []
        for i, symbol in enumerate(sequence):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while state and self.length[self.link[state]] >= width:
                state = self.link[state]
                matched = self.length[state]
            if i >= width - 1:
                found.append(self.count[state] if matched >= width else 0)
        return found


def repeated_by_automaton(contents: list[bytes], copies: list[int], width: int) -> list[np.ndarray]:
    """For each sequence of word hashes, which of its windows occur more than once."""
    sequences = [np.frombuffer(c, np.uint64).tolist() for c in contents]
    automaton = SuffixAutomaton()
    for sequence, n in zip(sequences, copies):
        automaton.add(sequence, n)
    automaton.finish()
    return [np.array(automaton.occurrences(s, width)) > 1 if n == 1 else np.ones(len(s) - width + 1, bool)
            for s, n in zip(sequences, copies)]


def word_units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_SPACE)
    return words.hashes, words.bounds, words.hashes


CUT = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string")


@F.arrow_udf(CUT)
def _cut_words(text: pa.Array, ranges: pa.Array) -> pa.Array:
    parts = []
    for texts in text_slices(text):
        words = split_words(texts, NOT_SPACE)
        gone = covered_units(ranges.slice(texts.first, len(texts)), words.bounds)
        # A removed word takes the white space up to the next word with it.
        ends = np.minimum(np.concatenate([words.starts[1:], texts.offsets[-1:]])[:len(gone)],
                          texts.offsets[1:][words.texts()])
        depth = np.zeros(len(texts.data) + 1, np.int8)
        np.add.at(depth, words.starts[gone], 1)
        np.add.at(depth, ends[gone], -1)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
        parts.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(words.bounds)), pa.array(removed),
             kept_bytes(texts.data, texts.offsets, np.cumsum(depth[:-1], dtype=np.int8) == 0, pa.string())],
            ["n_words", "n_removed", "kept"]))
    return pa.concat_arrays(parts)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 35, output: str = "without_repeats") -> DataFrame:
    """Cut every word that lies in a sequence of ``width`` words occurring more than once.

    Words are runs of anything but ASCII white space, compared as they are (null text: no
    words). Sequences never cross texts; all copies go, also those within one text. Adds
    the struct column ``output`` (replacing one of that name): ``n_words``, ``n_removed``
    and ``kept``, the text without those words. Repeated rows count as separate texts. An
    empty table gives an empty one.
    """
    texts = keyed(docs, id_col, text_col)
    ranges = repeated_ranges(texts, text_col, word_units, repeated_by_automaton, width,
                             min(GRAM_WORDS, width))
    # Spark would run a deterministic function once more for each filter on its result.
    cut = _cut_words.asNondeterministic()
    return (texts.join(ranges, ["text_key", "text_key2"], "left")
            .select("row", cut(F.col("row")[text_col], "ranges").alias("made"))
            .select(F.col("row.*"), F.col("made").alias("made by substring dedup"))
            .withColumn(output, F.col("made by substring dedup")).drop("made by substring dedup"))
