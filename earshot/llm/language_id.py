"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text knows every string that occurs in
it. A document is read from left to right as the fewest phrases that the automaton knows:
each phrase is the longest match, and the next begins behind it. Text of the same language
needs the fewest phrases a character. Documents are cut into short lanes that are all
parsed at once, so that the work is array look-ups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import Texts, text_slices
from earshot.llm.substring_dedup import SuffixAutomaton

#: Labelled texts of one language that are learned from, and bytes of each.
TEXTS_PER_LANGUAGE = 64
BYTES_PER_TEXT = 600
LANE = 256


def _byte_classes() -> np.ndarray:
    """Letters without case, every other ASCII character as one, and the bytes of further
    characters, with upper-case Latin-1 letters as lower-case ones."""
    classes = np.arange(256, dtype=np.uint8)
    classes[:128] = ord(" ")
    for letter in range(26):
        classes[65 + letter] = classes[97 + letter] = 97 + letter
    classes[0x80:0x9F] += 0x20
    return classes


CLASSES = _byte_classes()


class Parser:
    """Phrase counts of texts by language. ``samples``: language to labelled texts."""

    def __init__(self, samples: dict[str, list[str]], bytes_per_text: int = BYTES_PER_TEXT):
        self.languages = sorted(samples)
        read = {name: [CLASSES[np.frombuffer(t.encode()[:bytes_per_text], np.uint8)] for t in samples[name]]
                for name in self.languages}
        known = np.unique(np.concatenate([np.zeros(0, np.uint8), *(t for ts in read.values() for t in ts)]))
        # Symbol 0 fills lanes up; the last one is for bytes that no labelled text has.
        self.width = len(known) + 2
        self.symbols = np.full(256, self.width - 1, np.uint8)
        self.symbols[known] = np.arange(1, len(known) + 1)
        self.symbols = self.symbols[CLASSES]
        back = {int(b): i + 1 for i, b in enumerate(known)}
        self.tables = [self._table([[back[b] for b in t.tolist()] for t in read[name]]) for name in self.languages]

    def _table(self, texts: list[list[int]]) -> np.ndarray:
        """For each state and symbol: the next state's row, doubled, plus 1 if a phrase begins."""
        automaton = SuffixAutomaton()
        for text in texts:
            automaton.add(text)
        table = np.full((len(automaton.next), self.width), -1, np.int64)
        for state, moves in enumerate(automaton.next):
            table[state, list(moves)] = list(moves.values())
        start = np.maximum(table[0], 0)  # an unknown symbol is a phrase of its own
        table = np.where(table >= 0, table * self.width * 2, start * self.width * 2 + 1)
        table[:, 0] = np.arange(len(table)) * self.width * 2
        return table.astype(np.int32).ravel()

    def phrases(self, texts: Texts) -> np.ndarray:
        """A row for each text and a column for each language."""
        sizes = np.diff(texts.offsets)
        lanes = -(-sizes // LANE)
        first = np.cumsum(lanes) - lanes
        grid = np.zeros(int(lanes.sum()) * LANE, np.uint8)
        grid[np.arange(len(texts.data)) + np.repeat(first * LANE - texts.offsets[:-1], sizes)] = self.symbols[texts.data]
        steps = np.ascontiguousarray(grid.reshape(-1, LANE).T).astype(np.int32)
        counts = np.zeros((len(sizes), len(self.languages)), np.int64)
        owner = np.repeat(np.arange(len(sizes)), lanes)
        for column, table in enumerate(self.tables):
            row, begun = np.zeros(steps.shape[1], np.int32), np.zeros(steps.shape[1], np.int32)
            for symbols in steps:
                move = table[row + symbols]
                begun += move & 1
                row = move >> 1
            counts[:, column] = np.bincount(owner, begun + 1, len(sizes))
        return counts

    def predict(self, column: pa.Array) -> pa.Array:
        names = np.array([*self.languages, "und"], object)
        languages, scores = [], []
        for texts in text_slices(column):
            counts = self.phrases(texts)
            if not self.languages:
                counts = np.ones((len(texts), 1))
            best = counts.argmin(axis=1)
            two = np.sort(np.column_stack([counts, np.full(len(texts), np.inf)]), axis=1)[:, :2]
            blank = ~self._has_letter(texts)
            best = np.where(blank | (not self.languages), len(self.languages), best)
            languages.append(names[best])
            scores.append(np.where(best == len(self.languages), 0.0, 1 - two[:, 0] / np.maximum(two[:, 1], 1)))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(languages), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    @staticmethod
    def _has_letter(texts: Texts) -> np.ndarray:
        folded = CLASSES[texts.data]

        def any_of(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[texts.offsets]) > 0
        plain = any_of((folded >= 97) & (folded <= 122))
        for i in np.flatnonzero(~plain & any_of(texts.data >= 128)):
            text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode(errors="replace")
            plain[i] = any(c.isalpha() for c in text)
        return plain


def has_letter(text: Column | str) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts: int = TEXTS_PER_LANGUAGE, bytes_per_text: int = BYTES_PER_TEXT) -> Parser:
    """Learn from at most ``texts`` different labelled texts a language, ``bytes_per_text`` of each.

    Which texts is a matter of their hashes, and so is which stretch of a longer text: it may
    lie anywhere, so a header that many texts share does not stand for the language. Copies
    count once. Rows without text or language are left out; ids play no part.
    """
    text = F.col(text_col)
    place = F.xxhash64(text)
    stretch = F.substring(text, F.pmod(place, F.greatest(F.length(text) - bytes_per_text, F.lit(0)) + 1).cast("int") + 1,
                          F.lit(bytes_per_text))
    usable = (labelled.filter(F.col(lang_col).isNotNull() & (F.length(text) > 0))
              .select(F.col(lang_col).alias("lang"), place.alias("place"), stretch.alias("stretch")))
    order = Window.partitionBy("lang").orderBy("place")
    chosen = (usable.select("lang", "place").distinct().withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= texts).drop("n"))
    rows = (usable.join(F.broadcast(chosen), ["lang", "place"]).groupBy("lang", "place")
            .agg(F.min("stretch").alias("stretch")).orderBy("lang", "place").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["stretch"])
    return Parser(samples, bytes_per_text)


def language_of(parser: Parser, text: Column | str) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    The language needing the fewest phrases wins (ties: first by name); ``und`` with score 0
    for null texts, texts without a letter, or if nothing was learned. The score is the
    share of phrases that the winner saves against the second, 1 with only one language.
    """
    return F.arrow_udf(parser.predict, T.StructType().add("lang", "string").add("score", "double"))(text)
