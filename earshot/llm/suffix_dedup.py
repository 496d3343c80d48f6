"""Removing every byte of text that is part of a long repeated string.

Candidate strings are routed by content (``repeats``); within a task a suffix array over
the routed segments finds the repeats. The array is built with a difference cover: sort
the triples at two of every three positions, name them, recurse on the names while they
are not unique, sort the remaining suffixes by one byte and a known rank, merge, and
compare neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import BYTE_CODES, RunHashes, Texts, text_slices
from earshot.llm.repeats import covered_units, keyed, kept_bytes, repeated_ranges

#: Only strings that share so many bytes are compared: longer than common lines and phrases.
GRAM_BYTES = 120
#: Segments that share a gram and are indexed by one task, at about 500 bytes each.
CROWD = 8192


def _names(*symbols: np.ndarray) -> np.ndarray:
    """Ranks from 1 of rows of non-negative numbers; equal rows share one."""
    key, top = symbols[0], int(symbols[0].max(initial=0)) + 1
    for column in symbols[1:]:
        size = int(column.max(initial=0)) + 1
        if top * size >= 1 << 63:
            key = _names(key)
            top = int(key.max(initial=0)) + 1
        key, top = key * size + column, top * size
    order = np.argsort(key)
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
    return ranks


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of positive numbers, in sorted order."""
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(3, np.int64)])
    # The position n, if it is among these, ends the first part of the names with a lowest one.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    rank = _names(s[sample], s[sample + 1], s[np.minimum(sample + 2, n + 2)])
    if rank.max() < len(sample):
        order = suffix_array(rank)
        rank[order] = np.arange(1, len(order) + 1)
    else:
        order = np.argsort(rank)
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample] = rank
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest, top = np.arange(0, n, 3), len(sample) + 1

    def by_one(at: np.ndarray) -> np.ndarray:
        return s[at] * top + ranks[at + 1]

    rest = rest[np.argsort(by_one(rest), kind="stable")]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    both = np.concatenate([second, rest])
    by_two = _names(s[both], s[both + 1]) * top + ranks[both + 2]
    at = (np.arange(len(rest)) + np.searchsorted(by_one(first), by_one(rest))
          + np.searchsorted(by_two[:len(second)], by_two[len(second):]))
    merged, free = np.empty(n, np.int64), np.ones(n, bool)
    merged[at], free[at] = rest, False
    merged[free] = sampled
    return merged


def repeated_by_suffix_array(contents: list[bytes], copies: list[int], width: int) -> list[np.ndarray]:
    """For each byte string, which of its ``width``-byte windows occur more than once."""
    sizes = np.array([len(c) for c in contents])
    ends = np.cumsum(sizes + 1)
    data = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.int64) + 1
    data[ends - 1] = 257 + np.arange(len(sizes))  # a different end for each string
    order = suffix_array(data)
    room = np.repeat(ends - 1, sizes + 1) - np.arange(len(data))
    order = order[room[order] >= width]
    prefixes = RunHashes(data.astype(np.uint64) * BYTE_CODES[7])(order, order + width)
    same = prefixes[1:] == prefixes[:-1]
    repeated = np.repeat(np.array(copies) > 1, sizes + 1)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return [repeated[e - 1 - n:e - width] for e, n in zip(ends, sizes)]


def byte_units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return BYTE_CODES[texts.data], texts.offsets, texts.data


CUT = (T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
       .add("kept", "binary"))


@F.arrow_udf(CUT)
def _cut_bytes(text: pa.Array, ranges: pa.Array) -> pa.Array:
    parts = []
    for texts in text_slices(text):
        gone = covered_units(ranges.slice(texts.first, len(texts)), texts.offsets)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins[edges] = gone[edges]
        totals = [np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets]) for x in (gone, begins)]
        parts.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(texts.offsets)), *map(pa.array, totals),
             kept_bytes(texts.data, texts.offsets, ~gone, pa.binary())],
            ["n_bytes", "n_removed", "n_spans", "kept"]))
    return pa.concat_arrays(parts)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 400, output: str = "without_repeats") -> DataFrame:
    """Cut every byte that lies in a ``width``-byte string occurring more than once.

    Texts are taken as UTF-8 (null: empty); strings never cross texts, and all copies of a
    repeated string go, also those within one text. Adds the struct column ``output``
    (replacing one of that name): ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (binary, as cuts may fall inside characters). Repeated rows count
    as separate texts. An empty table gives an empty one.
    """
    texts = keyed(docs, id_col, text_col)
    ranges = repeated_ranges(texts, text_col, byte_units, repeated_by_suffix_array, width,
                             min(GRAM_BYTES, width // 2), CROWD)
    # Spark would run a deterministic function once more for each filter on its result.
    cut = _cut_bytes.asNondeterministic()
    return (texts.join(ranges, ["text_key", "text_key2"], "left")
            .select("row", cut(F.col("row")[text_col], "ranges").alias("made"))
            .select(F.col("row.*"), F.col("made").alias("made by suffix dedup"))
            .withColumn(output, F.col("made by suffix dedup")).drop("made by suffix dedup"))
