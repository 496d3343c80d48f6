"""Finding benchmark items inside training documents.

Every window of an item is a set of word shingles that a document must contain whole, so
one of them, the rarest in the corpus, is enough to look up: the prefix of a set join at
full containment. Where that shingle occurs, the window's place and length follow; windows
that would leave the document are dropped and the rest compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import ALPHANUMERIC, LOWER_CASE, RunHashes, Words, merge_ranges, signed, split_words, text_slices

SHINGLE_WORDS = 3
#: Item texts are sent to all tasks in blocks of at most about this size.
BLOCK_BYTES = 8 << 20


@dataclass
class Shingles:
    """Sorted hashes, with a bit table that rules out most others at one look."""

    hashes: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Shingles:
        table = np.zeros(1 << 20, bool)
        table[(hashes >> np.uint64(44)).astype(np.int64)] = True
        return cls(hashes, table)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and their index among the sorted ones."""
        at = np.flatnonzero(self.table[(hashes >> np.uint64(44)).astype(np.int64)])
        index = np.searchsorted(self.hashes, hashes[at])
        known = self.hashes[np.minimum(index, len(self.hashes) - 1)] == hashes[at]
        return at[known], index[known]


@dataclass
class Windows:
    """The windows of a block of items, each of ``length`` words from ``start`` of ``words``."""

    items: list[str]
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, ids: list[str], texts: pa.Array, width: int) -> Windows:
        words, counts = [], []
        for part in text_slices(texts):
            split = split_words(part, ALPHANUMERIC, LOWER_CASE)
            words.append(split.hashes)
            counts.append(np.diff(split.bounds))
        words = np.concatenate([*words, np.zeros(0, np.uint64)])
        counts = np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64)
        length = np.minimum(counts, width)
        windows = np.where(counts > 0, counts - length + 1, 0)
        item = np.repeat(np.arange(len(counts)), windows)
        within = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        length = length[item]
        return cls(ids, words, (np.cumsum(counts) - counts)[item] + within, length, item,
                   sorted({int(n) for n in np.minimum(length, SHINGLE_WORDS)}))

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, window and offset within the window of every shingle of every window."""
        size = np.minimum(self.length, SHINGLE_WORDS)
        n = self.length - size + 1
        window = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        begin = self.start[window] + offset
        return RunHashes(self.words)(begin, begin + size[window]), window, offset


def _document_shingles(words: Words, sizes: list[int]) -> Iterator[tuple[np.ndarray, int]]:
    runs = RunHashes(words.hashes)
    for size in sizes:
        at = np.arange(max(0, len(words.hashes) - size + 1))
        yield runs(at, at + size), size


def _count(shingles: Shingles, sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shingles.hashes), np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                for hashes, _ in _document_shingles(split_words(texts, ALPHANUMERIC, LOWER_CASE), sizes):
                    counts += np.bincount(shingles.find(hashes)[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(signed(shingles.hashes[seen])), pa.array(counts[seen])],
                                         ["shingle", "n"])
    return run


MARKS = (T.StructType().add("n_words", "long").add("items", T.ArrayType(T.StringType()))
         .add("ranges", T.ArrayType(T.StructType().add("start", "long").add("stop", "long"))))


def _marker(windows: Windows, prefix: Shingles, first: np.ndarray, window: np.ndarray, offset: np.ndarray):
    """A function that marks where windows occur. Shingle ``i`` of ``prefix`` stands for the
    windows (with the shingle's offset in each) from ``first[i]`` to ``first[i + 1]``."""
    def mark(texts) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC, LOWER_CASE)
        starts, hits = [], []
        for hashes, _ in _document_shingles(words, windows.sizes):
            at, index = prefix.find(hashes)
            n = first[index + 1] - first[index]
            entry = np.repeat(first[index] - np.cumsum(n) + n, n) + np.arange(n.sum())
            starts.append(np.repeat(at, n) - offset[entry])
            hits.append(window[entry])
        start, hit = np.concatenate(starts), np.concatenate(hits)
        length = windows.length[hit]
        text = np.searchsorted(words.bounds, np.maximum(start, 0), side="right") - 1
        fits = (start >= 0) & (start + length <= words.bounds[np.minimum(text + 1, len(texts))])
        start, hit, length, text = start[fits], hit[fits], length[fits], text[fits]
        same = np.ones(len(start), bool)
        for i in range(int(length.max(initial=0))):
            inside = np.flatnonzero(same & (i < length))
            same[inside] = words.hashes[start[inside] + i] == windows.words[windows.start[hit[inside]] + i]
        start, hit, length, text = start[same], hit[same], length[same], text[same]

        found = np.unique(np.stack([text, windows.item[hit]]), axis=1)
        low, high = merge_ranges(start * 2 + text * 2, (start + length) * 2 + text * 2 - 1)
        low_text = np.searchsorted(words.bounds * 2 + np.arange(len(texts) + 1) * 2, low, side="right") - 1
        low, high = (low - low_text * 2) // 2, (high + 1 - low_text * 2) // 2
        ends = np.arange(len(texts) + 1)
        items = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(found[0], ends).astype(np.int32)),
            pa.array([windows.items[i] for i in found[1]], pa.string()))
        base = words.bounds[low_text]
        ranges = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(low_text, ends).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(low - base), pa.array(high - base)], ["start", "stop"]))
        return pa.StructArray.from_arrays([pa.array(np.diff(words.bounds)), items, ranges],
                                          ["n_words", "items", "ranges"])

    def run(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([mark(texts) for texts in text_slices(column)])
    return run


def _union_length(ranges: Column) -> Column:
    """How many words the ranges cover together; they may overlap."""
    def add(done: Column, part: Column) -> Column:
        new = part["stop"] - F.greatest(done["reach"], part["start"])
        return F.struct(F.greatest(done["reach"], part["stop"]).alias("reach"),
                        (done["total"] + F.greatest(new, F.lit(0))).alias("total"))
    nothing = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(ranges), nothing, add, lambda done: done["total"])


def _marks(docs: DataFrame, text_col: str, items: pa.Table, width: int):
    """The marking function for one block of items."""
    windows = Windows.of(items["id"].to_pylist(), items["text"].combine_chunks(), width)
    hashes, window, offset = windows.shingles()
    known = np.unique(hashes)
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(
        _count(Shingles.of(known), windows.sizes), "shingle long, n long")
    rarity = dict(counted.groupBy("shingle").agg(F.sum("n")).toArrow().to_pandas().itertuples(index=False))
    often = np.array([rarity.get(h, 0) for h in signed(known).tolist()], np.int64)[np.searchsorted(known, hashes)]
    # The rarest shingle of each window; of equally rare ones, that with the lowest hash.
    order = np.lexsort([hashes, often, window])
    order = order[np.concatenate([[True], np.diff(window[order]) > 0])] if len(order) else order
    order = order[np.argsort(hashes[order], kind="stable")]
    prefix, first = np.unique(hashes[order], return_index=True)
    first = np.append(first, len(order))
    return F.arrow_udf(_marker(windows, Shingles.of(prefix), first, window[order], offset[order]), MARKS)


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text", width: int = 13,
                        output: str = "benchmark_text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a window of some benchmark item.

    Words are runs of digits, letters and characters outside ASCII, with A-Z lower-cased;
    a window is ``width`` consecutive words of an item, or all of a shorter item. Null texts
    and items have no words. Adds the struct column ``output`` (replacing one of that name):
    ``n_words``, ``n_hit`` and ``items``, the sorted ids (as text) of items with an occurring
    window. The items are sent to all tasks in blocks of bounded size, one pass for each.
    """
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"),
                             F.coalesce(item_text_col, F.lit("")).alias("text")).filter("text <> ''")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    marks = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            marks.append(_marks(docs, text_col, part, width))
    name = "made by decontamination"
    if len(marks) <= 1:
        marked = docs.withColumn(name, marks[0](text_col) if marks else _no_items(text_col))
    else:
        from earshot.llm.repeats import KEY, keyed
        texts = keyed(docs, id_col, text_col)
        found = [texts.select(*KEY, mark(F.col("row")[text_col]).alias("m")) for mark in marks]
        every = found[0]
        for more in found[1:]:
            every = every.unionByName(more.filter(F.size("m.items") > 0))
        joined = every.groupBy(*KEY).agg(F.struct(
            F.max("m.n_words").alias("n_words"), F.flatten(F.collect_list("m.items")).alias("items"),
            F.flatten(F.collect_list("m.ranges")).alias("ranges")).alias(name))
        marked = texts.join(joined, KEY).select("row.*", name)
    made = F.col(name)
    return marked.withColumn(output, F.struct(
        made["n_words"].alias("n_words"), _union_length(made["ranges"]).alias("n_hit"),
        F.sort_array(F.array_distinct(made["items"])).alias("items"))).drop(name)


@F.arrow_udf(MARKS)
def _no_items(column: pa.Array) -> pa.Array:
    counts = np.concatenate([np.diff(split_words(t, ALPHANUMERIC, LOWER_CASE).bounds) for t in text_slices(column)])
    return pa.array([{"n_words": n, "items": [], "ranges": []} for n in counts.tolist()],
                    pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                               ("ranges", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))


def is_contaminated(marked: Column) -> Column:
    """At least one word in twenty lies in benchmark text."""
    return (marked["n_hit"] > 0) & (20 * marked["n_hit"] >= marked["n_words"])
