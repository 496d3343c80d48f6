"""Finding every window of a fixed length that occurs more than once in a corpus.

A window is ``width`` consecutive units (bytes or words) of one text. Comparing all
windows with all others is done in three steps, each spread by content:

1. Each window is represented by its lowest-hashed short gram. Neighbouring windows with
   the same gram form one segment, so a text has about ``2 / width`` segments a unit.
   Equal windows have equal grams, so windows whose gram occurs once are unique.
2. Segments with equal content are collapsed to one with a count. A count of two or
   more settles all windows of the segment.
3. Distinct segments that share a gram go to the same task, where an index over their
   content (a suffix array or a suffix automaton, the caller's choice) tells which of
   their windows repeat. Grams with very many distinct segments are settled window by
   window with a distributed count instead, so no task gathers an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import RunHashes, Texts, lowest_in_windows, signed, text_slices
from earshot.llm.joins import join_counted
from earshot.session import new_workspace

#: Texts of a slice to: a 64-bit code of each unit, for each text the number of units
#: before it, and the units as the index gets them.
Units = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: (contents of distinct segments, count of each, width) to, for each segment, a boolean
#: array that says which of its windows occur more than once.
Index = Callable[[list[bytes], list[int], int], list[np.ndarray]]

KEY = ["text_key", "text_key2"]
PLACE = [*KEY, "start"]
#: Distinct segments of one gram that a task indexes together.
CROWD = 2048
#: Bytes of segment content that are indexed at once.
INDEX_BYTES = 1 << 20

OCCURRENCES = "text_key long, text_key2 int, gram long, segment long, start int, length int"
RANGES = "text_key long, text_key2 int, start int, stop int"


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows as one struct ``row`` beside a key of 96 bits that rows with equal id and
    text share (their repeats are the same)."""
    return docs.select(
        F.xxhash64(id_col, text_col).alias("text_key"), F.hash(text_col, id_col).alias("text_key2"),
        F.struct("*").alias("row"))


def segments(codes: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> dict[str, np.ndarray]:
    """The segments of a slice's texts: text index, start, length, gram and content hash."""
    runs = RunHashes(codes)
    at = np.arange(max(0, len(codes) - gram + 1))
    grams = runs(at, at + gram)
    lowest = lowest_in_windows(grams, width - gram + 1)
    room = np.repeat(bounds[1:], np.diff(bounds))[:len(lowest)] - np.arange(len(lowest))
    valid = room >= width
    changed = valid.copy()
    changed[1:] &= ~valid[:-1] | (lowest[1:] != lowest[:-1])
    closed = valid.copy()
    closed[:-1] &= ~valid[1:] | (lowest[1:] != lowest[:-1])
    start, end = np.flatnonzero(changed), np.flatnonzero(closed) + width
    text = np.searchsorted(bounds, start, side="right") - 1
    return {"text": text, "start": start - bounds[text], "length": end - start,
            "gram": grams[lowest[start]], "segment": runs(start, end)}


def _occurrences(units: Units, width: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                codes, bounds, _ = units(texts)
                found = segments(codes, bounds, width, gram)
                rows = pa.array(found["text"] + texts.first)
                yield pa.RecordBatch.from_arrays([
                    batch["text_key"].take(rows), batch["text_key2"].take(rows),
                    pa.array(signed(found["gram"])), pa.array(signed(found["segment"])),
                    pa.array(found["start"].astype(np.int32)),
                    pa.array(found["length"].astype(np.int32))],
                    ["text_key", "text_key2", "gram", "segment", "start", "length"])
    return run


def _contents(units: Units, width: int, by_window: bool):
    """Cut the wanted segments out of their texts, whole or as one hash a window."""
    names = ["gram", "copies", "text_key", "text_key2", "start", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                codes, bounds, shown = units(texts)
                wanted = batch["wanted"].slice(texts.first, len(texts))
                per_text = np.asarray(wanted.value_lengths())
                parts = wanted.flatten()
                rows = np.repeat(np.arange(len(texts)), per_text)
                start = np.asarray(parts.field("start")).astype(np.int64)
                length = np.asarray(parts.field("length")).astype(np.int64)
                begin = bounds[rows] + start
                gram, copies = parts.field("gram"), parts.field("copies")
                if by_window:
                    n = length - width + 1
                    source = np.repeat(np.arange(len(n)), n)
                    offset = np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
                    at = begin[source] + offset
                    gram, copies = pa.array(signed(RunHashes(codes)(at, at + width))), copies.take(pa.array(source))
                    rows, start = rows[source], start[source] + offset
                    content = pa.nulls(len(rows), pa.binary())
                else:
                    content = pa.array([shown[b:b + n].tobytes() for b, n in zip(begin, length)], pa.binary())
                take = pa.array(rows + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [gram, copies, batch["text_key"].take(take), batch["text_key2"].take(take),
                     pa.array(start.astype(np.int32)), content], names)
    return run


def _indexed(index: Index, width: int):
    """Index the segments of whole grams together; rows come sorted by gram."""
    def settle(rows: pa.Table) -> pa.RecordBatch:
        copies = rows["copies"].to_pylist()
        repeated = index(rows["content"].to_pylist(), copies, width)
        row, first, last = [], [], []
        for i, hit in enumerate(repeated):
            if copies[i] == 1 and hit.any():
                edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
                row += [i] * (len(edge) // 2)
                first += edge[::2].tolist()
                last += edge[1::2].tolist()
        start = np.asarray(rows["start"])[row].astype(np.int64) if row else np.zeros(0, np.int64)
        take = pa.array(row, pa.int64())
        return pa.RecordBatch.from_arrays([
            rows["text_key"].combine_chunks().take(take), rows["text_key2"].combine_chunks().take(take),
            pa.array((start + np.array(first, np.int64)).astype(np.int32)),
            pa.array((start + np.array(last, np.int64) + width - 1).astype(np.int32))],
            ["text_key", "text_key2", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                grams = np.asarray(batch["gram"])
                if held and sum(b.nbytes for b in held) >= INDEX_BYTES:
                    stop = int(np.searchsorted(grams, held[-1]["gram"][-1].as_py(), side="right"))
                    held.append(batch.slice(0, stop))
                    if stop == batch.num_rows:
                        break
                    yield settle(pa.Table.from_batches(held))
                    held, batch = [], batch.slice(stop)
                else:
                    size = max(1, int(batch.num_rows * INDEX_BYTES / max(1, batch.nbytes)))
                    held.append(batch.slice(0, size))
                    batch = batch.slice(size)
        if held:
            yield settle(pa.Table.from_batches(held))
    return run


def repeated_ranges(texts: DataFrame, text_col: str, units: Units, index: Index, width: int,
                    gram: int, crowd: int = CROWD) -> DataFrame:
    """Ranges of units that windows occurring more than once cover, one row per text key:
    ``text_key, text_key2, ranges array<struct<start, stop>>`` (they may overlap).

    ``texts`` comes from ``keyed``. Texts shorter than ``width`` have no windows.
    """
    spark = texts.sparkSession
    narrow = texts.select(*KEY, F.col("row")[text_col].alias("text"))
    found = narrow.mapInArrow(_occurrences(units, width, gram), OCCURRENCES)
    path = new_workspace(spark, "segments")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    shared = stored(found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1"), "shared")
    # All later steps start from the segments whose gram repeats.
    found = stored(join_counted(found, shared, ["gram"], "n", PLACE).select(*found.columns), "found")

    distinct = found.groupBy("gram", "segment").agg(
        F.count("*").alias("copies"), F.min(F.struct(*KEY, "start", "length")).alias("one"))
    per_gram = stored(distinct.groupBy("gram").agg(F.count("*").alias("others"), F.min("copies").alias("fewest"))
                      .filter("others > 1 and fewest = 1").select("gram", "others"), "grams")
    one_each = distinct.select("gram", "segment", "copies", "one.*")
    unsettled = stored(join_counted(one_each, per_gram, ["gram"], "others", PLACE)
                       .select(*KEY, "others", F.struct("gram", "copies", "start", "length").alias("part")), "unsettled")

    def cut(parts: DataFrame, by_window: bool) -> DataFrame:
        # Of rows with equal keys, each gives the same parts. They are copies of each
        # other, so counting their parts twice changes no verdict.
        wanted = parts.groupBy(*KEY).agg(F.collect_list("part").alias("wanted"))
        return narrow.join(wanted, KEY).mapInArrow(
            _contents(units, width, by_window),
            "gram long, copies long, text_key long, text_key2 int, start int, content binary")

    copies = stored(distinct.filter("copies > 1").select("gram", "segment", "copies"), "copies")
    copied = join_counted(found, copies, ["gram", "segment"], "copies", PLACE).select(
        *KEY, "start", (F.col("start") + F.col("length")).alias("stop"))
    settled = copied.unionByName(
        cut(unsettled.filter(F.col("others") <= crowd), False)
        .repartition("gram").sortWithinPartitions("gram").mapInArrow(_indexed(index, width), RANGES))
    if not unsettled.filter(F.col("others") > crowd).isEmpty():
        windows = cut(unsettled.filter(F.col("others") > crowd), True)
        again = stored(windows.groupBy("gram").agg(F.sum("copies").alias("n"), F.count("*").alias("windows"))
                       .filter("n > 1").select("gram", "windows"), "windows")
        settled = settled.unionByName(join_counted(windows, again, ["gram"], "windows", PLACE).select(
            *KEY, "start", (F.col("start") + width).alias("stop")))
    return settled.groupBy(*KEY).agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def covered_units(ranges: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """For each unit of a slice's texts, whether any of its text's ranges covers it."""
    per_text = np.asarray(ranges.value_lengths().fill_null(0))
    parts, base = ranges.flatten(), np.repeat(bounds[:-1], per_text)
    depth = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(depth, base + np.asarray(parts.field("start")), 1)
    np.add.at(depth, base + np.asarray(parts.field("stop")), -1)
    return np.cumsum(depth[:-1]) > 0


def kept_bytes(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The kept bytes of each text, as a string or binary array."""
    before = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1,
                                 [None, pa.py_buffer(before), pa.py_buffer(data[keep])])
