"""Joining documents whose sets of word shingles are nearly equal.

The Jaccard distance is a metric: the distances of two documents to any third (a pivot)
differ by no more than their own distance. That divides documents into regions around
pivots, and only those near a border belong to more than one. Documents without common
text, however, are all at distance 1, where no pivot tells them apart. So the join runs in
two parts, neither of which loses a link:

1. *Neighbourhoods.* The universe of shingles is cut into half as many classes again as the
   shingles in which two linked documents can differ, so they agree on a third of them.
   Documents that agree on a class share a neighbourhood; the most frequent classes of
   each document, as many as that third allows, are left out.
2. *Metric join.* Neighbourhoods too large for one task are divided by pivots, with
   triangle-inequality windows, again and again. Each region is then joined exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import LOWER_CASE, NOT_SPACE, U64, RunHashes, Texts, mix, signed, split_words, text_slices
from earshot.llm.components import connected_components
from earshot.session import new_workspace

#: A task joins regions of at most so many shingles (8 bytes each).
REGION_SHINGLES = 2_000_000
PIVOTS = 8
PROFILE = "text_key long, n long, set_id long"
NOTHING = np.zeros(0, U64)
MEMBER = "region long, set_id long, n long, shingles binary"


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted, distinct hashes of its ``width``-word shingles. A shorter
    text is one shingle; one without words has none."""
    words = split_words(texts, NOT_SPACE, LOWER_CASE)
    runs = RunHashes(words.hashes)
    at = np.arange(len(words.hashes))
    hashes = runs(at, np.minimum(at + width, len(at)))
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= width:
            found = np.sort(hashes[low:high - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield runs(np.array([low]), np.array([high])) if high > low else NOTHING


class Classes:
    """The keys of the classes on which documents must agree to be compared."""

    def __init__(self, similarity: float):
        self.similarity = similarity
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * max(1.4, 1 / similarity + 0.05))))
        self.edges = np.array(edges)

    def keys(self, shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Keys for each range of sizes a partner may have, and how many of them, whichever
        they are, a linked document shares beyond the first."""
        size = int(np.searchsorted(self.edges, len(shingles), side="right")) - 1
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(shingles))])
        # A partner may be larger, but not beyond the next range of sizes.
        larger = len(shingles) >= self.similarity * self.edges[size + 1] - 1e-9
        return [self._of_size(shingles, sums, s) for s in range(size, size + 1 + larger)]

    def _of_size(self, shingles: np.ndarray, sums: np.ndarray, size: int) -> tuple[np.ndarray, int]:
        largest = int(self.edges[size + 1]) - 1
        most = int((1 - self.similarity) * 2 * largest / (1 + self.similarity) + 1e-9)
        if not most:
            return NOTHING, 0  # only equal sets are linked
        # Half as many classes again as can differ: linked documents agree on a third.
        count = most + 1 + (most + 1) // 2
        of = ((shingles >> U64(32)) * U64(count)) >> U64(32)
        ends = np.searchsorted(of, np.arange(count + 1, dtype=U64))
        content = sums[ends[1:]] - sums[ends[:-1]]
        filled = ends[1:] > ends[:-1]
        keys = mix(content ^ mix(np.arange(count, dtype=U64) + U64(size << 40)))
        differ = min(most, int((1 / self.similarity - 1) * len(shingles) + 1e-9))
        # Agreeing on nothing at all says little. Empty classes count only where all that
        # are filled might differ.
        shared = int(filled.sum()) - differ
        return (keys[filled], shared - 1) if shared > 0 else (keys, 0)


def _profiles(width: int):
    """Size and id of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                sets = list(shingle_sets(texts, width))
                yield pa.RecordBatch.from_arrays(
                    [batch["text_key"].slice(texts.first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(signed(np.array([_set_id(s) for s in sets], U64)))], ["text_key", "n", "set_id"])
    return run


def _set_id(shingles: np.ndarray) -> np.uint64:
    return mix(np.sum(mix(shingles ^ U64(0x5851F42D4C957F2D)), dtype=U64, keepdims=True))[0]


def _classes(width: int, similarity: float):
    """A row for each class of each text's set, with the number of keys it may spare."""
    classes = Classes(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found = {_set_id(s): classes.keys(s) for s in shingle_sets(texts, width) if len(s)}
                rows = [(one, keys, spare) for one, lists in found.items() for keys, spare in lists]
                sizes = np.array([len(keys) for _, keys, _ in rows], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(np.repeat(np.array([one for one, _, _ in rows], U64), sizes))),
                     pa.array(signed(np.concatenate([NOTHING, *(keys for _, keys, _ in rows)]))),
                     pa.array(np.repeat(np.array([spare for _, _, spare in rows], np.int32), sizes))],
                    ["set_id", "class", "spare"])
    return run


def _ties(classes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets that chain all linked sets together.

    Linked sets agree on ``spare`` keys besides one. In any order of keys that all sets
    follow, they therefore agree on one that is not among the last ``spare`` of either.
    With the most frequent keys last, passages that many documents share tie nothing.
    """
    sharing = Window.partitionBy("class")
    shared = (classes.select("*", F.count("*").over(sharing).alias("sets"), F.min("set_id").over(sharing).alias("low"),
                             F.max("set_id").over(sharing).alias("high"))
              .filter("low <> high").select("set_id", "class", "spare", "sets").distinct())
    common_first = Window.partitionBy("set_id", "spare").orderBy(F.desc("sets"), "class")
    rare = shared.withColumn("rank", F.row_number().over(common_first)).filter("rank > spare").select("set_id", "class")
    return rare.select(F.col("set_id").alias("a"), F.min("set_id").over(sharing).alias("b")).filter("a <> b").distinct()


def _members(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                sets = list(shingle_sets(texts, width))
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([
                    part["region"], part["set_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary())], ["region", "set_id", "n", "shingles"])
    return run


class Region:
    """Shingle sets side by side, to intersect one with many at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.known, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(self.known), bool)

    def common(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.tokens[self.first[one]:self.first[one] + self.sizes[one]]
        self.marked[own] = True
        sizes = self.sizes[others]
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(self.first[others] - begin, sizes) + np.arange(sizes.sum())
        found = np.add.reduceat(self.marked[self.tokens[at]], begin, dtype=np.int64)
        self.marked[own] = False
        return found

    def distances(self, one: int) -> np.ndarray:
        common = self.common(one, np.arange(len(self.sizes)))
        return 1 - common / (self.sizes + self.sizes[one] - common)

    def groups(self, percent: int) -> np.ndarray:
        """For each set, the first of those it is linked with, directly or through others.
        Links are looked for only between sets whose distances to all pivots are close."""
        n, reach = len(self.sizes), 1 - percent / 100 + 1e-9
        pivots = range(0, n, max(1, -(-n // 4))) if n > 16 else []
        profile = np.array([self.distances(p) for p in pivots]).reshape(-1, n)
        label, left = np.arange(n), np.ones(n, bool)
        for start in range(n):
            if not left[start]:
                continue
            left[start], queue = False, [start]
            while queue:
                one = queue.pop()
                near = left & (100 * np.minimum(self.sizes, self.sizes[one]) >= percent * np.maximum(self.sizes, self.sizes[one]))
                for distances in profile:
                    near &= np.abs(distances - distances[one]) <= reach
                others = np.flatnonzero(near)
                if len(others):
                    common = self.common(one, others)
                    linked = others[100 * common >= percent * (self.sizes[others] + self.sizes[one] - common)]
                    label[linked], left[linked] = start, False
                    queue += linked.tolist()
        return label


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, one table for each of its values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.asarray(batch[key])
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for low, high in zip(edges[:-1], edges[1:]):
            if high == low:
                continue
            if held and held[0][key][0].as_py() != keys[low]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(s, U64) for s in column.to_pylist()]


def _join_regions(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "region"):
            ids, one = np.unique(np.asarray(rows["set_id"]), return_index=True)
            if len(ids) > 1:
                labels = Region(_sets(rows["shingles"].take(pa.array(one)))).groups(percent)
                linked = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["a", "b"])
    return run


def _to_pivots(percent: int):
    """The pivots whose region a document belongs to: the nearest, and any that is at most
    twice the linking distance farther away."""
    def run(shingles: pa.Array, pivots: pa.Array) -> pa.Array:
        found = []
        for own, others in zip(shingles.to_pylist(), pivots.to_pylist()):
            region = Region([np.frombuffer(s, U64) for s in [own, *others]])
            distances = region.distances(0)[1:]
            found.append(np.flatnonzero(distances <= distances.min() + 2 * (1 - percent / 100) + 1e-9).tolist())
        return pa.array(found, pa.list_(pa.int32()))
    return F.arrow_udf(run, T.ArrayType(T.IntegerType()))


def _divided(members: DataFrame, large: DataFrame, percent: int, step: int) -> DataFrame:
    """Members of large regions with the list of pivots they belong to, and ``spread``, the
    mean length of those lists in the region."""
    members = members.join(large, "region")
    # Any documents serve as pivots; these have the lowest hashes in some of the region's parts.
    part = F.pmod(F.xxhash64("set_id", F.lit(step)), F.lit(PIVOTS))
    pivots = (members.groupBy("region", part.alias("part"))
              .agg(F.min_by("shingles", F.xxhash64("set_id", F.lit(~step))).alias("pivot"))
              .groupBy("region").agg(F.array_sort(F.collect_list("pivot")).alias("pivots")))
    path = new_workspace(members.sparkSession, "regions")
    members.join(pivots, "region").select(
        "region", "set_id", "n", "shingles", "total",
        _to_pivots(percent)("shingles", "pivots").alias("pivots")).write.parquet(path)
    divided = members.sparkSession.read.parquet(path)
    return divided.join(divided.groupBy("region").agg(F.avg(F.size("pivots")).alias("spread")), "region")


def _by_blocks(members: DataFrame, limit: int) -> DataFrame:
    """Deal each region's members to blocks; every two blocks of a region meet in one task."""
    blocks = F.ceil(2 * F.col("total") / limit)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    return members.select("*", F.pmod(F.xxhash64("set_id"), blocks).alias("block"), other).select(
        F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"),
        "set_id", "n", "shingles")


def _bounded_regions(members: DataFrame, percent: int, limit: int, rounds: int = 4) -> DataFrame:
    """Divide regions of over ``limit`` shingles by pivots, again where parts are still large.

    Where most members are near several pivots, all of the region is close together and
    pivots only multiply it; such a region is joined block by block.
    """
    done = []
    for step in range(rounds):
        large = (members.groupBy("region").agg(F.sum("n").alias("total")).filter(F.col("total") > limit))
        if large.isEmpty():
            break
        done.append(members.join(large, "region", "left_anti"))
        divided = _divided(members, large, percent, step)
        dense = F.col("spread") > (2 if step < rounds - 1 else 0)
        done.append(_by_blocks(divided.filter(dense), limit))
        members = divided.filter(~dense).withColumn("pivot", F.explode("pivots")).select(
            F.xxhash64("region", "pivot").alias("region"), "set_id", "n", "shingles")
    for part in done:
        members = members.unionByName(part)
    return members


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents by links: ``id_col, n_shingles, component_id``, a row for each row.

    A document's set holds its distinct ``width``-word shingles (words end at ASCII white
    space, A-Z lower-cased); with fewer words it is all of them as one. Two documents link
    when 100 * common >= ``percent`` * united shingles; ``component_id`` is the smallest id
    reachable by links. Null or blank texts link with nothing.
    """
    spark = docs.sparkSession
    similarity = percent / 100
    path = new_workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    narrow = texts.select("text_key", "text")
    narrow.mapInArrow(_profiles(width), PROFILE).write.parquet(f"{path}/profiles")
    profiles = spark.read.schema(PROFILE).parquet(f"{path}/profiles")

    # Equal sets are one from here on. Rows of classes are by far the most of the join, so
    # they are computed and moved only once.
    ties = _ties(texts.select("text").mapInArrow(_classes(width, similarity), "set_id long, class long, spare int"))
    near = connected_components(ties).select(F.col("node").alias("set_id"), F.col("component").alias("region"))

    one = profiles.groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.first("n").alias("n")).join(near, "set_id")
    members = narrow.join(one.drop("n"), "text_key").select("region", "set_id", "text").mapInArrow(_members(width), MEMBER)
    if not one.groupBy("region").agg(F.sum("n").alias("total")).filter(F.col("total") > region_shingles).isEmpty():
        members.write.parquet(f"{path}/members")
        members = _bounded_regions(spark.read.schema(MEMBER).parquet(f"{path}/members"), percent, region_shingles)
    links = members.repartition("region").sortWithinPartitions("region").mapInArrow(_join_regions(percent), "a long, b long")
    linked = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))

    grouped = (texts.select("id", "text_key").join(profiles.select("text_key", "n", "set_id").distinct(), "text_key")
               .join(linked, "set_id", "left").select("id", "n", F.coalesce("group", "set_id").alias("group")))
    lowest = grouped.filter("n > 0").groupBy("group").agg(F.min("id").alias("component"), F.count("*").alias("rows")).filter("rows > 1")
    return grouped.join(lowest, "group", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))
