"""Conversations as a trie: what they share from their first turn on, and what that saves.

A node is a sequence of opening turns. Nodes are never walked one by one. Conversations are
dealt to shards; a shard gives each different prefix a slot by a minimal perfect hash of its
digest, so that counts, parents and depths are flat arrays over slots. Shards agree on a
node through its digest. Sums over subtrees run through the parent slots from the deepest
level up, each node counting in one shard only, and shards' sums are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import U64, RunHashes, mix, signed
from earshot.session import new_workspace

#: Ids of conversations that end at a node are put together in ranges of this many.
ID_RANGE = 4096
NODE = ["high", "low"]

SHARD_NODES = (T.StructType().add("shard", "long").add("slot", "long").add("parent", "long").add("depth", "long")
               .add("high", "long").add("low", "long").add("members", "long").add("first", "long")
               .add("words", "long").add("ends", T.ArrayType(T.LongType())))
PARTIAL_SUMS = (T.StructType().add("high", "long").add("low", "long").add("conv_id", "long").add("depth", "long")
                .add("parent_conv_id", "long").add("n_convs", "long").add("n_children", "long")
                .add("n_leaves", "long").add("saved_tokens", "long"))


class SlotTable:
    """A minimal perfect hash: n different 128-bit digests have the slots 0 to n - 1.

    On each level, digests that share their place with no other keep it; the rest try again
    on the next one. A slot is the number of kept places before it. The digest is stored in
    its slot, and look-ups compare it.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = np.arange(len(high)), 0
        slots = np.empty(len(high), np.int64)
        while len(left):
            places = self._places(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            before = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(before)
            slots[left] = before[places]
            taken += int(alone.sum())
            left = left[before[places] < 0]
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(high ^ mix(low + U64(level * 0x9E3779B97F4A7C15 % (1 << 64)))) % U64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.high)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slots of digests that the table was made of; any other is an error."""
        slots = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, before in enumerate(self.levels):
            slots[left] = before[self._places(high[left], low[left], level, len(before))]
            left = left[slots[left] < 0]
        if len(left) or (self.high[slots] != high).any() or (self.low[slots] != low).any():
            raise KeyError("a digest is not in the table")
        return slots


def _different(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return high[new], low[new]


def shard_nodes(batch: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """The trie of one shard. ``batch``: a conversation's ``id`` and its ``turns`` in order,
    each a struct of two hashes and a number of words."""
    turns = batch["turns"]
    bounds = np.asarray(turns.offsets).astype(np.int64)
    entries = turns.values.slice(bounds[0], bounds[-1] - bounds[0])
    bounds = bounds - bounds[0]
    ids, sizes = np.asarray(batch["id"]), np.diff(bounds)
    # A conversation of n turns has n + 1 prefixes; the empty one is the root.
    owner = np.repeat(np.arange(len(ids)), sizes + 1)
    first = np.cumsum(sizes + 1) - sizes - 1
    depth = np.arange(len(owner)) - first[owner]
    starts = bounds[:-1][owner]
    digests = [RunHashes(np.asarray(entries.field(name)).view(U64))(starts, starts + depth) for name in ("one", "two")]
    table = SlotTable(*_different(*digests))
    slot = table.slots(*digests)

    parent = np.full(len(table), -1, np.int64)
    later = depth > 0
    parent[slot[later]] = slot[np.flatnonzero(later) - 1]
    depths, words = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
    depths[slot] = depth
    words[slot[later]] = np.asarray(entries.field("words")).astype(np.int64)
    smallest = np.full(len(table), np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, ids[owner])
    last = slot[first + sizes]
    by_node = np.argsort(last, kind="stable")
    ends = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(np.bincount(last, minlength=len(table)))]).astype(np.int32)),
        pa.array(ids[by_node]))
    members = np.bincount(slot, minlength=len(table))
    columns = [np.full(len(table), shard), np.arange(len(table)), parent, depths, signed(table.high), signed(table.low),
               members, smallest, words]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), ends], SHARD_NODES.names)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, batch in enumerate(batches):
        if len(batch):
            yield shard_nodes(batch, (TaskContext.get().partitionId() << 32) + number)


def subtree_sums(nodes: pa.Table) -> pa.Table:
    """What a shard's nodes add to the sums over subtrees.

    Beside the shard's own columns, each node has what all shards say of it: ``n_convs``,
    ``conv_id``, ``leaf`` and whether it is ``mine`` to count here.
    """
    nodes = nodes.sort_by("slot")
    column = {name: nodes[name].to_numpy() for name in nodes.column_names}
    parent, depth, mine = column["parent"], column["depth"], column["mine"]
    children = np.bincount(parent[mine & (parent >= 0)], minlength=len(nodes))
    leaves = (mine & column["leaf"]).astype(np.int64)
    saved = np.where(mine, (column["n_convs"] - 1) * column["words"], 0)
    level = np.argsort(depth, kind="stable")
    edges = np.searchsorted(depth[level], np.arange(1, depth.max() + 2))
    for low, high in zip(edges[-2::-1], edges[:0:-1]):  # the deepest first
        at = level[low:high]
        np.add.at(leaves, parent[at], leaves[at])
        np.add.at(saved, parent[at], saved[at])
    known = pa.array(~mine)
    above = pa.array(column["conv_id"][np.maximum(parent, 0)], mask=~mine | (parent < 0))
    return pa.table([nodes["high"], nodes["low"], pa.array(column["conv_id"], mask=known.to_numpy(False)), pa.array(depth),
                     above, pa.array(column["n_convs"]), pa.array(children), pa.array(leaves), pa.array(saved)],
                    PARTIAL_SUMS.names)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas. A node's rows follow one another."""
    node, digest, found = None, None, []

    def made() -> pa.RecordBatch:
        high, low, value = zip(*found)
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(value)],
                                          [*NODE, "ends_sha256"])

    for batch in batches:
        for high, low, text in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if (high, low) == node:
                digest.update(b"," + text.encode())
                continue
            if node:
                found.append((*node, digest.hexdigest()))
            node, digest = (high, low), hashlib.sha256(text.encode())
        if found:
            yield made()
    if node:
        found.append((*node, digest.hexdigest()))
        yield made()


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node of the trie that the conversations' openings form.

    ``turns`` has a row per turn, taken by turn (null first, ties by a hash of role and
    text; repeated rows stay). ``ids`` may name further conversations, which have no turns.
    Null roles and texts count as empty; rows without an id are left out. Returns
    ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (in the subtree), ``saved_tokens`` (words that a shared
    prefix spares, over the subtree) and ``ends_sha256`` (of the ids, in ascending order,
    that have no further turn). No conversations: no rows.

    Texts are hashed where they lie, so grouping a conversation moves a few dozen bytes a turn.
    """
    spark = turns.sparkSession
    path = new_workspace(spark, "conversation-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    entry = F.struct(F.col(turn_col).alias("turn"), F.xxhash64(F.lit(1), role, text).alias("one"),
                     F.xxhash64(F.lit(2), role, text).alias("two"),
                     F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), entry.alias("entry"))
    if ids is not None:
        rows = rows.union(ids.select(F.col(id_col).cast("long"), F.lit(None).cast(rows.schema["entry"].dataType)))
    gathered = (rows.where("id IS NOT NULL").groupBy("id")
                .agg(F.array_sort(F.collect_list("entry")).alias("turns")))
    gathered.mapInArrow(_shards, SHARD_NODES).write.parquet(path)
    nodes = spark.read.schema(SHARD_NODES).parquet(path)

    agreed = nodes.groupBy(*NODE).agg(
        F.sum("members").alias("n_convs"), F.min("first").alias("conv_id"), F.min("shard").alias("counted_in"),
        (F.sum("members") == F.sum(F.size("ends"))).alias("leaf"))
    told = (nodes.drop("ends", "members", "first").join(agreed, NODE)
            .withColumn("mine", F.col("shard") == F.col("counted_in")).drop("counted_in"))
    sums = (told.groupBy("shard").applyInArrow(subtree_sums, PARTIAL_SUMS).groupBy(*NODE)
            .agg(*[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
                 *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))

    ended = nodes.select(*NODE, F.explode("ends").alias("id"))
    listed = (ended.groupBy(*NODE, F.floor(F.col("id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"))
              .repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids"))
    digests = listed.mapInArrow(_joined_digests, "high long, low long, ends_sha256 string")
    return sums.join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
