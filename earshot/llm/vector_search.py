"""Approximate nearest neighbours with one small-world graph for each shard of vectors.

Equal vectors are one node. A shard's graph has layers: all nodes are in the lowest, and
each higher one keeps one node in sixteen. Nodes link to near nodes in different
directions. A graph is one row: its vectors and, for each layer, a flat array of
neighbours. Queries walk down the layers of every shard, many at a time, and the best
results of all shards are merged by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.near_duplicates import whole_groups
from earshot.session import new_workspace

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
#: Links of a node to nearer nodes; links back may double them.
LINKS = 16
CANDIDATES = 48
#: How many of the nearest nodes found so far a search keeps. A query has no node of its own
#: in most shards, and random vectors of 128 dimensions need about this many there.
BREADTH = 160
#: How many nodes a search opens at a time.
OPENED = 4
LAYER_SHARE = 16

GRAPH = "shard long, dimensions int, vectors binary, ids array<array<long>>, layers array<struct<nodes: binary, links: binary>>"


def _link(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each of some unit vectors, -1 where there are no more."""
    n = len(vectors)
    count = min(CANDIDATES, n - 1)
    chosen = np.full((n, LINKS), -1, np.int32)
    if not count:
        return np.full((n, 2 * LINKS), -1, np.int32)
    for low in range(0, n, 512):
        own = np.arange(low, min(n, low + 512))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        candidates = np.argpartition(-near, count - 1, axis=1)[:, :count]
        closeness = np.take_along_axis(near, candidates, axis=1)
        order = np.argsort(-closeness, axis=1, kind="stable")
        candidates, closeness = np.take_along_axis(candidates, order, 1), np.take_along_axis(closeness, order, 1)
        between = vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
        # A candidate nearer to a chosen neighbour than to the node is reached through it.
        taken = np.zeros(candidates.shape, bool)
        for i in range(count):
            covered = (taken[:, :i] & (between[:, i, :i] > closeness[:, i, None])).any(axis=1)
            taken[:, i] = ~covered & (taken[:, :i].sum(axis=1) < LINKS)
        row, column = np.nonzero(taken)
        chosen[own[row], np.cumsum(taken, axis=1)[row, column] - 1] = candidates[row, column]
    # Links back, as far as there is room.
    source, slot = np.nonzero(chosen >= 0)
    target = chosen[source, slot]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    room = place < LINKS
    links = np.concatenate([chosen, np.full((n, LINKS), -1, np.int32)], axis=1)
    links[target[room], LINKS + place[room]] = source[room]
    links = np.sort(links, axis=1)
    links[:, 1:][links[:, 1:] == links[:, :-1]] = -1  # linked both ways
    return links


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _build(kind: str):
    """Graphs of shards whose vectors hold numbers of one numpy type."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "shard"):
            dimensions = rows["dimensions"][0].as_py()
            vectors = np.asarray(rows["embedding"].combine_chunks().flatten(), kind).reshape(-1, dimensions)
            unit, nodes, layers = _unit(vectors), np.arange(len(vectors)), []
            shuffled = np.random.default_rng(5).permutation(len(vectors))
            while len(nodes):
                layers.append({"nodes": nodes.astype(np.int32).tobytes(), "links": _link(unit[nodes]).tobytes()})
                nodes = np.sort(shuffled[:len(nodes) // LAYER_SHARE])
            yield pa.RecordBatch.from_pylist([{
                "shard": rows["shard"][0].as_py(), "dimensions": dimensions, "vectors": vectors.tobytes(),
                "ids": rows["ids"].to_pylist(), "layers": layers}], pa.schema([
                    ("shard", pa.int64()), ("dimensions", pa.int32()), ("vectors", pa.binary()),
                    ("ids", pa.list_(pa.list_(pa.int64()))),
                    ("layers", pa.list_(pa.struct([("nodes", pa.binary()), ("links", pa.binary())])))]))
    return run


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int) -> np.ndarray:
    """The nearest nodes that each query finds from its entries, nearest first (-1: none)."""
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for -1

    def look(nodes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.sort(nodes, axis=1)
        new = (nodes >= 0) & ~seen[rows[:, None], nodes]
        new[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
        seen[rows[:, None], nodes] = True
        row, column = np.nonzero(new)
        close = np.full(nodes.shape, -np.inf, np.float32)
        close[row, column] = np.einsum("nd,nd->n", queries[rows[row]], vectors[nodes[row, column]])
        return np.where(new, nodes, -1), close

    found = np.full((len(queries), breadth), -1, np.int64)
    close = np.full(found.shape, -np.inf, np.float32)
    opened = np.zeros(found.shape, bool)
    active = np.arange(len(queries))
    new, new_close = look(entries, active)
    while len(active):
        nodes, near = np.hstack([found[active], new]), np.hstack([close[active], new_close])
        marks = np.hstack([opened[active], np.zeros(new.shape, bool)])
        order = np.argsort(-near, axis=1, kind="stable")[:, :breadth]
        nodes, near, marks = (np.take_along_axis(x, order, 1) for x in (nodes, near, marks))
        waiting = ~marks & (nodes >= 0)
        step = np.argsort(~waiting, axis=1, kind="stable")[:, :OPENED]
        chosen = np.where(np.take_along_axis(waiting, step, 1), np.take_along_axis(nodes, step, 1), -1)
        np.put_along_axis(marks, step, True, 1)
        found[active], close[active], opened[active] = nodes, near, marks
        going = (chosen >= 0).any(axis=1)
        active, chosen = active[going], chosen[going]
        reached = np.where(chosen[:, :, None] >= 0, links[chosen], -1)
        new, new_close = look(reached.reshape(len(active), chosen.shape[1] * links.shape[1]), active)
    return found


def _search(k: int, breadth: int, kind: str):
    def run(graph: pa.Table, queries: pa.Table) -> pa.Table:
        results = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not graph.num_rows or not queries.num_rows:
            return results.empty_table()
        dimensions = graph["dimensions"][0].as_py()
        vectors = np.frombuffer(graph["vectors"][0].as_py(), kind).reshape(-1, dimensions)
        asked = np.asarray(queries["embedding"].combine_chunks().flatten(), kind).reshape(-1, dimensions)
        unit, targets = _unit(vectors), _unit(asked)
        entries = None
        for layer in reversed(graph["layers"][0].as_py()):
            nodes = np.frombuffer(layer["nodes"], np.int32)
            links = np.frombuffer(layer["links"], np.int32).reshape(len(nodes), -1)
            start = (np.zeros((len(asked), 1), np.int64) if entries is None
                     else np.where(entries < 0, -1, np.searchsorted(nodes, entries)))
            found = _walk(unit[nodes], links, targets, start, breadth)
            entries = np.where(found < 0, -1, nodes[found])
        # The query itself may be among the first, with all its copies in one node.
        best = entries[:, :k + 1]
        query, place = np.nonzero(best >= 0)
        node = best[query, place]
        a, b = asked[query].astype(np.float64), vectors[node].astype(np.float64)
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        ids = graph["ids"][0].as_py()
        members = [ids[i] for i in node.tolist()]
        count = [len(m) for m in members]
        return pa.table([
            queries["query_id"].combine_chunks().take(pa.array(np.repeat(query, count))),
            pa.array([i for m in members for i in m], pa.int64()), pa.array(np.repeat(score, count))], schema=results)
    return run


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    breadth: int = BREADTH, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` selects, by cosine:
    ``query_id, rank, vec_id, score``, ties to the smaller id.

    Every vector is indexed. Vectors that are null, empty, zero, or hold null or non-finite
    components take no part; vectors are compared only with those of equal length.
    Repeated rows count once. Graphs compare in single precision; scores are computed in
    double precision from the vectors as they are stored.
    """
    spark = vectors.sparkSession
    # Other element types fit into doubles.
    element, kind = ("float", "float32") if isinstance(
        vectors.schema[vector_col].dataType.elementType, T.FloatType) else ("double", "float64")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(finite & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{element}>").alias("embedding"),
        is_query.alias("is_query"))
    # Of equal vectors, the k + 1 smallest ids are enough: one may be the query's own.
    order = Window.partitionBy("embedding").orderBy("id")
    nodes = (rows.select("id", "embedding").distinct().withColumn("n", F.row_number().over(order))
             .filter(F.col("n") <= k + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("id")).alias("ids"))
             .withColumn("dimensions", F.size("embedding")))
    path = new_workspace(spark, "vector-search")
    nodes.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    shards = nodes.count() // shard_vectors + 1
    shard = (F.col("dimensions").cast("long") * shards + F.pmod(F.xxhash64("embedding"), F.lit(shards))).alias("shard")
    (nodes.select(shard, "dimensions", "embedding", "ids").repartition(F.col("shard")).sortWithinPartitions("shard")
     .mapInArrow(_build(kind), GRAPH).write.parquet(f"{path}/graphs"))
    graphs = spark.read.schema(GRAPH).parquet(f"{path}/graphs")

    queries = rows.filter("is_query").select(F.col("id").alias("query_id"), "embedding").distinct()
    blocks = queries.count() // QUERY_BLOCK + 1
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .select((F.size("embedding").cast("long") * shards + F.col("part")).alias("shard"), "block", "query_id", "embedding"))
    found = (graphs.select("*", every_block).groupBy("shard", "block")
             .cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(_search(k, breadth, kind), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.filter("query_id <> vec_id").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
