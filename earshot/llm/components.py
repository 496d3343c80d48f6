"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.joins import join_counted
from earshot.session import new_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``a, b`` edges.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the smallest node near it. Minima are taken before rows
    move, and the rows of a node with very many neighbours are dealt to several tasks.
    """
    spark = edges.sparkSession
    path = new_workspace(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    def with_nearest(pairs: DataFrame, name: str) -> DataFrame:
        """``a, b, low`` with the smallest of ``a`` and all its ``b``."""
        nearest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n"))
        return join_counted(pairs, stored(nearest, name), ["a"], "n", ["b"]).select("a", "b", "low")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # From here on a > b in every edge.
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links = stored(links, "links-0")
    before = state(links)
    for step in count(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_nearest(both, f"nearest-{step}").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger, f"larger-{step}")
        smaller = with_nearest(larger, f"smallest-{step}")
        links = stored(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(smaller.select("a", F.col("low").alias("b")))
                       .filter("a <> b").distinct(), f"links-{step}")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
