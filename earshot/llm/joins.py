"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A join splits keys that hold more than this part of the rows counted, and more than so many.
LARGEST_SHARE = 1 / 500
LEAST_SPLIT = 10_000


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], count_col: str,
                 spread: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` (``how``: inner or left) with ``counted``, a stored table that holds each
    key once and in ``count_col`` how many of the rows have it.

    Frequent keys are spread over several tasks by the rows' ``spread`` columns. Since
    each holds more than ``LARGEST_SHARE`` of the rows counted, they are few enough to broadcast.
    """
    total, largest = counted.agg(F.sum(count_col), F.max(count_col)).first()
    limit = max(LEAST_SPLIT, (total or 0) * LARGEST_SHARE)
    if (largest or 0) <= limit:
        return rows.join(counted, keys, how)
    parts = F.ceil(F.col(count_col) / limit)
    frequent = counted.select(*keys, parts.alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64(*spread), F.coalesce("parts", F.lit(1).cast("long"))).alias("part")
    return (rows.join(F.broadcast(frequent), keys, "left").select(*rows.columns, part)
            .join(counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))),
                  [*keys, "part"], how)
            .drop("part"))
