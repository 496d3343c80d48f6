"""Generic relational building blocks: keep-first, top-k, trailing window, anti-join."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.values import as_date


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order``.

    Written as an aggregate (the least of each key's rows) rather than a ``row_number`` window, so each
    map task already reduces repeated keys before the shuffle and no key's rows
    ever have to be sorted together in one task. Rows that are equal in ``order`` are told
    apart by their values.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    kept = F.min(F.struct(*order, *[c for c in columns if c not in order])).alias("_kept")
    return df.groupBy(*keys).agg(kept).select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in columns])


def top_k(df: DataFrame, measure: str, labels: Sequence[str], k: int | None,
          by: Sequence[str] = ()) -> DataFrame:
    """Rank rows by ``measure`` descending, then ``labels`` ascending (nulls last).

    Adds a 1-based ``rank`` and keeps the first ``k`` (all when ``k`` is None).
    With ``by``, ranking is per group: Spark plans the ``rank <= k`` filter as a
    window group limit, which trims each group inside every map task before the
    shuffle. Without ``by``, a distributed take-ordered keeps ``k`` rows before the
    final single-partition numbering; an overall ranking without a limit is only
    used for inputs of bounded size (the eleven decade labels).
    """
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in labels]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("rank", F.row_number().over(w))
        return ranked.where(F.col("rank") <= k) if k is not None else ranked
    limited = df.orderBy(*order).limit(k) if k is not None else df
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def window_start(as_of, days: int = 7) -> Column:
    """Midnight (zone-less) of ``as_of`` minus ``days``: the trailing-window cutoff."""
    day = F.lit(as_date(as_of)) if not isinstance(as_of, Column) else as_of
    return F.date_sub(day, days).cast("timestamp_ntz")


def in_trailing_window(ts: str | Column, as_of, days: int = 7,
                       until: dt.datetime | str | None = None) -> Column:
    """Strictly after midnight of ``as_of - days``; before ``until`` when given.

    There is deliberately no other upper bound: a play later than ``as_of`` still
    counts, as the weekly metrics always have.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = ts > window_start(as_of, days)
    if until is not None:
        cond = cond & (ts < F.lit(until).cast("timestamp_ntz"))
    return cond


def new_rows(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``stored`` (a left anti-join)."""
    return batch.join(stored.select(*keys), list(keys), "left_anti").select(*batch.columns)
