"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import Row


def canonical(value):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 7)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(timespec="microseconds")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:limit]}")
