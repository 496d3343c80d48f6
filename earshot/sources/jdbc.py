"""Copying the warehouse tables into a relational database over JDBC.

The original warehouse lived in a relational database; this export keeps such a
copy up to date. Each table receives only the rows whose key it does not hold
yet (facts by play key), so exporting again adds nothing. Any database with a
JDBC driver on Spark's class path works; writes are spread over the table's
partitions, each task holding its own connection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.sources.warehouse import Warehouse


#: How databases say that a table is missing: SQL states, then wordings.
MISSING_TABLE = ("42p01", "42s02", "does not exist", "doesn't exist", "no such table",
                 "invalid object name", "not found")


def _read(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    return spark.read.jdbc(url, f"({query}) exported", properties=properties)


def table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    """Whether the database knows ``table``.

    Only an error that says so counts as a missing table. Any other, such as a lost
    connection, is raised: taking it for one would export every row again.
    """
    try:
        _read(spark, url, f"SELECT * FROM {table} WHERE 1 = 0", properties).schema
        return True
    except Exception as error:
        if any(sign in str(error).lower() for sign in MISSING_TABLE):
            return False
        raise


def export_table(warehouse: Warehouse, name: str, url: str, properties: dict,
                 target: str | None = None, write_partitions: int | None = None) -> int:
    """Append the stored rows of ``name`` whose key the database table lacks."""
    spark = warehouse.spark
    target = target or name
    rows = warehouse.read(name)
    keys = list(warehouse.keys(name))
    if table_exists(spark, url, target, properties):
        stored = _read(spark, url, f"SELECT {', '.join(keys)} FROM {target}", properties)
        rows = rows.join(stored, keys, "left_anti").select(*warehouse.schema(name).names)
    if write_partitions:
        rows = rows.repartition(write_partitions)
    rows.write.jdbc(url, target, mode="append", properties=properties)
    return _read(spark, url, f"SELECT count(*) AS n FROM {target}", properties).first()[0]


def export_to_database(warehouse: Warehouse, url: str, properties: dict,
                       tables: Sequence[str] = schemas.LOAD_ORDER) -> DataFrame:
    """Export the tables (parents before facts); return ``table_name, rows`` read back."""
    counts = [(name, export_table(warehouse, name, url, properties)) for name in tables]
    return warehouse.spark.createDataFrame(counts, "table_name string, rows bigint")
