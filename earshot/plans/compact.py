"""Merging the many small files that frequent loads leave in the warehouse.

Loads append at least one file to every play date they touch. This job finds the folders
that hold several small files and writes each of them again as few large ones, dealing
rows out to files by the folder's size. No row changes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.sources.warehouse import Warehouse

TARGET_BYTES = 128 << 20


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """``folder, bytes`` of every Parquet file under ``path``; no file is opened."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path).select("path", "length"))
    return files.select(F.regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("folder"),
                        F.col("length").alias("bytes"))


def files_for(total_bytes: int, target_bytes: int) -> int:
    """How many equal files hold ``total_bytes``: each of 0.75 to 1.5 times the target size,
    or one smaller file."""
    return max(1, math.ceil(total_bytes / (1.5 * target_bytes)))


def compact_table(warehouse: Warehouse, name: str, target_bytes: int = TARGET_BYTES) -> None:
    """Write the folders of a table again that hold two or more files under half the target size."""
    spark, parts = warehouse.spark, warehouse.partitions(name)
    small = F.count_if(F.col("bytes") < target_bytes / 2)
    crowded = [row["folder"] for row in data_files(spark, warehouse.path(name)).groupBy("folder")
               .agg(small.alias("small")).where("small > 1").collect()]
    if not crowded:
        return
    column = warehouse.schema(name)[parts[0]].dataType if parts else None
    values = [folder.split("=", 1)[1] for folder in crowded] if parts else []
    if parts:  # as typed values, one per play date
        values = [row[0] for row in spark.createDataFrame([(v,) for v in values], "v string")
                  .select(F.col("v").cast(column)).collect()]

    def few_files(rows: DataFrame) -> DataFrame:
        """Rows with the number of the file they go to; sizes are those of the rows as just written."""
        staged = warehouse.staged_path(name)
        sizes = dict(data_files(spark, staged).groupBy("folder").agg(F.sum("bytes")).collect())
        plan, first = [], 0
        for folder, total in sorted(sizes.items()):
            count = files_for(total, target_bytes)
            plan.append((folder, first, count))
            first += count
        if not parts:
            return rows.repartition(max(first, 1))
        places = spark.createDataFrame([(f.split("=", 1)[1], a, n) for f, a, n in plan],
                                       "place string, first_file int, files int")
        places = places.select(F.col("place").cast(column).alias(parts[0]), "first_file", "files")
        file = F.col("first_file") + F.pmod(F.xxhash64(*warehouse.keys(name)), F.col("files")).cast("int")
        return rows.join(F.broadcast(places), list(parts)).repartitionById(max(first, 1), file)

    warehouse.replace(name, warehouse.in_partitions(name, values), values, few_files)


def compact_warehouse(spark: SparkSession, warehouse: Warehouse,
                      target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the five listening tables; return ``table_name, rows, files_before, files_after``.

    Stopped at any point, a further run leaves every row exactly once; a warehouse without
    crowded folders is left alone. The play dates of a table (at most one folder a day) pass
    through the driver, rows never do.
    """
    report = []
    for name in schemas.LOAD_ORDER:
        warehouse.finish_replacement(name)
        before = data_files(spark, warehouse.path(name)).count()
        compact_table(warehouse, name, target_bytes)
        report.append((name, warehouse.read(name).count(), before, data_files(spark, warehouse.path(name)).count()))
    return spark.createDataFrame(report, "table_name string, rows bigint, files_before bigint, files_after bigint")
