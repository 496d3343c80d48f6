"""A warehouse of Parquet tables under one root folder.

``song`` and ``fact`` are partitioned by ``play_date`` (the local play date), so
weekly reads and load-time key checks only open the dates they need. Plain
Parquet has no transactions or key constraints, so loads append only rows whose
key is not yet stored (insert-if-absent) and never update a stored row; with one
writer per table, a load can simply be re-run after a failure.

Maintenance jobs do change stored rows. They replace whole partitions (or a whole
table without partitions): the new rows are first written in full beside the tables,
then over the old ones, and a replacement that was stopped is completed when the
warehouse is next opened. No one else may write or read the table meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot import schemas
from earshot.session import checkpoint_root


def conform_to_table(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The batch's columns in the table's order and types, matched by name.

    Missing or unexpected columns raise instead of being filled or dropped.
    """
    have, want = set(batch.columns), set(schema.names)
    if have != want:
        raise ValueError(f"columns differ from the table: missing {sorted(want - have)}, "
                         f"unexpected {sorted(have - want)}")
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def partition_folders(stored: DataFrame) -> set[str]:
    """The folders (``column=value``) of a partitioned table's files, without reading any."""
    return {file.rsplit("/", 2)[1] for file in stored.inputFiles()}


def as_stored(rows: DataFrame) -> DataFrame:
    """For :meth:`Warehouse.replace`: rows stay in as many files as they are read from."""
    return rows


class Warehouse:
    """The five listening tables (and any extra tables) stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 tables: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(schemas.WAREHOUSE_TABLES if tables is None else tables)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        return self.tables[name][0]

    def keys(self, name: str) -> tuple[str, ...]:
        return tuple(self.tables[name][1])

    def partitions(self, name: str) -> tuple[str, ...]:
        return tuple(self.tables[name][2])

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create(self) -> "Warehouse":
        """Create every table that does not exist yet, empty, with its schema."""
        for name in self.tables:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], self.schema(name))
                (empty.write.mode("errorifexists").partitionBy(*self.partitions(name))
                 .parquet(self.path(name)))
            else:
                self.finish_replacement(name)
        return self

    def register(self, namespace: str) -> list[str]:
        """Declare the stored tables in Spark's catalog under ``namespace``.

        Tables are external (their files stay where they are) and partitioned
        tables have their existing partitions recovered, so SQL users can query
        ``namespace.song`` and friends. Returns the qualified table names.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        names = []
        for name in self.tables:
            if not self.exists(name):
                continue
            qualified = f"{namespace}.{name}"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                for f in self.schema(name))
            parts = self.partitions(name)
            partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet"
                           f"{partitioned} LOCATION '{self.path(name)}'")
            if parts:
                self.spark.catalog.recoverPartitions(qualified)
            names.append(qualified)
        return names

    def read(self, name: str) -> DataFrame:
        """A stored table, read with its declared schema (empty if not created)."""
        schema = self.schema(name)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows; partitioned tables get few, evenly sized files per partition.

        The ``rebalance`` hint lets adaptive execution group each partition's rows
        into few tasks, splitting a partition that is too big (a very busy day)
        and merging small ones, instead of every task writing a small file into
        every partition it touches.
        """
        rows = conform_to_table(rows, self.schema(name))
        parts = self.partitions(name)
        if parts:
            rows = rows.hint("rebalance", *parts)
        rows.write.mode("append").partitionBy(*parts).parquet(self.path(name))

    def stored_keys(self, name: str, batch: DataFrame) -> DataFrame:
        """Stored keys that rows of ``batch`` could collide with.

        For a partitioned table only the partitions present in the batch are
        read. The batch's partition values are bounded by the calendar (one per
        local play date), so collecting them to build a static partition filter is
        safe at any data size.
        """
        keys, parts = list(self.keys(name)), list(self.partitions(name))
        stored = self.read(name)
        if parts:
            values = [tuple(r) for r in batch.select(*parts).distinct().collect()]
            if not values:
                return stored.select(*keys).limit(0)
            if len(parts) == 1:
                stored = stored.where(F.col(parts[0]).isin([v[0] for v in values]))
            else:
                stored = stored.where(F.struct(*parts).isin([F.struct(*map(F.lit, v))
                                                             for v in values]))
        return stored.select(*keys)

    def new_rows(self, name: str, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` whose key is not stored yet (insert-if-absent)."""
        batch = conform_to_table(batch, self.schema(name))
        keys = list(self.keys(name))
        return (batch.join(self.stored_keys(name, batch), keys, "left_anti")
                .select(*self.schema(name).names))

    def new_rows_with(self, name: str, batch: DataFrame,
                      extra: Sequence[str] = ()) -> DataFrame:
        """As :meth:`new_rows`, keeping the ``extra`` columns of ``batch``."""
        schema = self.schema(name)
        typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema],
                             *[c for c in extra if c not in schema.names])
        return typed.join(self.stored_keys(name, typed), list(self.keys(name)), "left_anti")

    def append_absent(self, name: str, batch: DataFrame) -> None:
        """Append the batch rows whose key is not stored, in one write job.

        The key check and the write run in the same job, and the job's files only
        become visible when it commits, so a retried task sees the same stored
        keys. Use :meth:`insert_if_absent` when the new rows themselves are needed.
        """
        self.append(name, self.new_rows(name, batch))

    def append_and_count(self, name: str, batch: DataFrame) -> int:
        """As :meth:`append_absent`; return how many rows that added.

        Stored rows are counted before and after, which only opens the files' footers.
        """
        before = self.read(name).count()
        self.append_absent(name, batch)
        return self.read(name).count() - before

    def insert_if_absent(self, name: str, batch: DataFrame,
                         extra: Sequence[str] = ()) -> tuple[int, DataFrame]:
        """Append the batch rows whose key is not stored; return (count, rows).

        The new rows are checkpointed to the shared checkpoint folder before the
        append, so counting and writing read the same rows even if an executor
        is lost, and the key check is never re-evaluated against the table it
        has just written to. ``extra`` columns of ``batch`` (such as the landing
        run) are kept on the returned rows but not stored.
        """
        checkpoint_root(self.spark)
        schema = self.schema(name)
        names = schema.names
        extra = [c for c in extra if c not in names]
        typed = conform_to_table(batch.select(*names), schema)
        if extra:
            typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                   for f in schema], *extra)
        stored = self.stored_keys(name, typed)
        new = (typed.join(stored, list(self.keys(name)), "left_anti")
               .select(*names, *extra)
               .checkpoint(eager=True))
        count = new.count()
        if count:
            self.append(name, new.select(*names))
        return count, new

    # --- replacing stored rows ----------------------------------------------------

    def staged_path(self, name: str) -> str:
        """Where a replacement keeps its rows until they are in their table."""
        return f"{self.root}/_pending/{name}/rows"

    def _pending(self, name: str) -> tuple[str, str]:
        """The staged rows and the list of partitions that they replace."""
        return self.staged_path(name), f"{self.root}/_pending/{name}/partitions"

    def in_partitions(self, name: str, values: Sequence) -> DataFrame:
        """The stored rows of some partitions; of the whole table if it has none."""
        stored, parts = self.read(name), self.partitions(name)
        return stored.where(F.col(parts[0]).isin(list(values))) if parts else stored

    def replace(self, name: str, rows: DataFrame, values: Sequence = (),
                arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Put ``rows`` in place of all that the partitions ``values`` hold.

        ``rows`` may be read from the table itself. Tables without partitions are replaced
        whole. ``arrange`` may deal the written rows out to files; by default each partition
        gets few, evenly sized ones. With :func:`as_stored` each partition is written apart.
        """
        staged, partitions = self._pending(name)
        self.finish_replacement(name)
        column = self.partitions(name)
        rows = conform_to_table(rows, self.schema(name))
        if column and arrange is as_stored:
            self._write(rows.limit(0), name, staged)  # a stopped job may have left other partitions
            self._write_apart(rows, name, staged, [value for value in values if value is not None])
        else:
            self._write(rows, name, staged)
        folders = [(f"{column[0]}={value}",) for value in values] if column else [("",)]
        # Written last, as one file: from here on the replacement is bound to happen.
        self.spark.createDataFrame(folders, "folder string").coalesce(1).write.mode("overwrite").parquet(partitions)
        self.finish_replacement(name, arrange)

    def _write_apart(self, rows: DataFrame, name: str, path: str, values: Iterable) -> None:
        """Write each of some partitions by a job of its own, straight into its folder.

        One job for all would sort each task's rows by partition, and rows as wide as landed
        responses then spill. This way a task holds no more than the file that it writes.
        """
        column, = self.partitions(name)

        def write(value) -> None:
            (rows.where(F.col(column) == F.lit(value)).drop(column)
             .write.mode("overwrite").parquet(f"{path}/{column}={value}"))
        # A small partition is one task, so there are as many jobs at once as cores.
        with ThreadPoolExecutor(min(64, self.spark.sparkContext.defaultParallelism)) as pool:
            list(pool.map(write, values))

    def _write(self, rows: DataFrame, name: str, path: str, mode: str = "static") -> None:
        """Write over the table at ``path``, or with mode "dynamic" or "apart" over the rows' partitions."""
        if mode == "apart":
            values = [folder.partition("=")[2] for folder in sorted(partition_folders(rows))]
            self._write_apart(rows, name, path, values)
            return
        (rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy(*self.partitions(name)).parquet(path))

    def finish_replacement(self, name: str,
                           arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Complete a replacement whose rows are all written; nothing happens without one."""
        staged, partitions = self._pending(name)
        if not path_exists(self.spark, partitions):
            return
        listed = self.spark.read.schema("folder string").parquet(partitions)
        folders = {row["folder"] for row in listed.collect()}
        if not folders:
            return
        schema, parts = self.schema(name), self.partitions(name)
        rows = self.spark.read.schema(schema).parquet(staged)
        arranged = arrange(rows) if arrange else rows.hint("rebalance", *parts) if parts else rows
        mode = "static" if not parts else "apart" if arrange is as_stored else "dynamic"
        self._write(arranged.select(*schema.names), name, self.path(name), mode)
        if parts:  # partitions that keep no row are not touched by that write, unless written apart
            filled = partition_folders(rows) if mode == "apart" else {
                f"{parts[0]}={row[0]}" for row in rows.select(*parts).distinct().collect()}
            stored = T.StructType([field for field in schema if field.name not in parts])
            none = self.spark.createDataFrame([], stored).coalesce(1)
            with ThreadPoolExecutor(8) as pool:
                list(pool.map(lambda folder: none.write.mode("overwrite").parquet(f"{self.path(name)}/{folder}"),
                              sorted(folders - filled)))
        listed.limit(0).coalesce(1).write.mode("overwrite").parquet(partitions)
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(staged)

    def delete_where(self, name: str, condition) -> tuple[int, int]:
        """Delete the rows that meet ``condition`` from the stored files.

        Only partitions that hold such rows are written again. Returns how many rows were
        deleted and how many are left.
        """
        doomed, parts = F.coalesce(condition, F.lit(False)), list(self.partitions(name))
        counts = (self.read(name).groupBy(*parts)
                  .agg(F.count(F.lit(1)).alias("total"), F.count_if(doomed).alias("hit")).collect())
        removed = sum(row["hit"] for row in counts)
        if removed:
            values = [row[0] for row in counts if row["hit"]]
            # The rows stay in as many files as before, so none has to be moved to another task.
            self.replace(name, self.in_partitions(name, values).where(~doomed), values, as_stored)
        return removed, sum(row["total"] for row in counts) - removed
