"""Continuous loading of landed responses, run by run, into the warehouse.

Landed responses arrive as files in a landing folder, one or more files per
landing run, oldest run first. A file-source stream reads them with the declared
schema, and each micro-batch is loaded by ``foreachBatch`` exactly as a batch
load would (insert-if-absent, parents before facts). The warehouse itself is the
stream's state: there is no watermark, so a play of any age is accepted, and a
play already stored is never stored again.

Restarts are safe. Spark replays an unfinished micro-batch with the same epoch
id; every table append only adds keys not yet stored, the per-epoch inserts log
is written once (before any append of that epoch), and the daily-hours table is
recomputed from stored plays for the dates a micro-batch touched.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from earshot import schemas
from earshot.functions import ms_to_hours
from earshot.operators.quality import quarantine_plays
from earshot.plans.load import QUARANTINE, prepare, standing_runs
from earshot.sources.warehouse import Warehouse, path_exists

INSERTS_LOG = "inserts_log"
DAILY_HOURS = "daily_hours"

INSERTS_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("epoch", T.LongType()),
])

DAILY_HOURS_SCHEMA = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("plays", T.LongType()),
    T.StructField("hours", T.DecimalType(38, 2)),
    T.StructField("play_date", T.DateType()),
])


def read_landing_stream(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """Landed responses as a stream of ``batch_id`` and ``file``, the path of their file.

    What a micro-batch holds is read by :func:`landed_parts`, once for each kind of table
    and with just the nested fields that it needs. A micro-batch takes all that has landed:
    which version of an album or artist is first is decided among the responses of a
    micro-batch, so the files of a run belong together.
    """
    run = T.StructType([schemas.PLAY_RESPONSES["batch_id"]])
    return (spark.readStream.schema(run).format(fmt).option("recursiveFileLookup", "true").load(landing)
            .select("batch_id", F.col("_metadata.file_path").alias("file")))


def landed_parts(batch: DataFrame, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The responses of a micro-batch, read for each of ``schemas.RESPONSE_PARTS``.

    Only the names of the micro-batch's files pass through the driver.
    """
    spark = batch.sparkSession
    files = [unquote(row["file"]) for row in batch.select("file").distinct().collect()]
    return {part: spark.read.schema(schema).format(fmt).load(files) if files else spark.createDataFrame([], schema)
            for part, schema in schemas.RESPONSE_PARTS.items()}


def daily_hours(song: DataFrame) -> DataFrame:
    """``listener_id, play_date, plays, hours`` per listener and local play date."""
    return (song.groupBy("listener_id", "play_date")
            .agg(F.count(F.lit(1)).alias("plays"),
                 ms_to_hours(F.sum("track_duration")).alias("hours")))


class StreamingLoad:
    """The ``foreachBatch`` handler that loads one micro-batch into a warehouse."""

    def __init__(self, warehouse: Warehouse, profiles: DataFrame, features: DataFrame,
                 keep_daily_hours: bool = True, stream: str = "stream", fmt: str = "parquet"):
        self.warehouse = warehouse
        self.fmt = fmt
        # Epochs are counted from 0 for each checkpoint folder, so each logs apart.
        self.stream = hashlib.sha256(stream.encode()).hexdigest()[:16]
        self.profiles = profiles
        self.features = features
        self.keep_daily_hours = keep_daily_hours

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def log_path(self) -> str:
        return self.warehouse.path(INSERTS_LOG)

    def daily_path(self) -> str:
        return self.warehouse.path(DAILY_HOURS)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        standing = standing_runs(self.warehouse)
        parts = {name: part.where(standing) for name, part in landed_parts(batch, self.fmt).items()}
        unloadable = quarantine_plays(parts["names"])
        model = prepare(parts["plays"], self.profiles, self.features.where(standing), parts=parts)
        if model.plays.isEmpty():
            self.warehouse.append_absent(QUARANTINE, unloadable)
            return
        # The fact takes genres and loudness from the artist and feature builds, so these
        # are made once for both.
        built = {}
        for name in ("artist", "feature"):
            built[name] = model.table_with_landing_run(name).checkpoint(eager=True)
            model.__dict__[name] = built[name].drop("batch_id")
        pending = {}
        for name in schemas.LOAD_ORDER:
            offered = built[name] if name in built else model.table_with_landing_run(name)
            new = self.warehouse.new_rows_with(name, offered, ("batch_id",))
            pending[name] = new.checkpoint(eager=True)
        logged = self._log_once(epoch_id, pending)
        self.warehouse.append_absent(QUARANTINE, unloadable)
        for name in schemas.LOAD_ORDER:
            # Pending rows were checked against the tables before any append of this
            # attempt, and no table's key check depends on another table, so they
            # are appended as they are. A replayed epoch recomputes them afresh.
            has_rows = logged.get(name, 0) > 0 if logged is not None \
                else not pending[name].isEmpty()
            if has_rows:
                self.warehouse.append(name, pending[name].drop("batch_id"))
        if self.keep_daily_hours:
            self._refresh_daily_hours(model.plays)

    def _log_once(self, epoch_id: int, pending: dict[str, DataFrame]) -> dict | None:
        """Write the epoch's rows per (landing run, table) unless already written.

        Returns the rows per table when this call wrote the log, else None (a
        replayed epoch keeps the counts of its first attempt). A write that was stopped
        lacks its success marker and is done again; no table has rows of it yet.
        """
        target = f"{self.log_path()}/stream={self.stream}/epoch={epoch_id}"
        if path_exists(self.spark, f"{target}/_SUCCESS"):
            return None
        counts = None
        for name, rows in pending.items():
            part = (rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
                    .withColumn("table_name", F.lit(name)))
            counts = part if counts is None else counts.unionByName(part)
        counts.select("batch_id", "table_name", "rows").coalesce(1).write.mode("overwrite").parquet(target)
        written = self.spark.read.parquet(target).groupBy("table_name").agg(F.sum("rows"))
        return {name: total for name, total in written.collect()}

    def _refresh_daily_hours(self, plays: DataFrame) -> None:
        """Recompute the daily totals of every date the micro-batch has plays on.

        Using all of the micro-batch's dates, not only those of new rows, keeps a
        replayed epoch correct even if its song rows were stored before a stop.
        The dates are bounded by the calendar, so collecting them is cheap.
        """
        dates = [r[0] for r in plays.select("play_date").distinct().collect()]
        if not dates:
            return
        song = self.warehouse.read("song").where(F.col("play_date").isin(dates))
        (daily_hours(song).select(*DAILY_HOURS_SCHEMA.names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("play_date").parquet(self.daily_path()))


def start_ingest(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                 profiles: DataFrame, features: DataFrame, available_now: bool = True,
                 keep_daily_hours: bool = True) -> StreamingQuery:
    """Start the stream from ``landing`` into ``warehouse``.

    With ``available_now`` the query processes what has landed and stops; run it
    on a schedule, or pass False to keep it running.
    """
    stream = read_landing_stream(spark, landing)
    handler = StreamingLoad(warehouse, profiles, features, keep_daily_hours, checkpoint)
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_inserts_log(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``batch_id, table_name, rows`` added per landing run and table (rows > 0)."""
    path = warehouse.path(INSERTS_LOG)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch_id bigint, table_name string, rows bigint")
    return (spark.read.schema(INSERTS_LOG_SCHEMA).parquet(path)
            .groupBy("batch_id", "table_name").agg(F.sum("rows").alias("rows"))
            .where(F.col("rows") > 0))


def read_daily_hours(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``listener_id, play_date, plays, hours`` as maintained by the stream."""
    path = warehouse.path(DAILY_HOURS)
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "listener_id bigint, play_date date, plays bigint, hours decimal(38,2)")
    return (spark.read.schema(DAILY_HOURS_SCHEMA).parquet(path)
            .select("listener_id", "play_date", "plays", "hours"))
