"""The weekly scheduled job: load the landed data, then write every report to an outbox.

The outbox is a Parquet table partitioned by report date. Running the job again
for the same date replaces that date's messages (dynamic partition overwrite)
and leaves other dates untouched. Sending the messages is left to whatever
reads the outbox.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.functions import as_date
from earshot.operators import metrics
from earshot.plans.load import etl_load
from earshot.plans.report import render_messages, weekly_report
from earshot.plans.sql_functions import register_metric_functions
from earshot.sources.warehouse import Warehouse

OUTBOX_COLUMNS = (T.StructType().add("listener_id", "long").add("subject", "string").add("text", "string")
                  .add("html", "string").add("as_of", "date"))


def week_partitions(df: DataFrame, as_of, until=None, days: int = 7) -> DataFrame:
    """Rows of the ``play_date`` partitions a trailing-week window can touch.

    A play strictly after midnight of ``as_of - days`` has a local date on or
    after that day, so this partition filter only drops rows the window would
    drop anyway, and the Parquet scan opens one week of partitions.
    """
    day = as_date(as_of)
    cond = F.col("play_date") >= F.lit(day - dt.timedelta(days=days))
    if until is not None:
        cond = cond & (F.col("play_date") <= F.to_date(F.lit(until).cast("timestamp_ntz")))
    return df.where(cond)


def week_tables(warehouse: Warehouse, as_of, until=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(song, plays_with_artist, track_decades)`` of the stored week, pruned by date."""
    song = week_partitions(warehouse.read("song"), as_of, until)
    fact = week_partitions(warehouse.read("fact"), as_of, until)
    artist, album = warehouse.read("artist"), warehouse.read("album")
    return (song, metrics.plays_with_artist(fact, song, artist),
            metrics.track_decades(fact, album, song))


def report_from_warehouse(warehouse: Warehouse, as_of, until=None) -> DataFrame:
    """The weekly report computed from the stored tables.

    Song and fact are read only for the week's play dates; every listener with
    any stored play still gets a report row.
    """
    song, pwa, decades = week_tables(warehouse, as_of, until)
    listeners = warehouse.read("song").select("listener_id")
    return weekly_report(song, pwa, decades, as_of, until, listeners=listeners)


def register_warehouse_functions(spark: SparkSession, warehouse: Warehouse, as_of) -> list[str]:
    """Register the five metric table functions over the stored week."""
    song, pwa, decades = week_tables(warehouse, as_of)
    return register_metric_functions(spark, song, pwa, decades, as_of)


def write_outbox(rows: DataFrame, outbox: str) -> None:
    """Replace the outbox partitions of the report dates present in ``rows``."""
    (rows.select("listener_id", "subject", "text", "html", "as_of")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(outbox))


def read_outbox(spark: SparkSession, outbox: str, as_of=None) -> DataFrame:
    rows = spark.read.schema(OUTBOX_COLUMNS).parquet(outbox)
    if as_of is not None:
        rows = rows.where(F.col("as_of") == F.lit(as_date(as_of)))
    return rows.select("listener_id", "as_of", "subject", "text", "html")


def weekly_email_run(spark: SparkSession, warehouse: Warehouse, outbox: str,
                     responses: DataFrame, profiles: DataFrame, features: DataFrame,
                     as_of, searches: DataFrame | None = None,
                     parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load, then report on the loaded warehouse; return the outbox rows of ``as_of``.

    The load finishes (its writes are committed) before the report reads the
    stored tables. ``parts`` spares the load the nested fields it doesn't need.
    """
    etl_load(spark, warehouse, responses, profiles, features, searches, parts=parts)
    write_outbox(render_messages(report_from_warehouse(warehouse, as_of), as_of), outbox)
    return read_outbox(spark, outbox, as_of)
