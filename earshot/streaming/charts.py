"""Daily charts published once, as soon as a day is closed, from streamed responses.

Plays of a day keep landing for some time. The chart of a day closes with the first landing
run dated more than the grace period after it; plays that land later are left out. What a
micro-batch brings is stored before any chart is published, and both steps only add what is
absent, so a stopped stream continues from its checkpoint without loss or double counting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from earshot import schemas
from earshot.operators.dimensions import kept_plays
from earshot.operators.flatten import valid_items
from earshot.operators.quality import run_date
from earshot.operators.relational import top_k
from earshot.sources.warehouse import Warehouse
from earshot.streaming.ingest import landed_parts, read_landing_stream

COUNTED, CHARTS = "counted_plays", "charts"
CHART_TABLES = {
    COUNTED: (T.StructType().add("listener_id", "long").add("unique_identifier", "string")
              .add("track_name", "string").add("play_date", "date"), schemas.PLAY_KEY, ("play_date",)),
    CHARTS: (T.StructType().add("rank", "integer").add("track", "string").add("most_listened", "integer")
             .add("play_date", "date"), ("play_date", "rank"), ("play_date",)),
}
GRACE_DAYS = 7


def counted_plays(plays: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """The plays that landed in time for their day's chart."""
    in_time = run_date("batch_id") <= F.date_add("play_date", grace_days)
    return plays.where(in_time).select(*CHART_TABLES[COUNTED][0].names)


def daily_top_tracks(counted: DataFrame, k: int = 5) -> DataFrame:
    """``play_date, rank, track, most_listened``: each day's most played titles."""
    titles = (counted.groupBy("play_date", F.col("track_name").alias("track"))
              .agg(F.count("track_name").cast("int").alias("most_listened")))
    return top_k(titles, "most_listened", ["track"], k, ["play_date"]).select(
        "play_date", F.col("rank").cast("int"), "track", "most_listened")


class ChartPublisher:
    """The ``foreachBatch`` handler: store a micro-batch's plays, then publish closed days."""

    def __init__(self, tables: Warehouse, grace_days: int = GRACE_DAYS):
        self.tables = tables
        self.grace_days = grace_days

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.tables.insert_if_absent(COUNTED, counted_plays(kept_plays(valid_items(landed_parts(batch)["plays"])),
                                                            self.grace_days))
        latest = batch.agg(run_date(F.max("batch_id"))).first()[0]
        if latest is not None:
            self.publish(latest - dt.timedelta(days=self.grace_days))

    def publish(self, open_from: dt.date) -> None:
        """Add the charts of days before ``open_from`` that have none yet."""
        published = self.tables.read(CHARTS).select("play_date").distinct()
        closed = self.tables.read(COUNTED).where(F.col("play_date") < F.lit(open_from))
        waiting = [row[0] for row in closed.select("play_date").distinct()
                   .join(published, "play_date", "left_anti").collect()]
        if waiting:  # at most one entry for each day of the calendar
            self.tables.append(CHARTS, daily_top_tracks(closed.where(F.col("play_date").isin(waiting))))


def start_charts(spark: SparkSession, landing: str, tables: Warehouse, checkpoint: str,
                 grace_days: int = GRACE_DAYS, available_now: bool = True) -> StreamingQuery:
    """Start publishing charts from a landing folder, to which runs are added in order.

    ``tables`` is a warehouse of ``CHART_TABLES``; its table ``charts`` is the result.
    """
    writer = (read_landing_stream(spark, landing).writeStream.foreachBatch(ChartPublisher(tables, grace_days))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
