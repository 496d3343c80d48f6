"""Erasing one listener on request from everything that is stored about plays.

Landed responses and the outbox of reports are tables of their own here, each in a
:class:`~earshot.sources.warehouse.Warehouse` and partitioned by landing run and report
date, so that erasing only writes those runs and dates again that hold the listener.
Albums, artists and features name no listener and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.plans.load import QUARANTINE
from earshot.plans.weekly import OUTBOX_COLUMNS
from earshot.sources.warehouse import Warehouse

RESPONSES, OUTBOX = "play_responses", "outbox"
#: Tables that the warehouse itself does not hold.
PERSONAL_TABLES = {
    RESPONSES: (schemas.PLAY_RESPONSES, ("listener_id", "fetched_at"), ("batch_id",)),
    OUTBOX: (OUTBOX_COLUMNS, ("listener_id", "as_of"), ("as_of",)),
}


def open_personal_tables(spark: SparkSession, root: str) -> Warehouse:
    """The landed responses and the outbox under ``root``, created where absent."""
    return Warehouse(spark, root, PERSONAL_TABLES).create()


def busiest_listener(responses: DataFrame) -> int | None:
    """The listener with most landed responses, the smallest id on a tie."""
    first = responses.groupBy("listener_id").count().orderBy(F.desc("count"), "listener_id").first()
    return first["listener_id"] if first else None


def erase_listener(spark: SparkSession, warehouse: Warehouse, personal: Warehouse,
                   listener_id: int) -> DataFrame:
    """Erase the listener from the stored files; return ``table_name, rows_removed, rows_left``.

    Responses go first: a load that runs before the rest is erased can't bring the
    listener back. Running again removes what a stopped run left, or nothing.
    """
    theirs = F.col("listener_id") == listener_id
    counts = [("responses", *personal.delete_where(RESPONSES, theirs))]
    for name in ("song", "fact", QUARANTINE):
        counts.append((name, *warehouse.delete_where(name, theirs)))
    personal.delete_where(OUTBOX, theirs)
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_left bigint")
