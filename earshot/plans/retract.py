"""Taking back a landing run that turned out to be wrong.

Afterwards the warehouse is as if the run had never landed: plays, albums, artists and
features that only it held are gone, and what it was merely first to land takes the values
of the next run that has it. Only keys that the run touches are worked out again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot import schemas
from earshot.operators.dimensions import kept_plays, link_features
from earshot.plans.load import QUARANTINE, RETRACTED, standing_runs
from earshot.plans.model import ListeningModel
from earshot.sources.warehouse import Warehouse

PLAY_KEY = list(schemas.PLAY_KEY)


def busiest_run(responses: DataFrame) -> int | None:
    """The landing run with most responses, the smallest on a tie."""
    first = responses.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").first()
    return first["batch_id"] if first else None


def correct_table(warehouse: Warehouse, name: str, touched: DataFrame, rebuilt: DataFrame,
                  dates: Sequence = ()) -> tuple[int, int]:
    """Give the stored rows with the keys ``touched`` the values of ``rebuilt``.

    ``dates`` are the partitions that hold those rows, in a table that has any; no other is
    read. Rows that ``rebuilt`` lacks are deleted. Returns the numbers of deleted and of changed
    rows. The time of insertion stays as stored.
    """
    keys, parts = list(warehouse.keys(name)), warehouse.partitions(name)
    names = warehouse.schema(name).names
    values = [c for c in names if c not in (*keys, *parts, "date_time_inserted")]
    stored = warehouse.in_partitions(name, dates)
    now = rebuilt.select(*keys, F.struct(*[F.col(c).cast(warehouse.schema(name)[c].dataType).alias(c)
                                               for c in values]).alias("now"))
    found = (stored.join(touched.select(*keys).distinct(), keys, "left_semi")
             .join(now.join(touched.select(*keys).distinct(), keys, "left_semi"), keys, "left"))
    differs = ~F.struct(*values).eqNullSafe(F.col("now"))
    wrong = found.where(differs).select(*keys, *parts, "now").checkpoint(eager=True)
    changed = wrong.where("now IS NOT NULL").count()
    removed = wrong.count() - changed
    if changed or removed:
        dates = [row[0] for row in wrong.select(*parts).distinct().collect()] if parts else []
        corrected = (warehouse.in_partitions(name, dates)
                     .join(wrong.select(*keys, "now", F.lit(True).alias("wrong")), keys, "left")
                     .where("wrong IS NULL OR now IS NOT NULL"))
        warehouse.replace(name, corrected.select(*[
            F.when(F.col("wrong"), F.col("now")[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
            for c in names]), dates)
    return removed, changed


def retract_batch(spark: SparkSession, warehouse: Warehouse, everything: ListeningModel, batch_id: int) -> DataFrame:
    """Take back run ``batch_id``; return ``table_name, rows_removed, rows_changed, rows_left``.

    ``everything`` is the model of all that has landed, the run included. The run is noted
    first, so that later loads leave it out. Running again corrects what a stopped run left, or nothing.
    """
    runs = Warehouse(spark, warehouse.root, {RETRACTED: (T.StructType().add("batch_id", "long"), ("batch_id",), ())})
    runs.create().insert_if_absent(RETRACTED, spark.createDataFrame([(batch_id,)], "batch_id bigint"))
    theirs, standing = F.col("batch_id") == batch_id, standing_runs(warehouse)
    rest = everything.where(standing)
    # The run's plays say what to compare in several tables, so their keys are read only once.
    items = (everything.items_for("plays").where(theirs).select(*PLAY_KEY, "play_date", "track_id")
             .checkpoint(eager=True))
    credits = everything.items_for("credits", timed=False).where(theirs).select(F.explode("artists.id").alias("artist_id"))
    tracks = (items.select(F.col("track_id").alias("feature_id"))
              .union(everything.features.where(theirs).select("id")).distinct())
    # A run holds plays of few dates, and only plays of those dates can need another landed item.
    dates = [row["play_date"] for row in items.select("play_date").distinct().collect()]
    in_dates = F.col("play_date").isin(dates)
    rest.__dict__["plays"] = (kept_plays(rest.items_for("plays").where(in_dates))
                              .drop("played_at", "played_utc").checkpoint(eager=True))
    for name in ("artist", "feature"):  # each is compared with its table and gives values to facts
        rest.__dict__[name] = rest.table(name).checkpoint(eager=True)
    done = {}
    done["feature"] = correct_table(warehouse, "feature", tracks, rest.feature)
    # Any other play changes only if the run held the first features of its track.
    first = (everything.features.where(standing | theirs).groupBy(F.col("id").alias("track_id"))
             .agg(F.min("batch_id").alias("batch_id")).where(theirs))
    relinked = (warehouse.read("song").join(first, "track_id", "left_semi")
                .select(*PLAY_KEY, "play_date", "track_id").checkpoint(eager=True))
    other_dates = [row["play_date"] for row in relinked.where(~in_dates).select("play_date").distinct().collect()]
    elsewhere = (warehouse.in_partitions("fact", other_dates).drop("feature_id", "loudness")
                 .join(relinked.where(~in_dates).drop("play_date"), PLAY_KEY))
    facts = rest.fact.unionByName(link_features(elsewhere, rest.feature).select(*schemas.FACT.names))
    plays = items.select(*PLAY_KEY).union(relinked.select(*PLAY_KEY))
    done["fact"] = correct_table(warehouse, "fact", plays, facts, dates + other_dates)
    done["song"] = correct_table(warehouse, "song", items, rest.song, dates)
    done["album"] = correct_table(warehouse, "album", everything.items_for("albums", timed=False).where(theirs)
                                  .select(F.col("album.id").alias("album_id")), rest.album)
    done["artist"] = correct_table(warehouse, "artist", credits, rest.artist)
    report = [(name, *done[name], warehouse.read(name).count()) for name in schemas.LOAD_ORDER]
    removed, left = warehouse.delete_where(QUARANTINE, theirs)
    return spark.createDataFrame([*report, (QUARANTINE, removed, 0, left)],
                                 "table_name string, rows_removed bigint, rows_changed bigint, rows_left bigint")
