"""Filling in audio features that landed only after the plays that need them.

A load links a play to its track's audio features if their record has landed by then.
Loads never update, so a record that lands later leaves the stored play without features
for good. This job fills those links in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators.dimensions import build_feature
from earshot.sources.warehouse import Warehouse

PLAY_KEY = list(schemas.PLAY_KEY)


def late_links(song: DataFrame, fact: DataFrame, items: DataFrame, feature: DataFrame,
               features: DataFrame) -> DataFrame:
    """The links that stored facts lack although their track has features by now.

    One row per play: its key and date, ``feature_id``, ``loudness``, and the landing runs
    of the play and of the track's first feature record. ``items`` are valid landed items
    (:func:`earshot.operators.flatten.valid_items`), ``feature`` is the feature table of all
    landed records ``features``.
    """
    landed = (features.groupBy(F.col("id").alias("feature_id"))
              .agg(F.min("batch_id").alias("feature_batch_id")))
    known = feature.select("feature_id", "loudness").join(landed, "feature_id")
    unlinked = fact.where(F.col("feature_id").isNull()).select(*PLAY_KEY, "play_date")
    lacking = (song.select(*PLAY_KEY, "play_date", F.col("track_id").alias("feature_id"))
               .join(unlinked, [*PLAY_KEY, "play_date"], "left_semi").join(known, "feature_id"))
    # The kept item of a play is its first landed one.
    loaded = items.groupBy(*PLAY_KEY).agg(F.min("batch_id").alias("loaded_batch_id"))
    return (lacking.join(loaded, PLAY_KEY, "left")
            .select(*PLAY_KEY, "feature_id", "loudness", "loaded_batch_id", "feature_batch_id", "play_date"))


def repair_late_features(warehouse: Warehouse, items: DataFrame, features: DataFrame) -> DataFrame:
    """Store missing feature rows, link the facts that waited for them, and list those.

    Features are stored before the facts that name them. Only play dates with a fact to
    repair are written again, and all other facts keep their values. Stopped at any point,
    the job is completed by running it again; a run with nothing to repair writes nothing.
    """
    song, fact = warehouse.read("song"), warehouse.read("fact")
    feature = build_feature(song.select("track_id"), features)
    found = late_links(song, fact, items, feature, features).checkpoint(eager=True)
    warehouse.insert_if_absent("feature", feature)
    dates = [row["play_date"] for row in found.select("play_date").distinct().collect()]
    if dates:
        links = found.select(*PLAY_KEY, F.col("feature_id").alias("late_id"), F.col("loudness").alias("late_loudness"))
        late = F.col("late_id").isNotNull()
        repaired = (warehouse.in_partitions("fact", dates).join(links, PLAY_KEY, "left")
                    .withColumn("feature_id", F.when(late, F.col("late_id")).otherwise(F.col("feature_id")))
                    .withColumn("loudness", F.when(late, F.col("late_loudness")).otherwise(F.col("loudness"))))
        warehouse.replace("fact", repaired.drop("late_id", "late_loudness"), dates)
    return found.drop("play_date")
