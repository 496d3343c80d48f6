"""Fact rows aligned by position within a response, as the original load built them.

The original job deduplicated its album, artist and feature lists and then placed
them next to the plays by row position, so a repeated album or track left a gap
and one multi-artist track shifted every later artist. Rebuilding that alignment
lets a warehouse it filled be reconciled with facts matched by key.

All the list logic runs on the ``items`` array of each response with
higher-order functions, so a response never leaves its row until the final
lookups of features and genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import is_valid_played_at, local_epoch_seconds, local_time, play_identifier
from earshot.operators.flatten import RESPONSE_KEY


def _first_occurrences(values: str) -> F.Column:
    """Each element of an array column if it did not occur earlier in it, else null."""
    return F.transform(values, lambda v, i: F.when(
        F.array_position(values, v) == i + 1, v))


def aligned_links(responses: DataFrame) -> DataFrame:
    """Each item of every distinct, fully valid response with the links at its position.

    Adds ``track_id``, the item's own track, and ``track_listed``: whether the track is
    listed at this position, which it is where it comes up first. Retried responses are
    identical copies, so their aligned rows are identical too; they are removed after the
    explode with a ``distinct`` on narrow rows, instead of shuffling whole nested responses.
    """
    def valid(i):
        return i["track"]["id"].isNotNull() & is_valid_played_at(i["played_at"])

    whole = responses.where((F.size("items") > 0) & F.forall("items", valid))
    credits = F.flatten(F.transform("items", lambda i: F.coalesce(
        F.transform(i["track"]["artists"], lambda a: a["id"]),
        F.array().cast("array<string>"))))
    listed = whole.select(
        *RESPONSE_KEY, "items", F.transform("items", lambda i: i["track"]["album"]["id"]).alias("albums"),
        F.transform("items", lambda i: i["track"]["id"]).alias("tracks"),
        F.slice(credits, 1, F.size("items")).alias("credits"))  # later credits meet no item
    # Lists are made before the explode: beside it, Spark would make them anew for each item.
    linked = listed.select(
        *RESPONSE_KEY, "items", _first_occurrences("albums").alias("album_list"),
        _first_occurrences("credits").alias("artist_list"), _first_occurrences("tracks").alias("track_list"))
    rows = linked.select(*RESPONSE_KEY, "album_list", "artist_list", "track_list",
                         F.posexplode("items").alias("item_pos", "item"))
    track = F.col("item.track.id")
    return rows.select(
        *RESPONSE_KEY, F.col("item_pos").cast("int").alias("item_pos"),
        play_identifier(track, local_epoch_seconds(local_time(F.col("item.played_at")))).alias("unique_identifier"),
        F.get("album_list", F.col("item_pos")).alias("album_id"),
        F.get("artist_list", F.col("item_pos")).alias("artist_id"),
        track.alias("track_id"), F.get("track_list", F.col("item_pos")).isNotNull().alias("track_listed"),
        F.col("item.track.duration_ms").alias("duration_played")).distinct()


def with_feature_links(aligned: DataFrame, feature: DataFrame) -> DataFrame:
    """Adds ``feature_id`` and ``loudness`` where the track is listed and has features."""
    feats = feature.select(F.col("feature_id").alias("track_id"), F.struct("feature_id", "loudness").alias("found"))
    found = F.when(F.col("track_listed"), F.col("found"))
    return (aligned.join(feats, "track_id", "left")
            .withColumns({"feature_id": found["feature_id"], "loudness": found["loudness"]}))


def build_fact_positional(responses: DataFrame, feature: DataFrame,
                          artist: DataFrame) -> DataFrame:
    """Fact rows of every distinct, fully valid response, aligned by position."""
    # Rows without an artist would all meet in one task; keys of their own match nothing.
    artist_key = F.coalesce("artist_id", F.concat(F.lit("none "), F.col("unique_identifier")))
    genres = artist.select(F.col("artist_id").alias("artist_key"), "genre")
    return (with_feature_links(aligned_links(responses), feature)
            .withColumn("artist_key", artist_key).join(genres, "artist_key", "left")
            .select(*RESPONSE_KEY, "item_pos", "unique_identifier", "album_id", "artist_id", "feature_id",
                    "duration_played", "loudness", "genre"))


def fact_reconciliation(positional: DataFrame, fact: DataFrame) -> DataFrame:
    """Plays whose positional links differ from their keyed links.

    ``positional`` needs no more than the links (:func:`with_feature_links`), ``fact``
    neither genres nor loudness.

    For each play the positional row of its earliest response (then lowest
    position) is compared with the keyed fact row; nulls equal only nulls.
    """
    first = (positional
             .groupBy("listener_id", "unique_identifier")
             .agg(F.min_by(F.struct("album_id", "artist_id", "feature_id"),
                           F.struct("fetched_at", "item_pos")).alias("p"))
             .select("listener_id", "unique_identifier",
                     F.col("p.album_id").alias("positional_album_id"),
                     F.col("p.artist_id").alias("positional_artist_id"),
                     F.col("p.feature_id").alias("positional_feature_id")))
    keyed = fact.select("listener_id", "unique_identifier", "album_id", "artist_id",
                        "feature_id")
    differs = ~(F.col("album_id").eqNullSafe(F.col("positional_album_id"))
                & F.col("artist_id").eqNullSafe(F.col("positional_artist_id"))
                & F.col("feature_id").eqNullSafe(F.col("positional_feature_id")))
    return (keyed.join(first, ["listener_id", "unique_identifier"]).where(differs)
            .select("listener_id", "unique_identifier", "album_id", "artist_id", "feature_id",
                    "positional_album_id", "positional_artist_id", "positional_feature_id"))
