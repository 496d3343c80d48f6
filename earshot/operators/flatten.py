"""Flattening landed responses into items and valid, keyed play candidates.

Landing order, used to decide which copy of a repeated value wins, is
``batch_id, fetched_at, listener_id, item_pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import (
    first_field, is_valid_played_at, local_epoch_seconds, local_time, play_identifier,
    played_utc)

LANDING_ORDER = ("batch_id", "fetched_at", "listener_id", "item_pos")
RESPONSE_KEY = ("listener_id", "fetched_at")


def explode_items(responses: DataFrame) -> DataFrame:
    """One row per element of ``items``, with its zero-based ``item_pos``."""
    return responses.select(
        "listener_id", "batch_id", "fetched_at",
        F.posexplode("items").alias("item_pos", "item"))


def item_is_valid(item: str = "item") -> "F.Column":
    """An item can be loaded when it has a track id and a parseable play time."""
    return F.col(f"{item}.track.id").isNotNull() & is_valid_played_at(F.col(f"{item}.played_at"))


def flatten_plays(responses: DataFrame) -> DataFrame:
    """Every landed item, repeated and invalid ones included, flattened."""
    track = F.col("item.track")
    return explode_items(responses).select(
        "listener_id", "batch_id", "fetched_at", "item_pos",
        F.col("item.played_at").alias("played_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        track["duration_ms"].alias("duration_ms"),
        track["popularity"].alias("popularity"),
        track["album"]["id"].alias("album_id"),
        first_field(track["artists"], "id").alias("artist_id"),
        first_field(track["album"]["artists"], "id").alias("album_artist_id"),
        F.when(track["artists"].isNotNull(), F.size(track["artists"])).alias("n_artists"),
    )


def _track_fields(responses: DataFrame) -> list:
    """The track id and those track fields that were read, from exploded items."""
    track = F.col("item.track")
    read = responses.schema["items"].dataType.elementType["track"].dataType.names
    names = {"name": "track_name", "duration_ms": "duration_ms", "popularity": "popularity",
             "album": "album", "artists": "artists"}
    return [track["id"].alias("track_id"), *[track[field].alias(name) for field, name in names.items() if field in read]]


def untimed_items(responses: DataFrame) -> DataFrame:
    """The rows of :func:`valid_items` without any time or play key.

    Albums, artists and features need none, and deriving them costs more than the rest.
    """
    return (explode_items(responses).where(item_is_valid())
            .select("listener_id", "batch_id", "fetched_at", "item_pos", *_track_fields(responses)))


def valid_items(responses: DataFrame) -> DataFrame:
    """Valid items with their play time, local time and play key derived.

    Validity is checked first, so times are only derived for items that are kept, once each:
    a condition on the derived time itself would derive it a second time. Keeps the nested
    album and the credited artists for the dimensions. Responses may have been read in part;
    only the track fields that are there are kept.
    """
    return (explode_items(responses).where(item_is_valid())
            .select("listener_id", "batch_id", "fetched_at", "item_pos",
                    F.col("item.played_at").alias("played_at"), *_track_fields(responses),
                    played_utc("item.played_at").alias("played_utc"),
                    local_time("item.played_at").alias("local_time"))
            .withColumn("local_seconds", local_epoch_seconds("local_time"))
            .withColumn("unique_identifier", play_identifier("track_id", "local_seconds"))
            .withColumn("play_date", F.to_date("local_time")))
