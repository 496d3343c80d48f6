"""The star schema: song (one row per play), album, artist, feature and fact.

Every dimension keeps the first version of a key in landing order, so a later
copy (a retry, an overlapping response, a renamed album) never changes a row.
Facts are linked to their parents by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions import first_field, join_genres, played_utc, web_url
from earshot.operators.flatten import LANDING_ORDER
from earshot.operators.relational import keep_first

PLAY_KEY = list(schemas.PLAY_KEY)


def kept_plays(items: DataFrame) -> DataFrame:
    """One row per play key from its first valid item in landing order.

    ``items`` is :func:`earshot.operators.flatten.valid_items`. The result carries
    everything the song and fact rows need, plus where the kept item was landed.
    """
    plays = items.select(
        *PLAY_KEY, *LANDING_ORDER[:2], "item_pos", "played_at",
        "track_id", "track_name", "duration_ms", "popularity",
        F.col("local_time").alias("date_time_played"),
        F.col("album.id").alias("album_id"),
        first_field("artists", "id").alias("artist_id"))
    # What follows from kept values is derived afterwards instead of being shuffled.
    return (keep_first(plays, PLAY_KEY, ["batch_id", "fetched_at", "item_pos"])
            .withColumns({"played_utc": played_utc("played_at"), "play_date": F.to_date("date_time_played")}))


def build_song(plays: DataFrame, inserted_at: dt.datetime | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """The song table (one row per play) from :func:`kept_plays`.

    ``keep`` names extra columns of ``plays`` to carry along (such as the
    ``batch_id`` the play was first landed in).
    """
    inserted = (F.lit(inserted_at).cast("timestamp_ntz") if inserted_at is not None
                else F.localtimestamp())
    return plays.select(*keep, 
        "track_id", "track_name",
        F.col("duration_ms").alias("track_duration"),
        F.col("popularity").alias("track_popularity"),
        "date_time_played", "unique_identifier",
        inserted.alias("date_time_inserted"),
        "listener_id", "play_date")


def build_album(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per album id, from its first valid item in landing order.

    ``keep`` may name landing columns of that first item (such as ``batch_id``).
    """
    album = F.col("album")
    albums = (items.where(album["id"].isNotNull())
              .select(album["id"].alias("album_id"), *LANDING_ORDER,
                      album["name"].alias("name"),
                      album["release_date"].alias("release_date"),
                      album["total_tracks"].try_cast("smallint").alias("total_tracks"),
                      web_url(album["external_urls"]).alias("url")))
    return keep_first(albums, ["album_id"], LANDING_ORDER,
                      ["name", "release_date", "total_tracks", "url", *keep])


def profile_genres(profiles: DataFrame) -> DataFrame:
    """``artist_id, genre`` per catalogue record; identical repeated records once."""
    return (profiles.select(F.col("id").alias("artist_id"), join_genres("genres").alias("genre"))
            .distinct())


def artist_credits(items: DataFrame) -> DataFrame:
    """Every credited artist of every valid item, with its position in the credits."""
    return (items.select(*LANDING_ORDER, "track_id",
                         F.posexplode("artists").alias("artist_pos", "credit"))
            .select(*LANDING_ORDER, "track_id", "artist_pos",
                    F.col("credit.id").alias("artist_id"),
                    F.col("credit.name").alias("name"),
                    web_url(F.col("credit.external_urls")).alias("url")))


def build_artist(items: DataFrame, profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per credited artist id from its first credit, with catalogue genres.

    Genre is null for an artist without a catalogue record and '' for one whose
    record lists no genres.
    """
    credits = artist_credits(items).where(F.col("artist_id").isNotNull())
    first = keep_first(credits, ["artist_id"], [*LANDING_ORDER, "artist_pos"],
                       ["name", "url", *keep])
    return first.join(profile_genres(profiles), "artist_id", "left").select(
        "artist_id", "name", "url", "genre", *keep)


def played_tracks(items: DataFrame) -> DataFrame:
    """Distinct track ids of valid items."""
    return items.select("track_id").distinct()


def lookup_features(items: DataFrame, features: DataFrame) -> DataFrame:
    """The landed feature records of played tracks, unchanged and not deduplicated."""
    return features.join(played_tracks(items).withColumnRenamed("track_id", "id"),
                         "id", "left_semi")


def build_feature(items: DataFrame, features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per played track with a feature record; the earliest run wins.

    Measures become decimal(18,10); key and mode are copied. Features are reduced
    to one row per id before the semi-join, so both sides meet already grouped
    by the track id.
    """
    earliest = keep_first(features.where(F.col("id").isNotNull()), ["id"], ["batch_id"],
                          list(schemas.FEATURE_MEASURES))
    if keep == LANDING_ORDER[:1]:
        # The run of the first item is the earliest run: no item has to be told from others of its run.
        first_items = items.groupBy(F.col("track_id").alias("id")).agg(F.min("batch_id").alias("batch_id"))
        played = earliest.join(first_items, "id")
    elif keep:
        first_items = keep_first(items.select(F.col("track_id").alias("id"), *LANDING_ORDER),
                                 ["id"], LANDING_ORDER, list(keep))
        played = earliest.join(first_items, "id")
    else:
        played = earliest.join(played_tracks(items).withColumnRenamed("track_id", "id"),
                               "id", "left_semi")
    measures = [F.col(m).cast(schemas.MEASURE_DECIMAL).alias(m) if m in schemas.DECIMAL_MEASURES
                else F.col(m) for m in schemas.FEATURE_MEASURES]
    return played.select(*measures, F.col("id").alias("feature_id"), *keep)


def link_features(plays: DataFrame, feature: DataFrame) -> DataFrame:
    """``plays`` with ``feature_id`` and ``loudness`` of their track, null without features."""
    feats = feature.select(F.col("feature_id").alias("track_id"), "loudness", F.col("feature_id"))
    return plays.join(feats, "track_id", "left")


def build_fact(plays: DataFrame, feature: DataFrame, artist: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per play, linked by key to its album, first credited artist and features.

    A missing lookup leaves nulls; no play is ever dropped.
    """
    genres = artist.select("artist_id", "genre")
    rows = plays.select(*PLAY_KEY, "play_date", "album_id", "artist_id", "track_id",
                        F.col("duration_ms").alias("duration_played"), *keep)
    return (link_features(rows, feature)
            .join(genres, "artist_id", "left")
            .select("unique_identifier", "album_id", "artist_id", "feature_id",
                    "duration_played", "loudness", "genre", "listener_id", "play_date", *keep))
