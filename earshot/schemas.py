"""Declared schemas of the landed inputs and of the warehouse tables.

Every read of landed data uses one of these, so a source with a drifting or
missing field fails or yields nulls predictably instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_URLS = T.MapType(T.StringType(), T.StringType())

ARTIST_CREDIT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_urls", _URLS),
])

ALBUM_ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("external_urls", _URLS),
    T.StructField("artists", T.ArrayType(ALBUM_ARTIST)),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("artists", T.ArrayType(ARTIST_CREDIT)),
    T.StructField("album", ALBUM),
])

PLAY_ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", TRACK),
])

# One landed "recently played" response of one listener.
PLAY_RESPONSES = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(PLAY_ITEM)),
])



def _response_of(track: list[T.StructField]) -> T.StructType:
    """A landed response of which only some fields of each track are read."""
    item = T.StructType([T.StructField("played_at", T.StringType()),
                         T.StructField("track", T.StructType(track))])
    return T.StructType([*PLAY_RESPONSES.fields[:3], T.StructField("items", T.ArrayType(item))])


_ID = T.StructField("id", T.StringType())
# What each table needs of the responses. Nested fields that a scan declares are read, also
# unused ones, so each table declares its own.
RESPONSE_PARTS = {
    "plays": _response_of([*TRACK.fields[:4], T.StructField("artists", T.ArrayType(T.StructType([_ID]))),
                           T.StructField("album", T.StructType([_ID]))]),
    "albums": _response_of([_ID, T.StructField("album", T.StructType(ALBUM.fields[:5]))]),
    "credits": _response_of([_ID, T.StructField("artists", T.ArrayType(ARTIST_CREDIT))]),
    "names": _response_of(TRACK.fields[:2]),
    "times": _response_of([_ID]),
}

# One artist record of the catalogue.
ARTIST_PROFILES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_urls", _URLS),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.LongType()),
])

SEARCH_HIT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST_CREDIT)),
])

# One name search sent to the catalogue, with its ranked track hits.
ARTIST_SEARCHES = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("searched_at", T.TimestampType()),
    T.StructField("tracks", T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("items", T.ArrayType(SEARCH_HIT)),
    ])),
])

# Audio measures kept by the load, in warehouse column order.
FEATURE_MEASURES = ("danceability", "energy", "key", "loudness", "mode", "speechiness",
                    "acousticness", "instrumentalness", "liveness", "valence", "tempo")
DECIMAL_MEASURES = ("danceability", "energy", "loudness", "speechiness", "acousticness",
                    "instrumentalness", "liveness", "valence", "tempo")

# One audio-feature record of a track as landed by one run.
AUDIO_FEATURES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("track_href", T.StringType()),
    T.StructField("analysis_url", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("time_signature", T.IntegerType()),
])

MEASURE_DECIMAL = T.DecimalType(18, 10)

# Warehouse tables. The original columns come first, in their order; listener_id
# and the partition column play_date extend song and fact to many listeners.
SONG = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("track_duration", T.IntegerType()),
    T.StructField("track_popularity", T.IntegerType()),
    T.StructField("date_time_played", T.TimestampNTZType()),
    T.StructField("unique_identifier", T.StringType()),
    T.StructField("date_time_inserted", T.TimestampNTZType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("play_date", T.DateType()),
])

ALBUM_TABLE = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.ShortType()),
    T.StructField("url", T.StringType()),
])

ARTIST_TABLE = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("genre", T.StringType()),
])

FEATURE_TABLE = T.StructType(
    [T.StructField(m, T.IntegerType() if m in ("key", "mode") else MEASURE_DECIMAL)
     for m in FEATURE_MEASURES]
    + [T.StructField("feature_id", T.StringType())])

FACT = T.StructType([
    T.StructField("unique_identifier", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("feature_id", T.StringType()),
    T.StructField("duration_played", T.IntegerType()),
    T.StructField("loudness", MEASURE_DECIMAL),
    T.StructField("genre", T.StringType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("play_date", T.DateType()),
])

PLAY_KEY = ("listener_id", "unique_identifier")

# name -> (schema, key columns, partition columns), in load order: parents before fact.
WAREHOUSE_TABLES = {
    "song": (SONG, PLAY_KEY, ("play_date",)),
    "album": (ALBUM_TABLE, ("album_id",), ()),
    "artist": (ARTIST_TABLE, ("artist_id",), ()),
    "feature": (FEATURE_TABLE, ("feature_id",), ()),
    "fact": (FACT, PLAY_KEY, ("play_date",)),
}
LOAD_ORDER = ("song", "album", "artist", "feature", "fact")

# Landed items that cannot be loaded, kept apart from the warehouse tables.
QUARANTINE = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("played_at", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("reason", T.StringType()),
])
QUARANTINE_KEY = ("listener_id", "fetched_at", "item_pos")
