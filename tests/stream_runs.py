"""Made-up landed runs for the streaming tests: overlapping, empty, retried and old."""

from __future__ import annotations

import datetime as dt

from earshot import schemas

UTC = dt.timezone.utc
DISTINCT_PLAYS = 4


def item(played_at, track_id):
    return {"played_at": played_at, "track": {
        "id": track_id, "name": f"Song {track_id}", "duration_ms": 200000, "popularity": 10,
        "artists": [{"id": "ar1", "name": "Made Up Artist",
                     "external_urls": {"web": "https://music.example.net/artist/ar1"}}],
        "album": {"id": "al1", "name": "Made Up Album", "release_date": "2001",
                  "total_tracks": 9, "external_urls": {}, "artists": [{"id": "ar1",
                                                                       "name": "x"}]}}}


def response(batch_id, fetched_at, items):
    return {"listener_id": 7, "batch_id": batch_id,
            "fetched_at": dt.datetime.fromisoformat(fetched_at).replace(tzinfo=UTC),
            "items": items}


def batches(spark):
    first = response(20240101, "2024-01-01T10:00:00", [
        item("2024-01-01T09:00:00Z", "t1"), item("2024-01-01T08:00:00Z", "t2")])
    empty = response(20240102, "2024-01-02T10:00:00", [])
    overlap = response(20240103, "2024-01-03T10:00:00", [
        item("2024-01-03T09:00:00Z", "t3"), item("2024-01-01T09:00:00Z", "t1")])
    old = response(20240104, "2024-01-04T10:00:00", [item("2022-05-01T09:00:00Z", "t4")])
    runs = [[first], [empty], [overlap, overlap], [old]]
    return [spark.createDataFrame(r, schemas.PLAY_RESPONSES) for r in runs]


def profiles_df(spark):
    return spark.createDataFrame([{"id": "ar1", "name": "Made Up Artist",
                                   "external_urls": {}, "genres": ["pop"], "popularity": 1,
                                   "followers": 1}], schemas.ARTIST_PROFILES)


def features_df(spark):
    return spark.createDataFrame([], schemas.AUDIO_FEATURES)
