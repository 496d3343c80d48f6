"""A small hand-written landed batch with known results, plus builders for odd rows.

All names, ids and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from earshot import schemas

UTC = dt.timezone.utc


def url(kind: str, ident: str) -> dict:
    return {"web": f"https://music.example.net/{kind}/{ident}"}


ARTISTS = {
    "a1": "Amber", "a2": "Birch", "a3": "Cedar", "a4": "Dune", "a9": "Ash",
}
ALBUMS = {
    "al1": ("First Light", "1999-12-31", 12, "a1"),
    "al2": ("Second Wind", "2020-03", 9, "a2"),
    "al3": ("Third Rail", "1949", 7, "a9"),
}
TRACKS = {
    "t1": ("Alpha", 180000, "al1", ["a1"]),
    "t2": ("Beta & <Co>", 240000, "al2", ["a2", "a3"]),
    "t3": ("Alpha", 200000, "al3", ["a2"]),
    "t4": ("Delta", 118000, "al1", ["a4"]),
}
GOLDEN_PLAYS = [
    ("2024-01-14T03:00:00.500Z", "t1"),
    ("2024-01-13T18:00:07Z", "t2"),
    ("2024-01-12T18:00:00.250Z", "t1"),
    ("2024-01-10T18:00:00.125Z", "t3"),
    ("2024-01-07T06:00:00.001Z", "t4"),
    ("2024-01-07T06:00:00.000Z", "t2"),
]
GENRES = {"a1": ["pop", "dance pop"], "a2": ["rock"], "a3": ["jazz"], "a4": []}
LOUDNESS = {"t1": -5.5, "t2": -7.25, "t3": -12.0, "t4": -9.125}


def item(played_at, track_id, name=None, duration=None, album_id=None, artist_ids=None,
         album_name=None, release_date=None, popularity=50):
    t_name, t_ms, t_album, t_artists = TRACKS.get(track_id, ("Track", 100000, "al1", ["a1"]))
    album_id = album_id if album_id is not None else t_album
    a_name, a_date, a_total, a_artist = ALBUMS.get(album_id, ("Album", "2000", 10, "a1"))
    artist_ids = t_artists if artist_ids is None else artist_ids
    return {
        "played_at": played_at,
        "track": {
            "id": track_id,
            "name": t_name if name is None else name,
            "duration_ms": t_ms if duration is None else duration,
            "popularity": popularity,
            "artists": [{"id": a, "name": ARTISTS.get(a, a), "external_urls": url("artist", a)}
                        for a in artist_ids],
            "album": {
                "id": album_id,
                "name": a_name if album_name is None else album_name,
                "release_date": a_date if release_date is None else release_date,
                "total_tracks": a_total,
                "external_urls": url("album", album_id),
                "artists": [{"id": a_artist, "name": ARTISTS.get(a_artist, a_artist)}],
            },
        },
    }


def response(listener_id, batch_id, fetched_at, items):
    return {"listener_id": listener_id, "batch_id": batch_id,
            "fetched_at": dt.datetime.fromisoformat(fetched_at).replace(tzinfo=UTC),
            "items": items}


def responses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAY_RESPONSES)


def golden_responses(spark):
    items = [item(p, t) for p, t in GOLDEN_PLAYS]
    return responses_df(spark, [response(1, 20240114, "2024-01-14T12:00:00", items)])


def profiles_df(spark, genres=None):
    genres = GENRES if genres is None else genres
    rows = [{"id": a, "name": ARTISTS[a], "external_urls": url("artist", a), "genres": g,
             "popularity": 50, "followers": 1000} for a, g in genres.items()]
    return spark.createDataFrame(rows, schemas.ARTIST_PROFILES)


def features_df(spark, loudness=None, batch_id=20240114):
    loudness = LOUDNESS if loudness is None else loudness
    rows = []
    for track_id, loud in loudness.items():
        rows.append({"id": track_id, "batch_id": batch_id, "danceability": 0.5, "energy": 0.6,
                     "key": 1, "loudness": loud, "mode": 1, "speechiness": 0.05,
                     "acousticness": 0.1, "instrumentalness": 0.0, "liveness": 0.1,
                     "valence": 0.4, "tempo": 120.0, "type": "audio_features",
                     "uri": f"x:{track_id}", "track_href": "h", "analysis_url": "a",
                     "duration_ms": 1, "time_signature": 4})
    return spark.createDataFrame(rows, schemas.AUDIO_FEATURES)


def searches_df(spark, hits):
    """``hits`` maps a search text to the artist id of its first hit (None: no hit)."""
    rows = []
    for query, artist_id in hits.items():
        items = [] if artist_id is None else [{
            "id": "tx", "name": "Some Track",
            "artists": [{"id": artist_id, "name": ARTISTS.get(artist_id, artist_id),
                         "external_urls": url("artist", artist_id)}]}]
        rows.append({"query": query,
                     "searched_at": dt.datetime(2024, 1, 14, tzinfo=UTC),
                     "tracks": {"total": len(items), "items": items}})
    return spark.createDataFrame(rows, schemas.ARTIST_SEARCHES)
