"""Trailing-week listening metrics, overall (``by=()``) or per listener.

Titles and artist names are grouped by their exact text, so different tracks or
artists that share a name are counted together. Ties at a limit are broken by the
labels in ascending code-point order, nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import decade_label, ms_to_hours, release_year
from earshot.operators.relational import in_trailing_window, top_k

PLAY_KEY = ["listener_id", "unique_identifier"]


def _window(df: DataFrame, as_of, until, days: int = 7) -> DataFrame:
    """Rows of the trailing week; ``as_of=None`` means the rows are already windowed."""
    if as_of is None:
        return df
    return df.where(in_trailing_window("date_time_played", as_of, days, until))


def top_tracks(song: DataFrame, as_of, k: int = 5, until=None, by: Sequence[str] = ()) -> DataFrame:
    """``rank, track, most_listened``: the most played titles of the trailing week.

    A null title forms its own group, which counts 0 plays.
    """
    counts = (_window(song, as_of, until)
              .groupBy(*by, F.col("track_name").alias("track"))
              .agg(F.count("track_name").cast("int").alias("most_listened")))
    return top_k(counts, "most_listened", ["track"], k, by).select(
        *by, F.col("rank").cast("int"), "track", "most_listened")


def total_hours(song: DataFrame, as_of, until=None, by: Sequence[str] = ()) -> DataFrame:
    """``total_time_listened_hrs``: summed track length of the week, in hours.

    Sums milliseconds first and rounds once. Overall, an empty week gives one null
    row; per listener, only listeners with plays in the week appear.
    """
    return (_window(song, as_of, until).groupBy(*by)
            .agg(ms_to_hours(F.sum("track_duration")).alias("total_time_listened_hrs")))


def plays_with_artist(fact: DataFrame, song: DataFrame, artist: DataFrame) -> DataFrame:
    """Stored plays joined to their fact row and first credited artist (inner joins)."""
    linked = fact.where(F.col("artist_id").isNotNull()).select(*PLAY_KEY, "artist_id")
    return name_artists(linked.join(song.select(*PLAY_KEY, "date_time_played", "track_name"), PLAY_KEY),
                        artist)


def name_artists(plays: DataFrame, artist: DataFrame) -> DataFrame:
    """Plays that carry an ``artist_id``, joined to that artist."""
    return (plays.where(F.col("artist_id").isNotNull())
            .join(artist.select("artist_id", F.col("name").alias("artist_name"), "genre"),
                  "artist_id")
            .select(*PLAY_KEY, "date_time_played", "track_name", "artist_id", "artist_name",
                    "genre"))


def top_track_artists(pwa: DataFrame, as_of, k: int = 10, until=None,
                      by: Sequence[str] = ()) -> DataFrame:
    """``rank, track_name, artist_name, times_played`` over :func:`plays_with_artist`."""
    counts = (_window(pwa, as_of, until).groupBy(*by, "track_name", "artist_name")
              .agg(F.count(F.lit(1)).cast("int").alias("times_played")))
    return top_k(counts, "times_played", ["track_name", "artist_name"], k, by).select(
        *by, F.col("rank").cast("int"), "track_name", "artist_name", "times_played")


def top_artists(pwa: DataFrame, as_of, k: int = 10, until=None,
                by: Sequence[str] = ()) -> DataFrame:
    """``rank, name, number_of_song_played``: plays per artist name, not songs."""
    counts = (_window(pwa, as_of, until).groupBy(*by, F.col("artist_name").alias("name"))
              .agg(F.count(F.lit(1)).cast("int").alias("number_of_song_played")))
    return top_k(counts, "number_of_song_played", ["name"], k, by).select(
        *by, F.col("rank").cast("int"), "name", "number_of_song_played")


def album_decades(album: DataFrame) -> DataFrame:
    """``album_id, release_date, release_year, decade`` for every album."""
    year = release_year("release_date")
    return album.select("album_id", "release_date", year.alias("release_year"),
                        decade_label(year).alias("decade"))


def track_decades(fact: DataFrame, album: DataFrame, song: DataFrame) -> DataFrame:
    """Stored plays joined to their album, with release year and decade; no date filter."""
    linked = fact.where(F.col("album_id").isNotNull()).select(*PLAY_KEY, "album_id")
    return date_albums(linked.join(song.select(*PLAY_KEY, "date_time_played", "track_name"), PLAY_KEY),
                       album)


def date_albums(plays: DataFrame, album: DataFrame) -> DataFrame:
    """Plays that carry an ``album_id``, joined to that album's year and decade."""
    year = release_year("release_date")
    return (plays.where(F.col("album_id").isNotNull())
            .join(album.select("album_id", "name", "release_date"), "album_id")
            .select("listener_id", "album_id", "name", "release_date", "unique_identifier",
                    "date_time_played", "track_name", year.alias("release_year"),
                    decade_label(year).alias("decade")))


def decade_counts(decades: DataFrame, as_of, until=None, by: Sequence[str] = ()) -> DataFrame:
    """Window plays per decade label."""
    return (_window(decades, as_of, until).groupBy(*by, "decade")
            .agg(F.count(F.lit(1)).cast("int").alias("total_played")))


def top_decades(decades: DataFrame, as_of, until=None, by: Sequence[str] = ()) -> DataFrame:
    """``rank, decade, total_played``, most played first; no limit (11 labels at most)."""
    counts = decade_counts(decades, as_of, until, by)
    return top_k(counts, "total_played", ["decade"], None, by).select(
        *by, F.col("rank").cast("int"), "decade", "total_played")


def plays_by_decade(decades: DataFrame, as_of, until=None, by: Sequence[str] = ()) -> DataFrame:
    """The same counts ranked by label descending, so 'Other' comes first."""
    counts = decade_counts(decades, as_of, until, by)
    w = Window.partitionBy(*by).orderBy(F.col("decade").desc()) if by else \
        Window.orderBy(F.col("decade").desc())
    return counts.withColumn("rank", F.row_number().over(w)).select(
        *by, F.col("rank").cast("int"), "decade", "total_played")


def latest_plays(song: DataFrame, n: int = 50) -> DataFrame:
    """Each listener's ``n`` most recent plays (by UTC instant, then identifier).

    ``song`` must carry ``played_utc``; the per-listener limit is applied inside
    every map task first, so even the most active listener ships only ``n`` rows
    per task.
    """
    ranked = top_k(song, "played_utc", ["unique_identifier"], n, ["listener_id"])
    return ranked.select("listener_id", F.col("rank").cast("int"), "unique_identifier",
                         "track_id", "track_name", "date_time_played")


def top_genres(plays: DataFrame, profiles: DataFrame, as_of, k: int = 10, until=None,
               by: Sequence[str] = ()) -> DataFrame:
    """``rank, genre, times_played``: plays per genre of the first credited artist.

    A play counts once for each genre that the catalogue lists for its artist; artists
    without genres or without a catalogue record contribute nothing.
    """
    listed = (profiles.select(F.col("id").alias("artist_id"), "genres").distinct()
              .select("artist_id", F.explode("genres").alias("genre")))
    genres = _window(plays, as_of, until).select(*by, "artist_id").join(listed, "artist_id")
    counts = genres.groupBy(*by, "genre").agg(F.count(F.lit(1)).cast("int").alias("times_played"))
    return top_k(counts, "times_played", ["genre"], k, by).select(
        *by, F.col("rank").cast("int"), "genre", "times_played")


AUDIO_MEASURES = ("danceability", "energy", "valence", "tempo")


def audio_profile(fact: DataFrame, song: DataFrame, feature: DataFrame, as_of, until=None,
                  by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Average danceability, energy, valence and tempo of the week's plays.

    Only plays whose track has audio features count; ``plays`` says how many.
    """
    plays = (fact.where(F.col("feature_id").isNotNull()).select(*PLAY_KEY, "feature_id")
             .join(song.select(*PLAY_KEY, "date_time_played"), PLAY_KEY)
             .join(feature.select("feature_id", *AUDIO_MEASURES), "feature_id"))
    return (_window(plays, as_of, until).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("plays"),
                 *[F.avg(m).cast("double").alias(m) for m in AUDIO_MEASURES]))
