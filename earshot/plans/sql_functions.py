"""The five weekly metrics as SQL table functions, under their original names.

The functions read temporary views of the song, plays-with-artist and
track-decades data and are bound to one report date when registered, so an
analyst can write ``SELECT * FROM get_top_decades_last_7days()``. Spark inlines
the function bodies, so filters and limits are optimised as if written inline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions import as_date

SONG_VIEW = "listening_song"
PWA_VIEW = "listening_plays_with_artist"
DECADES_VIEW = "listening_track_decades"

FUNCTION_NAMES = (
    "get_most_listened_last_7days",
    "get_total_time_listened_hrs_last_7days",
    "get_song_artist_most_popular_last_7days",
    "get_artist_played_last_7days",
    "get_top_decades_last_7days",
)


def _window(as_of: str) -> str:
    return f"date_time_played > CAST(DATE'{as_of}' - INTERVAL 7 DAYS AS TIMESTAMP_NTZ)"


def function_definitions(as_of) -> dict[str, str]:
    """``CREATE TEMPORARY FUNCTION`` statements bound to ``as_of``."""
    day = as_date(as_of).isoformat()
    w = _window(day)
    return {
        "get_most_listened_last_7days": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_most_listened_last_7days()
RETURNS TABLE (track STRING, most_listened INT)
RETURN SELECT track_name AS track, CAST(count(track_name) AS INT) AS most_listened
FROM {SONG_VIEW} WHERE {w}
GROUP BY track_name ORDER BY most_listened DESC, track ASC NULLS LAST LIMIT 5""",
        "get_total_time_listened_hrs_last_7days": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_total_time_listened_hrs_last_7days()
RETURNS TABLE (total_time_listened_hrs DECIMAL(38,2))
RETURN SELECT CAST(CAST(CASE WHEN s < 0 THEN -1 ELSE 1 END * floor((abs(s) + 18000) / 36000)
                      AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
FROM (SELECT CAST(sum(track_duration) AS DECIMAL(38,0)) AS s FROM {SONG_VIEW} WHERE {w})""",
        "get_song_artist_most_popular_last_7days": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_song_artist_most_popular_last_7days()
RETURNS TABLE (track_name STRING, artist_name STRING, times_played INT)
RETURN SELECT track_name, artist_name, CAST(count(*) AS INT) AS times_played
FROM {PWA_VIEW} WHERE {w}
GROUP BY track_name, artist_name
ORDER BY times_played DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST LIMIT 10""",
        "get_artist_played_last_7days": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_artist_played_last_7days()
RETURNS TABLE (name STRING, number_of_song_played INT)
RETURN SELECT artist_name AS name, CAST(count(*) AS INT) AS number_of_song_played
FROM {PWA_VIEW} WHERE {w}
GROUP BY artist_name ORDER BY number_of_song_played DESC, name ASC NULLS LAST LIMIT 10""",
        "get_top_decades_last_7days": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_top_decades_last_7days()
RETURNS TABLE (decade STRING, total_played INT)
RETURN SELECT decade, CAST(count(*) AS INT) AS total_played
FROM {DECADES_VIEW} WHERE {w}
GROUP BY decade ORDER BY total_played DESC, decade ASC""",
    }


def register_metric_functions(spark: SparkSession, song: DataFrame, pwa: DataFrame,
                              decades: DataFrame, as_of) -> list[str]:
    """Register the views and the five table functions; return the function names."""
    song.createOrReplaceTempView(SONG_VIEW)
    pwa.createOrReplaceTempView(PWA_VIEW)
    decades.createOrReplaceTempView(DECADES_VIEW)
    for statement in function_definitions(as_of).values():
        spark.sql(statement)
    return list(FUNCTION_NAMES)


def _ranked(function: str, label1: str, label2: str, value: str) -> str:
    return f"""
SELECT '{function}' AS function, CAST(row_number() OVER (
         ORDER BY {value} DESC, {label1} ASC NULLS LAST{', ' + label2 + ' ASC NULLS LAST'
                                                       if label2 != 'NULL' else ''}) AS INT) AS rank,
       {label1} AS label1, CAST({label2} AS STRING) AS label2,
       CAST({value} AS DECIMAL(38,2)) AS value
FROM {function}()"""


METRIC_FUNCTIONS_UNION_SQL = " UNION ALL ".join([
    _ranked("get_most_listened_last_7days", "track", "NULL", "most_listened"),
    """
SELECT 'get_total_time_listened_hrs_last_7days' AS function, CAST(NULL AS INT) AS rank,
       CAST(NULL AS STRING) AS label1, CAST(NULL AS STRING) AS label2,
       total_time_listened_hrs AS value
FROM get_total_time_listened_hrs_last_7days()""",
    _ranked("get_song_artist_most_popular_last_7days", "track_name", "artist_name",
            "times_played"),
    _ranked("get_artist_played_last_7days", "name", "NULL", "number_of_song_played"),
    _ranked("get_top_decades_last_7days", "decade", "NULL", "total_played"),
])


def metric_function_results(spark: SparkSession) -> DataFrame:
    """Call the five registered functions from SQL: ``function, rank, label1, label2, value``."""
    return spark.sql(METRIC_FUNCTIONS_UNION_SQL)
