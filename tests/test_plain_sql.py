"""Each core job equals its plain-SQL statement, on regular and on odd tables."""

from __future__ import annotations

import os

import pytest

from earshot import jobs
from earshot.operators import plain_sql as sql

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_root, duck_over

CASES = {
    "flatten_plays": (jobs.flatten_plays_job, sql.FLATTEN_PLAYS_SQL),
    "play_keys": (jobs.play_keys_job, sql.PLAY_KEYS_SQL),
    "build_song": (jobs.build_song_job, sql.BUILD_SONG_SQL),
    "build_album": (jobs.build_album_job, sql.BUILD_ALBUM_SQL),
    "build_artist": (jobs.build_artist_job, sql.BUILD_ARTIST_SQL),
    "build_feature": (jobs.build_feature_job, sql.BUILD_FEATURE_SQL),
    "lookup_features": (jobs.lookup_features_job, sql.LOOKUP_FEATURES_SQL),
    "build_fact": (jobs.build_fact_job, sql.BUILD_FACT_SQL),
    "album_decades": (jobs.album_decades_job, sql.ALBUM_DECADES_SQL),
    "plays_with_artist": (jobs.plays_with_artist_job, sql.PLAYS_WITH_ARTIST_SQL),
    "track_decades": (jobs.track_decades_job, sql.TRACK_DECADES_SQL),
    "top_tracks": (jobs.top_tracks_job, sql.TOP_TRACKS_SQL),
    "top_tracks_by_listener": (jobs.top_tracks_by_listener_job, sql.TOP_TRACKS_BY_LISTENER_SQL),
    "total_hours": (jobs.total_hours_job, sql.TOTAL_HOURS_SQL),
    "total_hours_by_listener": (jobs.total_hours_by_listener_job,
                                sql.TOTAL_HOURS_BY_LISTENER_SQL),
    "top_track_artists": (jobs.top_track_artists_job, sql.TOP_TRACK_ARTISTS_SQL),
    "top_track_artists_by_listener": (jobs.top_track_artists_by_listener_job,
                                      sql.TOP_TRACK_ARTISTS_BY_LISTENER_SQL),
    "top_artists": (jobs.top_artists_job, sql.TOP_ARTISTS_SQL),
    "top_artists_by_listener": (jobs.top_artists_by_listener_job,
                                sql.TOP_ARTISTS_BY_LISTENER_SQL),
    "top_decades": (jobs.top_decades_job, sql.TOP_DECADES_SQL),
    "top_decades_by_listener": (jobs.top_decades_by_listener_job,
                                sql.TOP_DECADES_BY_LISTENER_SQL),
    "plays_by_decade": (jobs.plays_by_decade_job, sql.PLAYS_BY_DECADE_SQL),
    "latest_plays": (jobs.latest_plays_job, sql.LATEST_PLAYS_SQL),
    "hours_history": (jobs.hours_history_job, sql.HOURS_HISTORY_SQL),
    "top_tracks_history": (jobs.top_tracks_history_job, sql.TOP_TRACKS_HISTORY_SQL),
    "duplicate_responses": (jobs.duplicate_responses_job, sql.DUPLICATE_RESPONSES_SQL),
    "history_gaps": (jobs.history_gaps_job, sql.HISTORY_GAPS_SQL),
    "quarantine_plays": (jobs.quarantine_plays_job, sql.QUARANTINE_PLAYS_SQL),
    "batch_validation": (jobs.batch_validation_job, sql.BATCH_VALIDATION_SQL),
    "late_plays": (jobs.late_plays_job, sql.LATE_PLAYS_SQL),
    "album_name_changes": (jobs.album_name_changes_job, sql.ALBUM_NAME_CHANGES_SQL),
    "play_key_collisions": (jobs.play_key_collisions_job, sql.PLAY_KEY_COLLISIONS_SQL),
    "unmatched_tracks": (jobs.unmatched_tracks_job, sql.UNMATCHED_TRACKS_SQL),
    "unmatched_artists": (jobs.unmatched_artists_job, sql.UNMATCHED_ARTISTS_SQL),
    "foreign_key_violations": (jobs.foreign_key_violations_job, sql.FOREIGN_KEY_VIOLATIONS_SQL),
    "key_violations": (jobs.key_violations_job, sql.KEY_VIOLATIONS_SQL),
    "resolve_artist_by_search": (jobs.resolve_artist_by_search_job,
                                 sql.RESOLVE_ARTIST_BY_SEARCH_SQL),
    "search_mismatches": (jobs.search_mismatches_job, sql.SEARCH_MISMATCHES_SQL),
    "build_fact_positional": (jobs.build_fact_positional_job, sql.BUILD_FACT_POSITIONAL_SQL),
    "fact_reconciliation": (jobs.fact_reconciliation_job, sql.FACT_RECONCILIATION_SQL),
    "new_song_rows": (jobs.new_song_rows_job, sql.NEW_SONG_ROWS_SQL),
    "new_album_rows": (jobs.new_album_rows_job, sql.NEW_ALBUM_ROWS_SQL),
    "new_artist_rows": (jobs.new_artist_rows_job, sql.NEW_ARTIST_ROWS_SQL),
    "new_feature_rows": (jobs.new_feature_rows_job, sql.NEW_FEATURE_ROWS_SQL),
    "new_fact_rows": (jobs.new_fact_rows_job, sql.NEW_FACT_ROWS_SQL),
    "new_fact_rows_all_keys": (jobs.new_fact_rows_all_keys_job, sql.NEW_FACT_ROWS_ALL_KEYS_SQL),
    "etl_load": (jobs.etl_load_job, sql.ETL_LOAD_SQL),
    "load_increment": (jobs.load_increment_job, sql.LOAD_INCREMENT_SQL),
    "rerun_load": (jobs.rerun_load_job, sql.RERUN_LOAD_SQL),
    "top_genres": (jobs.top_genres_job, sql.TOP_GENRES_SQL),
    "weekly_report": (jobs.weekly_report_job, sql.WEEKLY_REPORT_SQL),
    "weekly_report_backfill": (jobs.weekly_report_backfill_job, sql.WEEKLY_REPORT_BACKFILL_SQL),
    "metric_table_functions": (jobs.metric_table_functions_job,
                               sql.METRIC_TABLE_FUNCTIONS_SQL),
    "audio_profile_by_listener": (jobs.audio_profile_by_listener_job,
                                  sql.AUDIO_PROFILE_BY_LISTENER_SQL),
    "listening_sessions": (jobs.listening_sessions_job, sql.LISTENING_SESSIONS_SQL),
    "frequent_track_sequences": (jobs.frequent_track_sequences_job, sql.FREQUENT_TRACK_SEQUENCES_SQL),
    "year_in_review": (jobs.year_in_review_job, sql.YEAR_IN_REVIEW_SQL),
    "features_as_of_play": (jobs.features_as_of_play_job, sql.FEATURES_AS_OF_PLAY_SQL),
}

DROP_COLUMNS = {"build_song": ["date_time_inserted"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    job, statement = CASES[name]
    df = job(spark, path)
    df = df.drop(*DROP_COLUMNS.get(name, []))
    assert_same_rows(spark_rows(df), duck_rows(duck_over(path), statement))


APPROX = {
    "approx_track_reach": (jobs.approx_track_reach_job, sql.APPROX_EXACT_TRACK_REACH_SQL),
    "approx_active_listeners": (jobs.approx_active_listeners_job,
                                sql.APPROX_EXACT_ACTIVE_LISTENERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(APPROX))
def test_estimates_within_five_percent_of_exact(spark, name, folder):
    path = os.path.join(data_root(), folder)
    job, statement = APPROX[name]
    got = {tuple(r)[0]: tuple(r)[1:] for r in job(spark, path).collect()}
    exact = {r[0]: r[1:] for r in duck_over(path).execute(statement).fetchall()}
    assert set(got) == set(exact)
    for key, (listeners, *rest) in exact.items():
        estimate = got[key][0]
        assert estimate >= 1 and abs(estimate - listeners) <= 0.05 * listeners
        assert list(got[key][1:]) == rest
