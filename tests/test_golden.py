"""The golden batch: one response of six plays with hand-worked expected tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from earshot.operators import metrics, positional
from earshot.operators.increments import new_fact_rows
from earshot.plans.model import ListeningModel

from . import golden

AS_OF = dt.date(2024, 1, 14)


@pytest.fixture(scope="module")
def model(spark):
    return ListeningModel(golden.golden_responses(spark), golden.profiles_df(spark),
                          golden.features_df(spark))


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_song_keys_and_local_times(model):
    song = {r.unique_identifier: r for r in model.song.collect()}
    assert set(song) == {"t11705179600", "t21705147207", "t11705060800", "t31704888000",
                         "t41704585600", "t21704585600"}
    assert song["t11705179600"].date_time_played == dt.datetime(2024, 1, 13, 21, 0, 0, 500000)
    assert song["t21705147207"].date_time_played == dt.datetime(2024, 1, 13, 12, 0, 7)
    assert song["t41704585600"].play_date == dt.date(2024, 1, 7)


def test_dimension_row_counts(model):
    assert model.song.count() == 6
    assert model.album.count() == 3
    assert model.artist.count() == 4
    assert model.feature.count() == 4
    assert model.fact.count() == 6


def test_artist_genres(model):
    genres = dict(_rows(model.artist, "artist_id", "genre"))
    assert genres == {"a1": "pop, dance pop", "a2": "rock", "a3": "jazz", "a4": ""}


def test_fact_by_key(model):
    fact = {r.unique_identifier: (r.album_id, r.artist_id, r.feature_id, r.loudness)
            for r in model.fact.collect()}
    assert fact["t11705179600"][:3] == ("al1", "a1", "t1")
    assert fact["t21705147207"][:3] == ("al2", "a2", "t2")
    assert fact["t11705060800"][:3] == ("al1", "a1", "t1")
    assert fact["t31704888000"][:3] == ("al3", "a2", "t3")
    assert fact["t41704585600"][:3] == ("al1", "a4", "t4")
    assert fact["t21704585600"][:3] == ("al2", "a2", "t2")
    assert fact["t41704585600"][3] == Decimal("-9.1250000000")


def test_fact_by_position(model):
    pos = positional.build_fact_positional(model.responses, model.feature, model.artist)
    rows = {r.item_pos: (r.album_id, r.artist_id, r.feature_id) for r in pos.collect()}
    assert rows == {
        0: ("al1", "a1", "t1"),
        1: ("al2", "a2", "t2"),
        2: (None, "a3", None),
        3: ("al3", None, "t3"),
        4: (None, None, "t4"),
        5: (None, "a4", None),
    }


def test_reconciliation_lists_misaligned_plays(model):
    pos = positional.build_fact_positional(model.responses, model.feature, model.artist)
    diff = positional.fact_reconciliation(pos, model.fact)
    assert {r.unique_identifier for r in diff.collect()} == {
        "t11705060800", "t31704888000", "t41704585600", "t21704585600"}


def test_positional_facts_reinserted_with_all_keys(model, spark):
    pos = positional.build_fact_positional(model.responses, model.feature, model.artist)
    as_fact = pos.select("unique_identifier", "album_id", "artist_id", "feature_id",
                         "duration_played", "loudness", "genre", "listener_id")
    again = new_fact_rows(as_fact, as_fact, "all_keys")
    assert again.count() == 4
    assert new_fact_rows(as_fact, as_fact, "play").count() == 0


def test_weekly_metrics(model):
    assert _rows(metrics.top_tracks(model.song, AS_OF), "rank", "track", "most_listened") == [
        (1, "Alpha", 3), (2, "Beta & <Co>", 1), (3, "Delta", 1)]
    assert _rows(metrics.total_hours(model.song, AS_OF), "total_time_listened_hrs") == [
        (Decimal("0.26"),)]
    pairs = metrics.top_track_artists(model.plays_with_artist, AS_OF)
    assert _rows(pairs, "track_name", "artist_name", "times_played") == [
        ("Alpha", "Amber", 2), ("Alpha", "Birch", 1), ("Beta & <Co>", "Birch", 1),
        ("Delta", "Dune", 1)]
    assert _rows(metrics.top_artists(model.plays_with_artist, AS_OF), "name",
                 "number_of_song_played") == [("Amber", 2), ("Birch", 2), ("Dune", 1)]
    assert _rows(metrics.top_decades(model.track_decades, AS_OF), "decade", "total_played") == [
        ("1990's", 3), ("2020's", 1), ("Other", 1)]
    assert _rows(metrics.plays_by_decade(model.track_decades, AS_OF), "rank", "decade",
                 "total_played") == [(1, "Other", 1), (2, "2020's", 1), (3, "1990's", 3)]


def test_until_bounds_the_window(model):
    until = dt.datetime(2024, 1, 13, 0, 0)
    assert _rows(metrics.top_tracks(model.song, AS_OF, until=until), "track",
                 "most_listened") == [("Alpha", 2), ("Delta", 1)]


def test_per_listener_equals_overall_for_one_listener(model):
    overall = _rows(metrics.top_tracks(model.song, AS_OF), "rank", "track", "most_listened")
    per = _rows(metrics.top_tracks(model.song, AS_OF, by=["listener_id"]), "rank", "track",
                "most_listened")
    assert sorted(per) == sorted(overall)
