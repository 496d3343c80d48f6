"""Odd inputs: clock changes, colliding keys, bad dates, nulls and missing lookups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from earshot.functions import (
    decade_label, local_epoch_seconds, local_time, ms_to_hours, played_utc, release_year)
from earshot.operators import metrics, quality
from earshot.operators.flatten import flatten_plays
from earshot.plans.model import ListeningModel

from . import golden


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_summer_time_conversion(spark):
    assert _one(spark, local_time("v"), "2024-07-01T12:00:07Z") == dt.datetime(2024, 7, 1, 7, 0, 7)
    assert _one(spark, local_epoch_seconds(local_time("v")), "2024-07-01T12:00:07Z") == 1719817207


def test_local_time_follows_the_zone_around_clock_changes(spark):
    for text, local in [("2024-03-10T07:59:59.9999Z", "2024-03-10 01:59:59.999"),
                        ("2024-03-10T08:00:00Z", "2024-03-10 03:00:00"),
                        ("2024-11-03T06:59:59.5Z", "2024-11-03 01:59:59.5"),
                        ("2024-11-03T07:00:00.000Z", "2024-11-03 01:00:00"),
                        ("1967-04-30T07:59:59.500Z", "1967-04-30 01:59:59.5"), ("2024-02-30T07:00:00Z", None)]:
        assert _one(spark, local_time("v").cast("string"), text) == local


def test_fraction_beyond_milliseconds_is_cut(spark):
    assert _one(spark, local_time("v"), "2024-01-14T03:00:00.123987Z") == \
        dt.datetime(2024, 1, 13, 21, 0, 0, 123000)


@pytest.mark.parametrize("text", ["2024-13-01T00:00:00Z", "garbage", "", "2024-01-01 10:00:00",
                                  "2024-01-01T10:00:00+01:00"])
def test_unparseable_play_times(spark, text):
    assert _one(spark, played_utc("v"), text) is None


def test_session_zone_does_not_change_times(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert _one(spark, local_epoch_seconds(local_time("v")),
                    "2023-11-05T07:30:00.750Z") == 1699147800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_autumn_clock_change_collides_and_keeps_first(spark):
    items = [golden.item("2023-11-05T07:30:00.750Z", "t1"),
             golden.item("2023-11-05T06:30:00.250Z", "t1")]
    responses = golden.responses_df(spark, [golden.response(1, 20240115, "2024-01-15T00:00:00",
                                                            items)])
    m = ListeningModel(responses)
    assert m.song.count() == 1
    kept = quality.play_key_collisions(m.items).collect()
    assert len(kept) == 1 and kept[0].plays == 2
    assert kept[0].unique_identifier == "t11699147800"
    assert kept[0].kept_played_at == "2023-11-05T07:30:00.750Z"


def test_two_listeners_same_second_both_kept(spark):
    rows = [golden.response(lid, 20240114, "2024-01-14T12:00:00",
                            [golden.item("2024-01-14T03:00:00.500Z", "t1")]) for lid in (1, 2)]
    assert ListeningModel(golden.responses_df(spark, rows)).song.count() == 2


def test_retried_and_overlapping_responses_count_once(spark):
    first = golden.response(1, 20240114, "2024-01-14T12:00:00",
                            [golden.item(p, t) for p, t in golden.GOLDEN_PLAYS[:3]])
    overlap = golden.response(1, 20240115, "2024-01-15T12:00:00",
                              [golden.item("2024-01-15T01:00:00Z", "t4")]
                              + [golden.item(p, t) for p, t in golden.GOLDEN_PLAYS[:2]])
    responses = golden.responses_df(spark, [first, first, overlap])
    m = ListeningModel(responses)
    assert m.song.count() == 4
    dups = quality.duplicate_responses(responses).collect()
    assert [(d.copies, d.n_items) for d in dups] == [(2, 3)]
    batches = {r.batch_id: r for r in quality.batch_validation(responses, m.plays).collect()}
    assert batches[20240114].repeated == 1 and batches[20240114].new_plays == 3
    assert batches[20240115].new_plays == 1 and batches[20240115].items == 3


@pytest.mark.parametrize("text,year,label", [
    ("0000", 0, "Other"), ("1949", 1949, "Other"), ("2050", 2050, "Other"), ("", None, "Other"),
    (None, None, "Other"), ("1950", 1950, "1950's"), ("2049-12", 2049, "2040's"),
    ("1999-12-31", 1999, "1990's"), ("19x9", None, "Other"), ("-05", None, "Other")])
def test_release_years_and_decades(spark, text, year, label):
    assert _one(spark, release_year("v"), text) == year
    assert _one(spark, decade_label(release_year("v")), text) == label


@pytest.mark.parametrize("ms,hours", [(54000, "0.02"), (918000, "0.26"), (17999, "0.00"),
                                      (18000, "0.01"), (3_600_000 * 5 + 18000, "5.01")])
def test_hours_round_half_up_once(spark, ms, hours):
    assert _one(spark, ms_to_hours("v"), ms, "v long") == Decimal(hours)


def test_hours_sum_before_rounding(spark):
    song = spark.createDataFrame(
        [(1, d, dt.datetime(2024, 1, 13, 10)) for d in (12000, 12000, 30000)],
        "listener_id long, track_duration int, date_time_played timestamp_ntz")
    assert metrics.total_hours(song, "2024-01-14").first()[0] == Decimal("0.02")


def test_empty_week_gives_one_null_row(spark):
    m = ListeningModel(golden.golden_responses(spark))
    rows = metrics.total_hours(m.song, "2025-01-01").collect()
    assert len(rows) == 1 and rows[0][0] is None
    assert metrics.top_tracks(m.song, "2025-01-01").count() == 0


def test_null_title_counts_zero(spark):
    items = [golden.item("2024-01-13T03:00:00Z", "t1", name=None),
             golden.item("2024-01-13T04:00:00Z", "t3", name=None)]
    items[0]["track"]["name"] = None
    items[1]["track"]["name"] = None
    responses = golden.responses_df(spark, [golden.response(1, 20240114, "2024-01-14T12:00:00",
                                                            items)])
    rows = metrics.top_tracks(ListeningModel(responses).song, "2024-01-14").collect()
    assert [(r.track, r.most_listened) for r in rows] == [(None, 0)]


def test_missing_lookups_keep_the_fact(spark):
    genres = {"a1": [], "a2": ["rock"]}
    m = ListeningModel(golden.golden_responses(spark), golden.profiles_df(spark, genres),
                       golden.features_df(spark, {"t1": -5.5}))
    artist = {r.artist_id: r.genre for r in m.artist.collect()}
    assert artist["a1"] == "" and artist["a3"] is None and artist["a4"] is None
    fact = m.fact.collect()
    assert len(fact) == 6
    no_feature = [r for r in fact if r.unique_identifier.startswith("t2")]
    assert all(r.feature_id is None and r.loudness is None for r in no_feature)
    unmatched = quality.unmatched_artists(m.artist, m.profiles, m.fact).collect()
    assert {(r.artist_id, r.plays) for r in unmatched} == {("a3", 0), ("a4", 1)}
    tracks = quality.unmatched_tracks(m.plays, m.features).collect()
    assert {(r.track_id, r.plays) for r in tracks} == {("t2", 2), ("t3", 1), ("t4", 1)}


def test_invalid_items_quarantined_not_loaded(spark):
    items = [golden.item("2024-01-13T03:00:00Z", "t1"), golden.item("not a time", "t2"),
             golden.item("2024-01-13T05:00:00Z", None)]
    responses = golden.responses_df(spark, [golden.response(1, 20240114, "2024-01-14T12:00:00",
                                                            items)] * 2)
    q = quality.quarantine_plays(responses).collect()
    assert sorted((r.item_pos, r.reason) for r in q) == [(1, "bad_played_at"),
                                                         (2, "null_track_id")]
    assert ListeningModel(responses).song.count() == 1


def test_flatten_keeps_every_item(spark):
    items = [golden.item(p, t) for p, t in golden.GOLDEN_PLAYS]
    items[0]["track"]["artists"] = []
    rows = [golden.response(1, 20240114, "2024-01-14T12:00:00", items),
            golden.response(1, 20240115, "2024-01-15T12:00:00", [])]
    flat = flatten_plays(golden.responses_df(spark, rows)).orderBy("item_pos").collect()
    assert len(flat) == 6
    assert flat[0].artist_id is None and flat[0].n_artists == 0
    assert flat[1].n_artists == 2 and flat[1].album_artist_id == "a2"


def test_renamed_album_keeps_first_name(spark):
    early = golden.response(1, 20240114, "2024-01-14T12:00:00",
                            [golden.item("2024-01-13T03:00:00Z", "t1")])
    late = golden.response(1, 20240120, "2024-01-20T12:00:00",
                           [golden.item("2024-01-19T03:00:00Z", "t1", album_name="New Name")])
    m = ListeningModel(golden.responses_df(spark, [late, early]))
    assert m.album.where(F.col("album_id") == "al1").first().name == "First Light"
    changes = quality.album_name_changes(m.items, m.album).collect()
    assert [(c.stored_name, c.other_name, c.plays) for c in changes] == [
        ("First Light", "New Name", 1)]


def test_key_violations_report_duplicates_and_nulls(spark):
    items = [golden.item("2024-01-13T03:00:00Z", "t1"),
             golden.item("2024-01-13T03:00:00.400Z", "t1"),
             golden.item("2024-01-13T05:00:00Z", None),
             golden.item("2024-01-19T03:00:00Z", "t1", album_name="New Name")]
    responses = golden.responses_df(spark, [golden.response(1, 20240114, "2024-01-14T12:00:00",
                                                            items)])
    found = {(r.table_name, r.key, r.kind) for r in
             quality.key_violations(responses, golden.features_df(spark)).collect()}
    assert ("song", "1:t11705093200", "duplicate") in found
    assert ("song", None, "null_key") in found
    assert ("album", "al1", "duplicate") in found


def test_search_resolution_reasons(spark):
    m = ListeningModel(golden.golden_responses(spark), golden.profiles_df(spark),
                       golden.features_df(spark))
    from earshot.operators.search import resolve_artist_by_search, search_mismatches
    searches = golden.searches_df(spark, {"Amber": "a1", "Birch": "a3", "Cedar": None,
                                          "Dune": "a9"})
    resolved = {r.artist_id: r for r in
                resolve_artist_by_search(m.artist, searches, m.profiles).collect()}
    assert resolved["a1"].same_artist and resolved["a1"].genre == "pop, dance pop"
    assert resolved["a2"].matched_artist_id == "a3" and resolved["a2"].genre == "jazz"
    reasons = {r.artist_id: r.reason for r in
               search_mismatches(m.artist, searches, m.profiles).collect()}
    assert reasons == {"a2": "other_artist", "a3": "no_hit", "a4": "no_profile"}
    no_search = golden.searches_df(spark, {"Amber": "a1"})
    reasons = {r.artist_id: r.reason for r in
               search_mismatches(m.artist, no_search, m.profiles).collect()}
    assert reasons == {"a2": "no_search", "a3": "no_search", "a4": "no_search"}
