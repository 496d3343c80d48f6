"""Importing the warehouses of an earlier load: links set by key, nothing stored changes."""

from __future__ import annotations

import datetime as dt
import tempfile

from earshot import schemas
from earshot.plans import load, migrate
from earshot.plans.model import ListeningModel

from . import golden
from .compare import assert_same_rows, spark_rows

TIME = dt.datetime(2023, 5, 1, 12)


def old_tables(spark):
    """Made up: listener 1 has a play that also landed; t9 never landed; rows repeat."""
    def song(listener, track, key):
        return (listener, track, "Title", 1000, 5, TIME, key, TIME)
    songs = [song(1, "t1", "t11705179600"), song(8, "t2", "t21"), song(8, "t9", "t91"), song(8, "t9", "t91"), song(9, "t9", "t92")]
    facts = [(1, "t11705179600", None, "a9", "t1", 1, -1.0, None),
             (8, "t21", "al2", "a2", "t2", 1, -1.0, None),
             (8, "t91", None, "a1", None, 1, None, "pop"), (8, "t91", "old2", "a1", None, 1, None, "pop"),
             (9, "t92", "old1", None, None, 1, None, None)]
    feature = (8, .1, .2, 3, -3.5, 1, .1, .1, .1, .1, .1, 90.0, "t9")
    schema = "listener_id long, {}"
    columns = {"old_song": "track_id string, track_name string, track_duration int, track_popularity int, date_time_played timestamp_ntz, unique_identifier string, date_time_inserted timestamp_ntz",
               "old_album": "album_id string, name string, release_date string, total_tracks int, url string",
               "old_artist": "artist_id string, name string, url string, genre string",
               "old_feature": ", ".join(f"{m} {'int' if m in ('key', 'mode') else 'double'}" for m in schemas.FEATURE_MEASURES) + ", feature_id string",
               "old_fact": "unique_identifier string, album_id string, artist_id string, feature_id string, duration_played int, loudness double, genre string"}
    rows = {"old_song": songs, "old_album": [(8, "old1", "Old", "1999", 3, None), (9, "old1", "Old, renamed", "1999", 3, None)],
            "old_artist": [(8, "a1", "Amber", None, "other")], "old_feature": [feature, feature], "old_fact": facts}
    return {name: spark.createDataFrame(rows[name], schema.format(columns[name])) for name in migrate.OLD_TABLES}


def test_links_are_set_by_key_and_import_repeats_cleanly(spark):
    landed = ListeningModel(golden.golden_responses(spark), golden.profiles_df(spark), golden.features_df(spark))
    warehouse = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-migrate-"))
    load.etl_load(spark, warehouse, landed.responses, landed.profiles, landed.features)
    stored = {name: spark_rows(warehouse.read(name)) for name in schemas.LOAD_ORDER}
    key = landed.fact.where("feature_id = 't1'").orderBy("unique_identifier").first().unique_identifier
    old = old_tables(spark)
    old["old_song"] = old["old_song"].replace("t11705179600", key)
    old["old_fact"] = old["old_fact"].replace("t11705179600", key)
    rows = {r.unique_identifier: tuple(r)[2:] for r in migrate.migrate_old_warehouses(warehouse, old, landed).collect()}
    assert len(rows) == 4
    assert rows[key][:4] == ("al1", "a1", "t1", 180000) and rows[key][-2:] == (False, True)
    assert rows["t21"][:4] == ("al2", "a2", "t2", 1000) and rows["t21"][-2:] == (True, False)
    # A track that never landed: the smallest old album, the listener's own features.
    assert rows["t91"][:3] == ("old1", None, "t9") and float(rows["t91"][4]) == -3.5 and rows["t91"][-2:] == (True, True)
    assert rows["t92"][:3] == ("old1", None, None) and rows["t92"][-2:] == (True, False)
    for name in schemas.LOAD_ORDER:
        assert not stored[name] - spark_rows(warehouse.read(name))
    assert warehouse.read("album").where("album_id = 'old1'").first().name == "Old"
    after = {name: spark_rows(warehouse.read(name)) for name in schemas.LOAD_ORDER}
    again = migrate.migrate_old_warehouses(warehouse, old, landed)
    assert again.where("inserted").count() == 0
    for name in schemas.LOAD_ORDER:
        assert_same_rows(spark_rows(warehouse.read(name)), after[name])


def test_old_plays_are_worked_out_once_and_found_without_a_date(spark, monkeypatch):
    landed = ListeningModel(golden.golden_responses(spark), golden.profiles_df(spark), golden.features_df(spark))
    warehouse = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-migrate-"))
    load.etl_load(spark, warehouse, landed.responses, landed.profiles, landed.features)
    stored, old, plans = warehouse.read("fact").orderBy(*schemas.PLAY_KEY).first(), old_tables(spark), []
    undated = [(stored.listener_id, "t1", "Title", 1000, 5, None, stored.unique_identifier, TIME)]
    old["old_song"] = old["old_song"].union(spark.createDataFrame(undated, old["old_song"].schema))
    relink = migrate.relinked_facts
    monkeypatch.setattr(migrate, "relinked_facts", lambda plays, *rest: plans.append(
        plays._jdf.queryExecution().optimizedPlan().toString()) or relink(plays, *rest))
    rows = {(r.listener_id, r.unique_identifier): r for r in migrate.migrate_old_warehouses(warehouse, old, landed).collect()}
    assert len(rows) == 5 and "Aggregate" not in plans[0], plans
    found = rows[stored.listener_id, stored.unique_identifier]
    assert not found.inserted and (found.album_id, found.genre) == (stored.album_id, stored.genre)
