"""Warehouse loads: equal to the built tables, repeatable, resumable, incremental."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.jobs import landed_model, middle_run
from earshot.operators import increments
from earshot.plans import load
from earshot.plans.model import ListeningModel
from earshot.sources.landed import Landed
from earshot.sources.warehouse import Warehouse

from . import golden
from .compare import assert_same_rows, spark_rows
from .conftest import data_root

SMALL = "sf0.001"


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="earshot-wh-")


def _landed(spark, folder=SMALL):
    landed = Landed(spark, os.path.join(data_root(), folder))
    return landed.play_responses(), landed.artist_profiles(), landed.audio_features()


def _stored(warehouse, name):
    df = warehouse.read(name)
    return df.drop("date_time_inserted") if name == "song" else df


def _built(model, name):
    df = model.table(name)
    return df.drop("date_time_inserted") if name == "song" else df


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_load_equals_built_tables_and_is_repeatable(spark, folder):
    responses, profiles, features = _landed(spark, folder)
    wh = load.open_warehouse(spark, fresh_root())
    first = dict(load.etl_load(spark, wh, responses, profiles, features).collect())
    model = landed_model(spark, os.path.join(data_root(), folder))
    for name in schemas.LOAD_ORDER:
        assert first[name] == model.table(name).count()
        assert_same_rows(spark_rows(_stored(wh, name)), spark_rows(_built(model, name)))
    assert first["fact"] == first["song"]
    again = dict(load.etl_load(spark, wh, responses, profiles, features).collect())
    assert set(again.values()) == {0}
    reopened = Warehouse(spark, wh.root, load.warehouse_tables())
    assert reopened.read("fact").count() == first["fact"]


def test_two_runs_equal_one_and_match_new_rows(spark):
    responses, profiles, features = _landed(spark)
    split = middle_run(responses)
    wh = load.open_warehouse(spark, fresh_root())
    second = dict(load.load_in_two_runs(spark, wh, responses, profiles, features,
                                        split).collect())
    model_all = landed_model(spark, os.path.join(data_root(), SMALL))
    for name in schemas.LOAD_ORDER:
        assert_same_rows(spark_rows(_stored(wh, name)), spark_rows(_built(model_all, name)))
    stored = ListeningModel(responses.where(F.col("batch_id") <= split), profiles, features)
    incoming = ListeningModel(responses.where(F.col("batch_id") > split), profiles, features)
    assert second["song"] == increments.new_table_rows(
        incoming.song, stored.song, ["listener_id", "unique_identifier"]).count()
    assert second["album"] == increments.new_table_rows(
        incoming.album, stored.album, ["album_id"]).count()
    assert second["fact"] == increments.new_fact_rows(incoming.fact, stored.fact).count()
    assert second["fact"] == second["song"]
    repeat = dict(load.etl_load(spark, wh, responses.where(F.col("batch_id") > split),
                                profiles, features).collect())
    assert set(repeat.values()) == {0}


@pytest.mark.parametrize("stop_after", ["song", "artist"])
def test_rerun_completes_a_stopped_load(spark, stop_after):
    responses, profiles, features = _landed(spark)
    wh = load.open_warehouse(spark, fresh_root())
    rerun = dict(load.rerun_after_stop(spark, wh, responses, profiles, features,
                                       stop_after).collect())
    model = landed_model(spark, os.path.join(data_root(), SMALL))
    stop = schemas.LOAD_ORDER.index(stop_after)
    for i, name in enumerate(schemas.LOAD_ORDER):
        expected = 0 if i <= stop else model.table(name).count()
        assert rerun[name] == expected
        assert_same_rows(spark_rows(_stored(wh, name)), spark_rows(_built(model, name)))


def test_stopped_load_builds_no_later_table(spark):
    responses, _, features = _landed(spark)
    wh = load.open_warehouse(spark, fresh_root())
    # Without profiles there can be no artists.
    stored = load.etl_load(spark, wh, responses, None, features, stop_after="album").collect()
    assert [row.table_name for row in stored] == ["song", "album"]


def test_empty_input_fails_before_writing(spark):
    empty = golden.responses_df(spark, [golden.response(1, 20240114, "2024-01-14T12:00:00", [])])
    wh = load.open_warehouse(spark, fresh_root())
    with pytest.raises(load.NoValidPlays):
        load.etl_load(spark, wh, empty, golden.profiles_df(spark), golden.features_df(spark))
    assert all(wh.read(name).count() == 0 for name in schemas.LOAD_ORDER)


def test_invalid_items_land_in_quarantine(spark):
    items = [golden.item("2024-01-13T03:00:00Z", "t1"), golden.item("bad", "t2")]
    rows = golden.responses_df(spark, [golden.response(1, 20240114, "2024-01-14T12:00:00",
                                                       items)])
    wh = load.open_warehouse(spark, fresh_root())
    load.etl_load(spark, wh, rows, golden.profiles_df(spark), golden.features_df(spark))
    load.etl_load(spark, wh, rows, golden.profiles_df(spark), golden.features_df(spark))
    q = wh.read(load.QUARANTINE).collect()
    assert [(r.item_pos, r.reason) for r in q] == [(1, "bad_played_at")]
    assert wh.read("song").count() == 1


def test_stored_album_keeps_first_name(spark):
    first = golden.responses_df(spark, [golden.response(1, 20240114, "2024-01-14T12:00:00",
                                                        [golden.item("2024-01-13T03:00:00Z",
                                                                     "t1")])])
    later = golden.responses_df(spark, [golden.response(1, 20240120, "2024-01-20T12:00:00",
                                                        [golden.item("2024-01-19T03:00:00Z", "t1",
                                                                     album_name="Renamed")])])
    wh = load.open_warehouse(spark, fresh_root())
    p, f = golden.profiles_df(spark), golden.features_df(spark)
    load.etl_load(spark, wh, first, p, f)
    added = dict(load.etl_load(spark, wh, later, p, f).collect())
    assert added["album"] == 0 and added["song"] == 1
    assert wh.read("album").first().name == "First Light"


def test_conform_rejects_missing_columns(spark):
    wh = load.open_warehouse(spark, fresh_root())
    bad = spark.createDataFrame([("x",)], "album_id string")
    with pytest.raises(ValueError):
        wh.append("album", bad)


def test_tables_registered_in_the_catalog(spark):
    wh = load.open_warehouse(spark, fresh_root())
    load.etl_load(spark, wh, golden.golden_responses(spark), golden.profiles_df(spark),
                  golden.features_df(spark))
    names = wh.register("listening_test")
    assert "listening_test.fact" in names
    assert spark.sql("SELECT count(*) FROM listening_test.song").first()[0] == 6
    dates = spark.sql("SELECT count(DISTINCT play_date) FROM listening_test.fact").first()[0]
    assert dates == 4


def test_genres_by_name_search_when_asked(spark):
    wh = load.open_warehouse(spark, fresh_root())
    searches = golden.searches_df(spark, {"Amber": "a1", "Birch": "a3", "Cedar": None,
                                          "Dune": "a4"})
    load.etl_load(spark, wh, golden.golden_responses(spark), golden.profiles_df(spark),
                  golden.features_df(spark), searches, genre_source="search")
    genres = {r.artist_id: r.genre for r in wh.read("artist").collect()}
    assert genres == {"a1": "pop, dance pop", "a2": "jazz", "a3": None, "a4": ""}
    with pytest.raises(ValueError):
        load.etl_load(spark, wh, golden.golden_responses(spark), golden.profiles_df(spark),
                      golden.features_df(spark), genre_source="search")


def test_added_rows_are_counted_without_a_copy(spark):
    warehouse = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-count-"))
    rows = spark.createDataFrame([("a", "x", "y", None), ("b", "x", "y", None)], schemas.ARTIST_TABLE)
    assert warehouse.append_and_count("artist", rows.limit(1)) == 1
    assert warehouse.append_and_count("artist", rows) == 1
    assert warehouse.append_and_count("artist", rows) == 0
