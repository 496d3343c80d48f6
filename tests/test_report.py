"""Weekly report, its text and HTML renderings, the outbox job and SQL functions."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from earshot.plans import load, report, sql_functions, weekly
from earshot.plans.model import ListeningModel

from . import golden

AS_OF = dt.date(2024, 1, 14)


@pytest.fixture(scope="module")
def two_listeners(spark):
    items = [golden.item(p, t) for p, t in golden.GOLDEN_PLAYS]
    quiet = [golden.item("2023-06-01T12:00:00Z", "t1")]
    rows = [golden.response(1, 20240114, "2024-01-14T12:00:00", items),
            golden.response(2, 20240114, "2024-01-14T12:00:00", quiet)]
    return ListeningModel(golden.responses_df(spark, rows), golden.profiles_df(spark),
                          golden.features_df(spark))


@pytest.fixture(scope="module")
def weekly_rows(two_listeners):
    m = two_listeners
    return {r.listener_id: r for r in
            report.weekly_report(m.song, m.plays_with_artist, m.track_decades, AS_OF).collect()}


def test_one_row_per_listener_with_sections(weekly_rows):
    active, quiet = weekly_rows[1], weekly_rows[2]
    assert active.period == "2024-01-08 - 2024-01-14"
    assert active.total_hours == Decimal("0.26")
    assert [(e.track, e.most_listened) for e in active.top_tracks] == [
        ("Alpha", 3), ("Beta & <Co>", 1), ("Delta", 1)]
    assert [e.rank for e in active.top_track_artists] == [1, 2, 3, 4]
    assert [(e.decade, e.total_played) for e in active.decades] == [
        ("1990's", 3), ("2020's", 1), ("Other", 1)]
    assert quiet.total_hours == Decimal("0.00")
    assert quiet.top_tracks == [] and quiet.decades == [] and quiet.top_artists == []


def test_text_lists_sections_in_order(two_listeners):
    m = two_listeners
    rep = report.weekly_report(m.song, m.plays_with_artist, m.track_decades, AS_OF)
    rows = {r.listener_id: r for r in report.render_text(rep, AS_OF).collect()}
    text = rows[1].text
    assert "2024-01-14" in rows[1].subject
    assert "2024-01-08 - 2024-01-14" in text and "0.26" in text
    order = [text.index(s) for s in ("1. Alpha - Amber: 2", "1. Alpha: 3", "1. Amber: 2",
                                     "1. 1990's: 3")]
    assert order == sorted(order)
    assert "Beta & <Co>" in text
    assert "0.00" in rows[2].text


def test_html_escapes_names_and_has_four_tables(two_listeners):
    m = two_listeners
    rep = report.weekly_report(m.song, m.plays_with_artist, m.track_decades, AS_OF)
    html = {r.listener_id: r.html for r in report.render_html(rep, AS_OF).collect()}[1]
    assert "Beta &amp; &lt;Co&gt;" in html and "Beta & <Co>" not in html
    assert html.count("<table>") == 4
    for header in ("<th>Song Name</th><th>Artist Name</th><th>Times Played</th>",
                   "<th>Song Name</th><th>Count</th>",
                   "<th>Artist Name</th><th>Times Played</th>",
                   "<th>Decade</th><th>Times Played</th>"):
        assert header in html


def test_backfill_equals_single_weeks(two_listeners):
    m = two_listeners
    history = report.weekly_report_history(m.song, m.plays_with_artist, m.track_decades,
                                           "2024-01-07", "2024-01-21")
    rows = {(r.listener_id, r.as_of): r for r in history.collect()}
    assert set(rows) == {(1, dt.date(2024, 1, 7)), (1, dt.date(2024, 1, 14))}
    single = report.weekly_report(m.song, m.plays_with_artist, m.track_decades, AS_OF,
                                  until=dt.datetime(2024, 1, 15)).collect()
    one = [r for r in single if r.listener_id == 1][0]
    assert rows[(1, AS_OF)].top_tracks == one.top_tracks
    assert rows[(1, AS_OF)].total_hours == one.total_hours
    week1 = rows[(1, dt.date(2024, 1, 7))]
    assert [(e.track, e.most_listened) for e in week1.top_tracks] == [
        ("Beta & <Co>", 1), ("Delta", 1)]


def test_outbox_rerun_replaces_its_date(spark):
    root = tempfile.mkdtemp(prefix="earshot-weekly-")
    wh = load.open_warehouse(spark, f"{root}/warehouse")
    args = (golden.golden_responses(spark), golden.profiles_df(spark), golden.features_df(spark))
    first = weekly.weekly_email_run(spark, wh, f"{root}/outbox", *args, AS_OF).collect()
    weekly.weekly_email_run(spark, wh, f"{root}/outbox", *args, AS_OF).collect()
    weekly.weekly_email_run(spark, wh, f"{root}/outbox", *args, dt.date(2024, 1, 21)).collect()
    outbox = weekly.read_outbox(spark, f"{root}/outbox").collect()
    assert len(first) == 1 and "Beta &amp; &lt;Co&gt;" in first[0].html
    assert sorted(r.as_of for r in outbox) == [AS_OF, dt.date(2024, 1, 21)]


def test_sql_functions_agree_with_dataframes(spark):
    m = ListeningModel(golden.golden_responses(spark), golden.profiles_df(spark),
                       golden.features_df(spark))
    sql_functions.register_metric_functions(spark, m.song, m.plays_with_artist,
                                            m.track_decades, AS_OF)
    tracks = spark.sql("SELECT * FROM get_most_listened_last_7days()").collect()
    assert [(r.track, r.most_listened) for r in tracks] == [
        ("Alpha", 3), ("Beta & <Co>", 1), ("Delta", 1)]
    hours = spark.sql("SELECT * FROM get_total_time_listened_hrs_last_7days()").first()[0]
    assert hours == Decimal("0.26")
    union = sql_functions.metric_function_results(spark).collect()
    assert {r.function for r in union} == set(sql_functions.FUNCTION_NAMES)
    decades = [(r.label1, int(r.value)) for r in union
               if r.function == "get_top_decades_last_7days"]
    assert decades == [("1990's", 3), ("2020's", 1), ("Other", 1)]


def test_sql_functions_over_the_stored_week(spark):
    wh = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-fn-"))
    load.etl_load(spark, wh, golden.golden_responses(spark), golden.profiles_df(spark),
                  golden.features_df(spark))
    weekly.register_warehouse_functions(spark, wh, AS_OF)
    pairs = spark.sql("SELECT * FROM get_song_artist_most_popular_last_7days()").collect()
    assert [(r.track_name, r.artist_name, r.times_played) for r in pairs] == [
        ("Alpha", "Amber", 2), ("Alpha", "Birch", 1), ("Beta & <Co>", "Birch", 1),
        ("Delta", "Dune", 1)]
    plan = spark.sql("SELECT * FROM get_top_decades_last_7days()")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(play_date" in plan


def test_report_from_warehouse_equals_report_from_landed_data(spark):
    import os

    from earshot import jobs
    from earshot.sources.landed import Landed

    from .compare import assert_same_rows, spark_rows
    from .conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    landed = Landed(spark, folder)
    wh = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-wr-"))
    load.etl_load(spark, wh, landed.play_responses(), landed.artist_profiles(),
                  landed.audio_features())
    day = jobs.latest_run_date(landed.play_responses())
    assert_same_rows(spark_rows(weekly.report_from_warehouse(wh, day)),
                     spark_rows(jobs.weekly_report_job(spark, folder)))
