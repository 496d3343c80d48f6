"""Physical plans: no Python in the hot path, pruned scans, limits inside map tasks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from earshot import jobs
from earshot.plans import load, weekly

from . import golden

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                    "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_fact", "top_track_artists_by_listener",
                                  "weekly_report", "build_fact_positional", "key_violations",
                                  "hours_history", "latest_plays"])
def test_no_python_in_plans(spark, sf_dir, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, sf_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_per_listener_limit_runs_before_the_shuffle(spark, sf_dir):
    df = jobs.top_tracks_by_listener_job(spark, sf_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_global_top_k_is_take_ordered(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_tracks_job(spark, sf_dir))


def test_warehouse_report_reads_only_the_week(spark):
    wh = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-plan-"))
    load.etl_load(spark, wh, golden.golden_responses(spark), golden.profiles_df(spark),
                  golden.features_df(spark))
    report = weekly.report_from_warehouse(wh, dt.date(2024, 1, 14))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(play_date" in plan
    assert "play_date#" in plan and ">= 2024-01-07" in plan
    rows = {r.listener_id: r for r in report.collect()}
    assert [(e.track, e.most_listened) for e in rows[1].top_tracks] == [
        ("Alpha", 3), ("Beta & <Co>", 1), ("Delta", 1)]


@pytest.mark.parametrize("name", ["total_hours", "top_tracks", "total_hours_by_listener"])
def test_landed_scan_reads_only_needed_fields(spark, sf_dir, name):
    # Plans cut long schemas short unless told otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(getattr(jobs, f"{name}_job")(spark, sf_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "duration_ms:int" in plan
    assert "external_urls" not in plan


def test_artist_metrics_leave_features_alone(spark, sf_dir):
    plan = plan_text(jobs.top_track_artists_job(spark, sf_dir))
    assert "audio_features" not in plan
    assert plan.count("play_responses.parquet") <= 2


@pytest.mark.parametrize("name", ["build_fact_positional", "fact_reconciliation"])
def test_positional_lists_are_made_once_per_response(spark, sf_dir, name):
    plan = getattr(jobs, f"{name}_job")(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    made = next(i for i, line in enumerate(lines) if "array_position" in line)
    # Inputs stand below what reads them.
    assert "Generate posexplode" in lines[made - 1], plan
    assert plan.count("array_position") == 3, plan


@pytest.mark.parametrize("name", ["build_album", "build_artist", "build_feature"])
def test_dimensions_derive_no_play_times(spark, sf_dir, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, sf_dir))
    assert "convert_timezone" not in plan and "from_utc_timestamp" not in plan


def test_play_times_are_derived_once_for_each_item(spark, sf_dir):
    plan = jobs.build_song_job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "convert_timezone" not in plan  # looks zones up by name for every row
    assert plan.count("from_utc_timestamp") == 1, plan


def test_landing_run_of_features_needs_no_order_within_a_run(spark, sf_dir):
    plan = plan_text(jobs.landed_model(spark, sf_dir).table_with_landing_run("feature"))
    assert "fetched_at" not in plan, plan
