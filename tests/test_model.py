"""Restricting a model to a time range keeps exactly the plays of that range."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from earshot import jobs
from earshot.plans import report

from .compare import assert_same_rows, spark_rows
from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restricted_plays_equal_filtered_full_plays(spark, folder):
    m = jobs.landed_model(spark, os.path.join(data_root(), folder))
    start, end = dt.date(2024, 3, 3), dt.datetime(2024, 3, 10, 12, 30, 0, 500000)
    part = m.restricted(start, end)
    cut = F.col("date_time_played") > F.lit(start).cast("timestamp_ntz")
    cut = cut & (F.col("date_time_played") < F.lit(end).cast("timestamp_ntz"))
    assert_same_rows(spark_rows(part.plays.where(cut)), spark_rows(m.plays.where(cut)))
    assert_same_rows(spark_rows(part.plays_with_artist.where(cut)),
                     spark_rows(m.plays_with_artist.where(cut)))
    assert_same_rows(spark_rows(part.track_decades.where(cut)),
                     spark_rows(m.track_decades.where(cut)))


def test_weekly_report_job_equals_full_computation(spark, sf_dir):
    m = jobs.landed_model(spark, sf_dir)
    day = jobs.latest_run_date(m.responses)
    full = report.weekly_report(m.song, m.plays_with_artist, m.track_decades, day)
    assert_same_rows(spark_rows(jobs.weekly_report_job(spark, sf_dir)), spark_rows(full))


def test_backfill_job_equals_full_computation(spark, sf_dir):
    m = jobs.landed_model(spark, sf_dir)
    first, last = jobs.run_span(m.responses)
    full = report.weekly_report_history(m.song, m.plays_with_artist, m.track_decades,
                                        first, last)
    assert_same_rows(spark_rows(jobs.weekly_report_backfill_job(spark, sf_dir)),
                     spark_rows(full))
