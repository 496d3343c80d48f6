"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from earshot.__main__ import available_jobs, main

from .conftest import data_root


def test_cli_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="earshot-cli-"), "top")
    assert main(["top_tracks", os.path.join(data_root(), "sf0.001"), "--out", out,
                 "--as-of", "2024-03-31"]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5 and {"rank", "track", "most_listened"} <= set(rows[0].asDict())
    assert "weekly_report" in available_jobs() and "etl_load" in available_jobs()
