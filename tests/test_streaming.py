"""The streaming load: restarts add nothing, empty runs are skipped, old plays load."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators import dimensions as dims
from earshot.plans import load
from earshot.streaming import ingest

from . import stream_runs as runs


def test_stream_run_by_run_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="earshot-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = load.open_warehouse(spark, f"{root}/warehouse")
    profiles, features = runs.profiles_df(spark), runs.features_df(spark)
    for i, batch in enumerate(runs.batches(spark)):
        batch.coalesce(1).write.parquet(f"{landing}/run-{i}")
        ingest.start_ingest(spark, landing, wh, checkpoint, profiles, features).awaitTermination()
    counts = dict(load.stored_counts(spark, wh).collect())
    assert counts["song"] == runs.DISTINCT_PLAYS == counts["fact"]
    ingest.start_ingest(spark, landing, wh, checkpoint, profiles, features).awaitTermination()
    assert dict(load.stored_counts(spark, wh).collect()) == counts
    log = {(r.batch_id, r.table_name): r.rows for r in ingest.read_inserts_log(spark, wh).collect()}
    assert log[(20240101, "song")] == 2 and log[(20240103, "song")] == 1
    assert log[(20240104, "song")] == 1 and (20240102, "song") not in log
    daily = {(r.play_date.isoformat(), r.plays) for r in ingest.read_daily_hours(spark, wh).collect()}
    assert ("2022-05-01", 1) in daily


def test_stream_equals_batch_load(spark):
    root = tempfile.mkdtemp(prefix="earshot-stream-")
    wh = load.open_warehouse(spark, f"{root}/warehouse")
    profiles, features = runs.profiles_df(spark), runs.features_df(spark)
    for i, batch in enumerate(runs.batches(spark)):
        batch.coalesce(1).write.parquet(f"{root}/landing/run-{i}")
    ingest.start_ingest(spark, f"{root}/landing", wh, f"{root}/checkpoint", profiles,
                        features).awaitTermination()
    batch_wh = load.open_warehouse(spark, f"{root}/batch")
    everything = spark.read.parquet(f"{root}/landing/*")
    load.etl_load(spark, batch_wh, everything, profiles, features)
    for name in ("song", "album", "artist", "feature", "fact"):
        a = wh.read(name).drop("date_time_inserted") if name == "song" else wh.read(name)
        b = (batch_wh.read(name).drop("date_time_inserted") if name == "song"
             else batch_wh.read(name))
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_first_version_wins_whatever_file_it_lies_in(spark):
    # Made up: one run in two files, the later response written first under another album name.
    root = tempfile.mkdtemp(prefix="earshot-stream-")
    earlier = runs.response(20240101, "2024-01-01T10:00:00", [runs.item("2024-01-01T09:00:00Z", "t1")])
    later = runs.response(20240101, "2024-01-01T12:00:00", [runs.item("2024-01-01T11:00:00Z", "t1")])
    later["items"][0]["track"]["album"]["name"] = "Later Name"
    for i, response in enumerate((later, earlier)):
        spark.createDataFrame([response], schemas.PLAY_RESPONSES).coalesce(1).write.parquet(f"{root}/landing/{i}")
    wh = load.open_warehouse(spark, f"{root}/warehouse")
    ingest.start_ingest(spark, f"{root}/landing", wh, f"{root}/checkpoint", runs.profiles_df(spark),
                        runs.features_df(spark)).awaitTermination()
    assert [r["name"] for r in wh.read("album").collect()] == ["Made Up Album"]


def logged_rows(spark, wh) -> dict:
    return dict(ingest.read_inserts_log(spark, wh).groupBy("table_name").sum("rows").collect())


def test_log_survives_a_stop_and_a_new_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="earshot-stream-")
    profiles, features = runs.profiles_df(spark), runs.features_df(spark)
    first, _, second, _ = runs.batches(spark)
    wh = load.open_warehouse(spark, f"{root}/warehouse")
    # A stop while the log was being written leaves a folder without the success marker.
    handler = ingest.StreamingLoad(wh, profiles, features, stream=f"{root}/checkpoint")
    os.makedirs(f"{handler.log_path()}/stream={handler.stream}/epoch=0/_temporary")
    first.write.parquet(f"{root}/landing/0")
    ingest.start_ingest(spark, f"{root}/landing", wh, f"{root}/checkpoint", profiles, features).awaitTermination()
    stored = {k: n for k, n in load.stored_counts(spark, wh).collect() if n}
    assert stored["song"] == 2 and logged_rows(spark, wh) == stored
    # A new checkpoint counts its epochs from 0 again.
    second.write.parquet(f"{root}/landing/1")
    ingest.start_ingest(spark, f"{root}/landing", wh, f"{root}/other", profiles, features).awaitTermination()
    stored = {k: n for k, n in load.stored_counts(spark, wh).collect() if n}
    assert stored["song"] == 3 and logged_rows(spark, wh) == stored


def test_features_are_built_once_per_micro_batch(spark, monkeypatch):
    root, built = tempfile.mkdtemp(prefix="earshot-stream-"), []
    make = dims.build_feature
    monkeypatch.setattr(dims, "build_feature", lambda *args: built.append(1) or make(*args))
    runs.batches(spark)[0].coalesce(1).write.parquet(f"{root}/landing/run")
    wh = load.open_warehouse(spark, f"{root}/warehouse")
    handler = ingest.StreamingLoad(wh, runs.profiles_df(spark), runs.features_df(spark))
    handler(spark.read.parquet(f"{root}/landing/run").select("batch_id", F.col("_metadata.file_path").alias("file")), 0)
    assert len(built) == 1 and wh.read("fact").count() == 2
