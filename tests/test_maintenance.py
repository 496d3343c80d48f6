"""Jobs that change stored rows: exact results, nothing left behind, safe to stop and repeat."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.plans import compact, erase, load, repair, retract, weekly
from earshot.plans.model import ListeningModel

from . import golden
from .compare import assert_same_rows, spark_rows

# Made-up plays of two listeners in three landing runs; track t1 is landed again later.
FIRST = golden.response(1, 20240114, "2024-01-14T12:00:00", [
    golden.item("2024-01-13T18:00:00Z", "t1"), golden.item("2024-01-12T18:00:00Z", "t2")])
SECOND = golden.response(2, 20240115, "2024-01-15T12:00:00", [
    golden.item("2024-01-13T19:00:00Z", "t3"), golden.item("2024-01-11T18:00:00Z", "t4"), golden.item("no time", "t1")])
THIRD = golden.response(1, 20240116, "2024-01-16T12:00:00", [
    golden.item("2024-01-15T18:00:00Z", "t3"), golden.item("2024-01-13T18:00:00Z", "t1", popularity=7)])


@pytest.fixture
def landed(spark):
    return ListeningModel(golden.responses_df(spark, [FIRST, SECOND, THIRD]), golden.profiles_df(spark),
                          golden.features_df(spark))


def loaded(spark, model, features=None):
    warehouse = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-maintenance-"))
    load.etl_load(spark, warehouse, model.responses, model.profiles, model.features if features is None else features)
    return warehouse


def assert_equals_load(warehouse, model):
    for name in schemas.LOAD_ORDER:
        assert_same_rows(spark_rows(warehouse.read(name).drop("date_time_inserted")),
                         spark_rows(model.table(name).drop("date_time_inserted")))


def test_stopped_replacement_is_completed_when_opened(spark, landed, monkeypatch):
    warehouse = loaded(spark, landed)
    theirs = F.col("listener_id") == 2
    want = spark_rows(warehouse.read("song").where(~theirs))

    def stop(rows, name, path, mode="static"):
        if path == warehouse.path("song"):
            raise RuntimeError("stopped")
        return type(warehouse)._write(warehouse, rows, name, path, mode)
    monkeypatch.setattr(warehouse, "_write", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.delete_where("song", theirs)
    reopened = load.open_warehouse(spark, warehouse.root)
    assert_same_rows(spark_rows(reopened.read("song")), want)
    assert reopened.delete_where("song", theirs) == (0, sum(want.values()))


def test_late_features_are_linked_once(spark, landed):
    late = landed.features.where("id IN ('t1', 't4')")
    warehouse = loaded(spark, landed, landed.features.where("id NOT IN ('t1', 't4')"))
    features = landed.features.where("id NOT IN ('t1', 't4')").union(late.withColumn("batch_id", F.lit(20240117).cast("long")))
    found = repair.repair_late_features(warehouse, landed.items, features).collect()
    assert sorted((r.listener_id, r.feature_id, float(r.loudness), r.loaded_batch_id, r.feature_batch_id) for r in found) == [
        (1, "t1", -5.5, 20240114, 20240117), (2, "t4", -9.125, 20240115, 20240117)]
    assert_equals_load(warehouse, ListeningModel(landed.responses, landed.profiles, features))
    assert repair.repair_late_features(warehouse, landed.items, features).count() == 0


def test_erased_listener_is_in_no_file(spark, landed):
    warehouse = loaded(spark, landed)
    personal = erase.open_personal_tables(spark, tempfile.mkdtemp(prefix="earshot-personal-"))
    personal.append(erase.RESPONSES, landed.responses)
    reports = weekly.render_messages(weekly.report_from_warehouse(warehouse, "2024-01-16"), "2024-01-16")
    weekly.write_outbox(reports, personal.path(erase.OUTBOX))
    others = spark_rows(warehouse.read("fact").where("listener_id = 1"))
    got = {r[0]: (r[1], r[2]) for r in erase.erase_listener(spark, warehouse, personal, 2).collect()}
    assert got == {"responses": (1, 2), "song": (2, 3), "fact": (2, 3), "quarantine": (1, 0)}
    assert_same_rows(spark_rows(warehouse.read("fact")), others)
    for root, names in ((warehouse.root, ("song", "fact", "quarantine")), (personal.root, ("play_responses", "outbox"))):
        for folder in [f"{root}/{name}" for name in names] + [f"{root}/_pending/{name}/rows" for name in names]:
            stored = spark.read.option("recursiveFileLookup", "true").schema("listener_id bigint").parquet(folder)
            assert stored.where("listener_id = 2").count() == 0
    assert personal.read(erase.OUTBOX).count() == 1
    again = erase.erase_listener(spark, warehouse, personal, 2).collect()
    assert {r.rows_removed for r in again} == {0}
    kept = personal.read(erase.RESPONSES)
    assert {r.rows_inserted for r in load.etl_load(spark, warehouse, kept, landed.profiles, landed.features).collect()} == {0}


def test_compaction_keeps_rows_and_settles(spark, landed):
    warehouse = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-compact-"))
    for run in (20240114, 20240115, 20240116):
        load.etl_load(spark, warehouse, landed.responses.where(F.col("batch_id") == run), landed.profiles, landed.features)
    before = {name: spark_rows(warehouse.read(name)) for name in schemas.LOAD_ORDER}
    report = {r.table_name: r for r in compact.compact_warehouse(spark, warehouse).collect()}
    for name, rows in before.items():
        assert_same_rows(spark_rows(warehouse.read(name)), rows)
        assert report[name].files_after < report[name].files_before
        assert compact.data_files(spark, warehouse.path(name)).groupBy("folder").count().where("count > 1").count() == 0
    files = sorted(warehouse.read("song").inputFiles())
    compact.compact_warehouse(spark, warehouse)
    assert sorted(warehouse.read("song").inputFiles()) == files


def test_file_sizes_near_the_target():
    for size in range(1, 2000, 7):
        each = size / compact.files_for(size, 100)
        assert each <= 150 and (each >= 75 or size <= 150)


def test_large_folders_get_several_files(spark):
    warehouse = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-large-"))
    rows = spark.range(60_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("album_id"), F.sha2(F.concat(F.lit("n"), "id"), 256).alias("name"),
        F.lit("2001").alias("release_date"), F.lit(1).cast("smallint").alias("total_tracks"), F.lit(None).cast("string").alias("url"))
    warehouse.append("album", rows.repartition(40))
    target = 1 << 20
    compact.compact_table(warehouse, "album", target)
    sizes = [r.bytes for r in compact.data_files(spark, warehouse.path("album")).collect()]
    assert len(sizes) > 2 and max(sizes) <= 2 * target and sorted(sizes)[1] >= target / 2
    assert warehouse.read("album").distinct().count() == 60_000


@pytest.mark.parametrize("run", [20240114, 20240115, 5])
def test_retracted_run_leaves_no_trace(spark, landed, run):
    warehouse = loaded(spark, landed)
    report = {r.table_name: r for r in retract.retract_batch(spark, warehouse, landed, run).collect()}
    rest = landed.where(F.col("batch_id") != run)
    assert_equals_load(warehouse, rest)
    if run == 20240114:  # all features landed in it; one play and its popularity come from a later run
        assert (report["feature"].rows_removed, report["song"].rows_changed, report["song"].rows_removed) == (4, 1, 1)
    if run == 20240115:
        assert (report["quarantine"].rows_removed, report["quarantine"].rows_left) == (1, 0)
    if run == 5:
        assert {(r.rows_removed, r.rows_changed) for r in report.values()} == {(0, 0)}
    again = retract.retract_batch(spark, warehouse, landed, run).collect()
    assert {(r.rows_removed, r.rows_changed) for r in again} == {(0, 0)}
    later = load.etl_load(spark, warehouse, landed.responses, landed.profiles, landed.features).collect()
    assert {r.rows_inserted for r in later} == {0}


def test_second_retraction_does_not_bring_back_the_first_run(spark, landed):
    warehouse = loaded(spark, landed)
    for run in (20240115, 20240114):
        retract.retract_batch(spark, warehouse, landed, run)
    assert_equals_load(warehouse, landed.where(~F.col("batch_id").isin(20240114, 20240115)))


def test_deleting_moves_no_row_to_another_task(spark, landed, monkeypatch):
    warehouse, arranged = loaded(spark, landed), []
    finish = warehouse.finish_replacement
    monkeypatch.setattr(warehouse, "finish_replacement",
                        lambda name, arrange=None: arranged.append(arrange) or finish(name, arrange))
    assert warehouse.delete_where("song", F.col("listener_id") == 1) == (3, 2)
    rows = spark.range(3)
    assert arranged[-1](rows) is rows


def test_deleting_sorts_no_rows_by_partition(spark, landed, monkeypatch):
    """A sort would hold a task's whole rows; each partition is written to its own folder instead."""
    warehouse, written = loaded(spark, landed), []
    write = warehouse._write
    monkeypatch.setattr(warehouse, "_write", lambda rows, name, path, mode="static": written.append(
        (path, mode, rows.isEmpty())) or write(rows, name, path, mode))
    want = spark_rows(warehouse.read("song").where("listener_id <> 1"))
    assert warehouse.delete_where("song", F.col("listener_id") == 1) == (3, 2)
    assert_same_rows(spark_rows(warehouse.read("song")), want)
    assert [w for w in written if not w[2]] == [(warehouse.path("song"), "apart", False)]


def test_deleting_ignores_rows_that_a_stopped_job_left(spark, landed):
    warehouse = loaded(spark, landed)
    song = warehouse.read("song")
    want = spark_rows(song.where("listener_id <> 2"))
    # Staged rows without a list of partitions: that replacement never began to count.
    song.write.partitionBy("play_date").parquet(warehouse.staged_path("song"))
    assert warehouse.delete_where("song", F.col("listener_id") == 2) == (2, 3)
    assert_same_rows(spark_rows(warehouse.read("song")), want)


def test_retraction_compares_only_dates_that_can_change(spark, landed, monkeypatch):
    warehouse, compared = loaded(spark, landed), {}
    correct = retract.correct_table

    def noted(warehouse, name, touched, rebuilt, dates=()):
        compared[name] = {str(date) for date in dates}
        return correct(warehouse, name, touched, rebuilt, dates)
    monkeypatch.setattr(retract, "correct_table", noted)
    # The third run holds plays of two days, and no track has its first features from it.
    retract.retract_batch(spark, warehouse, landed, 20240116)
    assert compared["song"] == compared["fact"] == {"2024-01-13", "2024-01-15"}
    assert_equals_load(warehouse, landed.where("batch_id <> 20240116"))
