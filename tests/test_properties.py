"""Properties of the load over generated landed runs (all values made up)."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot import schemas
from earshot.plans import load
from earshot.plans.model import ListeningModel

from . import golden
from .compare import assert_same_rows, spark_rows

TRACKS = list(golden.TRACKS)
SECONDS = ["00", "00.250", "07", "59.999"]

plays = st.tuples(
    st.integers(1, 3),                                   # listener
    st.integers(0, 3),                                   # landing run
    st.integers(0, 2),                                   # response within the run
    st.sampled_from(["2023-11-05T06:30", "2023-11-05T07:30", "2024-01-13T05:59",
                     "2024-03-10T08:00", "2024-01-07T06:00"]),
    st.sampled_from(SECONDS),
    st.sampled_from(TRACKS),
)


def _responses(spark, generated):
    grouped: dict[tuple, list] = {}
    for listener, run, resp, minute, second, track in generated:
        items = grouped.setdefault((listener, run, resp), [])
        items.append(golden.item(f"{minute}:{second}Z", track))
    rows = [golden.response(listener, 20240101 + run, f"2024-01-0{run + 1}T1{resp}:00:00", items)
            for (listener, run, resp), items in grouped.items()]
    return golden.responses_df(spark, rows)


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(plays, min_size=1, max_size=25))
def test_run_by_run_equals_one_load(spark, generated):
    responses = _responses(spark, generated)
    profiles, features = golden.profiles_df(spark), golden.features_df(spark)
    whole = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-prop-"))
    load.etl_load(spark, whole, responses, profiles, features)
    stepwise = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-prop-"))
    for run in sorted({20240101 + g[1] for g in generated}):
        load.etl_load(spark, stepwise, responses.where(F.col("batch_id") == run),
                      profiles, features)
    for name in schemas.LOAD_ORDER:
        a, b = whole.read(name), stepwise.read(name)
        if name == "song":
            a, b = a.drop("date_time_inserted"), b.drop("date_time_inserted")
        assert_same_rows(spark_rows(b), spark_rows(a))
    song = whole.read("song")
    assert song.count() == whole.read("fact").count()
    assert song.select("listener_id", "unique_identifier").distinct().count() == song.count()
    assert whole.read("song").count() == ListeningModel(responses).song.count()
