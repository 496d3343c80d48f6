"""Sessions, sequences, charts, sketches and recommendations on made-up plays."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from earshot.jobs import heavy_hitter_tracks_job
from earshot.operators import heavy_hitters, sessions
from earshot.operators.plain_sql import HEAVY_HITTER_TRACKS_SQL
from earshot.sources.warehouse import Warehouse
from earshot.streaming import charts

from . import golden
from .conftest import duck_over

START = dt.datetime(2024, 1, 1, 23, tzinfo=dt.timezone.utc)
PLAYS = ("listener_id long, unique_identifier string, played_utc timestamp, duration_ms int, track_id string, "
         "track_name string, play_date date")


def plays_df(spark, rows):
    """``rows``: listener, minutes after the start, track."""
    made = [(who, f"{track}{i:05}", START + dt.timedelta(minutes=at), 60_000, track, track, (START + dt.timedelta(minutes=at)).date())
            for i, (who, at, track) in enumerate(rows)]
    return spark.createDataFrame(made, PLAYS)


def plain_sessions(rows):
    sittings = []
    for who in sorted({r[0] for r in rows}):
        mine = sorted((at, f"{track}{i:05}", track) for i, (w, at, track) in enumerate(rows) if w == who)
        for i, play in enumerate(mine):
            if i == 0 or play[0] - mine[i - 1][0] >= 30:
                sittings.append((who, []))
            sittings[-1][1].append(play)
    return sittings


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 200).map(lambda n: n * 10), st.sampled_from("abc")),
                min_size=30, max_size=120))
def test_sessions_and_sequences_equal_plain_loops(spark, rows):
    plays = plays_df(spark, rows)
    sittings = plain_sessions(rows)
    got = Counter((r.listener_id, r.session_start.timestamp(), r.session_end.timestamp(), r.plays)
                  for r in sessions.listening_sessions(plays).collect())
    at = [START.timestamp() + 60 * m for m in range(2001)]
    assert got == Counter((who, at[s[0][0]], at[s[-1][0]], len(s)) for who, s in sittings)
    who_played, times = defaultdict(set), Counter()
    for who, sitting in sittings:
        tracks = [play[2] for play in sitting]
        for i in range(len(tracks)):
            for j in range(i + 2, len(tracks) + 1):
                who_played[tuple(tracks[i:j])].add(who)
                times[tuple(tracks[i:j])] += 1
    want = {seq: (len(who), times[seq]) for seq, who in who_played.items() if len(who) >= 2}
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    found = sessions.frequent_track_sequences(plays, min_listeners=2).collect()
    assert {tuple(r.tracks): (r.listeners, r.times) for r in found} == want


def test_charts_close_once_and_leave_out_late_plays(spark):
    root = tempfile.mkdtemp(prefix="earshot-charts-")
    tables = Warehouse(spark, f"{root}/tables", charts.CHART_TABLES).create()

    def land(run, *plays):
        day = f"{str(run)[:4]}-{str(run)[4:6]}-{str(run)[6:]}"
        rows = [golden.response(1, run, f"{day}T12:00:00", [golden.item(*p) for p in plays])]
        golden.responses_df(spark, rows).coalesce(1).write.parquet(f"{root}/landing/{run}")
        charts.start_charts(spark, f"{root}/landing", tables, f"{root}/checkpoint", grace_days=2).awaitTermination()
        return sorted((str(r.play_date), r.rank, r.track, r.most_listened) for r in tables.read(charts.CHARTS).collect())

    assert land(20240110, ("2024-01-10T08:00:00Z", "t1"), ("2024-01-10T07:00:00Z", "t2")) == []
    assert land(20240112, ("2024-01-10T09:00:00Z", "t2"), ("2024-01-10T08:00:00Z", "t1")) == []
    closed = [("2024-01-10", 1, "Beta & <Co>", 2), ("2024-01-10", 2, "Alpha", 1)]
    assert land(20240113, ("2024-01-10T10:00:00Z", "t1"), ("2024-01-09T10:00:00Z", "t4")) == closed
    assert land(20240114, ("2024-01-10T11:00:00Z", "t4")) == closed


def test_merged_sketches_stay_within_their_error(spark):
    # Made up: four often played tracks among many that are played once or twice.
    rows = [(1, i % 4000, f"hot{i % 4}") for i in range(4000)] + [(2, i % 4000, f"t{i % 3000}") for i in range(5000)]
    exact = Counter(r[2] for r in rows)
    sketches = heavy_hitters.daily_track_sketches(plays_df(spark, rows), tracked=512)
    assert sketches.count() > 1
    top = {r.track_id: r.plays for r in heavy_hitters.heavy_hitter_tracks(sketches, 4, 512).collect()}
    assert set(top) == {f"hot{i}" for i in range(4)}
    assert all(abs(top[t] - exact[t]) <= 3.5 / 512 * len(rows) for t in top)


def test_top_of_landed_plays_is_exact_within_capacity(spark, sf_dir):
    exact = dict(duck_over(sf_dir).execute(HEAVY_HITTER_TRACKS_SQL).fetchall())
    found = heavy_hitter_tracks_job(spark, sf_dir).collect()
    assert [r.plays for r in found] == sorted(exact.values(), reverse=True)[:20]
    assert all(exact[r.track_id] == r.plays for r in found)
