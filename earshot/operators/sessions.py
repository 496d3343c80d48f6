"""Listening sessions (sittings), and tracks that many listeners play in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import ms_to_hours

GAP_MINUTES = 30


def _apart(later: Column, earlier: Column, gap_minutes: float) -> Column:
    """True when ``later`` comes at least the gap after ``earlier``, or there is no earlier."""
    return earlier.isNull() | (F.unix_micros(later) - F.unix_micros(earlier) >= int(gap_minutes * 60_000_000))


def with_sessions(plays: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """``plays`` with ``session_start``, the instant of the first play of their session.

    A session starts with a listener's first play and with every play at least the gap
    after the one before. Sessions are found within each UTC day first and then joined
    across midnight. So no task sorts all plays of a very active listener: only the first
    and last instants of each day's stretches meet, and days hold few that are a gap apart.
    """
    day = Window.partitionBy("listener_id", "day").orderBy("played_utc", "unique_identifier")
    parted = plays.withColumn("day", F.to_date(F.date_trunc("day", "played_utc")))
    starts = F.when(_apart(F.col("played_utc"), F.col("before"), gap_minutes), F.col("played_utc"))
    parted = (parted.withColumn("before", F.lag("played_utc").over(day))
              .withColumn("stretch", F.last(starts, ignorenulls=True).over(day)).drop("before"))
    ends = parted.groupBy("listener_id", "day", "stretch").agg(F.max("played_utc").alias("end"))
    history = Window.partitionBy("listener_id").orderBy("stretch")
    first = F.when(_apart(F.col("stretch"), F.col("before"), gap_minutes), F.col("stretch"))
    sessions = (ends.withColumn("before", F.lag("end").over(history))
                .withColumn("session_start", F.last(first, ignorenulls=True).over(history))
                .select("listener_id", "day", "stretch", "session_start"))
    return parted.join(sessions, ["listener_id", "day", "stretch"]).drop("day", "stretch")


def listening_sessions(plays: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """One row per session: ``listener_id, session_start, session_end, plays, hours``.

    ``plays`` is :func:`earshot.operators.dimensions.kept_plays`. How long a track lasts
    doesn't matter for the gap; ``hours`` adds up the durations, null if all are.
    """
    return (with_sessions(plays.select("listener_id", "unique_identifier", "played_utc", "duration_ms"), gap_minutes)
            .groupBy("listener_id", "session_start")
            .agg(F.max("played_utc").alias("session_end"), F.count(F.lit(1)).alias("plays"),
                 ms_to_hours(F.sum("duration_ms")).alias("hours")))


def frequent_track_sequences(plays: DataFrame, min_listeners: int = 3,
                             gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Runs of tracks that at least ``min_listeners`` listeners played directly in this order.

    One row per sequence of two or more tracks within a session: ``tracks, listeners,
    times``. Sequences grow by one track a step, and only where both shorter ones inside
    are frequent already, so each step looks at ever fewer plays. It ends when none is left;
    there is no longest length.
    """
    session = Window.partitionBy("listener_id", "session_start").orderBy("played_utc", "unique_identifier")
    ordered = with_sessions(plays.select("listener_id", "unique_identifier", "played_utc", "track_id"), gap_minutes)
    found = (ordered.withColumns({"at": F.row_number().over(session), "next": F.lead("track_id").over(session)})
             .where("next IS NOT NULL")
             .select("listener_id", "session_start", "at", F.array("track_id", "next").alias("tracks")))
    by_place = Window.partitionBy("listener_id", "session_start").orderBy("at")
    lengths = []
    while True:
        found = found.checkpoint(eager=True)
        counted = (found.groupBy("tracks", "listener_id").agg(F.count(F.lit(1)).alias("times"))
                   .groupBy("tracks").agg(F.count(F.lit(1)).alias("listeners"), F.sum("times").alias("times"))
                   .where(F.col("listeners") >= min_listeners).checkpoint(eager=True))
        lengths.append(counted)
        if counted.isEmpty():
            return reduce(DataFrame.unionByName, lengths)
        follows = (F.lead("at").over(by_place) == F.col("at") + 1)
        found = (found.join(counted.select("tracks"), "tracks", "left_semi")
                 .withColumns({"follows": follows, "after": F.lead("tracks").over(by_place)}).where("follows")
                 .select("listener_id", "session_start", "at",
                         F.concat("tracks", F.slice("after", -1, 1)).alias("tracks")))
