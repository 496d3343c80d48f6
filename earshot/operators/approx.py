"""Approximate distinct counts for catalogues too large for exact ones.

HyperLogLog sketches are merged map-side, so each task ships one sketch per group
instead of every (group, listener) pair. A sketch grows with what it has seen: a few
bytes for one listener, 4 KB at most. Its error of about 1% keeps estimates well within
5% of the exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.relational import in_trailing_window

SKETCH_BITS = 13


def _distinct_listeners() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("listener_id", SKETCH_BITS))


def approx_track_reach(plays: DataFrame, as_of, until=None, days: int = 7) -> DataFrame:
    """``track_id, listeners``: estimated distinct listeners per track in the window."""
    return (plays.where(in_trailing_window("date_time_played", as_of, days, until))
            .groupBy("track_id")
            .agg(F.greatest(_distinct_listeners(), F.lit(1))
                 .alias("listeners")))


def approx_active_listeners(song: DataFrame) -> DataFrame:
    """``play_date, listeners, plays``: estimated active listeners, exact plays, per date."""
    return (song.groupBy("play_date")
            .agg(_distinct_listeners().alias("listeners"),
                 F.count(F.lit(1)).alias("plays")))
