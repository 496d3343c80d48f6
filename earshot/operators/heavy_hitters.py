"""The tracks played most, from small sketches that can be kept and merged.

A sketch of each day's plays answers for any span of days without reading the plays again.
It counts the most frequent tracks of all, whatever the catalogue's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tracks that a sketch keeps count of.
TRACKED = 16384


def daily_track_sketches(plays: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """``play_date, sketch`` for each local date with a play."""
    return plays.groupBy("play_date").agg(F.expr(f"approx_top_k_accumulate(track_id, {tracked})").alias("sketch"))


def heavy_hitter_tracks(sketches: DataFrame, k: int = 20, tracked: int = TRACKED) -> DataFrame:
    """``track_id, plays`` of the ``k`` most played tracks over all the given sketches.

    Counts are upper bounds, off by at most 3.5 / ``tracked`` of all plays; they are exact
    while no more than three quarters of ``tracked`` different tracks occur.
    """
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    return (merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("top"))
            .select(F.col("top.item").alias("track_id"), F.col("top.count").alias("plays")))
