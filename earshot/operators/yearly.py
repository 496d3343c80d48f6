"""Each listener's year: how much, how varied and how steadily they listened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import ms_to_hours

YEAR = ["listener_id", "year"]


def longest_streaks(song: DataFrame) -> DataFrame:
    """The most consecutive dates with a play within each listener's calendar year."""
    order = Window.partitionBy(*YEAR).orderBy("play_date")
    days = song.select("listener_id", F.year("play_date").alias("year"), "play_date").distinct()
    # Consecutive dates are equally far from their place among the year's dates.
    runs = days.withColumn("run", F.date_sub("play_date", F.row_number().over(order)))
    return (runs.groupBy(*YEAR, "run").agg(F.count(F.lit(1)).alias("days"))
            .groupBy(*YEAR).agg(F.max("days").cast("int").alias("longest_streak")))


def top_artists_of_year(plays_with_artist: DataFrame) -> DataFrame:
    """Each listener's most played artist name of a year, and their rank among its listeners.

    Ranks come from how many listeners have each number of plays, so that no task sorts all
    listeners of a popular artist.
    """
    counts = (plays_with_artist.groupBy("listener_id", F.year("date_time_played").alias("year"), "artist_name")
              .agg(F.count(F.lit(1)).alias("n")))
    more = Window.partitionBy("year", "artist_name").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.groupBy("year", "artist_name", "n").agg(F.count(F.lit(1)).alias("listeners"))
             .select("year", F.col("artist_name").alias("name"), F.col("n").alias("plays_of_name"),
                     (F.coalesce(F.sum("listeners").over(more), F.lit(0)) + 1).alias("top_artist_rank"))
             .withColumnRenamed("year", "in_year"))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("artist_name").isNull().alias("unnamed"), "artist_name"))
    top = counts.groupBy(*YEAR).agg(best.alias("top")).select(
        *YEAR, F.col("top.artist_name").alias("top_artist"), (-F.col("top.less")).alias("top_artist_plays"))
    same = ((F.col("year") == F.col("in_year")) & F.col("top_artist").eqNullSafe(F.col("name"))
            & (F.col("top_artist_plays") == F.col("plays_of_name")))
    return top.join(ranks, same).select(*YEAR, "top_artist", "top_artist_plays", "top_artist_rank")


def year_in_review(song: DataFrame, plays_with_artist: DataFrame) -> DataFrame:
    """One row per listener and calendar year of their plays."""
    totals = song.groupBy("listener_id", F.year("play_date").alias("year")).agg(
        F.count(F.lit(1)).alias("plays"), ms_to_hours(F.sum("track_duration")).alias("hours"),
        F.countDistinct("track_id").alias("tracks"))
    return totals.join(longest_streaks(song), YEAR).join(top_artists_of_year(plays_with_artist), YEAR, "left")
