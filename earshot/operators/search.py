"""Resolving artists by name search, as the original load found genres.

The original job searched each credited artist's name and took the first track
hit's first artist, which is sometimes a different artist or nothing at all.
These operators reproduce that resolution and show where it goes wrong, next to
the default of matching catalogue records by artist id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import first_field, join_genres, web_url


def first_hit_urls(searches: DataFrame) -> DataFrame:
    """``query, search_url``: the URL of the first artist of each search's first hit.

    Repeated searches are identical copies, so a plain ``distinct`` on the two
    narrow columns removes them (a hash aggregate, no sort).
    """
    hit_artist = first_field(F.col("tracks.items"), "artists")
    return (searches.select("query", web_url(first_field(hit_artist, "external_urls"))
                            .alias("search_url"))
            .distinct())


def profiles_by_url(profiles: DataFrame) -> DataFrame:
    """One catalogue record per artist URL (the smallest id if several share one)."""
    return (profiles.select("id", web_url("external_urls").alias("search_url"), "genres")
            .where(F.col("search_url").isNotNull())
            .groupBy("search_url")
            .agg(F.min_by(F.struct("id", "genres"), "id").alias("p"))
            .select("search_url", F.col("p.id").alias("matched_artist_id"),
                    join_genres("p.genres").alias("genre")))


def _resolve(artist: DataFrame, searches: DataFrame, profiles: DataFrame) -> DataFrame:
    hits = first_hit_urls(searches).withColumn("searched", F.lit(True))
    resolved = (artist.select("artist_id", "name")
                .join(hits, F.col("name") == F.col("query"), "left")
                .join(profiles_by_url(profiles), "search_url", "left"))
    same = F.coalesce(F.col("matched_artist_id") == F.col("artist_id"), F.lit(False))
    return resolved.select("artist_id", "name", "search_url", "matched_artist_id", "genre",
                           same.alias("same_artist"),
                           F.coalesce("searched", F.lit(False)).alias("searched"))


def resolve_artist_by_search(artist: DataFrame, searches: DataFrame,
                             profiles: DataFrame) -> DataFrame:
    """Each artist with the catalogue record its name search resolves to."""
    return _resolve(artist, searches, profiles).drop("searched")


def search_mismatches(artist: DataFrame, searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Artists whose name search resolves to another record or none, with the reason."""
    r = _resolve(artist, searches, profiles).where(~F.col("same_artist"))
    reason = (F.when(~F.col("searched"), F.lit("no_search"))
              .when(F.col("search_url").isNull(), F.lit("no_hit"))
              .when(F.col("matched_artist_id").isNull(), F.lit("no_profile"))
              .otherwise(F.lit("other_artist")))
    return r.select("artist_id", "name", "matched_artist_id", reason.alias("reason"))
