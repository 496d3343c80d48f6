"""Checks on landed data and on the built tables.

Plain Parquet does not enforce keys, so the rules the original relational
warehouse declared (primary keys, not-null, foreign keys) are checked as queries,
along with the landing problems the load must tolerate: retried responses,
invalid items, late plays, renamed albums and colliding play keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import (
    is_valid_played_at, local_epoch_seconds, local_time, play_identifier, web_url)
from earshot.functions.playtime import played_utc
from earshot.operators.flatten import LANDING_ORDER, RESPONSE_KEY, explode_items, item_is_valid

PLAY_KEY = ["listener_id", "unique_identifier"]


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """Responses landed more than once: ``listener_id, fetched_at, batch_id, copies, n_items``."""
    return (responses.select(*RESPONSE_KEY, "batch_id", F.size("items").alias("n_items"))
            .groupBy(*RESPONSE_KEY)
            .agg(F.min("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("copies"),
                 F.min("n_items").cast("int").alias("n_items"))
            .where(F.col("copies") > 1))


def history_gaps(responses: DataFrame, page_size: int = 50) -> DataFrame:
    """Stretches in which plays may be lost: ``listener_id, fetched_at, gap_start, gap_end``.

    A fetch returns a listener's newest ``page_size`` plays. If a full response does not
    reach back to a play that earlier responses hold, those in between may be missing.
    The latest known play is carried from month to month first, so that no task has to
    order all responses of a very active listener.
    """
    times = F.transform("items", lambda i: played_utc(i["played_at"]))
    month = F.date_trunc("month", "fetched_at").alias("month")
    fetched = responses.select(*RESPONSE_KEY, month, F.size("items").alias("n_items"),
                               F.array_min(times).alias("earliest"),
                               F.array_max(times).alias("latest")).distinct()
    earlier_months = (Window.partitionBy("listener_id").orderBy("month")
                      .rowsBetween(Window.unboundedPreceding, -1))
    carried = (fetched.groupBy("listener_id", "month").agg(F.max("latest").alias("latest"))
               .select("listener_id", "month", F.max("latest").over(earlier_months).alias("carried")))
    same_month = (Window.partitionBy("listener_id", "month").orderBy("fetched_at")
                  .rowsBetween(Window.unboundedPreceding, -1))
    known = F.greatest("carried", F.max("latest").over(same_month))
    return (fetched.join(carried, ["listener_id", "month"]).withColumn("gap_start", known)
            .where((F.col("n_items") >= page_size) & (F.col("earliest") > F.col("gap_start")))
            .select(*RESPONSE_KEY, "gap_start", F.col("earliest").alias("gap_end")))


def quarantine_plays(responses: DataFrame) -> DataFrame:
    """Items that cannot be loaded, once per distinct response, with the reason.

    Invalid items are filtered before the duplicate copies (identical, as
    retries are) are removed, so only the few invalid items are shuffled, never
    whole responses.
    """
    items = explode_items(responses).where(~item_is_valid())
    return (items.select(
                "listener_id", "batch_id", "fetched_at", "item_pos",
                F.col("item.played_at").alias("played_at"),
                F.col("item.track.name").alias("track_name"),
                F.when(F.col("item.track.id").isNull(), F.lit("null_track_id"))
                .otherwise(F.lit("bad_played_at")).alias("reason"))
            .distinct())


def batch_validation(responses: DataFrame, plays: DataFrame) -> DataFrame:
    """Per landing run: responses, repeats, empty responses, items, invalid items, new plays.

    ``plays`` is :func:`earshot.operators.dimensions.kept_plays`. A run's status is
    'empty' when it holds no valid item.
    """
    valid_count = F.size(F.filter("items", lambda i: i["track"]["id"].isNotNull()
                                  & is_valid_played_at(i["played_at"])))
    per_response = responses.select(
        *RESPONSE_KEY, "batch_id",
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
        F.coalesce(valid_count, F.lit(0)).alias("n_valid"))
    runs = per_response.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum((F.col("n_items") == 0).cast("long")).alias("empty"),
        F.sum("n_items").cast("long").alias("items"),
        F.sum(F.col("n_items") - F.col("n_valid")).cast("long").alias("invalid_items"),
        F.sum("n_valid").cast("long").alias("valid_items"))
    firsts = (responses.groupBy(*RESPONSE_KEY).agg(F.min("batch_id").alias("batch_id"))
              .groupBy("batch_id").agg(F.count(F.lit(1)).alias("first_copies")))
    new_plays = plays.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_plays"))
    return (runs.join(firsts, "batch_id", "left").join(new_plays, "batch_id", "left")
            .select("batch_id", "responses",
                    (F.col("responses") - F.coalesce("first_copies", F.lit(0))).alias("repeated"),
                    "empty", "items", "invalid_items",
                    F.coalesce("new_plays", F.lit(0)).cast("long").alias("new_plays"),
                    F.when(F.col("valid_items") == 0, F.lit("empty")).otherwise(F.lit("ok"))
                    .alias("status")))


def run_date(batch_id) -> F.Column:
    """The date a landing run id (``yyyymmdd``) names; null if it names none."""
    col = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.to_date(F.try_to_timestamp(col.cast("string"), F.lit("yyyyMMdd")))


def late_plays(plays: DataFrame, lag_days: int = 7) -> DataFrame:
    """Plays landed more than ``lag_days`` after their local play date."""
    late = F.datediff(run_date("batch_id"), F.col("play_date"))
    return (plays.select(*PLAY_KEY, "play_date", F.col("batch_id").alias("landed_batch_id"),
                         late.cast("int").alias("days_late"))
            .where(F.col("days_late") > lag_days))


def album_name_changes(items: DataFrame, album: DataFrame) -> DataFrame:
    """Names an album was landed under other than its stored (first) name.

    Counts valid items of distinct responses carrying each other name.
    """
    named = (items.where(F.col("album.id").isNotNull())
             .select(*RESPONSE_KEY, "item_pos", F.col("album.id").alias("album_id"),
                     F.col("album.name").alias("other_name"))
             .distinct()
             .groupBy("album_id", "other_name").agg(F.count(F.lit(1)).alias("plays")))
    stored = album.select("album_id", F.col("name").alias("stored_name"))
    return (named.join(stored, "album_id")
            .where(~F.col("other_name").eqNullSafe(F.col("stored_name")))
            .select("album_id", "stored_name", "other_name", "plays"))


def play_key_collisions(items: DataFrame) -> DataFrame:
    """Play keys shared by different play times, with the play time that is kept."""
    first_at = F.struct(*LANDING_ORDER)
    per_time = (items.select(*PLAY_KEY, "played_at", first_at.alias("first"))
                .groupBy(*PLAY_KEY, "played_at").agg(F.min("first").alias("first")))
    return (per_time.groupBy(*PLAY_KEY)
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.min_by("played_at", "first").alias("kept_played_at"))
            .where(F.col("plays") > 1))


def unmatched_tracks(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Played tracks with no feature record: first title in landing order, play count."""
    per_track = (plays.groupBy("track_id")
                 .agg(F.min_by("track_name", F.struct(*LANDING_ORDER))
                      .alias("track_name"), F.count(F.lit(1)).alias("plays")))
    known = features.select(F.col("id").alias("track_id")).where(F.col("track_id").isNotNull())
    return per_track.join(known, "track_id", "left_anti")


def unmatched_artists(artist: DataFrame, profiles: DataFrame, fact: DataFrame) -> DataFrame:
    """Credited artists with no catalogue record, and how many facts name them first."""
    known = profiles.select(F.col("id").alias("artist_id"))
    counts = (fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    return (artist.join(known, "artist_id", "left_anti")
            .join(counts, "artist_id", "left")
            .select("artist_id", "name", F.coalesce("plays", F.lit(0)).alias("plays")))


def key_violations(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Null or ambiguous primary keys among the rows offered to each table.

    A key is reported as 'duplicate' when more than one distinct candidate row
    carries it, and as 'null_key' (one row per table) when it is null.
    """
    items = explode_items(responses)
    track = F.col("item.track")
    album = track["album"]
    uid = play_identifier(track["id"], local_epoch_seconds(local_time(F.col("item.played_at"))))

    def offered(table: str, rows: DataFrame, key: F.Column, *values: F.Column) -> DataFrame:
        named = [v.alias(f"v{i}") for i, v in enumerate(values)]
        return (rows.select(key.alias("key"), *named).distinct()
                .groupBy("key").agg(F.count(F.lit(1)).alias("candidates"))
                .select(F.lit(table).alias("table_name"), "key", "candidates"))

    credit = items.select(F.explode(track["artists"]).alias("a"))
    tables = [
        # Without an identifier the key is null, whoever listened.
        offered("song", items, F.when(uid.isNotNull(), F.concat_ws(
            ":", F.col("listener_id").cast("string"), uid)), F.col("listener_id"), F.col("item.played_at")),
        offered("album", items, album["id"], album["name"], album["release_date"],
                album["total_tracks"], web_url(album["external_urls"])),
        offered("artist", credit, F.col("a.id"), F.col("a.name"), web_url(F.col("a.external_urls"))),
        offered("feature", features, F.col("id"), *[F.col(c) for c in features.columns])]
    return (reduce(DataFrame.unionByName, tables)
            .where(F.col("key").isNull() | (F.col("candidates") > 1))
            .select("table_name", "key",
                    F.when(F.col("key").isNull(), F.lit("null_key"))
                    .otherwise(F.lit("duplicate")).alias("kind"),
                    "candidates"))


def foreign_key_violations(fact: DataFrame, song: DataFrame, album: DataFrame,
                           artist: DataFrame, feature: DataFrame) -> DataFrame:
    """Non-null fact links without a parent row; null links are legal."""
    def orphans(column: str, keys: list[str], parent: DataFrame) -> DataFrame:
        used = (fact.where(F.col(column).isNotNull()).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("rows")))
        missing = used.join(parent.select(*keys), keys, "left_anti")
        return (missing.groupBy(F.col(column).alias("value")).agg(F.sum("rows").alias("rows"))
                .select(F.lit(column).alias("column"), "value", "rows"))

    parts = [orphans("unique_identifier", PLAY_KEY, song),
             orphans("album_id", ["album_id"], album),
             orphans("artist_id", ["artist_id"], artist),
             orphans("feature_id", ["feature_id"], feature)]
    return reduce(DataFrame.unionByName, parts)
