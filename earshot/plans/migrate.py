"""Importing the warehouses that an earlier single-listener load filled.

Each of those warehouses belongs to one listener. Here they lie together, with the listener
in every table (``old_song``, ``old_album``, ``old_artist``, ``old_feature``, ``old_fact``),
and all are imported in one job. That load set a fact's links by row position, so many
are missing or belong to another play, and it stored a fact again when its links changed.
The import keeps the plays and sets their links anew by key: from the landed responses,
where the track was ever landed, else from what the old tables know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions import first_field
from earshot.operators.flatten import LANDING_ORDER
from earshot.operators.relational import keep_first
from earshot.plans.model import ListeningModel
from earshot.sources.warehouse import Warehouse

PLAY_KEY = list(schemas.PLAY_KEY)
LINKS = ("album_id", "artist_id", "feature_id")
OLD_TABLES = tuple(f"old_{name}" for name in schemas.LOAD_ORDER)


def old_plays(old_song: DataFrame) -> DataFrame:
    """The old songs in the shape of the song table, each play once."""
    return (old_song.dropDuplicates(PLAY_KEY)
            .withColumn("play_date", F.to_date("date_time_played")).select(*schemas.SONG.names))


def old_dimension(rows: DataFrame, name: str) -> DataFrame:
    """An old album, artist or feature table with one row per id: that of the smallest listener."""
    schema, (key,), _ = schemas.WAREHOUSE_TABLES[name]
    typed = rows.select("listener_id", *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
    return keep_first(typed, [key], ["listener_id"], schema.names).select(*schema.names)


def track_links(plays: DataFrame, old_fact: DataFrame, landed: ListeningModel) -> DataFrame:
    """``track_id, album_id, artist_id, genre`` of every track of the old plays.

    They are those of the track's first landed item, whoever played it. A track that never
    landed gets the smallest album id among the old facts of its plays, and no artist.
    """
    first = keep_first(
        landed.items_for("plays", timed=False).select("track_id", *LANDING_ORDER, F.col("album.id").alias("album_id"),
                                         first_field("artists", "id").alias("artist_id")),
        ["track_id"], LANDING_ORDER, ["album_id", "artist_id"]).withColumn("landed", F.lit(True))
    guessed = (old_fact.join(plays.select(*PLAY_KEY, "track_id"), PLAY_KEY)
               .groupBy("track_id").agg(F.min("album_id").alias("old_album_id")))
    return (plays.select("track_id").distinct().join(first, "track_id", "left").join(guessed, "track_id", "left")
            .join(landed.artist.select("artist_id", "genre"), "artist_id", "left")
            .select("track_id", F.when(F.col("landed"), F.col("album_id")).otherwise(F.col("old_album_id"))
                    .alias("album_id"), "artist_id", "genre"))


def relinked_facts(plays: DataFrame, old_fact: DataFrame, old_feature: DataFrame,
                   landed: ListeningModel) -> DataFrame:
    """A fact row for each old play, with its links set by key.

    Features come from the landed records, else from the listener's own old ones.
    """
    known = landed.feature.select(F.col("feature_id").alias("track_id"), F.col("loudness").alias("landed_loudness"),
                                  F.lit(True).alias("has_landed"))
    own = (old_feature.dropDuplicates(["listener_id", "feature_id"])
           .select("listener_id", F.col("feature_id").alias("track_id"),
                   F.col("loudness").cast(schemas.MEASURE_DECIMAL).alias("own_loudness"), F.lit(True).alias("has_own")))
    has_features = F.coalesce("has_landed", "has_own", F.lit(False))
    return (plays.join(track_links(plays, old_fact, landed), "track_id", "left")
            .join(known, "track_id", "left").join(own, ["listener_id", "track_id"], "left")
            .withColumns({"feature_id": F.when(has_features, F.col("track_id")),
                          "loudness": F.when(F.col("has_landed"), F.col("landed_loudness")).otherwise(F.col("own_loudness")),
                          "duration_played": F.col("track_duration")})
            .select(*schemas.FACT.names))


def migrate_old_warehouses(warehouse: Warehouse, old: dict[str, DataFrame], landed: ListeningModel) -> DataFrame:
    """Import the ``old`` tables (by their names in ``OLD_TABLES``) for all their listeners.

    Only absent keys are added and no stored row changes, parents before facts, so the job
    can be repeated. ``landed`` is the model of the landed responses and lookups. Returns
    the stored fact of every old play with ``inserted`` (this run added it) and ``repaired``
    (none of the play's old facts had these links).
    """
    # Links, facts and songs all start from the old plays, so copies are dropped only once.
    plays, old_fact = old_plays(old["old_song"]).checkpoint(eager=True), old["old_fact"]
    values = [c for c in schemas.FACT.names if c not in PLAY_KEY]
    stored = warehouse.read("fact").select(*PLAY_KEY, F.struct(*values).alias("stored"))
    linked = relinked_facts(plays, old_fact, old["old_feature"], landed)
    facts = linked.join(stored, PLAY_KEY, "left").select(
        *PLAY_KEY, F.col("stored").isNull().alias("inserted"),
        *[F.when(F.col("stored").isNull(), F.col(c)).otherwise(F.col("stored")[c]).alias(c)
          for c in values])
    before = old_fact.select(*PLAY_KEY, *LINKS).distinct().alias("before")
    facts = facts.alias("now")
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in (*PLAY_KEY, *LINKS)]
    facts = (facts.join(before, same, "left")
             .select("now.*", F.col("before.listener_id").isNull().alias("repaired")).checkpoint(eager=True))

    warehouse.insert_if_absent("song", plays)
    for name in ("album", "artist", "feature"):
        warehouse.insert_if_absent(name, old_dimension(old[f"old_{name}"], name))
    warehouse.insert_if_absent("fact", facts.where("inserted").drop("inserted", "repaired"))
    return facts.select(*PLAY_KEY, *LINKS, "duration_played", "loudness", "genre", "inserted", "repaired")
