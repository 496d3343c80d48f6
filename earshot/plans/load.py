"""The warehouse load: landed responses and lookups in, unseen rows appended.

Tables are written in the order song, album, artist, feature, fact, so a fact is
only stored after its parents. Each table's write is one Spark job; a load that
stops part-way is completed by running it again, because every table only
receives the keys it does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators.quality import quarantine_plays
from earshot.operators.search import resolve_artist_by_search
from earshot.plans.model import ListeningModel
from earshot.session import checkpoint_root
from earshot.sources.warehouse import Warehouse, path_exists

QUARANTINE = "quarantine"
#: Landing runs that were taken back (:mod:`earshot.plans.retract`).
RETRACTED = "retracted_runs"


class NoValidPlays(ValueError):
    """Raised when a load's input holds no loadable item."""


def warehouse_tables() -> dict:
    """The five listening tables plus the quarantine of unloadable items."""
    tables = dict(schemas.WAREHOUSE_TABLES)
    tables[QUARANTINE] = (schemas.QUARANTINE, schemas.QUARANTINE_KEY, ())
    return tables


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The load's warehouse under ``root``, created where absent."""
    return Warehouse(spark, root, warehouse_tables()).create()


def require_plays(items: DataFrame) -> None:
    """Stop a load whose input holds no valid item, before anything is written."""
    if items.isEmpty():
        raise NoValidPlays("the landed responses hold no valid play")


def standing_runs(warehouse: Warehouse) -> Column:
    """A condition on ``batch_id``: the landing run has not been taken back."""
    path = warehouse.path(RETRACTED)
    if not path_exists(warehouse.spark, path):
        return F.lit(True)
    runs = [row[0] for row in warehouse.spark.read.parquet(path).collect()]
    return ~F.col("batch_id").isin(runs) if runs else F.lit(True)


def prepare(responses: DataFrame, profiles: DataFrame, features: DataFrame,
            searches: DataFrame | None = None, genre_source: str = "id",
            parts: dict[str, DataFrame] | None = None) -> ListeningModel:
    """The model of one load, with its kept plays checkpointed.

    Only what is left after repeated items are dropped goes to the shared checkpoint
    folder. Albums, artists and features each read the responses once more, which with
    ``parts`` (see :class:`ListeningModel`) means just the fields they need.
    """
    checkpoint_root(responses.sparkSession)
    model = ListeningModel(responses, profiles, features, searches, parts=parts)
    # Song and fact both start from the kept plays; materialising them once
    # keeps the load to a single play-key shuffle.
    model.__dict__["plays"] = model.plays.drop("played_at", "played_utc").checkpoint(eager=True)
    if genre_source == "search":
        if searches is None:
            raise ValueError("genre_source='search' needs the landed artist searches")
        resolved = resolve_artist_by_search(model.artist, searches, profiles)
        model.__dict__["artist"] = (model.artist.drop("genre")
                                    .join(resolved.select("artist_id", "genre"), "artist_id"))
    elif genre_source != "id":
        raise ValueError(f"genre_source must be 'id' or 'search', not {genre_source!r}")
    return model


def etl_load(spark: SparkSession, warehouse: Warehouse, responses: DataFrame,
             profiles: DataFrame, features: DataFrame, searches: DataFrame | None = None,
             genre_source: str = "id", stop_after: str | None = None,
             parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load landed data into ``warehouse``; return ``table_name, rows_inserted``.

    Empty responses contribute nothing; invalid items are written to the
    quarantine table instead of failing the load. ``stop_after`` ends the load
    right after writing that table (a deliberate stop, as a crash would).
    """
    standing = standing_runs(warehouse)
    parts = {name: part.where(standing) for name, part in (parts or {}).items()}
    model = prepare(responses.where(standing), profiles, features.where(standing), searches, genre_source, parts)
    require_plays(model.plays)
    warehouse.append_absent(QUARANTINE, quarantine_plays(parts.get("names", model.responses)))
    counts = []
    for name in schemas.LOAD_ORDER:
        # The fact takes genres and loudness from the artist and feature builds;
        # materialise them once rather than rebuilding them for the fact.
        if name in ("artist", "feature"):
            model.__dict__[name] = model.table(name).checkpoint(eager=True)
        inserted = warehouse.append_and_count(name, model.table(name))
        counts.append((name, inserted))
        if name == stop_after:
            break
    return spark.createDataFrame(counts, "table_name string, rows_inserted bigint")


def load_in_two_runs(spark: SparkSession, warehouse: Warehouse, responses: DataFrame,
                     profiles: DataFrame, features: DataFrame, split: int,
                     parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load runs up to ``split``, then the later runs; return what the second adds."""
    def load(runs) -> DataFrame:
        return etl_load(spark, warehouse, responses.where(runs), profiles, features,
                        parts={name: part.where(runs) for name, part in (parts or {}).items()})

    load(F.col("batch_id") <= split)
    return load(F.col("batch_id") > split)


def rerun_after_stop(spark: SparkSession, warehouse: Warehouse, responses: DataFrame,
                     profiles: DataFrame, features: DataFrame, stop_after: str,
                     parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stop a load after ``stop_after``, run it again; return what the rerun adds."""
    if stop_after not in schemas.LOAD_ORDER[:-1]:
        raise ValueError(f"stop_after must be one of {schemas.LOAD_ORDER[:-1]}")
    etl_load(spark, warehouse, responses, profiles, features, stop_after=stop_after, parts=parts)
    return etl_load(spark, warehouse, responses, profiles, features, parts=parts)


def stored_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``table_name, rows`` of the five stored tables."""
    counts = [(name, warehouse.read(name).count()) for name in schemas.LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
