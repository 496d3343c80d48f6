"""Audio features as they were known when each play was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot import schemas


def features_as_of_play(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Each play with the newest feature record of its track that had landed by then.

    ``plays`` is :func:`earshot.operators.dimensions.kept_plays`. A record holds from the run
    it landed in until the track's next one, so the join matches a play with one record at
    most. Nulls in a record stay null; a track without a record by then gets nulls
    throughout. Models trained on past plays thus never see what came later.
    """
    versions = Window.partitionBy("id").orderBy("batch_id")
    measures = [F.col(m).cast(schemas.MEASURE_DECIMAL).alias(m) if m in schemas.DECIMAL_MEASURES else F.col(m)
                for m in schemas.FEATURE_MEASURES]
    records = (features.where(F.col("id").isNotNull()).dropDuplicates(["id", "batch_id"])
               .select("id", F.col("batch_id").alias("feature_batch_id"),
                       F.lead("batch_id").over(versions).alias("replaced_by"), *measures))
    loaded = F.col("batch_id")
    known = ((F.col("track_id") == F.col("id")) & (F.col("feature_batch_id") <= loaded)
             & (F.col("replaced_by").isNull() | (loaded < F.col("replaced_by"))))
    return (plays.select(*schemas.PLAY_KEY, "track_id", "batch_id").join(records, known, "left")
            .select(*schemas.PLAY_KEY, "track_id", loaded.alias("loaded_batch_id"), "feature_batch_id",
                    *schemas.FEATURE_MEASURES))
