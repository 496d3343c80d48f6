"""Grouping tracks by how they sound."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.schemas import DECIMAL_MEASURES

#: Starts from other tracks before a grouping with an empty mood is accepted.
STARTS = 10


def track_moods(feature: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """``feature_id, mood``: each row of the feature table with one of ``k`` moods, from 0.

    Moods are k-means clusters of the audio measures, each scaled to mean 0 and standard
    deviation 1 (0 if constant). Tracks with equal measures share a mood and those that lack
    a measure have none. If fewer than ``k`` tracks differ, each gets a mood of its own.
    """
    whole = F.lit(True)
    for measure in DECIMAL_MEASURES:
        whole = whole & F.col(measure).isNotNull()
    tracks = feature.select("feature_id", *(F.col(m).cast("double").alias(m) for m in DECIMAL_MEASURES),
                            whole.alias("whole")).checkpoint(eager=True)
    spread = tracks.where("whole").agg(*(
        F.struct(F.avg(m).alias("mean"), F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias("deviation")).alias(m)
        for m in DECIMAL_MEASURES)).first()

    def scaled(measure: str) -> F.Column:
        mean, deviation = spread[measure]
        return F.coalesce((F.col(measure) - mean) / deviation, F.lit(0.0)) if deviation else F.lit(0.0)

    placed = tracks.select("feature_id", "whole", F.array(*map(scaled, DECIMAL_MEASURES)).alias("measures"))
    # Equal tracks are one weighted point, so that starting points differ.
    points = (placed.where("whole").groupBy("measures").agg(F.count(F.lit(1)).cast("double").alias("weight"))
              .select(array_to_vector("measures").alias("features"), "weight").checkpoint(eager=True))
    moods = min(k, points.count())
    if moods < 2:
        return placed.select("feature_id", F.when(F.col("whole"), 0).cast("int").alias("mood"))
    for start in range(STARTS):
        model = KMeans(k=moods, seed=seed + start, maxIter=100, weightCol="weight",
                       initMode="random" if start else "k-means||").fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) == moods and min(sizes) > 0:
            break
    return (model.transform(placed.withColumn("features", array_to_vector("measures")))
            .select("feature_id", F.when(F.col("whole"), F.col("prediction")).cast("int").alias("mood")))
