"""K-means segmentation of small areas."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.plans.areas.profiles import lsoa_profile
from uptake_atlas.registry import job
from uptake_atlas.workspace import materialise

MEASURES = ("bame_pct", "over_65_pct", "imd_decile")
NUM_SEGMENTS = 6

# A standard deviation at or below this threshold is floating-point noise in a constant feature.
_MIN_FEATURE_SCALE = 1e-12
# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


@job
def area_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Cluster small areas by k-means on ethnicity, age and deprivation, standardised to give each equal weight."""
    profiles = lsoa_profile(spark, data_dir).dropna(subset=MEASURES)
    areas = materialise(
        profiles.groupBy("lsoa_code").agg(
            *(F.avg(measure).alias(measure) for measure in MEASURES)
        )
    )
    moment_exprs = (
        F.struct(F.avg(measure), F.stddev_pop(measure)) for measure in MEASURES
    )
    area_count, *moments = areas.agg(F.count("*"), *moment_exprs).first()
    if area_count == 0:
        return areas.withColumn("segment", F.lit(0))

    def standardise(measure: str, mean: float, stddev: float) -> Column:
        return (
            (F.col(measure) - mean) / stddev
            if stddev > _MIN_FEATURE_SCALE
            else F.lit(0.0)
        )

    features = F.array(
        *(standardise(measure, *moment) for measure, moment in zip(MEASURES, moments))
    )
    features_df = areas.withColumn("features", array_to_vector(features))
    # Unlike the block solver, the row solver accepts fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments,
        seed=seed,
        solver="row",
        maxIter=100,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
