"""Detect build outputs that are older than their sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.registry import job
from uptake_atlas.sources.geojson import LAYERS
from uptake_atlas.sources.tables import read_table

BUILT_DATASETS = ("report", *LAYERS)


def is_stale(source_time: Column, target_time: Column) -> Column:
    """Return true if the source exists and its target is missing or strictly older."""
    return source_time.isNotNull() & (
        target_time.isNull() | (source_time > target_time)
    )


@job
def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide from file times alone which reports and boundary stores, folder by folder, need rebuilding."""
    is_source = F.col("kind") == "source"
    is_target = F.col("kind") == "target"
    return (
        read_table(spark, data_dir, "data_files")
        .filter(F.col("dataset").isin(*BUILT_DATASETS))
        .groupBy("folder", "dataset")
        .agg(
            F.count_if(is_source).alias("source_count"),
            F.max(F.when(is_source, F.col("modified_at"))).alias("newest_source"),
            F.max(F.when(is_target, F.col("modified_at"))).alias("target_time"),
        )
        .withColumn("stale", is_stale(F.col("newest_source"), F.col("target_time")))
    )
