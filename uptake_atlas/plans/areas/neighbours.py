"""Area adjacency and clusters of contiguous areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.measures import is_deprived
from uptake_atlas.operators.borders import count_shared_edges
from uptake_atlas.operators.graphs import connected_components
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.plans.areas.gazetteer import (
    compute_area_centroids,
    read_deciles,
    read_populations,
    read_shapes,
)
from uptake_atlas.plans.boundaries.store import read_boundaries
from uptake_atlas.registry import job
from uptake_atlas.sources.geojson import get_shapes_with_area_code
from uptake_atlas.workspace import materialise


def build_adjacency_links(shapes: DataFrame) -> DataFrame:
    """Return an edge list ``(a, b)`` of area codes that share a border. ``shapes`` must come from a single layer."""
    return count_shared_edges(shapes).select(
        F.col("code_a").alias("a"), F.col("code_b").alias("b")
    )


@job
def area_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of adjacent areas in each layer, with their shared edge count.

    Areas that touch only at a point are not adjacent.
    """
    return count_shared_edges(read_shapes(spark, data_dir))


@job
def deprived_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent LSOAs in deciles 1 to 3 into connected components, each identified by its lowest code."""
    deciles = read_deciles(spark, data_dir).toDF("area_code", "imd_decile")
    deprived = deciles.filter(is_deprived(F.col("imd_decile")))
    features = skew_join(
        read_boundaries(spark, data_dir), deprived, "area_code", "left_semi"
    )
    shapes = materialise(get_shapes_with_area_code(features, "lsoa"))
    members = materialise(compute_area_centroids(shapes).select("lsoa_code"))

    components = connected_components(
        build_adjacency_links(
            shapes.join(members.toDF("area_code"), "area_code", "left_semi")
        )
    )
    assignments = (
        members.join(components.toDF("lsoa_code", "component"), "lsoa_code", "left")
        .withColumn("component", F.coalesce("component", "lsoa_code"))
        .join(read_populations(spark, data_dir), "lsoa_code", "left")
        .fillna(0, ["population"])
    )
    clusters = assignments.groupBy("component").agg(
        F.min("lsoa_code").alias("cluster_code"),
        F.count("*").alias("cluster_areas"),
        F.sum("population").alias("cluster_population"),
    )
    return skew_join(assignments, clusters, "component").drop("component", "population")
