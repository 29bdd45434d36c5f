"""Queries behind the overall map's selectors: areas or regions, overlaid with the organisation points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.plans.dashboards.organisations import organisation_point_layer
from uptake_atlas.plans.dashboards.overall import METRICS, overall_view
from uptake_atlas.plans.dashboards.regions import ics_highlight
from uptake_atlas.registry import job
from uptake_atlas.session import run_concurrently
from uptake_atlas.sinks.datasets import publish_table, read_published, select_published
from uptake_atlas.workspace import resolve_output_folder

DEFAULT_REGION = "ICS: Suffolk and North East Essex"


@job
def select_map_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "lsoa",
    metric: str = "imd_decile",
) -> DataFrame:
    """Return one layer's areas and all points from the views in ``out_dir``, publishing them first if it is omitted.

    Colour classes are read as published. An unknown level and metric combination returns no rows, not even points.
    """
    out_dir = out_dir or _publish_with_points(
        spark, data_dir, lambda folder: overall_view(spark, data_dir, folder)
    )
    areas = select_published(
        spark, f"{out_dir}/overall_view", level, metric
    ).withColumnRenamed("area_name", "name")
    points = _read_points(spark, out_dir).withColumnsRenamed(
        {"project_count": "value", "count_class": "value_class"}
    )
    map_features = union_by_name([areas.withColumn("kind", F.lit("area")), points])
    columns = (
        "kind",
        "area_key",
        "name",
        "value",
        "value_class",
        "latitude",
        "longitude",
        "projects",
    )
    return map_features.select(*columns).filter(F.lit(metric in METRICS.get(level, ())))


@job
def select_region(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Return all regions, with ``region`` flagged, and all points from the views in ``out_dir``.

    The views are published first if ``out_dir`` is omitted. An unknown region returns no rows, not even points.
    """

    def publish_regions(folder: str) -> DataFrame:
        return publish_table(
            ics_highlight(spark, data_dir),
            f"{folder}/ics_highlight",
            selector=["selected"],
        )

    out_dir = out_dir or _publish_with_points(spark, data_dir, publish_regions)
    regions = select_published(spark, f"{out_dir}/ics_highlight", region)
    map_features = union_by_name(
        [regions.withColumn("kind", F.lit("region")), _read_points(spark, out_dir)]
    )
    columns = (
        "kind",
        "name",
        "is_selected",
        "project_count",
        "projects",
        "latitude",
        "longitude",
    )
    return map_features.select(*columns).filter(F.lit(not regions.isEmpty()))


def _read_points(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_published(spark, f"{out_dir}/organisation_point_layer").withColumn(
        "kind", F.lit("point")
    )


def _publish_with_points(
    spark: SparkSession, data_dir: str, publish_view: Callable[[str], DataFrame]
) -> str:
    """Publish a view and the organisation points concurrently to a new folder, and return its path."""
    folder = resolve_output_folder(spark, None)
    run_concurrently(
        spark,
        lambda: publish_view(folder),
        lambda: publish_table(
            organisation_point_layer(spark, data_dir),
            f"{folder}/organisation_point_layer",
        ),
    )
    return folder
