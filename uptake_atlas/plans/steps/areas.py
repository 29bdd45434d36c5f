"""Intermediate steps that build the map layers from boundaries and census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake_atlas.functions.measures import AGE_BANDS
from uptake_atlas.plans.areas.profiles import (
    AUTHORITY_MEASURES,
    SMALL_AREA_TABLES,
    join_small_area_statistics,
    layer_areas,
    lsoa_profile,
    with_age_measures,
    with_authority_statistics,
    exclude_code_prefixes,
    without_names,
)
from uptake_atlas.plans.boundaries.store import read_boundaries
from uptake_atlas.plans.dashboards.overall import layer_features, read_layers
from uptake_atlas.plans.dashboards.settings import (
    DEFAULT_DASHBOARD_SETTINGS,
    DashboardSettings,
)
from uptake_atlas.registry import job
from uptake_atlas.sources.geojson import get_valid_shapes
from uptake_atlas.sources.tables import read_table, read_tables


@job
def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``geometry`` from the boundary features, since the statistics joins never read it."""
    return read_table(spark, data_dir, "boundary_features").drop("geometry")


@job
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local authority areas with columns renamed to match the statistics table."""
    return layer_areas(read_table(spark, data_dir, "boundary_features"), "la")


@job
def exclude_prefix(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Filter out authorities whose code has an excluded prefix."""
    return exclude_code_prefixes(
        rename_columns(spark, data_dir), settings.excluded_code_prefixes
    )


@job
def exclude_names(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Filter out authorities that are excluded by name."""
    return without_names(rename_columns(spark, data_dir), settings.excluded_authorities)


@job
def join_authority_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorities that have all three statistics, before exclusions are applied."""
    return with_authority_statistics(
        rename_columns(spark, data_dir), read_table(spark, data_dir, "la_statistics")
    )


@job
def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot authority statistics to the long format used by map layers: one row per authority and metric."""
    wide = join_authority_statistics(spark, data_dir)
    return wide.unpivot(
        ["la_code", "la_name"], list(AUTHORITY_MEASURES.values()), "metric", "value"
    )


@job
def join_lsoa_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the small areas present in all three census tables, with all their columns."""
    return join_small_area_statistics(
        *read_tables(spark, data_dir, "boundary_features", *SMALL_AREA_TABLES.values())
    )


@job
def total_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the age bands into a total ``population`` for each row of the age table."""
    return with_age_measures(read_table(spark, data_dir, "lsoa_age")).select(
        "lsoa_code", *AGE_BANDS, "population"
    )


@job
def percent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded percentage aged 65 and over for each row of the age table."""
    age_measures = with_age_measures(read_table(spark, data_dir, "lsoa_age"))
    return age_measures.select("lsoa_code", "age_65_plus", "population", "over_65_pct")


@job
def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns shown in each small area's tooltip."""
    return lsoa_profile(spark, data_dir).select(
        "lsoa_name", "bame_pct", "over_65_pct", "imd_decile"
    )


@job
def attach_geometry(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Join each map layer value to its boundary shape."""
    shapes = get_valid_shapes(read_boundaries(spark, data_dir))
    return layer_features(read_layers(spark, data_dir, settings), shapes).drop(
        "feature"
    )
