"""Ticks, labels and class breaks for the map legends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.measures import (
    DECILES,
    QUINTILES,
    capped_max,
    deprivation_labels,
    ordinal_label,
)
from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.operators.ordering import explode_integer_range
from uptake_atlas.plans.areas.profiles import authority_profile, lsoa_profile
from uptake_atlas.plans.dashboards.organisations import join_counts_to_locations
from uptake_atlas.plans.dashboards.overall import LAYER, PERCENTAGES
from uptake_atlas.plans.dashboards.regions import REGION_COUNT_CAP, regions_in_scope
from uptake_atlas.plans.dashboards.settings import (
    DEFAULT_DASHBOARD_SETTINGS,
    DashboardSettings,
)
from uptake_atlas.plans.report.combine import read_report
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_tables
from uptake_atlas.workspace import materialise

BREAK_PERCENTILES = tuple(range(10, 100, 10))


@job
def legend_domains(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the ticks of the two project-count legends, with the row count for each tick.

    Organisation ticks cover every integer in their range; region ticks run from 0 to the maximum count, capped at 8.
    """
    boundaries, locations, organisations = read_tables(
        spark, data_dir, "boundary_features", "ics_locations", "organisations"
    )
    counts = join_counts_to_locations(
        read_report(spark, data_dir), organisations, settings
    )
    region_name_counts = (
        regions_in_scope(boundaries, locations, settings)
        .groupBy("name")
        .agg(F.count("*").alias("copies"))
    )
    # Each summary row counts once in the organisation legend, and once per same-named region in the region legend.
    weighted_ticks = skew_join(counts, region_name_counts, "name", "left").selectExpr(
        f"stack(2, 'organisation', project_count, 1L, 'ics', least(project_count, {REGION_COUNT_CAP}), copies)"
        " AS (legend, tick, copies)"
    )
    tick_counts = materialise(
        weighted_ticks.dropna()
        .groupBy("legend", "tick")
        .agg(F.sum("copies").alias("row_count"))
    )

    def build_ticks(legend: str, min_tick: Column, max_tick: Column) -> DataFrame:
        bounds = tick_counts.filter(F.col("legend") == legend).agg(
            min_tick.alias("lowest"), max_tick.alias("highest")
        )
        return explode_integer_range(
            bounds.withColumn("legend", F.lit(legend)), "lowest", "highest", "tick"
        )

    region_ticks = build_ticks(
        "ics", F.lit(0).cast("long"), capped_max("tick", REGION_COUNT_CAP)
    )
    all_ticks = build_ticks("organisation", F.min("tick"), F.max("tick")).unionByName(
        region_ticks
    )
    return all_ticks.join(tick_counts, ["legend", "tick"], "left").fillna(
        0, ["row_count"]
    )


@job
def deprivation_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten deciles and five quintiles with labels and area counts, using the source bands as is."""

    def build_legend(
        profile: DataFrame, level: str, measure: str, num_bands: int
    ) -> DataFrame:
        counts = profile.groupBy(F.col(measure).alias("band")).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(f"{level}_code").alias("areas"),
        )
        all_bands = spark.range(1, num_bands + 1, numPartitions=1).select(
            F.col("id").cast("int").alias("band")
        )
        label = ordinal_label("band", deprivation_labels(num_bands)).alias("label")
        band_counts = all_bands.join(counts, "band", "left").fillna(0)
        return band_counts.select(
            F.lit(level).alias("level"), "band", label, "row_count", "areas"
        )

    deciles = build_legend(lsoa_profile(spark, data_dir), "lsoa", "imd_decile", DECILES)
    return deciles.unionByName(
        build_legend(
            authority_profile(spark, data_dir), "la", "income_quintile", QUINTILES
        )
    )


@job
def approx_layer_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = BREAK_PERCENTILES
) -> DataFrame:
    """Compute class breaks for each percentage layer using a mergeable sketch with at most 0.01% rank error."""
    profiles = {
        "lsoa": lsoa_profile(spark, data_dir),
        "la": authority_profile(spark, data_dir),
    }
    areas = union_by_name(
        profile.select(F.lit(level).alias("level"), *PERCENTAGES)
        for level, profile in profiles.items()
    )
    metric_values = areas.unpivot("level", PERCENTAGES, "metric", "value").filter(
        "value IS NOT NULL"
    )
    breaks = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], 10_000
    )
    layer_quantiles = metric_values.groupBy(*LAYER).agg(
        breaks.alias("value"), F.count("*").alias("value_count")
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "value"
    )
    return layer_quantiles.select(*LAYER, F.inline(percentile_pairs), "value_count")
