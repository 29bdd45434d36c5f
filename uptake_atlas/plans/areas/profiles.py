"""Area profiles built by joining boundaries to census statistics.

All profile joins are inner joins on the exact area code: an area missing from any table is dropped, and duplicate
codes fan out. ``identity`` lists the boundary columns to pass through, such as a unique feature identifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.measures import percent_share, total_population
from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.operators.joins import suffix_shared_columns
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_tables

# Authorities outside the mapped region: the London boroughs by code, and five neighbours by name.
EXCLUDED_CODE_PREFIXES = ("E09",)
EXCLUDED_AUTHORITIES = (
    "South Oxfordshire",
    "Oadby and Wigston",
    "Harborough",
    "Melton",
    "Rutland",
)

# Map each dataset to its measure column (authorities) or its source table (small areas).
AUTHORITY_MEASURES = {
    "deprivation": "income_quintile",
    "ethnicity": "bame_pct",
    "population": "over_65_pct",
}
SMALL_AREA_TABLES = {
    "ethnicity": "lsoa_ethnicity",
    "age": "lsoa_age",
    "deprivation": "lsoa_deprivation",
}


def layer_areas(
    boundaries: DataFrame, layer: str, identity: Sequence[str] = ()
) -> DataFrame:
    """Return ``(<layer>_code, <layer>_name)`` for each feature in a layer, regardless of geometry validity."""
    features = boundaries.filter(F.col("layer") == layer)
    return features.selectExpr(
        *identity, f"area_code AS {layer}_code", f"area_name AS {layer}_name"
    )


def layer_codes(boundaries: DataFrame, layer: str) -> DataFrame:
    """Return the distinct non-null ``<layer>_code`` values of a layer."""
    return layer_areas(boundaries, layer).select(f"{layer}_code").dropna().distinct()


def with_age_measures(age_df: DataFrame) -> DataFrame:
    """Add ``population`` and ``over_65_pct``, derived from the four age band columns."""
    population = total_population()
    return age_df.withColumns(
        {
            "population": population,
            "over_65_pct": percent_share("age_65_plus", population),
        }
    )


def join_small_area_statistics(
    boundaries: DataFrame, *statistics: DataFrame, identity: Sequence[str] = ()
) -> DataFrame:
    """Join the small areas to each statistics table on ``lsoa_code``, keeping all statistics columns."""
    areas = layer_areas(boundaries, "lsoa", identity).drop("lsoa_name")
    for table in statistics:
        areas, table = suffix_shared_columns(areas, table, "lsoa_code")
        areas = areas.join(table, "lsoa_code")
    return areas


def profile_small_areas(
    boundaries: DataFrame,
    ethnicity: DataFrame,
    age: DataFrame,
    deprivation: DataFrame,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return the measures shown on the map for each small area."""
    joined = join_small_area_statistics(
        boundaries, ethnicity, with_age_measures(age), deprivation, identity=identity
    )
    return joined.select(
        *identity,
        "lsoa_code",
        "lsoa_name",
        "bame_pct",
        "population",
        "over_65_pct",
        "imd_decile",
    )


def exclude_code_prefixes(
    authorities: DataFrame, prefixes: Sequence[str] = EXCLUDED_CODE_PREFIXES
) -> DataFrame:
    """Filter out authorities whose code is null or starts with any of ``prefixes``."""
    authorities = authorities.filter("la_code IS NOT NULL")
    for prefix in prefixes:
        authorities = authorities.filter(~F.col("la_code").startswith(prefix))
    return authorities


def without_names(
    authorities: DataFrame, names: Sequence[str] = EXCLUDED_AUTHORITIES
) -> DataFrame:
    """Filter out authorities whose name is null or contains any of ``names``."""
    authorities = authorities.filter("la_name IS NOT NULL")
    for name in names:
        authorities = authorities.filter(~F.col("la_name").contains(name))
    return authorities


def with_authority_statistics(
    authorities: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Join one measure column from each of the three datasets in the unioned ``statistics`` table."""
    for dataset, measure in AUTHORITY_MEASURES.items():
        measure_df = statistics.filter(F.col("dataset") == dataset).select(
            "la_code", measure
        )
        authorities = authorities.join(measure_df, "la_code")
    return authorities


def profile_authorities(
    boundaries: DataFrame,
    statistics: DataFrame,
    excluded_code_prefixes: Sequence[str],
    excluded_names: Sequence[str],
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return the measures shown on the map for each in-scope authority."""
    authorities = exclude_code_prefixes(
        layer_areas(boundaries, "la", identity), excluded_code_prefixes
    )
    return with_authority_statistics(
        without_names(authorities, excluded_names), statistics
    )


@job
def lsoa_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each small area's population, share aged 65 and over, ethnic minority share and deprivation decile."""
    return profile_small_areas(
        *read_tables(spark, data_dir, "boundary_features", *SMALL_AREA_TABLES.values())
    )


@job
def authority_profile(
    spark: SparkSession,
    data_dir: str,
    excluded_code_prefixes: Sequence[str] = EXCLUDED_CODE_PREFIXES,
    excluded_names: Sequence[str] = EXCLUDED_AUTHORITIES,
) -> DataFrame:
    """Return each in-scope local authority's income quintile, ethnic minority share and share aged 65 and over."""
    boundaries, statistics = read_tables(
        spark, data_dir, "boundary_features", "la_statistics"
    )
    return profile_authorities(
        boundaries, statistics, excluded_code_prefixes, excluded_names
    )


@job
def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched codes the profile joins would drop, per dataset, and which side they are missing from."""
    boundaries, authority_stats, *small_area_stats = read_tables(
        spark,
        data_dir,
        "boundary_features",
        "la_statistics",
        *SMALL_AREA_TABLES.values(),
    )
    layer = F.col("layer")
    datasets = F.when(layer == "la", F.lit([*AUTHORITY_MEASURES])).when(
        layer == "lsoa", F.lit([*SMALL_AREA_TABLES])
    )
    code_dfs = [
        boundaries.select("layer", F.explode(datasets), "area_code", F.lit(True)),
        authority_stats.filter(F.col("dataset").isin(*AUTHORITY_MEASURES)).selectExpr(
            "'la'", "dataset", "la_code", "false"
        ),
    ]
    for dataset, table in zip(SMALL_AREA_TABLES, small_area_stats):
        code_dfs.append(
            table.select(F.lit("lsoa"), F.lit(dataset), "lsoa_code", F.lit(False))
        )

    key_cols = ["level", "dataset", "area_code"]
    codes = union_by_name(df.toDF(*key_cols, "is_boundary") for df in code_dfs).dropna()
    presence = codes.groupBy(*key_cols).agg(
        F.expr("any(is_boundary) AS drawn"), F.expr("any(NOT is_boundary) AS counted")
    )
    missing_from = F.when(F.col("drawn"), "statistics").otherwise("boundaries")
    return presence.filter("drawn != counted").select(
        *key_cols, missing_from.alias("missing_from")
    )
