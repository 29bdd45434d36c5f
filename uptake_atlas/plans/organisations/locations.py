"""Geocode and validate organisation coordinates, and report those that are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import postcode_key
from uptake_atlas.functions.sphere import distance_km, is_valid_coordinate
from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.plans.report.combine import filter_named_rows
from uptake_atlas.registry import job
from uptake_atlas.sinks.stores import MergedTable
from uptake_atlas.sources.tables import SCHEMAS, read_tables
from uptake_atlas.workspace import materialise, resolve_output_folder

# Sources of an organisation's coordinates, in descending order of priority.
ORIGINS = ("given", "postcode", "missing")
POSTCODE_TOLERANCE_KM = 1.0


def with_postcode_point(organisations: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add ``postcode_point``, a coordinate struct from the postcode lookup. Duplicate postcodes use the minimum."""
    join_key = postcode_key("postcode").alias("postcode_key")
    postcode_lookup = (
        postcodes.filter(_has_coordinates())
        .groupBy(join_key)
        .agg(F.min(F.struct("latitude", "longitude")).alias("postcode_point"))
    )
    return skew_join(
        organisations.select("*", join_key), postcode_lookup, "postcode_key", "left"
    ).drop("postcode_key")


def find_missing_locations(names: DataFrame, organisations: DataFrame) -> DataFrame:
    """Return the rows of ``names`` (batch or streaming) whose organisation has no coordinates, with a ``reason``."""
    location_status = (
        filter_named_rows(organisations)
        .groupBy("name")
        .agg(F.bool_or(_has_coordinates()).alias("located"))
    )
    reason = F.when(F.col("located").isNull(), "unlisted").otherwise("no_coordinates")
    return (
        names.join(location_status, "name", "left")
        .filter("located IS NOT TRUE")
        .withColumn("reason", reason)
        .drop("located")
    )


@job
def unlocated_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organisations in the exports that lack coordinates, with the number of rows that cannot be mapped."""
    exports, organisations = read_tables(
        spark, data_dir, "portfolio_exports", "organisations"
    )
    row_counts = (
        filter_named_rows(exports)
        .groupBy("name")
        .agg(F.count("*").alias("export_rows"))
    )
    return find_missing_locations(row_counts, organisations).select(
        "name", "reason", "export_rows"
    )


@job
def geocode_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all organisations, filling missing coordinates from the postcode lookup and recording their ``origin``."""
    joined = with_postcode_point(
        *read_tables(spark, data_dir, "organisations", "postcodes")
    )
    origin = (
        F.when(_has_coordinates(), "given")
        .when(F.col("postcode_point").isNotNull(), "postcode")
        .otherwise("missing")
    )
    point = F.when(origin == "postcode", F.col("postcode_point")).otherwise(
        F.struct("latitude", "longitude")
    )
    return joined.withColumn("point", point).select(
        "name", "postcode", "point.*", origin.alias("origin")
    )


def organisation_list(spark: SparkSession, out_dir: str) -> MergedTable:
    """Return the organisation table under ``out_dir``, keyed by name."""
    return MergedTable(
        spark,
        f"{out_dir}/organisation_list",
        f"{SCHEMAS['organisations']}, origin string",
        ["name"],
    )


@job
def upsert_organisations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert geocoded coordinates and newly reported names into the organisation table, and return its rows.

    Only changed rows are written, so the job is idempotent.
    """
    organisations, exports = read_tables(
        spark, data_dir, "organisations", "portfolio_exports"
    )
    target = organisation_list(spark, resolve_output_folder(spark, out_dir))
    if target.versions.current() is None:
        initial_origin = F.when(_has_coordinates(), "given").otherwise("missing")
        target.upsert(
            _deduplicate_by_name(organisations.withColumn("origin", initial_origin)),
            batch=0,
        )

    current = target.rows()
    geocoded = _deduplicate_by_name(geocode_by_postcode(spark, data_dir))
    known_names = current.select("name").union(
        filter_named_rows(organisations).select("name")
    )
    export_names = filter_named_rows(exports).select("name").distinct()
    new_names = export_names.join(known_names, "name", "left_anti").withColumn(
        "origin", F.lit("new")
    )
    changes = materialise(union_by_name([geocoded.subtract(current), new_names]))
    if not changes.isEmpty():
        target.upsert(changes, batch=target.versions.current_number() + 1)
    return target.rows()


@job
def check_coordinates(
    spark: SparkSession, data_dir: str, tolerance_km: float = POSTCODE_TOLERANCE_KM
) -> DataFrame:
    """Flag manually entered coordinates that are ``out_of_range``, ``zero``, ``swapped`` or ``far`` from their postcode."""
    organisations, postcodes = read_tables(
        spark, data_dir, "organisations", "postcodes"
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    expected = F.col("postcode_point.latitude"), F.col("postcode_point.longitude")
    is_far = F.col("postcode_point").isNotNull() & (
        distance_km(latitude, longitude, *expected) > tolerance_km
    )
    problem = (
        F.when(~is_valid_coordinate(latitude, longitude), "out_of_range")
        .when((latitude == 0) & (longitude == 0), "zero")
        .when(
            is_far & (distance_km(longitude, latitude, *expected) <= tolerance_km),
            "swapped",
        )
        .when(is_far, "far")
    )
    joined = with_postcode_point(
        organisations.filter(_has_coordinates()).distinct(), postcodes
    )
    return joined.select(*organisations.columns, problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def _deduplicate_by_name(organisations: DataFrame) -> DataFrame:
    """Keep one row per name, ranked by origin priority, then ascending coordinates and postcode with nulls last."""
    sort_keys = [F.array_position(F.lit(list(ORIGINS)), F.col("origin"))]
    for column in ("latitude", "longitude", "postcode"):
        sort_keys += [F.col(column).isNull(), column]
    deduplicated = (
        filter_named_rows(organisations)
        .groupBy("name")
        .agg(F.min(F.struct(*sort_keys, "origin")).alias("best"))
    )
    return deduplicated.select(
        "name", "best.postcode", "best.latitude", "best.longitude", "best.origin"
    )


def _has_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
