"""Ingestion of the manually maintained organisation CSV files in the teams' data folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import current_spelling
from uptake_atlas.functions.text import parse_decimal
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sources.csv_text import (
    accepted_records,
    cell,
    inspect_files,
    other_cells,
    rejected_files,
)
from uptake_atlas.sources.tables import read_source_files
from uptake_atlas.workspace import resolve_output_folder

_HEADERS = ("Name", "Postcode", "Latitude", "Longitude")


@job
def scan_organisation_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the organisation files into typed rows, with ``bad_number`` flagging invalid coordinates such as ``52,1`` or ``tbc``.

    Malformed files are published to ``rejected_organisation_files`` with the rejection reason.
    """
    return read_organisation_files(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    ).drop("extras")


def read_organisation_files(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """The rows of :func:`scan_organisation_files` with their other cells, in today's spelling, as ``extras``."""
    inspected_files = inspect_files(
        read_source_files(spark, data_dir, "organisations"), ["Name"]
    )
    publish_table(
        rejected_files(inspected_files), f"{out_dir}/rejected_organisation_files"
    )
    raw_latitude = cell("Latitude")
    raw_longitude = cell("Longitude")
    latitude = parse_decimal(raw_latitude)
    longitude = parse_decimal(raw_longitude)
    has_invalid_coordinate = (raw_latitude.isNotNull() & latitude.isNull()) | (
        raw_longitude.isNotNull() & longitude.isNull()
    )
    parsed_columns = {
        "name": cell("Name"),
        "postcode": cell("Postcode"),
        "latitude": latitude,
        "longitude": longitude,
        "bad_number": has_invalid_coordinate,
    }
    records = (
        accepted_records(inspected_files)
        .withColumns(parsed_columns)
        .withColumn("cells", F.transform("cells", current_spelling))
    )
    return records.select(
        "file_id",
        "record_no",
        "folder",
        *parsed_columns,
        other_cells(_HEADERS).alias("extras"),
    )
