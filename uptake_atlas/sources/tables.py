"""Input table readers. Each table is a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.filesystem import literal_path
from uptake_atlas.operators.frames import spread
from uptake_atlas.session import run_concurrently
from uptake_atlas.sources.folders import fingerprint

_EXPORT_COLUMNS_SCHEMA = "name string, project_name string, stage string, interest string, why_important string"

SCHEMAS = {
    "portfolio_exports": f"row_seq bigint, file_name string, {_EXPORT_COLUMNS_SCHEMA}",
    "export_history": f"file_name string, exported_at timestamp, received_at timestamp, row_seq bigint, {_EXPORT_COLUMNS_SCHEMA}",
    "data_files": (
        "file_id bigint, folder string, dataset string, kind string, file_name string, modified_at timestamp, "
        "content string"
    ),
    "organisations": "name string, postcode string, latitude double, longitude double",
    "ics_locations": "name string, latitude double, longitude double",
    "postcodes": "postcode string, latitude double, longitude double",
    "boundary_features": "feature_id bigint, layer string, area_code string, area_name string, geometry string",
    "lsoa_ethnicity": "lsoa_code string, bame_pct double",
    "lsoa_age": "lsoa_code string, age_0_24 bigint, age_25_49 bigint, age_50_64 bigint, age_65_plus bigint",
    "lsoa_deprivation": "lsoa_code string, lsoa_name string, la_code string, imd_decile int",
    "la_statistics": "la_code string, dataset string, income_quintile int, over_65_pct double, bame_pct double",
    "api_responses": "response_id bigint, entity string, fetched_at timestamp, status int, body string",
}
# Holds the unrecognised columns of exports imported from CSV, which distinguish otherwise identical rows.
EXTRAS_COLUMN = "extras"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class TableFolder:
    """Dashboard data source backed by a directory of Parquet tables."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read the named input table."""
        return read_table(self.spark, self.path, name)

    def fingerprint(self, name: str) -> str | None:
        """Return a fingerprint that changes whenever any of the table's files changes."""
        return fingerprint(self.spark, table_path(self.path, name))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError`, naming ``source`` and the columns, if any required column is missing."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{source} lacks the required column(s) {', '.join(missing_columns)}"
        )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and cast it to its declared schema, keeping the ``extras`` column if present."""
    path = table_path(data_dir, table)
    column_types = dict(column.split() for column in SCHEMAS[table].split(", "))
    raw_df = spark.read.parquet(literal_path(path))
    require_columns(raw_df, column_types, path)
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    ]
    return raw_df.selectExpr(*cast_exprs, *{EXTRAS_COLUMN}.intersection(raw_df.columns))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Return input tables in the requested order. File listing and column validation run concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )


def read_source_files(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read the raw source files for the given datasets from all team folders."""
    files = read_table(spark, data_dir, "data_files")
    return spread(
        files.filter(
            F.col("dataset").isin(*datasets) & (F.col("kind") == "source")
        ).drop("kind"),
        "file_id",
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a Parquet file stream, oldest file first."""
    # Use a glob so the path can match a single file; a plain path would have to be a directory.
    path = f"{literal_path(str(data_dir))}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
