"""Publish and read Parquet tables, CSV reports and text layers. Each publish supersedes the previous version."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uptake_atlas.filesystem import literal_path
from uptake_atlas.sinks.versions import Version, VersionedFolder

BUCKETS_CONFIG_KEY = "spark.uptakeAtlas.selectorBuckets"
DEFAULT_BUCKETS = 8

_BUCKET_COLUMN = "selector_bucket"
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
# Multiline CSV is not splittable, so cap each file at a size that a single task can handle.
_CSV_RECORDS_PER_FILE = 1_000_000


def publish_table(
    df: DataFrame,
    path: str,
    selector: Sequence[str] = (),
    built_from: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet and return the published rows.

    If ``selector`` columns are given, rows are hash-bucketed and sorted by them, so :func:`select_published` reads
    only one bucket. ``BUCKETS_CONFIG_KEY`` sets the bucket count. Each task writes its own rows, with no shuffle.
    Otherwise, the output is partitioned by any ``folders`` columns, which should have low cardinality.
    ``built_from`` is the input fingerprint that :func:`needs_rebuild` checks.
    """
    spark = df.sparkSession
    num_buckets = int(spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))
    writer = df.write.partitionBy(*folders)
    if selector:
        bucketed = df.withColumn(
            _BUCKET_COLUMN,
            _hash_bucket([F.col(name) for name in selector], num_buckets),
        )
        writer = bucketed.sortWithinPartitions(
            _BUCKET_COLUMN, *selector
        ).write.partitionBy(_BUCKET_COLUMN)
    details = {
        "selector": list(selector),
        "buckets": num_buckets,
        **_build_metadata("parquet", df, built_from),
    }
    with VersionedFolder(spark, path).writing(**details) as version:
        writer.option("compression", "zstd").parquet(version.path)
    return _read(spark, version).drop(_BUCKET_COLUMN)


def publish_csv(df: DataFrame, path: str, built_from: str | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header and return the published rows.

    Quotes, line breaks and leading and trailing whitespace are preserved.
    """
    options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_CSV_DIALECT,
    }
    with VersionedFolder(df.sparkSession, path).writing(
        **_build_metadata("csv", df, built_from)
    ) as version:
        df.write.options(maxRecordsPerFile=_CSV_RECORDS_PER_FILE, **options).csv(
            version.path
        )
    return _read(df.sparkSession, version)


def publish_lines(
    df: DataFrame, path: str, line_column: str, folders: Sequence[str]
) -> None:
    """Write ``line_column`` as text files, partitioned by the low-cardinality ``folders`` columns."""
    lines = df.select(line_column, *folders)
    with VersionedFolder(df.sparkSession, path).writing(
        **_build_metadata("text", lines, None)
    ) as version:
        lines.write.partitionBy(*folders).text(version.path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published dataset."""
    return _read(spark, current_version(spark, path)).drop(_BUCKET_COLUMN)


def select_published(spark: SparkSession, path: str, *values: str) -> DataFrame:
    """Read the rows of a table's current version whose selector columns exactly match ``values``."""
    version = current_version(spark, path)
    bucket = _hash_bucket(
        [F.lit(value) for value in values], version.details["buckets"]
    )
    df = (
        _read(spark, version)
        .filter(F.col(_BUCKET_COLUMN) == bucket)
        .drop(_BUCKET_COLUMN)
    )
    for name, value in zip(version.details["selector"], values, strict=True):
        df = df.filter(F.col(name) == value)
    return df


def current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version. Its ``path`` contains plain files that other tools can read."""
    version = VersionedFolder(spark, path).current()
    if version is None:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return version


def needs_rebuild(
    spark: SparkSession, path: str, source_fingerprint: str | None
) -> bool:
    """Return whether a dataset is missing or was built from inputs that do not match ``source_fingerprint``.

    An existing dataset is kept if all its sources have been removed, in which case the fingerprint is ``None``.
    """
    version = VersionedFolder(spark, path).current()
    return version is None or source_fingerprint not in (
        None,
        version.details["built_from"],
    )


def is_up_to_date(
    spark: SparkSession, path: str, get_fingerprint: Callable[[], str | None]
) -> bool:
    """Return whether a dataset exists and matches its inputs. ``get_fingerprint`` is called only if it exists."""
    version = VersionedFolder(spark, path).current()
    return version is not None and version.details["built_from"] == get_fingerprint()


def _build_metadata(file_format: str, df: DataFrame, built_from: str | None) -> dict:
    return {
        "format": file_format,
        "schema": df.schema.jsonValue(),
        "built_from": built_from,
    }


def _hash_bucket(values: list[Column], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*values), F.lit(num_buckets)).cast("int")


def _read(spark: SparkSession, version: Version) -> DataFrame:
    schema = StructType.fromJson(version.details["schema"])
    if version.details.get("selector"):
        schema.add(_BUCKET_COLUMN, "integer")
    reader = spark.read.format(version.details["format"]).schema(schema)
    if version.details["format"] == "csv":
        # Use a nullValue that never occurs, so unquoted empty fields read as null and quoted ones as empty strings.
        reader = reader.options(
            multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_DIALECT
        )
    df = reader.load(literal_path(version.path))
    # An empty text dataset has no partition directories from which Spark could discover the partition columns.
    return (
        spark.createDataFrame([], schema)
        if version.details["format"] == "text" and not df.inputFiles()
        else df
    )
