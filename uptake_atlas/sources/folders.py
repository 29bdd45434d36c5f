"""Read files into DataFrames with one row per file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.filesystem import count_files, list_files, literal_path
from uptake_atlas.operators.frames import union_by_name

# Success markers and checksum files that Spark and Hadoop write alongside their output.
_METADATA_FILE_PATTERN = re.compile(r".*/(_SUCCESS|\.[^/]*\.crc)")


class SkippedFilesError(ValueError):
    """Raised when an input contains files that Spark's readers would silently skip."""


def require_all_readable(spark: SparkSession, path: str) -> None:
    """Raise an error listing any files at or under ``path`` that are empty or whose names start with ``.`` or ``_``."""
    if read_files(spark, path).count() == count_files(spark, path):
        return
    basename = "/" + path.rpartition("/")[2]
    skipped = [
        path + relative_path
        for relative_path, length in list_files(spark, path)
        if (not length or re.search("/[._]", relative_path or basename))
        and not _METADATA_FILE_PATTERN.fullmatch(relative_path)
    ]
    if skipped:
        raise SkippedFilesError(
            f"Cannot read empty files or names starting with . or _: {', '.join(sorted(skipped))}"
        )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or all files under a folder, as ``(path, file_name, modified_at, length, content)``.

    Content is read only if it is selected. Spark skips empty files and names starting with ``.`` or ``_``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(path))
    )
    return files.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        F.col("content").cast("string"),
    )


def fingerprint(spark: SparkSession, *paths: str) -> str | None:
    """Return a hash that changes when a file under ``paths`` is added, removed or modified, or ``None`` if no files."""
    files = union_by_name(read_files(spark, path) for path in paths)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "modified_at", "length")))
    ).first()[0]
