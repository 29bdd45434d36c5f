"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than cached, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from uptake_atlas.filesystem import literal_path, resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_session_folder(spark: SparkSession) -> str:
    """This session's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        sc.setCheckpointDir(configured_dir or _get_local_fallback_folder(sc.master))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the session directory."""
    return f"{get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, or a new temporary path on shared storage for a one-off run."""
    return out_dir or new_temp_path(spark, "output")


def materialise(df: DataFrame, scoped: bool = True) -> DataFrame:
    """Write ``df`` to a temporary Parquet table on shared storage and read it back.

    Unlike a checkpoint, this supports column pruning and gives downstream joins accurate size statistics.
    The table is deleted when the application exits or, if ``scoped``, when an enclosing :func:`scratch_scope` exits.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "table")
    with _shuffle_cleanup(spark):
        df.write.parquet(path)
    if not scoped or (scoped_paths := _scoped_tables.get()) is None:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scoped tables that this thread materialised inside the block."""
    scoped_paths: list[str] = []
    token = _scoped_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes inside the block, unless the session configures it explicitly.

    Shuffle files are not needed once the result is written, but by default they accumulate on executor disks
    until garbage collection triggers their removal.
    """
    with _cleanup_lock:
        manages_config = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_config:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if manages_config:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _get_local_fallback_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="uptake-atlas-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
