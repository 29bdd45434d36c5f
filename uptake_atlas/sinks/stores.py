"""Versioned tables that are updated incrementally by writing only the changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uptake_atlas.filesystem import literal_path
from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.sinks.versions import Version, VersionedFolder

BATCHES_PER_COMPACTION = 16


class PartStore:
    """A table made up of parts, such as the rows of one export file, each of which is replaced as a unit.

    Each version contains the rows of the parts it replaced, and a ledger (manifest) that maps every current
    part to the version holding its rows. Removing a part from the ledger logically deletes it from the store.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Sequence[str]
    ) -> None:
        self.versions = VersionedFolder(spark, path)
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, version bigint")
        self._ledger_schema = StructType(
            [self._schema[name] for name in (*part, "version")]
        )

    def ledger(self, as_of: int | None = None) -> DataFrame:
        """Return one row per part in the store, optionally as of an earlier version."""
        version = self.versions.current(as_of)
        return _read(
            self._spark,
            self._ledger_schema,
            [f"{version.path}/ledger"] if version else [],
        )

    def rows(
        self, ledger_entries: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Return the rows of all parts, or only those in ``ledger_entries``, optionally as of an earlier version."""
        paths = [f"{version.path}/rows" for version in self.versions.in_use(as_of)]
        # All parts in the latest version are current, so only older rows need to be filtered against the ledger.
        paths_to_keep, paths_to_filter = (
            (paths[:1], paths[1:]) if ledger_entries is None else ([], paths)
        )
        ledger_entries = (
            self.ledger(as_of) if ledger_entries is None else ledger_entries
        )
        stored = _read(self._spark, self._schema, paths_to_filter)
        join_condition = [
            stored[name].eqNullSafe(ledger_entries[name])
            for name in self._ledger_schema.names
        ]
        matched = stored.join(ledger_entries, join_condition, "left_semi")
        return (
            _read(self._spark, self._schema, paths_to_keep)
            .union(matched)
            .drop("version")
        )

    def replace(
        self,
        parts_to_remove: DataFrame,
        rows: DataFrame,
        entered: DataFrame | None = None,
        all_entered: bool = False,
    ) -> DataFrame:
        """Atomically remove the parts matching ``parts_to_remove`` and insert ``rows``. Return the inserted rows.

        The parts in ``entered`` are added to the ledger even if they have no rows. Set ``all_entered`` if ``entered``
        covers every part in ``rows``, to avoid reading the rows back to find their parts.
        """
        ledger_entries = self.ledger().join(
            parts_to_remove, parts_to_remove.columns, "left_anti"
        )
        with self.versions.writing() as version:
            version_col = F.lit(version.number).cast("long")
            written = _write_and_read_back(
                rows.withColumn("version", version_col),
                self._schema,
                f"{version.path}/rows",
            )
            if entered is not None:
                ledger_entries = ledger_entries.unionByName(
                    entered.withColumn("version", version_col)
                )
            if not all_entered:
                ledger_entries = ledger_entries.unionByName(
                    written.select(*self._ledger_schema.names)
                )
            ledger = _write_and_read_back(
                ledger_entries.distinct(), self._ledger_schema, f"{version.path}/ledger"
            )
            older_entries = ledger.filter(f"version < {version.number}")
            version.builds_on = (
                older_entries.agg(F.collect_set("version")).first()[0]
                if version.number
                else []
            )
        return written.drop("version")


class MergedTable:
    """A merge-on-read table with one row per key, upserted from numbered batches.

    Each batch is written as is and merged with earlier batches at read time. By default the latest row
    per key is kept; ``merge`` supplies custom aggregates, aliased to their column names. Keys whose merged
    row fails the ``keep`` predicate are deleted. The table is compacted every ``batches_per_compaction``
    batches to bound read cost. ``partition`` names low-cardinality key columns to enable partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
        keep: Column | None = None,
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
        partition: Sequence[str] = (),
    ) -> None:
        self.versions = VersionedFolder(spark, path)
        self.keys = list(keys)
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, batch bigint")
        self._columns = self._schema.names[:-1]
        self._merge = merge or [
            F.max_by(name, "batch").alias(name)
            for name in self._columns
            if name not in keys
        ]
        self._keep = F.lit(True) if keep is None else keep
        self._batches_per_compaction = batches_per_compaction
        self._partition = partition

    def upsert(self, changes: DataFrame, batch: int) -> None:
        """Upsert ``changes``, which must have one row per key. Committed batches are skipped, so replays are safe."""
        active_versions = self.versions.in_use()
        if active_versions and active_versions[0].number >= batch:
            return
        batch_col = F.lit(batch).cast("long").alias("batch")
        rows = changes.select(*self._columns, batch_col)
        with self.versions.writing(batch) as version:
            if len(active_versions) < self._batches_per_compaction:
                version.builds_on = [active.number for active in active_versions]
            else:
                rows = (
                    self._merged(rows.unionByName(self._stored(active_versions)))
                    .filter(self._keep)
                    .select("*", batch_col)
                )
            rows.write.partitionBy(*self._partition).parquet(version.path)

    def rows(self, as_of: int | None = None) -> DataFrame:
        """Return the merged table, optionally as of an earlier batch."""
        versions = self.versions.in_use(as_of)
        stored = self._stored(versions)
        return (
            self._merged(stored) if len(versions) > 1 else stored.drop("batch")
        ).filter(self._keep)

    def _stored(self, versions: list[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        # Spark's partition discovery supports only one root path per read.
        path_groups = (
            [[path] for path in paths] if paths and self._partition else [paths]
        )
        return union_by_name(
            _read(self._spark, self._schema, group) for group in path_groups
        ).select(*self._schema.names)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self._merge).select(*self._columns)


def _write_and_read_back(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    df.select(*schema.names).write.parquet(path)
    return _read(df.sparkSession, schema, [path])


def _read(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    if not paths:
        # The always-false filter tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return spark.createDataFrame([], schema).filter("false")
    return spark.read.schema(schema).parquet(*map(literal_path, paths))
