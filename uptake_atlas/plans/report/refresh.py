"""Incrementally update the stored report, file by file.

A *snapshot* is one full monthly export of one file. It supersedes that file's earlier snapshots.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.plans.report.combine import REPORT_VALUE_COLUMNS, with_portfolio
from uptake_atlas.registry import job
from uptake_atlas.sinks.stores import PartStore
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import materialise, resolve_output_folder

_SCHEMA = (
    "file_name string, exported_at timestamp, row_seq bigint, portfolio string, "
    "name string, project_name string, stage string, interest string, why_important string"
)
_DELIVERY_KEY = ["file_name", "exported_at"]


def report_store(spark: SparkSession, out_dir: str) -> PartStore:
    """Return the report store under ``out_dir``. Its ledger tracks which snapshot of each file is loaded.

    An entry with a null portfolio is a tombstone with no rows: a sync superseded the file's snapshots up to that time.
    """
    return PartStore(
        spark,
        f"{out_dir}/report_store",
        _SCHEMA,
        part=("file_name", "portfolio", "exported_at"),
    )


def load_deliveries(store: PartStore, batch: DataFrame) -> None:
    """Load a batch of export rows into the store. The result does not depend on how rows are split into batches.

    A newer snapshot replaces its file's rows, and additional rows for the loaded snapshot are merged in. Older
    snapshots, tombstoned snapshots and redelivered rows are ignored. The write is skipped if nothing changed.
    """
    ledger = store.ledger()
    tombstone_expr = "if(portfolio IS NULL, exported_at, NULL) AS closed"
    load_state = ledger.selectExpr("file_name", "exported_at AS loaded", tombstone_expr)
    max_timestamps = (
        F.max(name).alias(name) for name in ("exported_at", "loaded", "closed")
    )
    latest_per_file = (
        union_by_name([batch.select(*_DELIVERY_KEY), load_state])
        .groupBy("file_name")
        .agg(*max_timestamps)
    )
    is_eligible = "exported_at >= coalesce(loaded, exported_at) AND exported_at IS DISTINCT FROM closed"
    eligible_snapshots = materialise(
        latest_per_file.filter(is_eligible).select(*_DELIVERY_KEY)
    )

    incoming = with_portfolio(
        batch.join(eligible_snapshots, _DELIVERY_KEY, "left_semi")
    )
    stored = store.rows(ledger.join(eligible_snapshots, _DELIVERY_KEY, "left_semi"))
    merged = materialise(_diff_report_rows(incoming, stored, _DELIVERY_KEY)).withColumn(
        "row_seq", F.least("offered_seq", "stored_seq")
    )
    changed_files = (
        merged.filter("row_seq IS DISTINCT FROM stored_seq")
        .select("file_name")
        .distinct()
    )
    if not changed_files.isEmpty():
        store.replace(
            changed_files, merged.join(changed_files, "file_name", "left_semi")
        )


def merge_folder(
    store: PartStore, exports: DataFrame, synced_at: datetime | None = None
) -> DataFrame:
    """Sync the store to the combined report of ``exports``, and return a change summary per portfolio.

    Only changed portfolios are rewritten. Their rows have a null ``exported_at`` and supersede the snapshots loaded
    for their files, as well as any exported up to ``synced_at``. An empty folder is treated as a failed download
    and leaves the store unchanged.
    """
    stored = store.rows()
    folder_is_empty = exports.isEmpty()
    incoming = stored if folder_is_empty else with_portfolio(exports)
    diff = materialise(
        _diff_report_rows(incoming, stored, []).drop(*REPORT_VALUE_COLUMNS)
    )
    changed_rows = diff.filter(
        "offered_seq IS DISTINCT FROM stored_seq OR stored_copies > 1"
    )
    if not folder_is_empty and not changed_rows.isEmpty():
        changed_portfolios = materialise(changed_rows.select("portfolio").distinct())
        first_occurrences = diff.join(
            changed_portfolios, "portfolio", "left_semi"
        ).selectExpr("offered_seq AS row_seq")
        new_rows = incoming.join(first_occurrences, "row_seq", "left_semi")
        files = union_by_name(
            [store.ledger(), incoming.select("file_name", "portfolio").distinct()]
        )
        watermark = F.greatest(
            F.max("exported_at"), F.lit(synced_at).cast("timestamp")
        ).alias("exported_at")
        tombstones = (
            files.join(changed_portfolios, "portfolio", "left_semi")
            .groupBy("file_name")
            .agg(watermark)
            .dropna()
        )
        store.replace(
            changed_portfolios,
            new_rows.withColumn("exported_at", F.lit(None).cast("timestamp")),
            entered=tombstones.withColumn("portfolio", F.lit(None).cast("string")),
        )

    counts_before = diff.groupBy("portfolio").agg(
        F.count("stored_seq").alias("rows_before"),
        F.expr("count(offered_seq, stored_seq)").alias("rows_kept"),
    )
    counts_after = (
        store.rows().groupBy("portfolio").agg(F.count("*").alias("rows_after"))
    )
    action = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("replaced")
    )
    summary = counts_before.join(counts_after, "portfolio", "left").fillna(
        0, ["rows_after"]
    )
    return summary.select(
        "portfolio", action.alias("action"), "rows_before", "rows_after", "rows_kept"
    )


@job
def refresh_changed_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load the export history into the report store, replacing only the files that changed, and return its rows.

    The history is processed in ``runs`` batches, in order of arrival. The result matches a full rebuild:
    the distinct rows of each file's latest snapshot.
    """
    history = read_table(spark, data_dir, "export_history")
    store = report_store(spark, resolve_output_folder(spark, out_dir))
    received_at = F.col("received_at")
    min_micros, max_micros = history.agg(
        F.unix_micros(F.min(received_at)), F.unix_micros(F.max(received_at))
    ).first()
    batch_bounds = (
        []
        if min_micros is None
        else [
            min_micros + (max_micros + 1 - min_micros) * run // runs
            for run in range(runs + 1)
        ]
    )
    for start, end in pairwise(
        F.timestamp_micros(F.lit(bound)) for bound in batch_bounds
    ):
        load_deliveries(
            store, history.filter((received_at >= start) & (received_at < end))
        )
    return store.rows()


@job
def sync_report_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    synced_at: datetime | None = None,
) -> DataFrame:
    """Sync the report store with the report folder, adding new portfolios and deleting those no longer present.

    If the store does not exist, it is first bootstrapped from the export history. A later refresh cannot undo the
    sync: it only loads snapshots newer than both those already loaded and ``synced_at``, if given.
    """
    store = report_store(spark, resolve_output_folder(spark, out_dir))
    if store.versions.current() is None:
        load_deliveries(store, read_table(spark, data_dir, "export_history"))
    return merge_folder(
        store, read_table(spark, data_dir, "portfolio_exports"), synced_at
    )


def _diff_report_rows(
    incoming: DataFrame, stored: DataFrame, extra_keys: list[str]
) -> DataFrame:
    """Return the distinct report rows across both inputs, each with its minimum ``offered_seq`` and ``stored_seq``."""
    key_columns = [*extra_keys, "portfolio", *REPORT_VALUE_COLUMNS]
    inputs = incoming.selectExpr(
        *key_columns, "row_seq AS offered_seq"
    ), stored.selectExpr(*key_columns, "row_seq AS stored_seq")
    min_seqs = (F.min(name).alias(name) for name in ("offered_seq", "stored_seq"))
    return (
        union_by_name(inputs)
        .groupBy(*key_columns)
        .agg(*min_seqs, F.count("stored_seq").alias("stored_copies"))
    )
