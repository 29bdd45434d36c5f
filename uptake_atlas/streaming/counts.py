"""Incremental counts that later rows can increase or decrease. Each batch writes only its deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.dates import add_days, month_label, utc_month
from uptake_atlas.plans.report.combine import filter_named_rows
from uptake_atlas.plans.report.engagements import ENGAGEMENT_KEY, build_observations
from uptake_atlas.plans.report.refresh import load_deliveries, report_store
from uptake_atlas.registry import job
from uptake_atlas.sinks.stores import MergedTable, PartStore
from uptake_atlas.sources.tables import SCHEMAS, stream_table
from uptake_atlas.streaming.runner import FILES_PER_BATCH, process_available_batches
from uptake_atlas.workspace import materialise, resolve_output_folder

LATENESS_THRESHOLD_DAYS = 35

_OBSERVATION_SCHEMA = "portfolio string, name string, project_name string, exported_at timestamp, month string, stage_number int"


@job
def stream_organisation_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain report row and file counts per organisation as new snapshots replace old ones.

    Only the latest snapshot of each file is counted. Names that no longer appear in any of them are deleted.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir)}/organisation_counts"
    report = report_store(spark, job_dir)
    counts = _open_count_table(
        spark, job_dir, "name string", ["project_count", "files"]
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        load_deliveries(report, batch_df)
        # The count table's version number is the report version it was computed from.
        counts_version = counts.versions.current_number()
        report_version = report.versions.current_number()
        if counts_version < report_version:
            counts.upsert(
                _compute_count_deltas(report, since=counts_version), report_version
            )

    process_available_batches(
        stream_table(spark, data_dir, "export_history", files_per_batch),
        job_dir,
        write_batch,
    )
    return counts.rows()


@job
def stream_monthly_stage_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain engagement counts by month, portfolio and stage.

    Rows received more than 35 days after export would change months that have already been reported,
    so they are routed to :func:`late_rows` instead.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    job_dir = f"{out_dir}/monthly_stage_counts"
    late_table = late_rows(spark, out_dir)
    counts = _open_count_table(
        spark,
        job_dir,
        "month string, portfolio string, stage_number int",
        ["engagements"],
    )
    keys = [*ENGAGEMENT_KEY, "exported_at", "month"]
    max_stage = F.max("stage_number").alias("stage_number")
    history = MergedTable(
        spark,
        f"{job_dir}/observations",
        _OBSERVATION_SCHEMA,
        keys,
        [max_stage],
        partition=["month"],
    )
    month = month_label(utc_month("exported_at"))
    is_late = F.col("received_at") > add_days("exported_at", LATENESS_THRESHOLD_DAYS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.upsert(
            batch_df.filter(is_late).dropDuplicates(late_table.keys), batch_id
        )
        updates = materialise(
            build_observations(batch_df.filter(~is_late)).withColumn("month", month)
        )
        history.upsert(updates, batch_id)
        counts.upsert(
            _compute_stage_count_deltas(
                history.rows(batch_id - 1), history.rows(batch_id), updates
            ),
            batch_id,
        )

    process_available_batches(
        stream_table(spark, data_dir, "export_history", files_per_batch),
        job_dir,
        write_batch,
    )
    return counts.rows()


def late_rows(spark: SparkSession, out_dir: str) -> MergedTable:
    """Open the table of late-arriving rows that :func:`stream_monthly_stage_counts` writes under ``out_dir``."""
    keys = ["file_name", "exported_at", "received_at", "row_seq"]
    return MergedTable(
        spark,
        f"{out_dir}/monthly_stage_counts/late_rows",
        SCHEMAS["export_history"],
        keys,
    )


def _open_count_table(
    spark: SparkSession, job_dir: str, key_schema: str, count_columns: Sequence[str]
) -> MergedTable:
    """Open a table that sums deltas across batches and deletes a key when its first count column drops to zero."""
    keys = [field.split()[0] for field in key_schema.split(", ")]
    schema = ", ".join([key_schema, *(f"{column} bigint" for column in count_columns)])
    sum_exprs = [F.sum(column).alias(column) for column in count_columns]
    return MergedTable(
        spark,
        f"{job_dir}/table",
        schema,
        keys,
        merge=sum_exprs,
        keep=F.col(count_columns[0]) > 0,
    )


def _compute_count_deltas(report: PartStore, since: int) -> DataFrame:
    """Compute count deltas per name from the files that changed after report version ``since``."""

    def compute_signed_counts(
        version: int | None, other_version: int | None, sign: int
    ) -> DataFrame:
        changed_files = report.ledger(version).subtract(report.ledger(other_version))
        by_file = filter_named_rows(report.rows(changed_files, version)).groupBy(
            "name", "file_name"
        )
        return by_file.agg(
            (sign * F.count("*")).alias("project_count"), F.lit(sign).alias("files")
        )

    deltas = compute_signed_counts(None, since, 1).unionByName(
        compute_signed_counts(since, None, -1)
    )
    return deltas.groupBy("name").agg(
        F.sum("project_count").alias("project_count"), F.sum("files").alias("files")
    )


def _compute_stage_count_deltas(
    previous: DataFrame, current: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute count deltas between two observation snapshots, for the months and portfolios in ``updates``."""
    affected_keys = materialise(updates.select("month", "portfolio").distinct())
    # There are few distinct months, so collecting is safe, and filtering on literals enables partition pruning.
    months = [month for (month,) in affected_keys.select("month").distinct().collect()]

    def get_signed_engagements(snapshot: DataFrame, sign: int) -> DataFrame:
        affected = snapshot.filter(F.col("month").isin(months)).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        return affected.drop("exported_at").distinct().withColumn("sign", F.lit(sign))

    deltas = get_signed_engagements(current, 1).unionByName(
        get_signed_engagements(previous, -1)
    )
    return deltas.groupBy("month", "portfolio", "stage_number").agg(
        F.sum("sign").alias("engagements")
    )
