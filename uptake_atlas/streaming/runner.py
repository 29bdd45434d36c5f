"""Helpers for running a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from uptake_atlas.sinks.stores import MergedTable
from uptake_atlas.workspace import scratch_scope

FILES_PER_BATCH = 1000


def process_available_batches(
    stream: DataFrame, job_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` on each batch of new or updated rows. It must be idempotent: the last batch may replay."""

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(updates: DataFrame, job_dir: str, keys: Sequence[str]) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into the output table and return its contents."""
    table = MergedTable(
        updates.sparkSession,
        f"{job_dir}/table",
        updates.schema.toNullable().toDDL(),
        keys,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.versions.current_number() < batch_id:
            table.upsert(batch_df, batch_id)
        else:
            # A replayed batch is already in the table, but must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()

    process_available_batches(updates, job_dir, write_batch)
    return table.rows()
