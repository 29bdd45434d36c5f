"""Row numbering, ordered concatenation and range expansion that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import scope_columns
from uptake_atlas.workspace import materialise

BLOCK_SIZE = 100_000


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a zero-based row number in ``order_by`` order within ``groups``, which must be non-null.

    Rows are sorted globally and numbered within each partition of the sort; only the per-partition
    row counts go through a window.
    """
    partition_keys = [*groups, "_slice"]
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    numbered = materialise(df.orderBy(*groups, *order_by).withColumns(id_columns))
    partition_stats = numbered.groupBy(*partition_keys).agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*groups).orderBy("_slice")
    ) - F.col("_rows")
    offsets = partition_stats.select(
        *partition_keys, (rows_before - F.col("_first_id")).alias("_shift")
    )
    with_offsets = numbered.join(materialise(offsets), partition_keys)
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("position")
    )


def concat_in_order(
    df: DataFrame,
    key: str,
    section_col: str,
    sequence_col: str,
    text_col: str,
    separator: str,
    block_size: int | None = BLOCK_SIZE,
) -> DataFrame:
    """Concatenate ``text_col`` per ``key``, ordered by ``section_col`` and then the integer ``sequence_col``.

    Rows are sorted and concatenated in blocks of ``block_size`` sequence numbers, so a hot key is split
    across tasks and only its partial strings are combined in the final aggregation. If every key is known
    to have few rows, pass ``block_size=None`` to skip the second shuffle.
    """

    def concat_sorted(*sort_cols: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct(*sort_cols, text_col)))
        return F.array_join(sorted_parts[text_col], separator).alias(text_col)

    keys = [*scope_columns(df), key]
    if block_size is None:
        # Repartition first: partial aggregation would still shuffle every row, in lists larger than the rows.
        return (
            df.repartition(*keys)
            .groupBy(*keys)
            .agg(concat_sorted(section_col, sequence_col))
        )
    block_id = F.floor(F.col(sequence_col) / block_size).alias("_block")
    return (
        df.groupBy(*keys, section_col, block_id)
        .agg(concat_sorted(sequence_col))
        .groupBy(*keys)
        .agg(concat_sorted(section_col, "_block"))
    )


def explode_integer_range(
    df: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col`` inclusive, dropping both bounds."""
    blocks = df.withColumn(
        "_start", F.explode(F.sequence(start_col, end_col, F.lit(block_size)))
    )
    block_end = F.least(F.col("_start") + (block_size - 1), F.col(end_col))
    exploded = blocks.repartition("_start").withColumn(
        output_col, F.explode(F.sequence("_start", block_end))
    )
    return exploded.drop("_start", start_col, end_col)
