"""Equi-join helpers for skewed keys and conflicting column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import (
    column_named,
    first_copies,
    with_column_no_pushdown,
)
from uptake_atlas.workspace import materialise

SALT_COLUMN = "_salt"
ROWS_PER_SALT = 1000
# Maximum size of a Bloom filter in 64-bit words, stored one per row.
BLOOM_FILTER_WORDS = 1 << 20


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that hot keys can be split across tasks, even if a side was just grouped or joined on the same keys.

    Adaptive query execution (AQE) splits a hot key only when both sides come straight from a shuffle,
    and Spark skips that shuffle for a side that is already partitioned by the keys. Passing a key through
    a generator hides that partitioning. Spark never splits a full join, so it runs as a left join
    unioned with the unmatched right rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how == "full":
        unmatched = skew_join(right, left.select(*keys).distinct(), keys, "left_anti")
        return skew_join(left, right, keys, "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    left, right = (
        with_column_no_pushdown(side, keys[0], F.col(keys[0])) for side in (left, right)
    )
    return left.join(right, keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to split them across tasks. ``left`` is read twice."""
    salted_left, replicated_right = salt_join_sides(left, right, keys, rows_per_salt)
    return salted_left.join(replicated_right, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with ``SALT_COLUMN`` added, for use as an extra join key.

    AQE splits partitions with large input, but not those with large output. Here a key with many
    left rows is split into salt buckets, and its right rows are replicated to each bucket.
    """
    keys = list(keys)
    required_salts = F.ceil(F.count("*") / rows_per_salt)
    hot_keys = materialise(
        left.groupBy(*keys)
        .agg(required_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_left = left.join(hot_keys, keys, "left").withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicated_right = right.join(hot_keys, keys, "left").withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.drop("_salts"), replicated_right.drop("_salts")


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose ``key`` is in ``lookup``, plus any false positives, without shuffling ``df``.

    Use this before an exact join. The broadcast Bloom filter has at most ``BLOOM_FILTER_WORDS`` rows; beyond
    roughly ten million keys it saturates, which only leaves more work for the join. ``left_anti`` returns
    the complement.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_FILTER_WORDS))
    mask = (
        bit_mask(key_hash)
        .bitwiseOR(bit_mask(F.shiftright(key_hash, 6)))
        .bitwiseOR(bit_mask(F.shiftright(key_hash, 12)))
    )
    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom_filter,
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def without_rare_copies(df: DataFrame, order: str) -> DataFrame:
    """Deduplicate like :func:`first_copies`, shuffling only the possible duplicates. ``df`` is read three times."""
    hashed = df.withColumn(
        "_hash",
        F.xxhash64(*(column_named(name) for name in df.columns if name != order)),
    )
    duplicate_hashes = materialise(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    possible_duplicates, unique_rows = (
        bloom_prefilter(hashed, duplicate_hashes, "_hash", how)
        for how in ("left_semi", "left_anti")
    )
    return unique_rows.drop("_hash").union(
        first_copies(possible_duplicates.drop("_hash"), order)
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def with_group_total(
    df: DataFrame, groups: Sequence[str], amount_col: str
) -> DataFrame:
    """Add each group's sum of ``amount_col`` as ``total``. Unlike a window, this never forces a group into one task."""
    return skew_join(
        df, df.groupBy(*groups).agg(F.sum(amount_col).alias("total")), groups
    )


def suffix_shared_columns(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> list[DataFrame]:
    """Return both sides of a join on ``key``, with a suffix added to the non-key columns they share."""
    shared_columns = set(left.columns) & set(right.columns) - {key}
    return [
        side.withColumnsRenamed({name: name + suffix for name in shared_columns})
        for side, suffix in zip((left, right), suffixes)
    ]
