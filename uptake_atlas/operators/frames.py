"""General-purpose DataFrame cleaning and reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# DataFrames with this column combine rows from multiple teams' folders, each of which is processed independently.
FOLDER_COLUMN = "folder"


def column_named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows evenly, by ``keys`` if given. Use before work that costs far more than the shuffle."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def scope_columns(df: DataFrame) -> list[str]:
    """Return the key columns that scope joins and aggregations: ``FOLDER_COLUMN`` if present, otherwise none."""
    return [FOLDER_COLUMN] if FOLDER_COLUMN in df.columns else []


def with_global_aggregate(
    df: DataFrame, name: str, source: DataFrame, aggregate: Column
) -> DataFrame:
    """Add a column with a small ``aggregate`` over ``source``, computed per folder if ``df`` has a folder column."""
    if scope := scope_columns(df):
        return df.join(source.groupBy(*scope).agg(aggregate.alias(name)), scope)
    return df.withColumn(name, source.agg(aggregate).scalar())


def disambiguate_names(
    names: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Return unique, non-empty column names, appending underscores to resolve case-insensitive collisions."""
    seen = {name.lower() for name in existing_names}
    unique_names = []
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into the filter, so an expensive parse
    would run again for every reference. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_copies(df: DataFrame, order: str) -> DataFrame:
    """Deduplicate rows on all columns except ``order``, keeping the lowest ``order`` value."""
    key_columns = [column_named(name) for name in df.columns if name != order]
    return (
        df.groupBy(*key_columns)
        .agg(F.min(order).alias(order))
        .select(*map(column_named, df.columns))
    )


def replace_in_strings(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace every occurrence of ``old`` with ``new`` in all string columns except ``FOLDER_COLUMN``."""
    string_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name != FOLDER_COLUMN
    ]
    return df.withColumns(
        {
            name: F.replace(column_named(name), F.lit(old), F.lit(new))
            for name in string_columns
        }
    )


def one_hot_encode(df: DataFrame, column: str) -> DataFrame:
    """Append a 0/1 column for each distinct non-null value of ``column``, in sorted order and named after the value."""
    values = [
        value
        for (value,) in df.select(column).dropna().distinct().orderBy(column).collect()
    ]
    names = disambiguate_names(map(str, values), df.columns)
    return df.select(
        "*",
        *(
            F.col(column).eqNullSafe(value).cast("int").alias(name)
            for value, name in zip(values, names)
        ),
    )
