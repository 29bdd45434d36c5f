"""Helpers for processing documents while minimising shuffling and copying of their text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from uptake_atlas.llm.arrays import lengths_to_offsets, find_run_starts

BLOCK_BYTES = 1 << 18

Columns = Mapping[str, Any]
_Model = TypeVar("_Model")


class WorkerCachedModel(Generic[_Model]):
    """A broadcast model of bounded size, deserialised once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, model: _Model) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    def get(self) -> _Model:
        """Return this worker's cached model, deserialising it on first access."""
        cache = self._shared.value
        if "packed" in cache:
            cache["model"] = cloudpickle.loads(cache.pop("packed"))
        return cache["model"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a key that identifies and sorts documents, even with null or duplicate ids. Duplicate rows share a key."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(row_key, text)`` for every document."""
    return docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``(row_key, row)``, nesting the input columns in a struct to avoid name collisions with an operator's."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), func)[0]


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns in ``schema``, applying ``func`` to each block of texts.

    ``func`` returns either one row per text, or any number of rows with a ``"row"`` column holding the index of
    each row's source text.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            new_columns = func(block["text"].to_pylist())
            result = block.drop_columns("text")
            if "row" in new_columns:
                result = result.take(pa.array(new_columns["row"], pa.int64()))
            for field in arrow_schema:
                result = result.append_column(
                    field, pa.array(new_columns[field.name], field.type)
                )
            yield result

    return df.mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *added_schema])
    )


def text_udf(
    func: Callable[[list[str]], Any], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF of type ``return_type`` that applies ``func`` to a non-null text column block by block."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], block_bytes)
        return pa.concat_arrays(
            [pa.array(func(block["text"].to_pylist()), arrow_type) for block in blocks]
        )

    return F.arrow_udf(process_batch, return_type)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``block_bytes`` of text plus one document, to bound task memory."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )[:-1]
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // block_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)
