"""Synthetic document generators and reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = [
    "".join(syllables)
    for syllables in product(
        *[["ba", "ke", "li", "mo", "nu", "ré", "sa", "to", "vi", "dun"]] * 3
    )
]

# Column names that the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "score",
    "key",
    "hash",
    "size",
    "node",
    "label",
    "line",
    "epoch",
    "position",
    "a.b",
)

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    """Generate a sentence of random synthetic words."""
    return " ".join(rng.choices(WORDS, k=num_words)).capitalize() + "."


def prose(rng: random.Random, lines: int = 4) -> str:
    """Generate text with two random sentences per line."""
    return "\n".join(
        f"{random_sentence(rng, rng.randint(4, 14))} {random_sentence(rng)}"
        for _ in range(lines)
    )


def mistyped(rng: random.Random, text: str, edits: int, alphabet: str = "abé😀") -> str:
    """Apply ``edits`` random character insertions, deletions or substitutions to ``text``."""
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        inserted, num_deleted = rng.choice(
            [(rng.choice(alphabet), 0), ("", 1), (rng.choice(alphabet), 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text, source)`` DataFrame plus ``CLASHING_COLUMNS``. Omitted fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CLASHING_COLUMNS``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, label)`` DataFrame."""
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming matrix."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        if low != high:
            components = {
                node: low if component == high else component
                for node, component in components.items()
            }
    return components
