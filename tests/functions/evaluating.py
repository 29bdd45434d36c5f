"""Helper for evaluating a column expression on test inputs."""

from __future__ import annotations


def evaluate(spark, expression, schema, rows):
    """Return the expression's value for each row, in order. Single-column rows may be passed as scalars."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(tuples, schema).select(expression).collect()
    ]
