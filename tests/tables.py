"""Helpers for building small input tables in tests."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from uptake_atlas.sources.tables import SCHEMAS, table_path

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing trailing columns with nulls."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema((name, _TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table_path(data_dir, table),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def with_row_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def utc_datetime(month: int, day: int = 1, hour: int = 0, year: int = 2024) -> datetime:
    """Return a naive datetime that represents a UTC timestamp."""
    return datetime(year, month, day, hour)


def square(x: float, y: float, side: float = 1.0) -> list[list[float]]:
    """Return a closed square ring with its south-west corner at (x, y)."""
    east = round(x + side, 9)
    north = round(y + side, 9)
    return [[x, y], [east, y], [east, north], [x, north], [x, y]]


def polygon_json(*rings: list) -> str:
    """Serialise rings as a GeoJSON Polygon."""
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon_json(*polygons: list) -> str:
    """Serialise polygons as a GeoJSON MultiPolygon."""
    return json.dumps({"coordinates": polygons, "type": "MultiPolygon"})
