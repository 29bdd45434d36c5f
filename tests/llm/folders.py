"""Helper for writing small test corpora as Parquet."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "source": _TEXT,
        "lang": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": _INT, "toxic": _INT},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "conversations": {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT},
}


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables. Omitted tables are empty, and short rows are padded with nulls."""
    for name, columns in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows_by_table.get(name, [])],
            pa.schema(columns),
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
