"""Reference implementation of the CSV parsing rules, using Python's csv module."""

from __future__ import annotations

import csv
import io

NULL_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}

_EOF_MARKER = "end of file"


def read_csv(
    content: str | None, required_columns: list[str]
) -> tuple[str, list[str], list[list[str | None]]]:
    """Parse CSV content and return its validation status, header and records."""
    # Append a sentinel line to detect an unclosed quote, which would absorb it into the quoted field.
    text = (content or "").removeprefix("\ufeff") + f"\n{_EOF_MARKER}"
    *rows, last_row = (row for row in csv.reader(io.StringIO(text, newline="")) if row)
    if last_row != [_EOF_MARKER]:
        return "open_quote", [], []
    if not rows:
        return "empty", [], []
    header, *records = rows
    if not set(required_columns) <= set(header):
        return "missing_header", header, []
    if any(len(record) > len(header) for record in records):
        return "long_record", header, []
    return (
        "ok",
        header,
        [
            [None if value in NULL_VALUES else value for value in record]
            for record in records
        ],
    )
