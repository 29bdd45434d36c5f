"""Strict parsing of JSON string columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# A random field name prevents JSON injection: input cannot close the envelope and forge a new one.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

STRING_MARKER = "s"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'


def mark_strings(text: Column | str) -> Column:
    """Prefix every string value and key in valid JSON with ``STRING_MARKER``.

    Without the marker, the string ``"1"`` and the number ``1`` are indistinguishable when parsed as strings.
    """
    return F.regexp_replace(text, f'"{_STRING_BODY_PATTERN}"', f'"{STRING_MARKER}$1"')


def unmark_strings(text: Column | str) -> Column:
    """Remove the markers added by :func:`mark_strings`."""
    return F.regexp_replace(text, f'"{STRING_MARKER}{_STRING_BODY_PATTERN}"', '"$1"')


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse a JSON object, returning null unless the input is exactly one object that matches ``schema``.

    ``from_json`` alone returns partial results for malformed input and ignores trailing content.
    Wrapping the input in an envelope, followed by a sentinel object, detects both cases.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(result: Column) -> Column:
        payload = F.get(result[_SENTINEL], 0)
        sentinel = F.get(result[_SENTINEL], 1)
        return F.when(
            result.damage.isNull() & sentinel[_SENTINEL], payload.dropFields(_SENTINEL)
        )

    # Transforming a single-element array evaluates from_json once instead of once per reference.
    return F.transform(F.array(parsed), extract_payload)[0]
