"""Parse raw OData response pages, stored as rows with an HTTP ``status`` and a JSON ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.functions.json_text import (
    STRING_MARKER,
    mark_strings,
    parse_object,
    unmark_strings,
)
from uptake_atlas.operators.frames import with_column_no_pushdown

HTTP_OK = 200
FAILED_REQUEST = "failed_request"
MALFORMED_BODY = "malformed_body"

_CONTEXT_FIELD = "@odata.context"


def parse_entity_records(
    responses: DataFrame, record_schema: str, strict: bool = False
) -> DataFrame:
    """Explode valid pages into one row per record, with a 1-based ``record_no``, ``context`` and the schema's fields.

    A valid page has status 200 and a body with a string context and a ``value`` array. Other pages produce no rows,
    and with ``strict`` any other status fails the job. Records that are not JSON objects have null fields.
    """
    # Only a body with escape sequences can contain a string that would be mistaken for an object with fields.
    objects = F.zip_with(
        "records",
        _extract_marked_records(),
        lambda record, marked: F.when(marked.startswith("{"), record),
    )
    records = _explode_records(
        responses,
        F.when(F.col("body").contains("\\"), objects).otherwise(F.col("records")),
        strict,
    )
    return records.select(
        "*", F.inline_outer(F.array(F.from_json("record", record_schema)))
    ).drop("record")


def parse_untyped_records(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Like :func:`parse_entity_records`, but return only JSON objects, each with a map of all its ``fields``.

    Use :func:`parse_typed_value` to parse the map values. If a record has duplicate keys, the last value is kept.
    """
    objects = _explode_records(responses, _extract_marked_records(), strict).filter(
        F.col("record").startswith("{")
    )
    reversed_entries = F.reverse(
        F.map_entries(F.from_json("record", "map<string, string>"))
    )
    keys = F.col("entries.key")
    values = F.col("entries.value")

    def get_last_entry(key: Column) -> Column:
        return F.struct(
            _strip_string_mark(key),
            F.element_at(values, F.array_position(keys, key).cast("int")),
        )

    fields = F.map_from_entries(F.transform(F.array_distinct(keys), get_last_entry))
    return (
        with_column_no_pushdown(objects, "entries", reversed_entries)
        .withColumn("fields", fields)
        .drop("record", "entries")
    )


def parse_typed_value(value: Column) -> dict[str, Column]:
    """Return the ``value_type`` of a ``fields`` value and one column per type, null unless that type matches."""
    value_type = (
        F.when(value.isNull(), "null")
        .when(value.startswith(STRING_MARKER), "text")
        .when(value.startswith("{") | value.startswith("["), "json")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.rlike(r"\A-?[0-9]+\z") & value.try_cast("long").isNotNull(), "integer"
        )
        .otherwise("number")
    )
    parsed_by_type = {
        "text": _strip_string_mark(value),
        "integer": value.try_cast("long"),
        # A number that overflows a double is returned as a quoted infinity.
        "number": F.btrim(value, F.lit('"')).try_cast("double"),
        "boolean": value == "true",
        "json": unmark_strings(value),
    }
    return {
        "value_type": value_type,
        **{
            f"{name}_value": F.when(value_type == name, parsed)
            for name, parsed in parsed_by_type.items()
        },
    }


def refused_responses(responses: DataFrame) -> DataFrame:
    """Return the pages that :func:`parse_entity_records` rejects, with their original columns and a ``reason``."""
    return (
        _parse_pages(responses)
        .filter(F.col("reason").isNotNull())
        .select(*responses.columns, "reason")
    )


def _extract_marked_records() -> Column:
    return F.from_json(mark_strings("body"), f"{STRING_MARKER}value array<string>")[
        f"{STRING_MARKER}value"
    ]


def _strip_string_mark(text: Column) -> Column:
    return F.substr(text, F.lit(len(STRING_MARKER) + 1))


def _explode_records(
    responses: DataFrame, raw_records: Column, strict: bool
) -> DataFrame:
    request_error = F.raise_error(
        F.format_string("A request failed with HTTP status %s", "status")
    )
    reason = F.col("reason")
    accepted_records = F.when(reason.isNull(), raw_records).when(
        reason == FAILED_REQUEST, request_error if strict else None
    )
    passthrough_columns = [
        name for name in responses.columns if name not in ("status", "body")
    ]
    records = _parse_pages(responses).select(
        *passthrough_columns,
        "context",
        F.posexplode(accepted_records).alias("index", "record"),
    )
    return records.select(
        *passthrough_columns,
        (F.col("index").cast("long") + 1).alias("record_no"),
        "context",
        "record",
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    succeeded = F.col("status").eqNullSafe(HTTP_OK)
    page = F.when(
        succeeded,
        parse_object("body", f"`{_CONTEXT_FIELD}` variant, value array<string>"),
    )
    context = F.col("page")[_CONTEXT_FIELD]
    records = F.col("page.value")
    well_formed = (
        F.schema_of_variant(context).eqNullSafe("STRING") & records.isNotNull()
    )
    reason = F.when(~succeeded, FAILED_REQUEST).when(~well_formed, MALFORMED_BODY)
    columns = {"context": context.cast("string"), "records": records, "reason": reason}
    return (
        with_column_no_pushdown(responses, "page", page)
        .withColumns(columns)
        .drop("page")
    )
