"""Load API responses with schema inference, for when entities and fields are not known in advance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import disambiguate_names
from uptake_atlas.plans.projects.entities import entity_folder, read_responses
from uptake_atlas.registry import job
from uptake_atlas.session import run_concurrently
from uptake_atlas.sinks.datasets import publish_table, select_published
from uptake_atlas.sources.odata import (
    refused_responses,
    parse_typed_value,
    parse_untyped_records,
)
from uptake_atlas.workspace import resolve_output_folder

_RECORD_KEY = ("response_id", "record_no")


@job
def load_api_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entities: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a table for each of the API's ``entities`` (default: all), and return one typed row per field value.

    Inferred schemas are published as ``entity_columns``, and failed or malformed responses as ``refused_responses``.
    A field mixing integers and other numbers is widened to number; any other mix of types falls back to text. With
    ``strict``, a failed request fails the job.
    """
    out_dir, responses = resolve_output_folder(spark, out_dir), read_responses(
        spark, data_dir
    )
    if entities is not None:
        responses = responses.filter(F.col("entity").isin(list(entities)))
    records, _ = run_concurrently(
        spark,
        lambda: publish_table(
            parse_untyped_records(responses, strict),
            f"{out_dir}/api_records",
            selector=["entity"],
        ),
        lambda: publish_table(
            refused_responses(responses), f"{out_dir}/refused_responses"
        ),
    )
    typed_columns = parse_typed_value(F.col("value"))
    values = records.select(
        "*", F.explode_outer("fields").alias("field", "value")
    ).withColumns(typed_columns)
    field_types = values.groupBy("entity", "field").agg(
        _infer_column_type().alias("type"), F.count("*").alias("records")
    )
    publish_table(field_types.filter("field IS NOT NULL"), f"{out_dir}/entity_columns")

    # Only schema metadata is collected to the driver.
    schemas = defaultdict(dict)
    for entity, field, field_type, _ in field_types.orderBy(
        "entity", "field"
    ).collect():
        schemas[entity] |= {} if field is None else {field: field_type}
    for entity, schema in schemas.items():
        columns = (
            _typed_column(F.col("fields")[field], field_type)
            for field, field_type in schema.items()
        )
        table = select_published(spark, f"{out_dir}/api_records", entity).select(
            *_RECORD_KEY, *columns
        )
        publish_table(
            table.toDF(*_RECORD_KEY, *disambiguate_names(schema, _RECORD_KEY)),
            f"{entity_folder(out_dir, entity)}/records",
        )
    return values.filter("field IS NOT NULL").select(
        *_RECORD_KEY, "field", "entity", "context", *typed_columns
    )


def _infer_column_type() -> Column:
    """Return an aggregate expression that infers the common type of a field's values."""
    value_types = F.sort_array(F.collect_set(F.nullif("value_type", F.lit("null"))))
    return (
        F.when(F.size(value_types) == 1, value_types[0])
        .when(value_types == F.lit(["integer", "number"]), "number")
        .otherwise("text")
    )


def _typed_column(value: Column, field_type: str) -> Column:
    parsed = parse_typed_value(value)
    if field_type == "text":
        return F.coalesce(parsed["text_value"], parsed["json_value"], value)
    return (
        F.coalesce(parsed["number_value"], parsed["integer_value"])
        if field_type == "number"
        else parsed[f"{field_type}_value"]
    )
