from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, collect_rows
from tests.tables import utc_datetime, read_table_rows
from uptake_atlas.plans.projects.discovery import load_api_entities
from uptake_atlas.plans.projects.entities import entity_folder, load_project_entities
from uptake_atlas.sinks.datasets import read_published

# Synthetic API pages, written as raw JSON to preserve their exact number formats and escape sequences.
RECORDS = r"""[
    {"id": 1, "ID": "1", "n": 1e2, "id": -0, "flag": "true", "deep": {"s": ["a\"s", 1]}}, 7, "{\"id\": 2}", null, {},
    {"id": 9223372036854775807, "n": 3, "flag": false, "": null, "big": 9223372036854775808, "é.`": " \ts\\ "}
]"""
RESPONSES = [
    (
        1,
        "../Odd",
        utc_datetime(1),
        200,
        f'{{"@odata.context": "c", "value": {RECORDS}}}',
    ),
    (
        2,
        "Other",
        utc_datetime(1),
        200,
        '{"@odata.context": "d", "value": [{"x": 1e999}]}',
    ),
    (
        3,
        "Other",
        utc_datetime(1),
        200,
        '{"@odata.context": "d", "value": [{"x": 1}]}],"x":[1',
    ),
    (4, "Failing", utc_datetime(1), 503, None),
]


def reference_values(responses):
    for response_id, entity, _, status, body in responses:
        try:
            page = json.loads(body if status == 200 else "")
            records, context = enumerate(page["value"], 1), page["@odata.context"]
        except (TypeError, KeyError, ValueError):
            continue
        for record_no, record in records:
            for field, value in record.items() if isinstance(record, dict) else ():
                value = (
                    float(value)
                    if type(value) is int and not -(2**63) <= value < 2**63
                    else value
                )
                type_names = {
                    str: "text",
                    int: "integer",
                    float: "number",
                    bool: "boolean",
                }
                type_name = (
                    "null" if value is None else type_names.get(type(value), "json")
                )
                typed_values = [
                    value if type(value) is python_type else None
                    for python_type in type_names
                ]
                yield response_id, record_no, field, entity, context, type_name, *typed_values, (
                    str(value) if type_name == "json" else None
                )


def normalise_values(values_df):
    return [
        (*row[:-1], row[-1] and str(json.loads(row[-1])))
        for row in collect_rows(values_df)
    ]


def test_parsed_responses_match_python_json_parser(spark, larger_dir):
    responses = [
        tuple(row.values()) for row in read_table_rows(larger_dir, "api_responses")
    ]
    assert sorted(normalise_values(load_api_entities(spark, larger_dir))) == sorted(
        reference_values(responses)
    )


def test_edge_case_records_produce_typed_values_and_one_table_per_entity(
    spark, tables, out_dir
):
    values_df = load_api_entities(spark, tables(api_responses=RESPONSES), out_dir)
    assert sorted(normalise_values(values_df)) == sorted(reference_values(RESPONSES))

    records_df = read_published(spark, f"{entity_folder(out_dir, '../Odd')}/records")
    expected_types = {
        "_": "string",
        "ID": "string",
        "big": "double",
        "deep": "string",
        "flag": "string",
        "id_": "bigint",
    }
    assert dict(records_df.dtypes[2:]) == {
        **expected_types,
        "n": "double",
        "é.`": "string",
    }
    expected_rows = [(1, "true", 100.0), (5, None, None), (6, "false", 3.0)]
    assert_same_rows(records_df.select("record_no", "flag", "n"), expected_rows)
    assert ("Other", "x", "number", 1) in collect_rows(
        read_published(spark, f"{out_dir}/entity_columns")
    )
    rejected_df = read_published(spark, f"{out_dir}/refused_responses")
    assert_same_rows(rejected_df.select("response_id", "status"), [(3, 200), (4, 503)])


def test_strict_mode_raises_only_if_a_selected_entity_has_a_failed_request(
    spark, tables
):
    data_dir = tables(api_responses=RESPONSES)
    assert (
        load_api_entities(spark, data_dir, entities=["Other"], strict=True).count() == 1
    )
    with pytest.raises(PySparkException, match="HTTP status 503"):
        load_api_entities(spark, data_dir, strict=True)
    with pytest.raises(PySparkException, match="HTTP status 503"):
        load_project_entities(spark, data_dir, entity="Failing", strict=True)


def test_entity_loads_with_explicit_schema_and_strings_are_not_parsed_as_records(
    spark, tables
):
    records_df = load_project_entities(
        spark, tables(api_responses=RESPONSES), entity="../Odd", schema="id long"
    )
    assert_same_rows(
        records_df.select("record_no", "id"),
        enumerate([0, None, None, None, None, 2**63 - 1], 1),
    )
