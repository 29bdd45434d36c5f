from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from tests.awkward import page
from tests.comparing import assert_same_rows
from uptake_atlas.sources.odata import parse_entity_records, refused_responses


@pytest.fixture
def responses(spark):
    # Synthetic responses: two valid pages, an HTTP 401 and a truncated body.
    rows = [
        (
            1,
            200,
            page({"ID": 1, "Name": "a"}, {"ID": "one", "Name": "b"}, 5, context="here"),
        ),
        (2, 200, page()),
        (3, 401, page({"ID": 3})),
        (4, 200, page({"ID": 4}, {"ID": 5})[:-5]),
    ]
    return spark.createDataFrame(rows, "response int, status int, body string")


def test_malformed_record_does_not_affect_other_records(responses):
    expected = [
        (1, 1, "here", 1, "a"),
        (1, 2, "here", None, "b"),
        (1, 3, "here", None, None),
    ]
    assert_same_rows(parse_entity_records(responses, "ID long, Name string"), expected)


def test_rejected_responses_include_status_and_reason(responses):
    assert_same_rows(
        refused_responses(responses).drop("body"),
        [(3, 401, "failed_request"), (4, 200, "malformed_body")],
    )


def test_strict_mode_raises_on_failed_request(responses):
    assert (
        parse_entity_records(
            responses.filter("response <= 2"), "ID long", strict=True
        ).count()
        == 3
    )
    with pytest.raises(SparkRuntimeException, match="HTTP status 401"):
        parse_entity_records(
            responses.filter("response <= 3"), "ID long", strict=True
        ).collect()
