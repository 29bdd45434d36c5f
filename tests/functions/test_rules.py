from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.functions.evaluating import evaluate
from uptake_atlas.functions import dates, measures, names, sphere, stages, text


def assert_evaluates_to(spark, expression, schema, cases):
    assert evaluate(spark, expression, schema, cases) == list(cases.values())


def test_extract_portfolio_removes_every_lowercase_csv_extension(spark):
    cases = {
        "A.csv": "A",
        "A.csv.csv": "A",
        "A.CSV": "A.CSV",
        "A.csv B + 100%": "A B + 100%",
    }
    assert_evaluates_to(spark, names.extract_portfolio("file"), "file string", cases)


def test_qualify_project_name_propagates_null_project(spark):
    cases = {("A", "Flo"): "A - Flo", ("A", None): None}
    assert_evaluates_to(
        spark,
        names.qualify_project_name("portfolio", "project"),
        "portfolio string, project string",
        cases,
    )


def test_postcode_keys_ignore_spaces_and_case(spark):
    assert_evaluates_to(
        spark,
        names.postcode_key("code"),
        "code string",
        {" ab1  2cd": "AB12CD", "  ": None, None: None},
    )


def test_stage_number_parses_first_ascii_digit_sequence(spark):
    cases = {
        "3.1": 3,
        "02 - x": 2,
        "Stage 4 of 7": 4,
        "On hold": 0,
        None: 0,
        "2147483648": 0,
        "٣": 0,
        "-5": 5,
    }
    assert_evaluates_to(spark, stages.stage_number("stage"), "stage string", cases)


def test_view_stage_increments_decision_yes_and_later_stages(spark):
    cases = {
        (3, "Decision Yes - funded"): 4,
        (3, "Yes - verbal"): 3,
        (3, None): 3,
        (2, "Interest Yes - early"): 2,
        (7, None): 8,
        (2**31 - 1, None): None,
    }
    assert_evaluates_to(
        spark,
        stages.view_stage(F.col("stage"), F.col("interest")),
        "stage int, interest string",
        cases,
    )


def test_project_ended_requires_decision_no_at_decision_stage(spark):
    colour = stages.status_colour(
        stages.project_ended(F.col("stage"), F.col("interest")), "teal", "blue"
    )
    cases = {
        (3, "Decision No - cost"): "teal",
        (4, "Decision No"): "blue",
        (3, "decision no"): "blue",
        (3, None): "blue",
    }
    assert_evaluates_to(spark, colour, "stage int, interest string", cases)


@pytest.mark.parametrize("keep_tail", [False, True])
def test_wrap_text_splits_each_line_by_code_points(spark, keep_tail):
    notes = [
        None,
        "",
        "\n",
        "abcd",
        "abcde",
        "ab\nabcdefghijk\n\nabcde\n",
        "😀" * 11,
        "a\r bcdefg",
        "xy" * 50_000,
    ]

    def reference_wrap(note):
        lines = (note or "").split("\n")
        chunks = [
            line[start : start + 5]
            for line in lines
            for start in range(0, len(line), 5)
        ]
        return "<br>".join(chunk for chunk in chunks if keep_tail or len(chunk) == 5)

    assert_evaluates_to(
        spark,
        text.wrap_text("note", 5, keep_tail),
        "note string",
        {note: reference_wrap(note) for note in notes},
    )


def test_parse_decimal_accepts_only_decimal_literals(spark):
    valid_cases = {" 52.1 ": 52.1, "+5.": 5.0, "-.5": -0.5, "1E-2": 0.01}
    invalid_cases = dict.fromkeys(
        ["52,1", "tbc", "1d", "inf", "0x1p3", ".", "", "5\n", None]
    )
    assert_evaluates_to(
        spark,
        text.parse_decimal(F.col("cell")),
        "cell string",
        valid_cases | invalid_cases,
    )


def test_percent_share_rounds_half_to_even_like_numpy(spark):
    pairs = [(part, total) for total in (16, 80, 400, 2000) for part in range(total)]
    cases = {
        (part, total): float(np.round(100 * (part / total), 1)) for part, total in pairs
    }
    cases |= {(1, 16): 6.2, (17, 2000): 0.8, (0, 0): None, (1, None): None}
    assert_evaluates_to(
        spark, measures.percent_share("part", "total"), "part long, total long", cases
    )


def test_equal_width_bin_clamps_out_of_range_values(spark):
    bin_index = measures.equal_width_bin(F.col("value"), F.lit(0), F.col("top"), 8)
    cases = {
        (-1, 7): 0,
        (0, 7): 0,
        (6, 7): 6,
        (7, 7): 7,
        (8, 7): 7,
        (None, 7): None,
        (0, 0): 0,
    }
    assert_evaluates_to(spark, bin_index, "value int, top int", cases)


@pytest.mark.parametrize(("counts", "top"), [([], 0), ([2, 5], 5), ([3, 12], 8)])
def test_capped_maximum(spark, counts, top):
    assert evaluate(spark, measures.capped_max("count", 8), "count long", counts) == [
        top
    ]


def test_ordinal_label_is_null_outside_the_scale(spark):
    cases = {
        0: None,
        1: "1 - Most Deprived",
        3: "3",
        5: "5 - Least Deprived",
        6: None,
        None: None,
    }
    assert_evaluates_to(
        spark,
        measures.ordinal_label("band", measures.deprivation_labels(5)),
        "band int",
        cases,
    )


def test_utc_month_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 3, 1, tzinfo=UTC): "2024-03",
        datetime(2023, 12, 31, 23, 59, tzinfo=UTC): "2023-12",
    }
    assert_evaluates_to(
        spark, dates.month_label(dates.utc_month("instant")), "instant timestamp", cases
    )


def test_distance_km_handles_antimeridian_and_antipodal_points(spark):
    distance = sphere.distance_km(F.lit(0.0), F.col("start"), F.lit(0.0), F.col("end"))
    actual = evaluate(
        spark,
        distance,
        "start double, end double",
        [(179.5, -179.5), (0.0, 180.0), (3.0, 3.0)],
    )
    assert actual == pytest.approx([6371 * np.pi / 180, 6371 * np.pi, 0])
