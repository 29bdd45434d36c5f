from __future__ import annotations

from pyspark.sql import functions as F

from tests.functions.evaluating import evaluate
from uptake_atlas.functions.patterns import (
    is_valid_pattern,
    matches_itself,
    required_literals,
)


def test_required_literals_extracts_only_mandatory_substrings(spark):
    cases = {
        "St. Ann|Elm (East)": [{"St", " Ann"}, {"Elm East"}],
        "Care+ Home": [{"Car", " Home"}],
        "Clinic [closed]": [{"Clinic "}],
        "Ash( North)? Trust": [{"Ash", " Trust"}],
        r"^Ward \d{2}b$": [{"Ward ", "b"}],
        "(?i)ash": [set()],
        "((a)|b)c": [{"c"}],
        "((a|b)|c)d": [set()],
        r"\x41sh": [set()],
    }
    actual = evaluate(
        spark, required_literals(F.col("pattern")), "pattern string", cases
    )
    assert [[set(branch) - {""} for branch in branches] for branches in actual] == list(
        cases.values()
    )


def test_invalid_patterns_are_detected_without_raising(spark):
    patterns = ["Ash", "", "St. Ann", "Elm (East)", "Oak (old site", "*", "a\\"]
    checks = F.array(
        is_valid_pattern(F.col("pattern")), matches_itself(F.col("pattern"))
    )
    expected = [[True, True]] * 3 + [[True, False]] + [[False, False]] * 3
    assert evaluate(spark, checks, "pattern string", patterns) == expected
