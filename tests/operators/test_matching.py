from __future__ import annotations

import operator
import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from uptake_atlas.functions.patterns import is_valid_pattern
from uptake_atlas.operators.matching import MatchMode, find_matching_pairs
from uptake_atlas.workspace import materialise


def make_string_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "value string")


def random_texts(seed, tokens, count, max_tokens):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("match", "holds"),
    [
        (MatchMode.EXACT, operator.eq),
        (MatchMode.PREFIX, str.startswith),
        (MatchMode.CONTAINS, operator.contains),
    ],
)
def test_literal_modes_match_brute_force(spark, match, holds):
    texts = random_texts(1, "ab😀", 300, 40)
    patterns = (
        random_texts(2, "ab😀", 200, 7)
        + [text[3:] for text in texts[:40]]
        + [text[:-1] for text in texts[:40]]
    )
    actual = find_matching_pairs(
        make_string_df(spark, [*patterns, None]),
        make_string_df(spark, [*texts, None]),
        match,
    )
    assert_same_rows(
        actual,
        {
            (pattern, text)
            for pattern in patterns
            for text in texts
            if holds(text, pattern)
        },
    )


def test_regex_mode_matches_brute_force_on_valid_patterns(spark):
    syntax = [
        *"()[]{}|?*+.^$\\",
        "{2}",
        "{0,1}",
        "(?i)",
        "(?:",
        "(?=",
        "(?x)",
        "[^a]",
        "[ab]",
        "(ab)",
        "(a|b)",
        "&&",
    ]
    escapes = [r"\d", r"\b", r"\.", r"\(", r"\Q", r"\E", r"\x61", r"\1", r"\p{L}"]
    patterns = make_string_df(
        spark, random_texts(3, [*"ab 1😀" * 8, *syntax, *escapes], 6000, 7)
    )
    texts = make_string_df(spark, random_texts(4, "aaabbb 1😀A.(]}", 150, 8))

    valid_patterns = materialise(
        patterns.distinct().filter(is_valid_pattern(F.col("value")))
    )
    expected = valid_patterns.toDF("pattern").join(
        texts.distinct().toDF("text"), F.rlike("text", F.col("pattern"))
    )
    assert set(
        collect_rows(find_matching_pairs(patterns, texts, MatchMode.REGEX))
    ) == set(collect_rows(expected))


def test_names_with_a_long_common_prefix_are_not_compared_pairwise(spark):
    names = spark.range(100_000).select(
        F.format_string("One very large portfolio - project %06d", "id")
    )
    assert find_matching_pairs(names, names, MatchMode.CONTAINS).count() == 100_000


@pytest.mark.parametrize("match", MatchMode)
def test_plan_has_no_nested_loop_or_cartesian_join(spark, match):
    plan = get_query_plan(
        find_matching_pairs(
            make_string_df(spark, ["a.", "b"]), make_string_df(spark, ["ab"]), match
        )
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_prefixes_are_filtered_before_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = find_matching_pairs(
            make_string_df(spark, ["a", "xy"]),
            make_string_df(spark, ["ab", "cd"]),
            MatchMode.PREFIX,
        )
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(pairs)
        assert_same_rows(pairs, [("a", "ab")])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
