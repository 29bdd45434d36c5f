"""Prefix, substring and regex joins implemented as equi-joins.

Spark would plan these conditions as nested loop joins. Here substrings of each text serve as join
keys, so the cost scales with the texts and the matches rather than with patterns times texts. Every
operator takes a DataFrame of distinct ``pattern`` values and one of distinct ``text`` values, and returns
each matching ``(pattern, text)`` once. Nulls never match. If the inputs have a ``folder`` column,
only rows in the same folder match.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.functions.patterns import (
    is_literal_pattern,
    is_valid_pattern,
    required_literals,
)
from uptake_atlas.operators.frames import scope_columns, spread
from uptake_atlas.operators.joins import bloom_prefilter, skew_join
from uptake_atlas.workspace import materialise

# A pattern with no required literal joins to every text, so the texts are salted across this many replicas of it.
_UNANCHORED_PATTERN_REPLICAS = 256


class MatchMode(StrEnum):
    """How a pattern is compared with a text. All modes are case-sensitive."""

    EXACT = "exact"
    PREFIX = "prefix"
    CONTAINS = "contains"
    REGEX = "regex"


def find_matching_pairs(
    patterns: DataFrame, texts: DataFrame, mode: MatchMode
) -> DataFrame:
    """Return distinct ``(pattern, text)`` matches using the last column of each input. Inputs may have duplicates."""
    operators = {
        MatchMode.EXACT: equal_pairs,
        MatchMode.PREFIX: prefix_pairs,
        MatchMode.CONTAINS: substring_pairs,
        MatchMode.REGEX: regex_pairs,
    }
    inputs = (patterns, "pattern"), (texts, "text")
    sides = (
        side.withColumnRenamed(side.columns[-1], name).dropna().distinct()
        for side, name in inputs
    )
    return operators[MatchMode(mode)](*sides).select(
        *scope_columns(texts), "pattern", "text"
    )


def equal_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the pairs whose text equals the pattern."""
    return patterns.withColumn("text", F.col("pattern")).join(texts, texts.columns)


def prefix_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the pairs whose text starts with the pattern.

    Each text is exploded into one prefix per distinct pattern length. Prefix rows include the full
    text, so they are Bloom-filtered against the patterns before any shuffle.
    """
    patterns = materialise(patterns)
    lengths = patterns.agg(F.collect_set(F.length("pattern"))).scalar()
    prefixes = (
        texts.select("*", F.explode(lengths).alias("length"))
        .filter(F.col("length") <= F.length("text"))
        .select(F.left("text", "length").alias("pattern"), *texts.columns)
    )
    return skew_join(
        bloom_prefilter(prefixes, patterns, "pattern"),
        patterns,
        patterns.columns,
        "left_semi",
    )


def substring_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the pairs whose text contains the pattern as a literal substring."""
    literals = patterns.withColumn("literal", F.col("pattern"))
    return (
        _find_literal_occurrences(literals, texts)
        .select(*patterns.columns, "text")
        .distinct()
    )


def regex_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the pairs whose text contains a match of the pattern, a Java regular expression.

    A pattern is evaluated only on texts that contain one of its required literals. An invalid pattern
    matches nothing, and one with no required literal, such as ``.*``, is evaluated on every text.
    """
    pattern = F.col("pattern")
    literal_patterns = patterns.filter(is_literal_pattern(pattern)).withColumn(
        "literal", pattern
    )
    regexes = patterns.filter(~is_literal_pattern(pattern)).filter(
        is_valid_pattern(pattern)
    )
    literals = materialise(
        literal_patterns.unionByName(_most_selective_literals(regexes)).withColumn(
            "plain", is_literal_pattern(pattern)
        )
    )
    candidates = _find_literal_occurrences(literals, texts)
    return (
        candidates.filter(F.col("plain") | F.rlike("text", pattern))
        .select(*patterns.columns, "text")
        .distinct()
    )


def _most_selective_literals(regexes: DataFrame) -> DataFrame:
    """For each alternation branch of each pattern, select the required literal shared by the fewest other patterns."""
    branches = F.posexplode(required_literals(F.col("pattern"))).alias(
        "branch", "options"
    )
    branch_keys = [*regexes.columns, "branch"]
    candidates = regexes.select("*", branches).select(
        *branch_keys, F.explode("options").alias("literal")
    )
    literal_counts = candidates.groupBy("literal").agg(F.count("*").alias("patterns"))
    cost = F.struct(F.col("literal") == "", "patterns", -F.length("literal"), "literal")
    best_literals = (
        skew_join(candidates, literal_counts, "literal")
        .groupBy(*branch_keys)
        .agg(F.min(cost).literal.alias("literal"))
    )
    return best_literals.drop("branch")


def _find_literal_occurrences(literals: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``literals`` to every occurrence of their ``literal`` in a text.

    A literal's anchor is its longest prefix whose length is a power of two, so each text needs n-grams
    of only a few widths. An anchor maps to the distinct lengths of its literals, not to the literals:
    however many share it, an n-gram yields one substring per length, and each substring matches at most
    one literal. N-gram rows include the full text, so they are Bloom-filtered against the anchors
    before any shuffle.
    """
    length = F.length("literal")
    widths = literals.agg(F.collect_set(_floor_power_of_two(length))).scalar()
    anchor = F.xxhash64(F.left("literal", _floor_power_of_two(length)))
    anchors = literals.select(anchor.alias("anchor"), length.alias("length")).distinct()

    text = F.col("text")
    start = F.col("start")
    width = F.col("width")
    last_start = F.when(width == 0, 1).otherwise(F.length(text) - width + 1)
    ngrams = (
        spread(texts, *texts.columns)
        .withColumn("width", F.explode(widths))
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("anchor", F.xxhash64(text.substr(start, width)))
    )
    anchor_matches = bloom_prefilter(
        ngrams, literals.select(anchor.alias("anchor")), "anchor"
    ).join(anchors, "anchor")
    salt = (
        F.when(width == 0, F.pmod(F.hash(text), F.lit(_UNANCHORED_PATTERN_REPLICAS)))
        .otherwise(0)
        .alias("copy")
    )
    substrings = anchor_matches.select(
        *texts.columns, text.substr(start, F.col("length")).alias("literal"), salt
    )
    replica_ids = F.sequence(
        F.lit(0), F.when(length == 0, _UNANCHORED_PATTERN_REPLICAS - 1).otherwise(0)
    )
    return skew_join(
        substrings,
        literals.withColumn("copy", F.explode(replica_ids)),
        ["literal", "copy", *scope_columns(texts)],
    )


def _floor_power_of_two(length: Column) -> Column:
    return F.least(length, F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("int"))
