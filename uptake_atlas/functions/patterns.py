"""Analysis of Java regex patterns stored in a column, without evaluating them against every input string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_METACHARACTER = r"[\\.^$|?*+()\[\]{}]"

# Applied in order to mask everything in a pattern except its required literals with a dot.
_MASKING_RULES = (
    (r"\\[^A-Za-z0-9]|\\[dDsSwWbB]", "."),  # escaped punctuation and shorthand classes
    (r"\[\^?+[^\\\[\]]++\]", "."),  # simple character classes
    (
        r"\((?!\?)([^()|]*+)\)(?![?*+{])",
        "$1",
    ),  # plain groups, whose contents are required
    (r"\((?!\?)[^()\\\[]*+\)", "."),  # groups with a quantifier or alternation
    (r"[^()|\\\[](?:[?*+]|\{[0-9,]*+\})++", "."),  # quantified characters
)
# Flags, lookarounds, nested groups, longer escapes and dangling quantifiers remain after masking.
# No required literals can be inferred from a pattern that contains them.
_UNSUPPORTED_SYNTAX = r"[\\()\[{?*+]"


def is_literal_pattern(pattern: Column) -> Column:
    """Check whether a pattern contains no regex metacharacters."""
    return ~pattern.rlike(_METACHARACTER)


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether a pattern compiles; an invalid pattern passed to ``rlike`` fails the whole job."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return is_literal_pattern(pattern) | compiled.isNotNull()


def matches_itself(pattern: Column) -> Column:
    """Check whether a pattern matches its own source string; ``Elm (East)``, for example, does not."""
    return (
        F.when(is_literal_pattern(pattern), True)
        .when(is_valid_pattern(pattern), F.rlike(pattern, pattern))
        .otherwise(False)
    )


def required_literals(pattern: Column) -> Column:
    """For each alternative of a valid pattern, extract literal substrings that every match must contain.

    ``St. Ann|Elm (East)`` gives ``[["St", " Ann"], ["Elm East"]]``. If no literal can be inferred, the
    empty string is used, which is a substring of any input.
    """
    masked = pattern
    for construct, replacement in _MASKING_RULES:
        masked = F.regexp_replace(masked, construct, replacement)
    supported = F.when(masked.rlike(_UNSUPPORTED_SYNTAX), "").otherwise(masked)
    return F.transform(
        F.split(supported, r"\|"),
        lambda branch: F.array_distinct(F.split(branch, "[.^$]")),
    )
