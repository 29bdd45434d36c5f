"""Tooltip formatting and parsing of manually entered numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tooltips are HTML, wrapped at TOOLTIP_WIDTH characters.
LINE_BREAK = "<br>"
TOOLTIP_WIDTH = 50

_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_INTEGER_PATTERN = r"\A *([+-]?[0-9]++)(?:\.0*+)? *\z"


def chunk_lines(
    text: Column | str, width: int = TOOLTIP_WIDTH, keep_tail: bool = False
) -> Column:
    """Split each line into chunks of ``width`` code points, dropping a shorter final chunk unless ``keep_tail``."""
    # Anchor each chunk to the previous match so the regex does not retry at every character of a short final chunk.
    chunk_pattern = rf"(?:\G|\n)([^\n]{{{1 if keep_tail else width},{width}}})"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(chunk_pattern), 1)


def wrap_text(
    text: Column | str, width: int = TOOLTIP_WIDTH, keep_tail: bool = False
) -> Column:
    """Wrap text by joining the output of :func:`chunk_lines` with HTML line breaks."""
    return F.array_join(chunk_lines(text, width, keep_tail), LINE_BREAK)


def newlines_to_breaks(text: Column | str) -> Column:
    """Replace every newline with an HTML line break."""
    return F.replace(text, F.lit("\n"), F.lit(LINE_BREAK))


def parse_decimal(value: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid; a plain cast would accept ``1d`` and ``inf``."""
    return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))


def parse_integer(value: Column) -> Column:
    """Parse a string as an exact 64-bit integer, or null if invalid; ``12.0`` is accepted but ``12.7`` is not."""
    return F.regexp_extract(value, _INTEGER_PATTERN, 1).try_cast("long")
