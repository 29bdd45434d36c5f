"""Parsing and normalisation of portfolio names, project names, region names and postcodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health regions were renamed from STP to ICS; both prefixes still appear in manually entered data.
OLD_REGION_PREFIX = "STP: "
REGION_PREFIX = "ICS: "

# Export files are named after their portfolio, and the selectors prefix each project name with that name.
EXPORT_EXTENSION = ".csv"
PROJECT_SEPARATOR = " - "


def extract_portfolio(file_name: Column | str) -> Column:
    """Derive the portfolio name from an export file name by removing every occurrence of ``.csv``."""
    return F.replace(file_name, F.lit(EXPORT_EXTENSION), F.lit(""))


def qualify_project_name(portfolio: Column | str, project_name: Column | str) -> Column:
    """Prefix a project name with its portfolio, propagating nulls."""
    return F.concat(portfolio, F.lit(PROJECT_SEPARATOR), project_name)


def current_spelling(text: Column | str) -> Column:
    """Replace every occurrence of the legacy region prefix with the current one."""
    return F.replace(text, F.lit(OLD_REGION_PREFIX), F.lit(REGION_PREFIX))


def postcode_key(postcode: Column | str) -> Column:
    """Normalise a postcode to upper case without spaces, returning null if the result is empty."""
    return F.nullif(F.upper(F.replace(postcode, F.lit(" "), F.lit(""))), F.lit(""))
