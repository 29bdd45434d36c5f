"""Indexed option lists for the dashboard selectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.operators.ordering import with_position
from uptake_atlas.plans.dashboards.organisations import count_rows_by_name
from uptake_atlas.plans.report.combine import (
    read_report,
    normalise_region_prefixes,
    with_portfolio,
)
from uptake_atlas.plans.report.quality import selectable_values
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table


@job
def selection_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable organisations, projects and portfolios, each indexed from 0 in code-point order."""
    # Duplicate rows add no distinct values, so the exports need not be combined first.
    exports = normalise_region_prefixes(
        with_portfolio(read_table(spark, data_dir, "portfolio_exports"))
    )
    options = selectable_values(exports).select(F.col("kind").alias("catalog"), "value")
    return with_position(options, ["value"], ["catalog"]).select(
        "catalog", "position", "value"
    )


@job
def organisation_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all names, as spelled in the report, from 0 by descending row count and then by name."""
    counts = count_rows_by_name(read_report(spark, data_dir))
    return with_position(counts, [F.desc("project_count"), "name"]).select(
        "position", "name", "project_count"
    )
