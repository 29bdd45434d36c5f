"""Data quality checks that validate export rows against the dashboards' assumptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.stages import (
    DECISION_STAGE,
    LAST_STAGE,
    NO_MARKER,
    YES_MARKER,
    extract_stage_digits,
)
from uptake_atlas.operators.frames import (
    first_copies,
    union_by_name,
    with_column_no_pushdown,
)
from uptake_atlas.operators.matching import MatchMode, find_matching_pairs
from uptake_atlas.plans.report.combine import prepared_report
from uptake_atlas.plans.report.engagements import (
    ENGAGEMENT_KEY,
    extract_engagement_rows,
)
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import materialise, resolve_output_folder

# Maps each dashboard selector to its report column.
SELECTORS = {
    "organisation": "name",
    "project": "project_name",
    "portfolio": "portfolio",
}

_OVERLAP_MATCH_MODES = {
    "organisation": MatchMode.CONTAINS,
    "project": MatchMode.CONTAINS,
    "portfolio": MatchMode.PREFIX,
}


def with_rule_violations(exports: DataFrame) -> DataFrame:
    """Add ``rules``, an array of the validation rules that each export row violates."""
    first_occurrences = first_copies(exports, "row_seq").select(
        "row_seq", F.lit(True).alias("is_first")
    )
    stage_digits = extract_stage_digits("stage")
    stage_value = stage_digits.cast("double")
    interest = F.coalesce("interest", F.lit(""))
    is_ambiguous = interest.contains(YES_MARKER) == interest.contains(NO_MARKER)
    rules = {
        "no_name": _is_blank("name"),
        "no_project": _is_blank("project_name"),
        "stage_unreadable": F.col("stage").isNotNull() & stage_digits.isNull(),
        "stage_out_of_range": stage_value > LAST_STAGE,
        "decision_unclear": (stage_value == DECISION_STAGE) & is_ambiguous,
        "repeat": F.col("is_first").isNull(),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return with_column_no_pushdown(
        exports.join(first_occurrences, "row_seq", "left"), "rules", violations
    ).drop("is_first")


def selectable_values(prepared: DataFrame) -> DataFrame:
    """Return ``(kind, value, row_count)`` for every organisation, project and portfolio in a prepared report."""
    values = (
        prepared.select(*SELECTORS.values())
        .toDF(*SELECTORS)
        .unpivot([], list(SELECTORS), "kind", "value")
    )
    return values.dropna().groupBy("kind", "value").agg(F.count("*").alias("row_count"))


@job
def validate_export_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the export rows as ``clean_rows`` and ``quarantined_rows``, and return one row per rule violation."""
    out_dir = resolve_output_folder(spark, out_dir)
    exports = read_table(spark, data_dir, "portfolio_exports")
    quarantined = publish_table(
        with_rule_violations(exports).filter(F.size("rules") > 0),
        f"{out_dir}/quarantined_rows",
    )
    publish_table(
        exports.join(quarantined, "row_seq", "left_anti"), f"{out_dir}/clean_rows"
    )
    return quarantined.select("row_seq", F.explode("rules").alias("rule"), "file_name")


@job
def conflicting_stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organisations reported at more than one stage of the same project, with the last stage entered."""
    rows = extract_engagement_rows(read_table(spark, data_dir, "portfolio_exports"))
    stages = rows.groupBy(*ENGAGEMENT_KEY, "stage_number").agg(
        F.max("row_seq").alias("row_seq")
    )
    return (
        stages.groupBy(*ENGAGEMENT_KEY)
        .agg(
            F.count("*").alias("stage_count"),
            F.min("stage_number").alias("lowest_stage"),
            F.max("stage_number").alias("highest_stage"),
            F.max_by("stage_number", "row_seq").alias("last_stage"),
        )
        .filter("stage_count > 1")
    )


@job
def name_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that are substrings of others, and count the longer name's rows matched by selecting the shorter."""
    values = materialise(
        selectable_values(prepared_report(spark, data_dir)).filter("value != ''")
    )

    def find_overlaps(kind: str, match_mode: MatchMode) -> DataFrame:
        names = values.filter(F.col("kind") == kind).select("value")
        return (
            find_matching_pairs(names, names, match_mode)
            .toDF("shorter", "longer")
            .withColumn("kind", F.lit(kind))
        )

    pairs = union_by_name(
        find_overlaps(kind, match_mode)
        for kind, match_mode in _OVERLAP_MATCH_MODES.items()
    ).filter("shorter != longer")
    pairs_with_counts = pairs.join(
        values.toDF("kind", "longer", "claimed_rows"), ["kind", "longer"]
    )
    return pairs_with_counts.select("kind", "shorter", "longer", "claimed_rows")


def _is_blank(column: str) -> Column:
    return F.coalesce(F.trim(column), F.lit("")) == ""
