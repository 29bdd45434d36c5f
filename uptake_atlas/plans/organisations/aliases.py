"""Entity resolution for alternative spellings of organisation names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import current_spelling
from uptake_atlas.operators.graphs import connected_components
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.operators.similarity import find_single_edit_links
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_tables
from uptake_atlas.workspace import materialise

# In shorter names, a one-character difference is more likely to be a different organisation than a typo.
MIN_TYPO_LENGTH = 12


@job
def organisation_alias_groups(
    spark: SparkSession, data_dir: str, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Group names that differ only by case, punctuation or a chain of single edits, and pick a canonical name per group.

    Names in the organisation list take priority, then the name with the most export rows, then the first in sort order.
    """
    exports, organisations = read_tables(
        spark, data_dir, "portfolio_exports", "organisations"
    )
    name_occurrences = exports.selectExpr("name", "false AS listed").union(
        organisations.selectExpr("name", "true")
    )
    normalised_name = F.lower(
        F.regexp_replace(current_spelling("name"), "[^A-Za-z0-9]", "")
    )
    names = materialise(
        name_occurrences.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count_if(~F.col("listed")).alias("export_rows"),
        )
        .withColumn("form", normalised_name)
    )

    typo_candidates = (
        names.filter(F.length("form") >= min_typo_length)
        .select(F.col("form").alias("word"))
        .distinct()
    )
    components = connected_components(find_single_edit_links(typo_candidates)).toDF(
        "form", "component"
    )
    # A name that normalises to an empty string has no ASCII letter or digit, so as a key it cannot collide with a normalised name.
    group_key = F.coalesce("component", F.nullif("form", F.lit("")), "name")
    keyed_names = names.join(components, "form", "left").withColumn("group", group_key)
    canonical_name = F.min(F.struct(~F.col("listed"), -F.col("export_rows"), "name"))[
        "name"
    ]
    groups = keyed_names.groupBy("group").agg(
        canonical_name.alias("canonical_name"), F.count("*").alias("group_size")
    )
    return skew_join(keyed_names, groups, "group").select(
        "name", "canonical_name", "group_size", "listed"
    )
