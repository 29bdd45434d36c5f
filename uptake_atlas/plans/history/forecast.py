"""Adoption forecasts based on the export history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake_atlas.functions.stages import ADOPTION_STAGE, NO_MARKER, is_adopted
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.plans.history.changes import stage_transition_matrix
from uptake_atlas.plans.report.engagements import (
    ENGAGEMENT_KEY,
    PROJECT_KEY,
    extract_engagement_rows,
    read_engagements,
)
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import materialise

FORECAST_STEPS = 12
TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
# One in this many organisations is held out as the test set.
TEST_FOLDS = 5

# Features of an open engagement, most predictive first.
_FEATURE_COLUMNS = ["stage_number", "declined", "dropped_out", "has_advanced"]
# Prior weight, in engagements, used to smooth a group's rate towards that of its parent group.
_PRIOR_ENGAGEMENTS = 10


@job
def stage_forecast(
    spark: SparkSession, data_dir: str, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Forecast each project's expected adoptions after each future export, using its portfolio's transition matrix.

    The Markov chain is run once per portfolio to get the adoption probability from every stage after
    each step. A project's forecast is the sum of those probabilities over its engagements.
    """
    stage_counts = (
        read_engagements(spark, data_dir)
        .groupBy(*PROJECT_KEY, "stage_number")
        .agg(F.count("*").alias("amount"))
    )
    stage_probabilities = _adoption_probabilities(
        stage_transition_matrix(spark, data_dir), steps
    )
    probabilities = F.coalesce(
        "chances", F.array_repeat(_adopted_indicator(F.col("stage_number")), steps)
    )
    return (
        stage_counts.join(stage_probabilities, ["portfolio", "stage_number"], "left")
        .select(
            *PROJECT_KEY,
            "amount",
            F.posexplode(probabilities).alias("earlier_steps", "chance"),
        )
        .groupBy(*PROJECT_KEY, (F.col("earlier_steps") + 1).alias("step"))
        .agg(
            F.sum(F.col("amount") * F.col("chance")).alias("expected_adopted"),
            F.sum("amount").alias("engagements"),
        )
    )


@job
def predict_adoption(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted adoption probability and actual outcome of each engagement still open at ``cutoff``.

    The model is the adoption rate of engagements with the same features, smoothed hierarchically from broad
    groups to narrow ones. Features use only data from before the cutoff and rates exclude ``is_test``
    organisations, which prevents leakage into the test set.
    """
    examples = materialise(
        _open_engagements(read_table(spark, data_dir, "export_history"), cutoff)
    )
    predictions = examples.join(
        materialise(_smoothed_rates(examples)), _FEATURE_COLUMNS
    )
    return predictions.select(
        *ENGAGEMENT_KEY, "stage_number", "adopted", "is_test", "probability"
    )


def _adoption_probabilities(transitions: DataFrame, steps: int) -> DataFrame:
    """Return ``(portfolio, stage_number, chances)``: the adoption probability from each stage after each step.

    A portfolio's matrix has at most one entry per pair of stages, so it is collected and iterated within a single row.
    """
    matrix_rows = transitions.groupBy("portfolio", "from_stage").agg(
        F.sort_array(F.collect_list(F.struct("to_stage", "probability"))).alias("moves")
    )
    matrices = matrix_rows.groupBy("portfolio").agg(
        F.map_from_entries(F.collect_list(F.struct("from_stage", "moves"))).alias(
            "matrix"
        )
    )

    def advance_step(probabilities: Column, _: Column) -> Column:
        def add_transition(acc: Column, transition: Column) -> Column:
            to_stage_probability = F.try_element_at(
                F.try_element_at(probabilities, transition.to_stage), F.lit(-1)
            )
            return acc + transition.probability * F.coalesce(
                to_stage_probability, _adopted_indicator(transition.to_stage)
            )

        def append_probability(stage: Column, stage_transitions: Column) -> Column:
            return F.array_append(
                probabilities[stage],
                F.aggregate(stage_transitions, F.lit(0.0), add_transition),
            )

        return F.transform_values("matrix", append_probability)

    initial_state = F.transform_values(
        "matrix", lambda stage, stage_transitions: F.array().cast("array<double>")
    )
    probabilities_by_stage = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), initial_state, advance_step
    )
    return matrices.select(
        "portfolio", F.explode(probabilities_by_stage).alias("stage_number", "chances")
    )


def _adopted_indicator(stage: Column) -> Column:
    return is_adopted(stage).cast("double")


def _open_engagements(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return engagements last seen below the adoption stage before ``cutoff``, with their features and later outcome."""
    engagement_rows = extract_engagement_rows(history)
    stage = F.col("stage_number")
    is_before_cutoff = F.col("exported_at") < F.lit(cutoff)
    pre_cutoff_time = F.when(is_before_cutoff, F.col("exported_at"))
    last_drops = engagement_rows.groupBy("portfolio").agg(
        F.max(pre_cutoff_time).alias("last_drop")
    )
    observations = engagement_rows.groupBy(*ENGAGEMENT_KEY, "exported_at").agg(
        F.max(stage).alias("stage_number"),
        (F.count_if(F.col("interest").contains(NO_MARKER)) > 0).alias("declined"),
    )
    engagements = observations.groupBy(*ENGAGEMENT_KEY).agg(
        F.max_by(stage, pre_cutoff_time).alias("stage_number"),
        F.max_by("declined", pre_cutoff_time).alias("declined"),
        (F.max_by(stage, pre_cutoff_time) > F.min_by(stage, pre_cutoff_time)).alias(
            "has_advanced"
        ),
        F.max(pre_cutoff_time).alias("last_seen"),
        F.bool_or(~is_before_cutoff & is_adopted(stage)).alias("adopted"),
    )
    return (
        skew_join(engagements.filter(stage < ADOPTION_STAGE), last_drops, "portfolio")
        .withColumn("dropped_out", F.col("last_seen") < F.col("last_drop"))
        .withColumn("is_test", F.crc32(F.col("name").cast("binary")) % TEST_FOLDS == 0)
    )


def _smoothed_rates(examples: DataFrame) -> DataFrame:
    """Estimate the ``probability`` for each of the few dozen feature combinations, using only the training rows."""
    is_train = ~F.col("is_test")
    group_counts = examples.groupBy(*_FEATURE_COLUMNS).agg(
        F.count_if(is_train).alias("trials"),
        F.count_if(is_train & F.col("adopted")).alias("successes"),
    )
    rates = group_counts.withColumn(
        "probability",
        group_counts.agg((F.sum("successes") + 1) / (F.sum("trials") + 2)).scalar(),
    )
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        group_window = Window.partitionBy(*_FEATURE_COLUMNS[:depth])
        smoothed_successes = F.sum("successes").over(
            group_window
        ) + _PRIOR_ENGAGEMENTS * F.col("probability")
        rates = rates.withColumn(
            "probability",
            smoothed_successes
            / (F.sum("trials").over(group_window) + _PRIOR_ENGAGEMENTS),
        )
    return rates
