"""Monthly metrics from the export history. Months and dates are UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake_atlas.functions.dates import month_label, utc_date, utc_month
from uptake_atlas.functions.names import extract_portfolio
from uptake_atlas.functions.stages import ADOPTION_STAGE, is_adopted
from uptake_atlas.plans.report.combine import filter_named_rows
from uptake_atlas.plans.report.engagements import (
    ENGAGEMENT_KEY,
    PROJECT_KEY,
    engagement_aggregates,
    extract_engagement_rows,
    build_observations,
    read_observations,
)
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14


@job
def time_to_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each project, return how many organisations started below the adoption stage, how many adopted, and the days taken."""
    stage = F.col("stage_number")
    adopted_at = F.min(F.when(is_adopted(stage), F.col("exported_at")))
    engagements = (
        read_observations(spark, data_dir)
        .groupBy(*ENGAGEMENT_KEY)
        .agg(
            F.min_by(stage, "exported_at").alias("first_stage"),
            F.datediff(utc_date(adopted_at), utc_date(F.min("exported_at"))).alias(
                "days"
            ),
        )
    )
    # The exact median stores one count per distinct value of days, rather than buffering a project's rows.
    return (
        engagements.filter(F.col("first_stage") < ADOPTION_STAGE)
        .groupBy(*PROJECT_KEY)
        .agg(
            F.count("*").alias("starters"),
            F.count("days").alias("adopters"),
            F.median("days").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


@job
def monthly_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's engagement and adoption counts at month end, forward-filling months without a drop."""
    history = read_table(spark, data_dir, "export_history")
    drops = (
        build_observations(history)
        .groupBy("portfolio", F.col("exported_at").alias("as_of"))
        .agg(*engagement_aggregates())
    )
    monthly_snapshots = drops.groupBy(
        "portfolio", utc_month("as_of").alias("drop_month")
    ).agg(F.max(F.struct("as_of", "engagements", "adopted")).alias("last"))
    adopted_change = F.col("last.adopted") - F.lag("last.adopted").over(
        Window.partitionBy("portfolio").orderBy("month")
    )
    return _forward_fill_months(
        monthly_snapshots, "portfolio", extract_engagement_rows(history)
    ).select(
        "portfolio",
        month_label(F.col("month")).alias("month"),
        "last.*",
        adopted_change.alias("adopted_change"),
    )


@job
def drop_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the monthly subscription: each file's drops, deliveries, out-of-order drops and maximum delay per month.

    A month without a drop has zero counts. A drop is out of order (``overtaken``) if a later export arrived before it.
    """
    history = read_table(spark, data_dir, "export_history")
    deliveries = history.select("file_name", "exported_at", "received_at").distinct()
    drops = deliveries.groupBy("file_name", "exported_at").agg(
        F.count("*").alias("deliveries"), F.min("received_at").alias("arrived_at")
    )
    earliest_arrival_since = F.min("arrived_at").over(
        Window.partitionBy("file_name").orderBy(F.desc("exported_at"))
    )
    metrics = F.struct(
        F.count("*").alias("drops"),
        F.sum("deliveries").alias("deliveries"),
        F.count_if("is_overtaken").alias("overtaken"),
        F.max(F.datediff(utc_date("arrived_at"), utc_date("exported_at"))).alias(
            "max_delay_days"
        ),
    )
    monthly_metrics = (
        drops.withColumn("is_overtaken", F.col("arrived_at") > earliest_arrival_since)
        .groupBy("file_name", utc_month("exported_at").alias("drop_month"))
        .agg(metrics.alias("figures"))
    )
    return (
        _forward_fill_months(monthly_metrics, "file_name", history)
        .withColumn(
            "figures", F.when(F.col("month") == F.col("drop_month"), F.col("figures"))
        )
        .select("file_name", month_label(F.col("month")).alias("month"), "figures.*")
        .fillna(0, ["drops", "deliveries", "overtaken"])
    )


@job
def approx_portfolio_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's monthly and cumulative distinct organisation counts using HyperLogLog."""
    named_rows = filter_named_rows(read_table(spark, data_dir, "export_history"))
    by_month = named_rows.groupBy(
        extract_portfolio("file_name").alias("portfolio"),
        utc_month("exported_at").alias("month"),
    )
    # Hash the names first, because the sketch ignores empty strings.
    monthly_sketches = by_month.agg(
        F.hll_sketch_agg(F.xxhash64("name"), _SKETCH_PRECISION_BITS).alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("portfolio").orderBy("month")
    )
    return monthly_sketches.select(
        "portfolio",
        month_label(F.col("month")).alias("month"),
        F.hll_sketch_estimate("sketch").alias("organisations"),
        F.hll_sketch_estimate(cumulative_sketch).alias("organisations_to_date"),
    )


def _forward_fill_months(
    monthly_df: DataFrame, partition_key: str, history: DataFrame
) -> DataFrame:
    """Repeat each row for every ``month`` from its ``drop_month`` until the key's next drop month or the end of ``history``."""
    last_month = history.agg(utc_month(F.max("exported_at"))).scalar()
    next_drop_month = F.lead("drop_month").over(
        Window.partitionBy(partition_key).orderBy("drop_month")
    )
    month_ranges = monthly_df.withColumn("until", next_drop_month - 1).withColumn(
        "until", F.coalesce("until", last_month)
    )
    return month_ranges.select(
        *monthly_df.columns, F.explode(F.sequence("drop_month", "until")).alias("month")
    )
