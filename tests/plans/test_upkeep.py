"""Test the jobs that maintain persisted state across multiple runs."""

from __future__ import annotations

import random

from tests import awkward
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.stopping import list_paths, fail_before_commit
from tests.tables import make_arrow_table, utc_datetime
from uptake_atlas.plans.organisations.locations import upsert_organisations
from uptake_atlas.plans.projects.entities import join_project_entities
from uptake_atlas.plans.report.quality import validate_export_rows
from uptake_atlas.plans.report.refresh import (
    load_deliveries,
    refresh_changed_exports,
    report_store,
    sync_report_store,
)
from uptake_atlas.sinks.datasets import read_published
from uptake_atlas.sqlspec import build_sql


def load_history_rows(spark, store, rows):
    load_deliveries(
        store, spark.createDataFrame(make_arrow_table("export_history", rows))
    )


def test_shuffled_incremental_loads_match_full_rebuild(spark, awkward_dir, out_dir):
    rows = random.Random(1).sample(awkward.HISTORY, len(awkward.HISTORY))
    store = report_store(spark, out_dir)
    for run in range(4):
        load_history_rows(spark, store, rows[run::4])
    assert_matches_sql(store.rows(), awkward_dir, build_sql("refresh_changed_exports"))


def test_only_files_with_newer_snapshot_are_rewritten(spark, out_dir):
    store = report_store(spark, out_dir)
    load_history_rows(
        spark,
        store,
        [
            ("A.csv", utc_datetime(2), utc_datetime(2), 1, "Ash"),
            ("B.csv", utc_datetime(2), utc_datetime(2), 1, "Elm"),
        ],
    )
    load_history_rows(
        spark,
        store,
        [
            ("A.csv", utc_datetime(3), utc_datetime(3), 1, "Oak"),
            ("B.csv", utc_datetime(1), utc_datetime(3), 1, "Yew"),
        ],
    )
    assert_same_rows(
        store.ledger(),
        [("A.csv", "A", utc_datetime(3), 1), ("B.csv", "B", utc_datetime(2), 0)],
    )
    assert_same_rows(store.rows().select("name"), [("Oak",), ("Elm",)])


def test_refresh_recovers_from_failure_and_rerun_writes_nothing(
    spark, awkward_dir, out_dir
):
    with fail_before_commit("report_store"):
        refresh_changed_exports(spark, awkward_dir, out_dir)
    assert_matches_sql(
        refresh_changed_exports(spark, awkward_dir, out_dir),
        awkward_dir,
        build_sql("refresh_changed_exports"),
    )
    paths_before = list_paths(out_dir)
    refresh_changed_exports(spark, awkward_dir, out_dir)
    assert list_paths(out_dir) == paths_before


def test_refresh_preserves_sync_but_loads_newer_snapshots(spark, tables, out_dir):
    history = [
        ("Gone.csv", utc_datetime(1), utc_datetime(1), 1, "Ash"),
        ("Kept.csv", utc_datetime(3), utc_datetime(3), 1, "Elm"),
    ]
    data_dir = tables(
        export_history=history,
        portfolio_exports=[(1, "Kept.csv", "Oak"), (2, "New.csv", "Yew")],
    )
    sync_report_store(spark, data_dir, out_dir)
    refreshed_df = refresh_changed_exports(spark, data_dir, out_dir)
    assert_same_rows(
        refreshed_df.select("name", "exported_at"), [("Oak", None), ("Yew", None)]
    )

    store = report_store(spark, out_dir)
    load_history_rows(
        spark,
        store,
        [
            ("Gone.csv", utc_datetime(2), utc_datetime(9), 1, "Fir"),
            ("Kept.csv", utc_datetime(2), utc_datetime(9), 1, "Older"),
        ],
    )
    assert_same_rows(store.rows().select("name"), [("Fir",), ("Oak",), ("Yew",)])


def test_sync_supersedes_snapshots_exported_before_synced_at(spark, tables, out_dir):
    data_dir = tables(portfolio_exports=[(1, "A.csv", "Ash"), (2, "B.csv", "Elm")])
    store = report_store(spark, out_dir)
    sync_report_store(spark, data_dir, out_dir, synced_at=utc_datetime(6))
    load_history_rows(
        spark,
        store,
        [
            ("A.csv", utc_datetime(5), utc_datetime(9), 1, "Before"),
            ("B.csv", utc_datetime(7), utc_datetime(9), 1, "After"),
        ],
    )
    assert_same_rows(store.rows().select("name"), [("Ash",), ("After",)])


def test_organisation_upsert_writes_only_when_data_changes(spark, tables, out_dir):
    inputs = {
        "organisations": [("Ash", "AB1 2CD")],
        "portfolio_exports": [(1, "A.csv", "Elm")],
    }
    upsert_organisations(spark, tables(**inputs), out_dir)
    paths_before = list_paths(out_dir)
    unchanged_df = upsert_organisations(spark, tables(**inputs), out_dir)
    assert_same_rows(
        unchanged_df.select("name", "origin"), [("Ash", "missing"), ("Elm", "new")]
    )
    assert list_paths(out_dir) == paths_before

    updated_df = upsert_organisations(
        spark, tables(**inputs, postcodes=[("AB12CD", 52.0, 1.0)]), out_dir
    )
    assert_same_rows(
        updated_df,
        [("Ash", "AB1 2CD", 52.0, 1.0, "postcode"), ("Elm", None, None, None, "new")],
    )


def test_every_export_row_is_either_clean_or_quarantined(spark, awkward_dir, out_dir):
    violations_df = validate_export_rows(spark, awkward_dir, out_dir)
    clean_df, quarantined_df = (
        read_published(spark, f"{out_dir}/{name}")
        for name in ("clean_rows", "quarantined_rows")
    )
    exports = make_arrow_table("portfolio_exports", awkward.TABLES["portfolio_exports"])
    assert_same_rows(
        clean_df.unionByName(quarantined_df.drop("rules")), collect_rows(exports)
    )
    assert_same_rows(
        quarantined_df.select("row_seq"),
        set(collect_rows(violations_df.select("row_seq"))),
    )


def test_entity_join_publishes_rejected_responses(spark, awkward_dir, out_dir):
    join_project_entities(spark, awkward_dir, out_dir)
    rejected_df = read_published(spark, f"{out_dir}/refused_responses")
    assert_same_rows(
        rejected_df.groupBy("status").count(), [(200, 5), (500, 1), (503, 1)]
    )
