"""Test that each stream matches the equivalent batch query, regardless of arrival order or batching."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import fail_after_commit, fail_before_commit
from tests.tables import make_arrow_table, utc_datetime
from uptake_atlas.sqlspec import build_sql
from uptake_atlas.streaming.alerts import stream_unlocated_alerts
from uptake_atlas.streaming.counts import (
    late_rows,
    stream_monthly_stage_counts,
    stream_organisation_counts,
)
from uptake_atlas.streaming.milestones import stream_engagement_milestones
from uptake_atlas.streaming.projects import (
    open_rejected_pages_table,
    stream_project_upserts,
)

STREAMS = {
    stream_organisation_counts: "export_history",
    stream_monthly_stage_counts: "export_history",
    stream_engagement_milestones: "export_history",
    stream_unlocated_alerts: "export_history",
    stream_project_upserts: "api_responses",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table("organisations", awkward.ORGANISATIONS),
        landing_dir / "organisations.parquet",
    )
    return landing_dir


def append_parquet_part(landing_dir, table, rows):
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_batch_query_after_out_of_order_input_and_restart(
    spark, landing, out_dir, stream
):
    table = STREAMS[stream]
    rows = random.Random(1).sample(awkward.TABLES[table], len(awkward.TABLES[table]))
    append_parquet_part(landing, table, rows[0::3])
    assert_matches_sql(
        stream(spark, str(landing), out_dir), str(landing), build_sql(stream.__name__)
    )

    append_parquet_part(landing, table, rows[1::3])
    append_parquet_part(landing, table, rows[2::3])
    with fail_before_commit("table"):
        stream(spark, str(landing), out_dir, files_per_batch=1)
    assert_matches_sql(
        stream(spark, str(landing), out_dir, files_per_batch=1),
        str(landing),
        build_sql(stream.__name__),
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_replaying_committed_batch_is_idempotent(spark, landing, out_dir, stream):
    table = STREAMS[stream]
    append_parquet_part(landing, table, awkward.TABLES[table][::2])
    with fail_after_commit("table"):
        stream(spark, str(landing), out_dir)
    append_parquet_part(landing, table, awkward.TABLES[table][1::2])
    assert_matches_sql(
        stream(spark, str(landing), out_dir), str(landing), build_sql(stream.__name__)
    )


def test_organisation_missing_from_latest_snapshots_is_deleted(spark, landing, out_dir):
    append_parquet_part(
        landing,
        "export_history",
        [
            ("A.csv", utc_datetime(1), utc_datetime(1), 1, "Ash"),
            ("A.csv", utc_datetime(1), utc_datetime(1), 2, "Elm"),
        ],
    )
    assert_same_rows(
        stream_organisation_counts(spark, str(landing), out_dir),
        [("Ash", 1, 1), ("Elm", 1, 1)],
    )
    append_parquet_part(
        landing,
        "export_history",
        [
            ("A.csv", utc_datetime(2), utc_datetime(2), 1, "Ash"),
            ("B.csv", utc_datetime(2), utc_datetime(2), 1, "Ash"),
        ],
    )
    assert_same_rows(
        stream_organisation_counts(spark, str(landing), out_dir), [("Ash", 2, 2)]
    )


def test_batch_prunes_month_partitions_and_cleans_up_temp_tables(
    spark, landing, out_dir
):
    append_parquet_part(
        landing,
        "export_history",
        [
            ("A.csv", utc_datetime(month), utc_datetime(month), 1, "Ash", "P", "1")
            for month in (1, 2)
        ],
    )
    stream_monthly_stage_counts(spark, str(landing), out_dir)
    # Corrupt January's state partition so that any read of it fails.
    (january_file,) = Path(out_dir).glob("*/observations/*/month=2024-01/*.parquet")
    january_file.write_bytes(b"spoilt")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    temp_tables_before = set(checkpoint_dir.glob("*/table-*"))

    append_parquet_part(
        landing,
        "export_history",
        [("A.csv", utc_datetime(2), utc_datetime(2), 2, "Ash", "P", "4")],
    )
    counts_df = stream_monthly_stage_counts(spark, str(landing), out_dir)
    assert_same_rows(counts_df, [("2024-01", "A", 1, 1), ("2024-02", "A", 4, 1)])
    assert set(checkpoint_dir.glob("*/table-*")) == temp_tables_before


def test_rows_over_35_days_late_are_quarantined(spark, awkward_dir, out_dir):
    stream_monthly_stage_counts(spark, awkward_dir, out_dir)
    expected = [
        (utc_datetime(4, 20), "Ash Trust"),
        (utc_datetime(4, 20), "STP: BLMK"),
        (utc_datetime(4, 5, 1), "New Clinic"),
    ]
    assert_same_rows(
        late_rows(spark, out_dir).rows().select("received_at", "name"), expected
    )


def test_invalid_responses_are_quarantined_with_status_and_reason(
    spark, awkward_dir, out_dir
):
    stream_project_upserts(spark, awkward_dir, out_dir)
    expected = [
        (500, "failed_request", 1),
        (503, "failed_request", 1),
        (200, "malformed_body", 5),
    ]
    assert_same_rows(
        open_rejected_pages_table(spark, out_dir)
        .rows()
        .groupBy("status", "reason")
        .count(),
        expected,
    )
