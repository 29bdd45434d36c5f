from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.comparing import assert_same_rows
from tests.tables import with_row_ids
from uptake_atlas.plans.dashboards.organisations import (
    organisation_summary,
    organisation_view,
)
from uptake_atlas.plans.dashboards.regions import ics_indicators
from uptake_atlas.plans.dashboards.settings import DashboardSettings
from uptake_atlas.sinks.datasets import read_published


@pytest.fixture
def worked_example(tables):
    exports = [
        (
            "Local.csv",
            "Ash Trust",
            "Flo",
            "3 - Decision",
            "Decision Yes - funded",
            "a" * 120,
        ),
        (
            "Local.csv",
            "Ash Trust North",
            "Flo 2",
            "3 - Decision",
            "Decision No - cost",
            "a" * 49,
        ),
        ("Local.csv", "STP: BLMK", "Flo", "7 - Sustained"),
        ("Local.csv", "Elm (East)", "Flo", None, None, "a" * 50),
        (
            "Local.csv",
            "Ash Trust",
            "Flo",
            "3 - Decision",
            "Decision Yes - funded",
            "a" * 120,
        ),
        (
            "Local Delivery.csv",
            "Ash Trust",
            "Echo",
            "4 - Implementation",
            "Decision No - late",
        ),
        ("Local Delivery.csv", "New Clinic", "Echo", "3 - Decision", "Yes - verbal"),
        ("Local Delivery.csv", "STP: Norfolk and Waveney", "Echo", "1 - Knowledge"),
    ]
    names = [
        "Ash Trust",
        "Ash Trust North",
        "Elm (East)",
        "Idle Practice",
        "STP: BLMK",
        "ICS: Norfolk and Waveney",
    ]
    return tables(
        portfolio_exports=with_row_ids(exports),
        organisations=[(name, None, 52.0, 0.0) for name in names],
    )


@pytest.fixture
def gaps_and_copies(tables):
    """Create tables with null, empty and duplicate organisation and project names.

    Used as regex patterns, the organisation names match themselves, only other names, or nothing.
    """
    names = [
        None,
        "",
        "Ash",
        "Ash North",
        "Elm (East)",
        "Elm East",
        "Oak (",
        "St. Ann",
        "STP: BLMK",
        "ICS: BLMK",
    ]
    exports = [
        ("A.csv", name, project)
        for project in (None, "", "Flo 2", "x\ny", "Flo 2")
        for name in names
    ]
    exports += [
        ("A.csv", "Elm (East)", "Flo"),
        ("B.csv", "Elm (East)", "Own"),
        ("A.csv", None, "Fl"),
    ]
    exports += [
        ("A.csv", "Ash", "Flo 2", None, None, "Another note"),
        ("A", "Ash", "Flo 2"),
        ("B.csv", "Fir", None),
    ]
    organisation_rows = [
        (name, None, 52.0, None)
        for name in (None, "Ash", "Elm (East)", "STP: BLMK", "Idle", "^Elm")
    ]
    return tables(
        portfolio_exports=with_row_ids(exports), organisations=organisation_rows * 2
    )


def test_summary_counts_use_exact_match_and_lists_use_regex_match(
    spark, worked_example
):
    assert_same_rows(
        organisation_summary(spark, worked_example).drop("longitude"),
        [
            (
                "Ash Trust",
                52.0,
                2,
                "Local - Flo<br>Local - Flo 2<br>Local Delivery - Echo",
            ),
            ("Ash Trust North", 52.0, 1, "Local - Flo 2"),
            ("Elm (East)", 52.0, 1, ""),
            ("Idle Practice", 52.0, 0, ""),
            ("ICS: BLMK", 52.0, 1, "Local - Flo"),
            ("ICS: Norfolk and Waveney", 52.0, 0, "Local Delivery - Echo"),
            ("ICS: Norfolk and Waveney", None, 1, "Local Delivery - Echo"),
            ("New Clinic", None, 1, "Local Delivery - Echo"),
        ],
    )


def test_style_settings_are_applied_to_bars(spark, worked_example):
    settings = DashboardSettings(
        ended_colour="red",
        running_colour="green",
        tooltip_width=40,
        keep_line_tails=True,
    )
    bars_df = organisation_view(spark, worked_example, settings=settings).filter(
        "row_seq IN (2, 3)"
    )
    assert_same_rows(
        bars_df.select("colour", "why_important"),
        [("red", "a" * 40 + "<br>" + "a" * 9), ("green", "")],
    )


def test_wide_format_has_one_column_per_region(spark, awkward_dir, out_dir):
    ics_indicators(spark, awkward_dir, out_dir)
    wide_df = read_published(spark, f"{out_dir}/ics_indicators")
    assert wide_df.columns == [
        "name",
        "project_count",
        "ICS: BLMK",
        "ICS: Norfolk and Waveney",
    ]
    assert_same_rows(
        wide_df.drop("project_count").distinct(),
        [("ICS: BLMK", 1, 0), ("ICS: Norfolk and Waveney", 0, 1)],
    )
