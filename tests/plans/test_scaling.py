"""Scalability tests for inputs that are large in one dimension and for redundant work in query plans."""

from __future__ import annotations

import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.comparing import assert_same_rows, get_query_plan
from tests.planning import plans_written
from tests.tables import utc_datetime, with_row_ids, polygon_json, square
from uptake_atlas.plans.adoption.themes import note_themes
from uptake_atlas.plans.areas.gazetteer import lsoa_gazetteer
from uptake_atlas.plans.areas.profiles import lsoa_profile
from uptake_atlas.plans.boundaries.files import scan_geojson
from uptake_atlas.plans.boundaries.store import validate_boundaries
from uptake_atlas.plans.dashboards import organisations
from uptake_atlas.plans.dashboards.organisations import organisation_summary
from uptake_atlas.plans.dashboards.regions import ics_highlight, ics_indicators
from uptake_atlas.plans.report.files import scan_export_files


def test_themes_are_recovered_despite_large_boilerplate_vocabulary(spark, tables):
    # Synthetic notes: every project has the same 5,000 boilerplate words, plus two-letter words specific to its topic.
    boilerplate = " ".join(
        "zz" + str(index).translate(str.maketrans("0123456789", "abcdefghij"))
        for index in range(5000)
    )
    topics = {"Heart": "AF BP", "Doctors": "GP OT", "Scans": "CT MR"}
    exports = [
        (topic, None, f"Project {project}", None, None, note)
        for topic, words in topics.items()
        for project in range(4)
        for note in (boilerplate, *[words] * 20)
    ]
    rows = (
        note_themes(spark, tables(portfolio_exports=with_row_ids(exports)), themes=3)
        .filter("notes >= 80")
        .collect()
    )
    assert {row.portfolio: row.terms[:6] for row in rows} == {
        "Heart": "af, bp",
        "Doctors": "gp, ot",
        "Scans": "ct, mr",
    }


@pytest.mark.parametrize("job", [scan_geojson, scan_export_files])
def test_large_file_is_split_across_partitions(spark, tables, job):
    geojson_text = awkward.feature_collection_json(
        *(({"LAD21NM": f"{hash((index, 1))}" * 60}, None) for index in range(15_000))
    )
    csv_text = "Name,ProjectName\n" + "".join(
        f"{hash((index, 1))}" * 60 + ",P\n" for index in range(15_000)
    )
    files = [
        ("f", "la", "source", "la.geojson", utc_datetime(1), geojson_text),
        ("f", "report", "source", "A.csv", utc_datetime(1), csv_text),
    ]
    rows = (
        job(spark, tables(data_files=with_row_ids(files)))
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert len(rows) == 15_000 and len(rows["task"].unique()) > 1


def test_indicators_scale_to_many_regions(spark, tables):
    names = [(f"ICS: {index:04}",) for index in range(1500)]
    features = with_row_ids(("ics", None, name) for (name,) in names)
    indicators = ics_indicators(
        spark,
        tables(boundary_features=features, ics_locations=names, organisations=names),
    )
    assert_same_rows(
        indicators,
        [
            (*region, 0, ",".join("01"[region == other] for other in names))
            for region in names
        ],
    )


def test_tiny_polygon_has_centroid_and_degenerate_polygon_is_dropped(spark, tables):
    tiny_ring = [[1.0, 52.0], [1.0000001, 52.0], [1.0, 52.0000001], [1.0, 52.0]]
    collinear_ring = [[0.1, 52.1], [0.2, 52.3], [0.4, 52.7], [0.1, 52.1]]
    features = [
        (1, "lsoa", "tiny", None, polygon_json(tiny_ring)),
        (2, "lsoa", "flat", None, polygon_json(collinear_ring)),
    ]
    data_dir = tables(boundary_features=features)
    assert_same_rows(
        lsoa_gazetteer(spark, data_dir),
        [("tiny", 1 + 1e-7 / 3, 52 + 1e-7 / 3, 0, None)],
    )


@pytest.mark.parametrize(("job", "table"), [(ics_highlight, "portfolio_exports")])
def test_large_table_is_scanned_once(spark, sample_dir, job, table):
    with plans_written() as plans:
        plans.append(get_query_plan(job(spark, sample_dir)))
    assert "".join(plans).count(f"{table}.parquet") == 1


def test_summary_shuffles_notes_only_for_candidate_duplicates(spark, sample_dir):
    with plans_written() as plans:
        organisation_summary(spark, sample_dir)
    (dedup_plan,) = [
        plan for plan in plans if re.search("hashpartitioning.*why_important", plan)
    ]
    assert "BroadcastHashJoin LeftSemi" in dedup_plan


def test_lsoa_code_filter_is_pushed_down_to_every_census_scan(spark, sample_dir):
    assert (
        get_query_plan(
            lsoa_profile(spark, sample_dir).filter("lsoa_code = 'E01'")
        ).count("EqualTo(lsoa_code,E01)")
        == 3
    )


def test_geometry_with_trailing_text_is_invalid(spark, tables):
    # Deliberately malformed JSON, crafted to look valid when embedded in a wrapper object.
    geometry = polygon_json(square(0.0, 0.0))
    malformed_geometries = [
        geometry + suffix
        for suffix in ('],"x":[1', f'],"items":[{geometry}', f",{geometry}", "]}")
    ]
    data_dir = tables(
        boundary_features=with_row_ids(
            ("la", None, None, text) for text in malformed_geometries
        )
    )
    assert_same_rows(
        validate_boundaries(spark, data_dir).select("status"), [("not_json",)] * 4
    )
