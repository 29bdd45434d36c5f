"""End-to-end CLI tests, from raw downloaded files to published datasets."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from tests.awkward import feature_collection_json
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import polygon_json, square
from uptake_atlas.cli import main
from uptake_atlas.plans.report.combine import prepared_report
from uptake_atlas.sinks.datasets import read_published
from uptake_atlas.sqlspec import build_sql

SHAPE = polygon_json(square(0.0, 52.0))
LSOA_FEATURE = {
    "type": "Feature",
    "properties": {"LSOA11CD": "E01"},
    "geometry": json.loads(SHAPE),
}

# Synthetic raw input files, keyed by relative path.
FILES = {
    "downloads/Heart + Lung 100%.csv": (
        "Name,ProjectName,Stage,Team\nAsh,Zed,5,Jade\nAsh,Flo,3,Jade\nAsh,Flo,3,Amber\nAsh,Zed,5,Jade\n"
    ),
    "downloads/Local": '\ufeffInterest,ProjectName,Name\r\nN/A,"Echo, ""new""",STP: BLMK\r\n',
    "organisations.csv": "Name,Latitude,Longitude\nAsh,52.5,0.5\nSTP: BLMK,52.1,0.1\n",
    "ics_locations.csv": "Name,Longitude,Latitude\nICS: BLMK,0.2,52.2\n",
    "lsoa_ethnicity.csv": "LSOA_CODE,BAME %,Population\nE01,12.5,99\n",
    "lsoa_age.csv": "LSOA_CODE,Age 0 to 24,Age 25 to 49,Age 50 to 64,Age 65 and over\nE01,5,5,5,1\n",
    "lsoa_deprivation.csv": "lsoa11cd,lsoa11nm,IMDDec0\nE01,Alpha 001A,3\n",
    "la_deprivation.csv": "Local Authority District code (2019),Income deprivation rate quintile\nE07,2\n",
    "la_population.csv": "Area code,% of all persons 65+\nE07,21.5\n",
    "la_ethnicity.csv": "Area code,BAME %\nE07,8\n",
    "lsoa.geojsonl": json.dumps(LSOA_FEATURE) + "\n\n",
    "la.geojson": feature_collection_json(
        ({"LAD21CD": "E07", "LAD21NM": "Alpha"}, SHAPE)
    ),
    "ics.geojson": feature_collection_json(
        ({"STP21NM": "Bedfordshire, Luton and Milton Keynes"}, SHAPE)
    ),
    "atlas.toml": """
        files = {exports = "downloads", lsoa_boundaries = "lsoa.geojsonl"}
        dashboards = {running_colour = "green"}
    """,
}


@pytest.fixture
def raw(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    (raw_dir / "downloads").mkdir(parents=True)
    for name, text in FILES.items():
        (raw_dir / name).write_bytes(text.encode())
    return raw_dir


def test_generates_dashboards_from_raw_files(spark, raw, out_dir):
    main(["generate", str(raw), out_dir, "--raw", "--config", str(raw / "atlas.toml")])
    prefix = "Heart + Lung 100% - "
    assert_same_rows(
        read_published(spark, f"{out_dir}/organisation_summary"),
        [
            ("Ash", 52.5, 0.5, 3, f"{prefix}Zed<br>{prefix}Flo<br>{prefix}Flo"),
            ("ICS: BLMK", 52.1, 0.1, 1, 'Local - Echo, "new"'),
        ],
    )
    assert_same_rows(
        read_published(spark, f"{out_dir}/overall_view").select("area_name", "value"),
        [
            *(("Alpha", value) for value in (2.0, 8.0, 21.5)),
            *(("Alpha 001A", value) for value in (3.0, 6.2, 12.5)),
            ("ICS: BLMK", 1.0),
        ],
    )
    assert_same_rows(
        read_published(spark, f"{out_dir}/organisation_view")
        .select("colour")
        .distinct(),
        [("green",)],
    )
    assert (
        read_published(spark, f"{out_dir}/boundary_store")
        .select("feature_id")
        .distinct()
        .count()
        == 3
    )
    assert read_published(spark, f"{out_dir}/map_layers").count() == 7


def test_jobs_run_on_imported_tables(spark, raw, tmp_path, out_dir):
    data_dir = str(tmp_path / "tables")
    main(["import", str(raw), data_dir, "--config", str(raw / "atlas.toml")])
    main(["run", "assign_sites_to_areas", data_dir, out_dir])
    result_df = read_published(spark, f"{out_dir}/results/assign_sites_to_areas")
    assert_matches_sql(result_df, data_dir, build_sql("assign_sites_to_areas"))
    assert_same_rows(
        result_df.select("lsoa_code", "la_code").distinct(), [("E01", "E07")]
    )
    extras_df = prepared_report(spark, data_dir).filter("name = 'Ash'").select("extras")
    assert_same_rows(extras_df, [("Team=Jade",), ("Team=Jade",), ("Team=Amber",)])


@pytest.mark.parametrize(
    ("name", "text", "fault"),
    [
        ("downloads/Local", "Name,Title\n", "missing_header"),
        ("la.geojson", '{"features": [', "not GeoJSON"),
    ],
)
def test_malformed_file_fails_import_with_file_name(raw, tmp_path, name, text, fault):
    (raw / name).write_text(text)
    with pytest.raises(PySparkException, match=f"{name}: {fault}"):
        main(
            [
                "import",
                str(raw),
                str(tmp_path / "tables"),
                "--config",
                str(raw / "atlas.toml"),
            ]
        )


@pytest.mark.parametrize(
    ("name", "text"),
    [("_Pilot.csv", "Name,ProjectName\n"), (".Old.csv", "x"), ("Void.csv", "")],
)
def test_reports_files_spark_would_skip(raw, out_dir, capsys, name, text):
    (raw / "downloads" / "_SUCCESS").touch()
    (raw / "downloads" / name).write_text(text)
    with pytest.raises(SystemExit):
        main(
            [
                "generate",
                str(raw),
                out_dir,
                "--raw",
                "--config",
                str(raw / "atlas.toml"),
            ]
        )
    assert capsys.readouterr().err.endswith(f": {raw}/downloads/{name}\n")


def test_missing_required_column_exits_with_error_message(raw, out_dir, capsys):
    (raw / "la_ethnicity.csv").write_text("Area code\nE07\n")
    with pytest.raises(SystemExit):
        main(
            [
                "generate",
                str(raw),
                out_dir,
                "--raw",
                "--config",
                str(raw / "atlas.toml"),
            ]
        )
    assert (
        "la_ethnicity.csv lacks the required column(s) BAME %"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize("setting", ['project_match = "fuzzy"', "fuzzy = true"])
def test_invalid_config_setting_fails_fast(raw, out_dir, capsys, setting):
    (raw / "atlas.toml").write_text(f"[dashboards]\n{setting}\n")
    with pytest.raises(SystemExit):
        main(
            [
                "generate",
                str(raw),
                out_dir,
                "--raw",
                "--config",
                str(raw / "atlas.toml"),
            ]
        )
    assert "fuzzy" in capsys.readouterr().err


def test_run_accepts_job_parameters_and_rejects_unknown_ones(
    spark, awkward_dir, out_dir
):
    main(["run", "top_projects_per_portfolio", awkward_dir, out_dir, "top=1"])
    result_df = read_published(spark, f"{out_dir}/results/top_projects_per_portfolio")
    assert_same_rows(result_df.select("position").distinct(), [(1,)])
    with pytest.raises(SystemExit):
        main(["run", "top_projects_per_portfolio", awkward_dir, out_dir, "bottom=1"])


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "source_freshness               Decide from file times"
        in capsys.readouterr().out
    )
