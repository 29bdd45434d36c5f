"""Test the raw CSV jobs against a reference built on Python's csv module."""

from __future__ import annotations

import re

import pytest

from tests.comparing import assert_same_rows
from tests.sources.plain_csv import read_csv
from tests.tables import read_table_rows
from uptake_atlas.plans.organisations.files import scan_organisation_files
from uptake_atlas.plans.report.files import (
    audit_export_files,
    combine_export_files,
    scan_export_files,
)
from uptake_atlas.sinks.datasets import read_published

HEADERS = ["Name", "ProjectName", "Stage", "Interest", "WhyImportant"]


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_files(data_dir, dataset, required_columns):
    files = (
        file
        for file in read_table_rows(data_dir, "data_files")
        if (file["dataset"], file["kind"]) == (dataset, "source")
    )
    return [(file, *read_csv(file["content"], required_columns)) for file in files]


def read_records(files):
    for file, _, header, records in files:
        for record_no, record in enumerate(records, 1):
            yield file, record_no, dict(zip(header, record))


def expected_export_records(files):
    for file, record_no, record in read_records(files):
        extras = [
            f"{name}={record[name]}"
            for name in sorted(record.keys() - {*HEADERS, "Portfolio"})
            if record[name]
        ]
        portfolio = file["file_name"].replace(".csv", "")
        yield file["file_id"], record_no, file["folder"], portfolio, *map(
            record.get, HEADERS
        ), ";".join(extras) or None


def assert_quarantined(spark, path, files):
    rejected = [
        (file["file_id"], status) for file, status, _, _ in files if status != "ok"
    ]
    assert_same_rows(read_published(spark, path).select("file_id", "reason"), rejected)


def test_scan_maps_columns_by_header_and_quarantines_invalid_files(
    spark, data_dir, out_dir
):
    files = read_files(data_dir, "report", HEADERS[:2])
    assert_same_rows(
        scan_export_files(spark, data_dir, out_dir), expected_export_records(files)
    )
    assert_quarantined(spark, f"{out_dir}/rejected_exports", files)


def test_team_reports_deduplicate_keeping_first_record(spark, data_dir, out_dir):
    files = read_files(data_dir, "report", HEADERS[:2])
    first_record_nos = {}
    for (
        _,
        record_no,
        folder,
        portfolio,
        name,
        project,
        *rest,
    ) in expected_export_records(files):
        row = (folder, portfolio, name, project and f"{portfolio} - {project}", *rest)
        first_record_nos[row] = min(record_no, first_record_nos.get(row, record_no))
    expected = [
        (*row[:2], record_no, *row[2:]) for row, record_no in first_record_nos.items()
    ]
    assert_same_rows(combine_export_files(spark, data_dir, out_dir), expected)
    assert_same_rows(read_published(spark, f"{out_dir}/team_reports"), expected)
    assert_quarantined(spark, f"{out_dir}/rejected_exports", files)


def test_audit_reports_status_count_and_schema_drift_per_export(spark, data_dir):
    expected = []
    for file, status, header, records in read_files(data_dir, "report", HEADERS[:2]):
        drift = [
            ";".join(sorted(names))
            for names in ({*HEADERS} - {*header}, {*header} - {*HEADERS})
        ]
        count = len(records) if status == "ok" else None
        expected.append(
            (
                file["file_id"],
                file["folder"],
                file["file_name"],
                status,
                count,
                *(drift if header else [None] * 2),
            )
        )
    assert_same_rows(audit_export_files(spark, data_dir), expected)


def test_organisation_scan_flags_non_numeric_coordinates(spark, data_dir, out_dir):
    def parse_float(value):
        return (
            float(value)
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value or "")
            else None
        )

    files = read_files(data_dir, "organisations", ["Name"])
    expected = []
    for file, record_no, record in read_records(files):
        raw_coordinates = record.get("Latitude"), record.get("Longitude")
        is_invalid = any(
            value is not None and parse_float(value) is None
            for value in raw_coordinates
        )
        row = (
            record.get("Name"),
            record.get("Postcode"),
            *map(parse_float, raw_coordinates),
            is_invalid,
        )
        expected.append((file["file_id"], record_no, file["folder"], *row))
    assert_same_rows(scan_organisation_files(spark, data_dir, out_dir), expected)
    assert_quarantined(spark, f"{out_dir}/rejected_organisation_files", files)
