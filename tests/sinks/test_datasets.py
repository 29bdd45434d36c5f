from __future__ import annotations

import csv
import re
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, get_query_plan
from tests.planning import plans_written
from tests.stopping import list_paths, fail_before_commit
from uptake_atlas.sinks.datasets import (
    current_version,
    needs_rebuild,
    publish_csv,
    publish_table,
    read_published,
    select_published,
)
from uptake_atlas.sources.folders import fingerprint


def test_publish_replaces_rows_without_deleting_files(spark, out_dir):
    path = f"{out_dir} [draft]/numbers"
    publish_table(spark.range(5), path)
    paths_before = list_paths(path)
    publish_table(spark.range(7, 9), path)
    assert_same_rows(read_published(spark, path), [(7,), (8,)])
    assert paths_before < list_paths(path)


def test_read_ignores_uncommitted_version(spark, out_dir):
    path = f"{out_dir}/numbers"
    publish_table(spark.range(1), path)
    with fail_before_commit("numbers"):
        publish_table(spark.range(5), path)
    assert_same_rows(read_published(spark, path), [(0,)])
    assert_same_rows(publish_table(spark.range(2), path), [(0,), (1,)])


def test_read_before_publish_raises_file_not_found(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        read_published(spark, out_dir)


def test_needs_rebuild_when_source_files_change_unless_source_is_empty(
    spark, tmp_path, out_dir
):
    exports_dir = tmp_path / "exports"
    empty_source_dir = tmp_path / "empty"
    exports_dir.mkdir()
    empty_source_dir.mkdir()
    (exports_dir / "A.csv").write_text("Name")

    def is_stale(source_dir):
        return needs_rebuild(spark, out_dir, fingerprint(spark, str(source_dir)))

    assert is_stale(exports_dir)
    publish_table(
        spark.range(1), out_dir, built_from=fingerprint(spark, str(exports_dir))
    )
    assert not is_stale(exports_dir) and not is_stale(empty_source_dir)
    (exports_dir / "B.csv").write_text("Name")
    assert is_stale(exports_dir)


def test_select_published_prunes_to_one_bucket_partition(spark, out_dir):
    names = ["Ash", "ash", "Ash ", 'St. Ann\'s "(East)"', None]
    rows = [(name, copy) for name in names for copy in range(2)]
    publish_table(
        spark.createDataFrame(rows, "name string, copy int"), out_dir, selector=["name"]
    )
    for name in [*names[:-1], "unknown"]:
        assert_same_rows(
            select_published(spark, out_dir, name),
            [row for row in rows if row[0] == name],
        )
    plan = get_query_plan(select_published(spark, out_dir, "Ash"))
    assert re.search(
        r"PartitionFilters: .*selector_bucket#\d+ = \d.*\n.*EqualTo\(name,Ash\)", plan
    )


def test_bucketed_publish_does_not_shuffle(spark, out_dir):
    with plans_written(forbidden="Exchange"):
        publish_table(
            spark.range(30).selectExpr("string(id % 10) AS name", "id"),
            out_dir,
            selector=["name"],
        )
    assert_same_rows(
        select_published(spark, out_dir, "7"), [("7", 7), ("7", 17), ("7", 27)]
    )


def test_csv_round_trips_special_characters_in_spark_and_python(spark, out_dir):
    values = [
        "a\r\nb",
        "a\rb",
        "\n",
        "",
        " x ",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#x",
        ",",
        "NA",
        "😀",
        "long " * 5000,
        None,
    ]
    rows = [(value, value) for value in values]
    assert_same_rows(
        publish_csv(spark.createDataFrame(rows, "first string, last string"), out_dir),
        rows,
    )
    records = []
    for part_file in Path(current_version(spark, out_dir).path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (record["first"], record["last"]) for record in csv.DictReader(csv_file)
            ]
    assert sorted(records) == sorted((value or "", value or "") for value in values)
