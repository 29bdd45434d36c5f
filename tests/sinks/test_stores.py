from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_query_plan
from tests.planning import plans_written
from tests.stopping import fail_before_commit
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sinks.stores import MergedTable, PartStore
from uptake_atlas.sinks.versions import find_obsolete_folders

SCHEMA = "key string, value bigint"


def test_replace_overwrites_only_given_partitions(spark, out_dir):
    store = PartStore(spark, out_dir, SCHEMA, part=["key"])
    assert store.rows().isEmpty()
    initial_df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], SCHEMA)
    store.replace(initial_df.select("key"), initial_df)
    written_df = store.replace(
        spark.createDataFrame([("a",), ("c",)], "key string"),
        spark.createDataFrame([("a", 5)], SCHEMA),
    )
    assert_same_rows(written_df, [("a", 5)])
    assert_same_rows(store.rows(), [("a", 5), ("b", 3)])
    assert_same_rows(store.ledger(), [("a", 1), ("b", 0)])
    assert_same_rows(store.rows(as_of=0), initial_df.collect())


def test_ledger_lookup_applies_only_to_older_versions(spark, out_dir):
    store = PartStore(spark, out_dir, SCHEMA, part=["key"])
    initial_df = spark.createDataFrame([(None, 1), ("a", 2), ("a", 2)], SCHEMA)
    store.replace(initial_df.select("key"), initial_df)
    assert "/ledger" not in get_query_plan(store.rows())
    assert_same_rows(store.rows(), initial_df.collect())

    partitions_df = spark.createDataFrame([("a",), ("a",), ("empty",)], "key string")
    with plans_written(forbidden="/rows"):
        store.replace(
            partitions_df,
            spark.createDataFrame([("a", None)] * 2, SCHEMA),
            entered=partitions_df,
            all_entered=True,
        )
    assert_same_rows(store.rows(), [(None, 1), ("a", None), ("a", None)])
    assert_same_rows(store.ledger(), [(None, 0), ("a", 1), ("empty", 1)])


def test_upsert_keeps_latest_row_per_key_and_ignores_replayed_batches(spark, out_dir):
    table = MergedTable(spark, out_dir, SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), 0)
    table.upsert(spark.createDataFrame([("a", None)], SCHEMA), 1)
    table.upsert(spark.createDataFrame([("b", 9)], SCHEMA), 1)
    assert_same_rows(table.rows(), [("a", None), ("b", 2)])
    assert_same_rows(table.rows(as_of=0), [("a", 1), ("b", 2)])


def test_compaction_preserves_sums_and_deletes_and_limits_versions_read(spark, out_dir):
    total = F.sum("value").alias("value")
    keep_condition = F.col("value") > 0
    table = MergedTable(
        spark,
        out_dir,
        SCHEMA,
        ["key"],
        [total],
        keep_condition,
        batches_per_compaction=2,
    )
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("b", -1), ("c", 1)],
        [("c", -1)],
        [("b", 5)],
        [("a", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert_same_rows(table.rows(), [("a", 4), ("b", 5)])
    assert_same_rows(table.rows(as_of=3), [("a", 3)])
    assert len({path.rsplit("/", 1)[0] for path in table.rows().inputFiles()}) == 2


def test_obsolete_folders_exclude_dependencies_of_recent_versions(spark, out_dir):
    store = PartStore(spark, f"{out_dir}/job/parts", SCHEMA, part=["key"])
    for version, key in enumerate("abbbb"):
        df = spark.createDataFrame([(key, version)], SCHEMA)
        store.replace(df.select("key"), df)
        publish_table(df, f"{out_dir}/whole")
    with fail_before_commit("whole"):
        publish_table(spark.range(1), f"{out_dir}/whole")

    obsolete_paths = [Path(path) for path in find_obsolete_folders(spark, out_dir)]
    obsolete_versions = sorted(
        (path.parent.name, int(path.name[1:11])) for path in obsolete_paths
    )
    assert obsolete_versions == [
        ("parts", 1),
        ("parts", 2),
        ("whole", 0),
        ("whole", 1),
        ("whole", 2),
    ]
