from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from uptake_atlas.operators.frames import (
    first_copies,
    one_hot_encode,
    replace_in_strings,
    union_by_name,
)
from uptake_atlas.operators.joins import salted_join, skew_join, suffix_shared_columns
from uptake_atlas.operators.ordering import (
    explode_integer_range,
    concat_in_order,
    with_position,
)


def test_dedup_treats_nulls_as_equal_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(3, "a", None), (1, "a", None), (2, "A", None)],
        "seq long, `a.b` string, c string",
    )
    deduped_df = first_copies(df, "seq")
    assert_same_rows(deduped_df, [(1, "a", None), (2, "A", None)])
    assert_same_rows(first_copies(deduped_df, "seq"), collect_rows(deduped_df))


def test_union_by_name_fills_missing_columns_with_null(spark):
    dfs = [
        spark.createDataFrame([(1, "x")], "a int, b string"),
        spark.createDataFrame([(True, 2)], "c boolean, a int"),
    ]
    assert_same_rows(union_by_name(dfs), [(1, "x", None), (2, None, True)])


def test_replace_applies_to_all_string_columns(spark):
    df = spark.createDataFrame([("x.y x.y", "xzy", 1)], "a string, `b.c` string, n int")
    assert_same_rows(replace_in_strings(df, "x.y", "-"), [("- -", "xzy", 1)])


def test_one_hot_columns_are_sorted_and_avoid_name_collisions(spark):
    encoded_df = one_hot_encode(
        spark.createDataFrame(
            [("b.",), ("B.",), ("name",), ("b.",), (None,)], "name string"
        ),
        "name",
    )
    assert encoded_df.columns == ["name", "B.", "b._", "name_"]
    assert_same_rows(
        encoded_df,
        [
            ("b.", 0, 1, 0),
            ("b.", 0, 1, 0),
            ("B.", 1, 0, 0),
            ("name", 0, 0, 1),
            (None, 0, 0, 0),
        ],
    )


def test_shared_non_key_columns_get_suffixes(spark):
    dfs = spark.createDataFrame(
        [], "id int, name string, own int"
    ), spark.createDataFrame([], "id int, name string")
    assert [df.columns for df in suffix_shared_columns(*dfs, "id")] == [
        ["id", "name_x", "own"],
        ["id", "name_y"],
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "full"])
def test_skew_join_matches_plain_join(spark, how):
    left = spark.range(12).selectExpr("id % 10 AS a", "nullif(id % 5, 4) AS key")
    right = spark.range(8).selectExpr("nullif(2 + id % 4, 5) AS key", "id AS b")
    assert_same_rows(
        skew_join(left, right, "key", how), collect_rows(left.join(right, "key", how))
    )


def test_skew_join_splits_hot_key_across_tasks_when_joined_to_its_own_aggregate(spark):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = skew_session.range(50_000, numPartitions=4).selectExpr(
        "if(id % 50 = 0, id, 0) AS key", "id"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key").select(
        "*", F.spark_partition_id().alias("task")
    )
    assert len({task for key, _, _, task in collect_rows(joined_df) if key == 0}) == 4


def test_salted_join_matches_plain_join(spark):
    left = spark.range(60).selectExpr(
        "if(id < 40, 0, nullif(id % 7, 6)) AS key", "id % 50 AS a"
    )
    right = spark.range(20).selectExpr("nullif(id % 5, 4) AS key", "id AS b")
    assert_same_rows(
        salted_join(left, right, ["key"], rows_per_salt=4),
        collect_rows(left.join(right, "key")),
    )


def test_positions_are_consecutive_across_partitions_of_a_skewed_group(
    spark, many_tasks
):
    values = random.Random(1).sample(range(10_000), 900)
    rows = [("hot" if value % 3 else f"cold {value % 2}", value) for value in values]
    expected = [
        (group, value, sum(g == group and v > value for g, v in rows))
        for group, value in rows
    ]
    df = spark.createDataFrame(rows, "group string, value int")
    assert_same_rows(with_position(df, [F.desc("value")], ["group"]), expected)


def test_concat_preserves_order_across_blocks(spark):
    rows = [
        (f"key {i % 2}", "ba"[i % 3 % 2], i - 20, str(i) * (i % 4)) for i in range(60)
    ]
    expected = [
        (key, "/".join(row[3] for row in sorted(rows) if row[0] == key))
        for key in ("key 0", "key 1")
    ]
    df = spark.createDataFrame(
        rows[::-1], "key string, section string, seq long, text string"
    )
    assert_same_rows(
        concat_in_order(df, "key", "section", "seq", "text", "/", block_size=7),
        expected,
    )
    assert_same_rows(
        concat_in_order(df, "key", "section", "seq", "text", "/", block_size=None),
        expected,
    )


def test_exploded_ranges_are_complete_across_blocks(spark):
    ranges_df = spark.createDataFrame(
        [("a", 2, 12), ("b", 5, 5), ("c", None, None)],
        "key string, low long, high long",
    )
    expected = [("a", value) for value in range(2, 13)] + [("b", 5)]
    assert_same_rows(
        explode_integer_range(ranges_df, "low", "high", "value", block_size=4), expected
    )
