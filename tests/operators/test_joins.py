from __future__ import annotations

from tests.comparing import assert_same_rows
from uptake_atlas.operators.joins import without_rare_copies


def test_drops_only_exact_duplicates_despite_hash_collisions(spark):
    # Nulls do not affect the hash, so the first two rows collide.
    expected = [(1, "x", None), (2, None, "x"), (3, None, None), (4, "y", "z")]
    df = spark.createDataFrame(
        [(5, "x", None), *expected, (3, None, None)], "seq int, a string, `b.c` string"
    )
    assert_same_rows(without_rare_copies(df, "seq"), expected)
