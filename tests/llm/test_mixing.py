from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import documents
from uptake_atlas.llm.mixing import (
    MixTarget,
    build_mix_schedule,
    mix_sources,
    solve_exponent,
)

SIZES = np.array([100, 1000, 50_000])
SOURCES = np.array([3, 1, 1])
TOTAL_SIZE = int(SIZES @ SOURCES)


def expected_weights(exponent):
    return np.repeat(SIZES, SOURCES) ** exponent / (SIZES**exponent @ SOURCES)


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    weights = expected_weights(
        solve_exponent(
            SIZES, SOURCES, TOTAL_SIZE, MixTarget(entropy=0.8, max_epochs=1000)
        )
    )
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(5))
    weights = expected_weights(
        solve_exponent(SIZES, SOURCES, TOTAL_SIZE, MixTarget(entropy=0.8, max_epochs=4))
    )
    assert TOTAL_SIZE * weights[0] / SIZES[0] == pytest.approx(4)
    assert solve_exponent(SIZES, SOURCES, TOTAL_SIZE, MixTarget(entropy=0)) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        solve_exponent(SIZES, SOURCES, 5 * TOTAL_SIZE, MixTarget(max_epochs=4))


def test_each_source_fills_its_quota_with_full_epochs_and_one_partial_epoch(
    spark, many_tasks
):
    rng = random.Random(1)
    doc_counts = {"hot": 900, "warm": 90, None: 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    target = MixTarget(entropy=0.7, max_epochs=10, budget=30_000)
    schedule = build_mix_schedule(documents(spark, rows), target).collect()

    tokens = {
        source: sum(
            len(text.split()) for _, text, doc_source in rows if doc_source == source
        )
        for source in doc_counts
    }
    raw_weights = {
        source: total ** schedule[0].exponent for source, total in tokens.items()
    }
    for source in doc_counts:
        source_rows = sorted(
            (row for row in schedule if row.source == source),
            key=lambda row: row.token_offset,
        )
        *offsets, total = accumulate((row.n_tokens for row in source_rows), initial=0)
        assert [row.token_offset for row in source_rows] == offsets
        assert source_rows[0].weight == pytest.approx(
            raw_weights[source] / sum(raw_weights.values())
        )
        assert abs(total - 30_000 * source_rows[0].weight) <= 20.5
        repeats, full_epochs = (
            Counter(row.doc_id for row in source_rows),
            total // tokens[source],
        )
        assert {
            repeats[doc_id] for doc_id, _, doc_source in rows if doc_source == source
        } <= {full_epochs, full_epochs + 1}
        assert all(0 < row.position < 1 for row in source_rows)
    first_epoch, second_epoch = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert sorted(first_epoch) == sorted(
        second_epoch
    ) and first_epoch != second_epoch != sorted(second_epoch)
    assert_same_rows(
        build_mix_schedule(documents(spark, rows[::-1]).repartition(5), target),
        schedule,
    )


def test_handles_edge_case_rows_and_clashing_column_names(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (None, "one two", "a"),
        (3, long_text, "a"),
        (3, long_text, "a"),
        (3, "other", "a"),
    ]
    mixed_df = mix_sources(documents(spark, rows))
    assert len(set(mixed_df.columns)) == len(mixed_df.columns)
    expected = [
        (None, "one two", 2, 0, "mine"),
        (3, long_text, 200_000, 0, "mine"),
        (3, "other", 1, 0, "mine"),
    ]
    assert_same_rows(
        mixed_df.select("doc_id", "text", "n_tokens", "epoch", "key"), expected
    )


def test_accepts_token_counts_from_a_column(spark):
    docs = documents(spark, [(7, "x", "a"), (None, "y", "a")])
    assert collect_rows(
        build_mix_schedule(docs, tokens=F.col("doc_id")).select("doc_id", "n_tokens")
    ) == [(7, 7)]
