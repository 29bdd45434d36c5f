from __future__ import annotations

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    edit_distance,
    mistyped,
    random_sentence,
)
from uptake_atlas.llm.edit_distance import (
    bigram_parity_signature,
    passes_parity_filter,
    within_edit_distance,
)
from uptake_atlas.llm.line_dedup import dedupe_lines, remove_duplicate_lines
from uptake_atlas.workspace import materialise


def brute_force_line_dedup(texts, max_edits, min_chars):
    def is_duplicate(line, seen_line):
        edit_limit = max_edits if min(len(line), len(seen_line)) >= min_chars else 0
        return (
            abs(len(line) - len(seen_line)) <= edit_limit
            and edit_distance(line, seen_line) <= edit_limit
        )

    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_index, line in enumerate(lines):
            if line.strip(" \t\r"):
                removed += [line_index] * any(
                    is_duplicate(line, seen_line) for seen_line in seen
                )
                seen.add(line)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed), removed


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_banded_edit_distance_and_parity_filter_agree_with_reference(spark, max_edits):
    rng = random.Random(max_edits)
    base_texts = [
        "".join(rng.choices("ab😀", k=rng.randint(0, 30))) for _ in range(1500)
    ]
    pairs = [
        sorted((text, mistyped(rng, text, rng.randint(0, 2 * max_edits + 1))), key=len)
        for text in base_texts
    ]
    a, b = F.col("a"), F.col("b")
    passes_filter = passes_parity_filter(
        bigram_parity_signature(a),
        bigram_parity_signature(b),
        F.length(b) - F.length(a),
        max_edits,
    )
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        a, b, within_edit_distance(a, b, max_edits), passes_filter
    )
    rows = collect_rows(result_df)
    for shorter, longer, is_match, is_candidate in rows:
        assert is_match == (edit_distance(shorter, longer) <= max_edits), (
            shorter,
            longer,
        )
        assert is_candidate or not is_match
    assert max_edits > 2 or not all(is_candidate for *_, is_candidate in rows)


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "crowd"), [(2, 20, 200), (2, 3, 1), (3, 4, 4), (0, 1, 1)]
)
def test_removed_lines_match_brute_force(
    spark, monkeypatch, max_edits, min_chars, crowd
):
    monkeypatch.setattr("uptake_atlas.llm.line_dedup.CROWD_LINES", crowd)
    rng = random.Random(max_edits)
    # These lengths cover the boundaries where the segment width changes and the minimum length for fuzzy matching.
    base_lines = [
        "".join(rng.choices("abé ", k=length))
        for length in (0, 3, 5, 19, 21, 24, 47, 54, 64, 72, 96)
    ]
    lines = [
        [mistyped(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(5)]
        for _ in range(50)
    ]
    texts = list(map("\n".join, lines))
    deduped_df = dedupe_lines(documents(spark, enumerate(texts)), max_edits, min_chars)
    assert_same_rows(deduped_df, brute_force_line_dedup(texts, max_edits, min_chars))


def test_many_templated_lines_avoid_pairwise_comparison(spark):
    # Synthetic footers. Each counter differs from an earlier one by one digit; no two hashes are near-duplicates.
    hashes = (hashlib.md5(b"%d" % i).hexdigest()[:14] for i in range(60_000))
    texts = [
        f"Served by {digest}, with our thanks for your patience" for digest in hashes
    ]
    texts += [f"You are visitor number {i:04} to this site" for i in range(10_000)]
    docs = materialise(documents(spark, enumerate(texts)))
    start = time.monotonic()
    assert_same_rows(
        dedupe_lines(docs).groupBy("removed_lines").count(),
        [([], 60_001), ([0], 9_999)],
    )
    # Comparing billions of pairs would far exceed this time limit.
    assert time.monotonic() - start < 300


def test_handles_edge_case_rows_and_long_texts(spark):
    long_line = random_sentence(random.Random(1), 30_000)
    repeated_lines = "\n".join(["again"] * 20_000)
    rows = [
        (None, "one\nown"),
        (2, "one\n\n \ntwo"),
        (2, "one\n\n \ntwo"),
        (3, None),
        (4, ""),
        (5, "two\n\n"),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (6, long_line),
            (7, f"x{long_line}y\nrest"),
            (8, f"xx{long_line[1:-1]}yy"),
            (9, repeated_lines),
        ],
    )
    deduped_df = remove_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, "own"), *rows[1:5], (6, long_line), (7, "rest"), (9, "again")]
    assert_same_rows(
        deduped_df,
        [(*row, None, *["mine"] * len(CLASHING_COLUMNS)) for row in expected],
    )


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="max_edits"):
        dedupe_lines(documents(spark, []), max_edits=4, min_chars=4)
