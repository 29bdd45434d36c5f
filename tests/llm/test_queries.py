"""Test the operators with their production settings on sample and empty tables."""

from __future__ import annotations

import zlib
from functools import partial

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.folders import write_corpus
from tests.planning import plans_written
from tests.tables import read_table_rows
from uptake_atlas.llm import queries
from uptake_atlas.llm.__main__ import main
from uptake_atlas.session import run_concurrently
from uptake_atlas.sqlspec import build_sql
from uptake_atlas.workspace import materialise

CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 3, 1),
    (queries.quality_scores, "quality", 5, 0),
]


@pytest.mark.parametrize(
    "query", [queries.jaccard_join, queries.line_dedup, queries.formatted_chats]
)
def test_results_match_reference_sql(spark, larger_dir, query):
    assert_matches_sql(query(spark, larger_dir), larger_dir, build_sql(query.__name__))


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_classifiers_meet_minimum_recall_on_held_out_documents(
    spark, largest_dir, query, label, folds, fold
):
    scores = {
        row["doc_id"]: row for row in query(spark, largest_dir).toArrow().to_pylist()
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, row in scores.items()
    )
    held_out_rows = [
        row
        for row in read_table_rows(largest_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for true_label, min_recall in ((0, 0.98), (1, 0.8)):
        predictions = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out_rows
            if row[label] == true_label
        ]
        assert predictions.count(true_label) >= min_recall * len(predictions)


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    doc_rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    label_rows = [
        (row["doc_id"], row[label]) for row in read_table_rows(sample_dir, "labels")
    ]
    flipped_labels = [
        (doc_id, *[value ^ (zlib.crc32(b"%d" % doc_id) % folds == fold)] * 2)
        for doc_id, value in label_rows
    ]
    altered_dir = write_corpus(tmp_path, documents=doc_rows, labels=flipped_labels)
    assert_same_rows(query(spark, altered_dir), collect_rows(query(spark, sample_dir)))


@pytest.mark.parametrize("query", [queries.line_dedup, queries.licence_scan])
def test_no_python_runs_on_the_executors(spark, sample_dir, query):
    with plans_written() as plans:
        materialise(query(spark, sample_dir))
    assert plans and not [
        plan
        for plan in plans
        if any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
    ]


def test_empty_tables_return_empty_results(spark, tmp_path):
    empty_dir = write_corpus(tmp_path)
    results = run_concurrently(
        spark, *(partial(job, spark, empty_dir) for job in queries.JOBS)
    )
    assert [collect_rows(result) for result in results] == [[]] * len(queries.JOBS)


def test_cli_writes_result_and_prints_its_path(spark, sample_dir, out_dir, capsys):
    main(["token_counts", sample_dir, out_dir])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(
        read_table_rows(sample_dir, "documents")
    )
