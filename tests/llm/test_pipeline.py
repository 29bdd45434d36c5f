from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.folders import write_corpus
from tests.llm.texts import WORDS, prose, random_sentence, with_clashing_columns
from uptake_atlas.llm.queries import read_corpus_table
from uptake_atlas.workspace import materialise

FOOTER = "Subscribe to our newsletter, issue {}."


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus with a test case for each stage (IDs from 100) and edge-case rows (IDs from 200)."""
    rng = random.Random(1)
    benchmark_text = f"{random_sentence(rng, 25)} {random_sentence(rng)}"
    texts = {doc_id: f"{prose(rng)}\n{FOOTER.format(doc_id)}" for doc_id in range(40)}
    texts |= {
        doc_id: "!! ".join(rng.choices(WORDS, k=60)).upper()
        for doc_id in (*range(40, 60), 100)
    }
    # The near-duplicate (102) is rewrapped so that line deduplication does not match any of its lines.
    texts |= {
        101: texts[1],
        102: texts[2].replace("\n", " "),
        103: f"{prose(rng)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "hot" if doc_id % 4 else None) for doc_id, text in texts.items()
    ]
    rows += [
        rows[3],
        (200, None, "hot"),
        (201, "", "hot"),
        (202, prose(rng, 3000), "long"),
        (None, prose(rng), "hot"),
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(60)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )


def test_each_stage_removes_only_the_expected_documents(spark, planted):
    docs = with_clashing_columns(read_corpus_table(spark, planted, "documents"))
    expected_removals = {
        "quality": [*range(40, 60), 100],
        "line_dedup": [101],
        "near_duplicates": [3, 102],
        "decontamination": [103],
    }
    remaining_ids = [doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialise(stage(spark, docs, planted))
        for doc_id in expected_removals.pop(name):
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(
            str(doc_id) for (doc_id,) in collect_rows(filtered_df.select("doc_id"))
        ) == sorted(map(str, remaining_ids)), name
        docs = filtered_df
    assert collect_rows(docs.filter("text LIKE '%newsletter%'").select("doc_id")) == [
        (0,)
    ]
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    mixed_rows = (
        mix_stage(spark, docs, planted).select("doc_id", "text", "epoch").collect()
    )
    assert {(row.doc_id, row.text) for row in mixed_rows} <= set(
        collect_rows(docs.select("doc_id", "text"))
    )
    assert max(row.epoch for row in mixed_rows) == 3


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert {"doc_id", "text", "source", "position"} <= set(
        mixed_df.columns
    ) and mixed_df.isEmpty()
