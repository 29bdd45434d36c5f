from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    WORDS,
    documents,
    prose,
    random_sentence,
    with_clashing_columns,
)
from uptake_atlas.llm.decontamination import (
    contamination_report,
    find_leaks,
    split_items,
    remove_contaminated,
)
from uptake_atlas.llm.wand import BlockMaxIndex

# Synthetic benchmark items; the first is longer than one passage.
ITEMS = [
    (
        i,
        random_sentence(random.Random(i), 25 if i else 150),
        random_sentence(random.Random(-i - 99)),
    )
    for i in range(30)
]
EDGE_CASE_ITEMS = [
    (30, "What is 17 plus 25?", "42"),
    (31, None, None),
    (None, "zig zag zog zug", None),
    ITEMS[1],
]


@pytest.fixture(scope="module")
def items(spark):
    df = spark.createDataFrame(
        ITEMS + EDGE_CASE_ITEMS, "item_id long, question string, answer string"
    )
    return with_clashing_columns(df)


@pytest.mark.parametrize(("entries", "block"), [(1, 8), (50, 4), (900, 2), (900, 8)])
@pytest.mark.parametrize("threshold", [0.3, 1.5, 3.0])
def test_block_max_index_returns_all_entries_meeting_threshold(
    entries, block, threshold
):
    rng = np.random.default_rng(entries)
    impacts = rng.random((80, entries)) * (
        rng.random((80, entries)) < np.geomspace(0.01, 1, 80)[:, None]
    )
    query_terms = rng.random((60, 80)) < np.linspace(0, 0.3, 60)[:, None]
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block)
    query_ids, entry_ids, scores = index.search(*np.nonzero(query_terms), threshold)
    assert (
        sorted(map(list, zip(query_ids, entry_ids)))
        == np.argwhere(query_terms @ impacts >= threshold).tolist()
    )
    assert scores == pytest.approx((query_terms @ impacts)[query_ids, entry_ids])


def test_detects_modified_copies_without_false_positives(spark, items):
    rng = random.Random(1)

    def pad_with_prose(text):
        return f"{prose(rng)} {text} {prose(rng)}"

    def get_item_words(item_id):
        return " ".join(ITEMS[item_id][1:]).split()

    cases = [
        (1, pad_with_prose(" ".join(get_item_words(0))), [0]),
        (2, pad_with_prose(",\n".join(get_item_words(1)).upper()), [1]),
        (
            3,
            pad_with_prose(
                " ".join(
                    "changed" if i % 9 == 8 else word
                    for i, word in enumerate(get_item_words(2))
                )
            ),
            [2],
        ),
        (
            4,
            pad_with_prose(ITEMS[3][1]) + pad_with_prose(" ".join(get_item_words(4))),
            [3, 4],
        ),
        (5, f"{prose(rng, 8000)} {' '.join(get_item_words(5))}", [5]),
        (None, "Q: what is 17 plus 25\nA: 42", [30]),
        (6, pad_with_prose(" ".join(sorted(get_item_words(6)))), []),
        (7, "The answer is 42, or 17, or 25.", []),
        *[(8, " ".join(get_item_words(7)), [7])] * 2,
        (8, prose(rng), []),
        (9, None, []),
        (10, "", []),
    ]
    docs = documents(spark, [case[:2] for case in cases] + [(11, "Zig zag zog zug!")])
    report_df = contamination_report(docs, items).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert_same_rows(
        report_df,
        [(doc_id, bool(item_ids), item_ids) for doc_id, _, item_ids in cases]
        + [(11, True, [])],
    )
    clean_df = remove_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [case[:2] for case in cases if not case[2]]
    )


def is_obvious_leak(question, answer, doc_words):
    def count_overlap(words, n):
        doc_ngrams = {
            tuple(doc_words[i : i + n]) for i in range(len(doc_words) - n + 1)
        }
        starts = [
            i
            for i in range(len(words) - n + 1)
            if tuple(words[i : i + n]) in doc_ngrams
        ]
        return len({start + offset for start in starts for offset in range(n)})

    overlaps = [
        (count_overlap(part, min(4, len(part))), len(part))
        for part in (question, answer)
        if part
    ]
    n_copied = sum(count for count, size in overlaps if count >= size / 2)
    return (
        n_copied >= min(10, len(question + answer) / 2)
        or count_overlap(question + answer, 13) > 0
    )


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(1)
    # Synthetic items whose questions use a few common words, so they have low term weights relative to their answers.
    sizes = [
        (10, 40),
        (11, 60),
        (14, 30),
        (40, 10),
        (120, 50),
        (9, 1),
        (3, 3),
        (2, 0),
        (5, 4),
        (2, 12),
        (20, 20),
    ] * 2
    qa_pairs = [
        (rng.choices(WORDS[:25], k=q_len), rng.choices(WORDS[25:500], k=a_len))
        for q_len, a_len in sizes
    ]

    def pad_with_noise(*chunks):
        return [
            word
            for chunk in (*chunks, [])
            for word in rng.choices(WORDS[500:], k=rng.randint(0, 200)) + chunk
        ]

    texts = []
    for question, answer in qa_pairs:
        fragments = [question[i : i + 4] for i in range(0, len(question), 5)]
        texts += [
            pad_with_noise(question),
            pad_with_noise(answer),
            pad_with_noise(question + answer),
            pad_with_noise(*fragments),
        ]
        texts += [
            pad_with_noise(question[:12]),
            pad_with_noise(question[:13]),
            pad_with_noise(question[-7:] + answer[:6]),
        ]
    rows = [
        (i, " ".join(question), " ".join(answer))
        for i, (question, answer) in enumerate(qa_pairs)
    ]
    benchmark_df = spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    )
    leaks_df = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    all_pairs = product(enumerate(texts), enumerate(qa_pairs))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, qa_pair) in all_pairs
        if is_obvious_leak(*qa_pair, text)
    ]
    assert_same_rows(leaks_df.select("row_key.doc_id", "item_id"), expected)


def test_leak_scores_and_spans_are_independent_of_index_sharding(spark, items):
    (_, question, answer), (_, other_question, _) = ITEMS[8:10]
    docs = documents(
        spark, [(1, f"😀 see: {question} {answer} bye"), (2, other_question)]
    )
    unsharded, sharded = (
        sorted(collect_rows(find_leaks(docs, items, index_words=size).drop("row_key")))
        for size in (1_000_000, 800)
    )
    assert unsharded == sharded
    assert unsharded[0] == (8, 1.0, 1.0, 1.0, 7, 7 + len(question) + len(answer))
    assert unsharded[1][2:] == (1.0, 0.0, 0, len(other_question) - 1)


def test_shards_are_built_and_loaded_without_collecting_items(
    spark, items, monkeypatch
):
    collected_dtypes = set()

    def spy_on(collect):
        def wrapper(df):
            collected_dtypes.update(dtype for _, dtype in df.dtypes)
            return collect(df)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas"):
            patch.setattr(type(items), name, spy_on(getattr(type(items), name)))
        leaks_df = find_leaks(
            documents(spark, [item[:2] for item in ITEMS]), items, index_words=800
        )
    assert collected_dtypes <= {"bigint", "string"}
    assert_same_rows(
        leaks_df.select("row_key.doc_id", "item_id"),
        [(item_id, item_id) for item_id, _, _ in ITEMS],
    )


def test_tasks_load_shards_from_unmounted_storage(spark, items, monkeypatch):
    monkeypatch.setattr(
        "uptake_atlas.llm.decontamination._mounted_path", lambda uri: None
    )
    leaks_df = find_leaks(
        documents(spark, [item[:2] for item in ITEMS]), items, index_words=800
    )
    assert_same_rows(
        leaks_df.select("row_key.doc_id", "item_id"),
        [(item_id, item_id) for item_id, _, _ in ITEMS],
    )


def test_empty_benchmark_flags_no_documents(spark, items):
    assert_same_rows(
        contamination_report(documents(spark, [(1, "text")]), items.limit(0)),
        [(1, False, [], 0.0, 0.0)],
    )


def test_split_items_uses_last_of_multiple_sentences_as_answer(spark):
    rows = [(1, "So. Why?\nBecause. "), (2, "Only one."), (3, None)]
    benchmark_df = spark.createDataFrame(rows, "item_id int, text string")
    assert_same_rows(
        split_items(benchmark_df),
        [(1, "So. Why?", "\nBecause. "), (2, "Only one.", ""), (3, "", "")],
    )
