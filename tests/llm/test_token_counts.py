from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.texts import documents, prose
from uptake_atlas.llm import transducer
from uptake_atlas.llm.token_counts import TOKENIZER_FILE, count_tokens, scan_counts

# Text fragments that exercise contractions, casing, Unicode composition, whitespace and special tokens.
PIECES = [
    *(
        "'",
        "'",
        "s",
        "S",
        "t",
        "re",
        "r",
        "v",
        "e",
        "l",
        "ll",
        "m",
        "d",
        "the",
        "ing",
        "aaaaaaaaa",
        "</w>",
    ),
    *("1", "٣", "#", "!!!", "İ", "Σ", "ß", "é", "é", "̸", "가", "😀", "中"),
    *(
        " ",
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\xa0",
        "​",
        "\x00",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def reference_token_counts(tokenizer_json, texts):
    return [
        len(tokens)
        for tokens in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("chunk_chars", [1, 5, 256])
def test_counts_match_reference_tokenizer_for_any_chunk_size(definition, chunk_chars):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += ["".join(map(chr, rng.choices(range(0xD800), k=30))) for _ in range(100)]
    texts += ["a" * 5001, "ab" * 1000, "'" * 1001, "-" * 2000]
    counts = scan_counts(transducer.Transducer(definition), texts, chunk_chars)
    assert counts.tolist() == reference_token_counts(definition, texts)


def test_counts_are_unchanged_after_state_cache_eviction(definition, monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_STATES", 10)
    fst = transducer.Transducer(definition)
    texts = [prose(random.Random(seed)) for seed in range(3)]
    assert [scan_counts(fst, [text])[0] for text in texts] == reference_token_counts(
        definition, texts
    )


def test_handles_edge_case_rows_long_texts_and_token_limit(spark, definition):
    rows = [
        (1, None),
        (2, ""),
        (None, "é <|endoftext|>"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 2048),
    ]
    rows += [(5, "a " * 2049), (6, prose(random.Random(1), 9000))]
    texts = [text or "" for _, text in rows]
    rows_with_counts = zip(rows, texts, reference_token_counts(definition, texts))
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, _), text, count in rows_with_counts
    ]
    assert_same_rows(count_tokens(documents(spark, rows)), expected)


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
