"""Exact token counts without materialising the tokens.

Texts are split into fixed-length chunks, regardless of word boundaries. The compiled tokenizer processes all chunks
in parallel, producing for each a map from entry state to exit state and token count. A parallel scan then composes
the maps of each text, so one very long text parallelises as well as many short ones. No shuffle is required.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake_atlas.llm.arrays import to_code_points
from uptake_atlas.llm.corpus import Columns, map_texts, text_or_empty
from uptake_atlas.llm.transducer import (
    START_STATE,
    Transducer,
    validate_tokenizer_definition,
)

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CHUNK_CHARS = 256

_LOOKBACK_LENGTH = 16
_BLOCK_BYTES = 1 << 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag for each row.

    Counts match the ``tokenizers`` library without added tokens; a special token in the text counts as one token.
    Null and empty texts have zero tokens. The tokenizer file is read on the driver, by default from ``TOKENIZER_DIR``.

    Null and duplicate ids pass through unchanged. Long texts are not truncated, other columns are ignored, and an
    empty input returns no rows.
    """
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def count_batch(texts: list[str]) -> Columns:
        # Workers reuse a broadcast value across tasks, so caching the transducer there keeps its compiled transitions.
        if "machine" not in broadcast.value:
            broadcast.value["machine"] = Transducer(broadcast.value["definition"])
        return {"n_tokens": scan_counts(broadcast.value["machine"], texts)}

    text = text_or_empty()
    texts_df = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return map_texts(texts_df, count_batch, "n_tokens long", _BLOCK_BYTES).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def scan_counts(
    transducer: Transducer, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Return the token count of each text, using a parallel scan over its chunks."""
    transducer.bound_memory()
    prepared = map(transducer.prepare, texts)
    code_points, offsets = to_code_points(
        [text + " " * (-(len(text) + 1) % chunk_chars) for text in prepared]
    )
    chunks = code_points.reshape(-1, chunk_chars)
    chunk_offsets = offsets // chunk_chars
    entry_keys, exit_keys, counts = _build_state_maps(transducer, chunks, chunk_offsets)

    # Pointer jumping: each step composes every entry's map with its successor's, doubling the chunks it spans.
    end = len(entry_keys)
    next_idx = np.append(
        np.where(
            np.isin(exit_keys >> 32, chunk_offsets),
            end,
            np.searchsorted(entry_keys, exit_keys),
        ),
        end,
    )
    counts = np.append(counts, 0)
    while (next_idx != end).any():
        counts = counts + counts[next_idx]
        next_idx = next_idx[next_idx]
    return counts[np.searchsorted(entry_keys, chunk_offsets[:-1] << 32 | START_STATE)]


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, chunk_offsets: np.ndarray
) -> np.ndarray:
    """Return sorted entry keys (``chunk << 32 | state``), each with the next chunk's entry key and a token count.

    A map only needs the chunk's reachable entry states. One is predicted from the tail of the previous chunk, almost
    always correctly, and exit states missing from the next chunk's map are added until none remain.
    """
    predicted, _ = transducer.run(
        np.full(len(chunks), START_STATE),
        np.roll(chunks[:, -_LOOKBACK_LENGTH:], 1, axis=0),
    )
    predicted[chunk_offsets[:-1]] = START_STATE
    pending_keys = np.arange(len(chunks)) << 32 | predicted
    state_maps = np.empty((3, 0), np.int64)
    while len(pending_keys):
        states, counts = transducer.run(
            pending_keys & 0xFFFFFFFF, chunks[pending_keys >> 32]
        )
        exit_keys = ((pending_keys >> 32) + 1) << 32 | states
        state_maps = np.hstack((state_maps, (pending_keys, exit_keys, counts)))
        pending_keys = np.setdiff1d(
            exit_keys[~np.isin(exit_keys >> 32, chunk_offsets)], state_maps[0]
        )
    return state_maps[:, np.argsort(state_maps[0])]
