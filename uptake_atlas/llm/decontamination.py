"""Detect training documents that are contaminated with benchmark items.

Questions and answers are split into short segments and indexed with BM25, and every passage of every document is run
as a query. Passages overlap so that a copied segment is fully contained in one of them. Candidates are verified by the
word n-grams that the document shares with the item's question and answer. A single shared n-gram scores high enough
to retrieve its segment, so retrieval never misses a match that verification would accept. No text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake_atlas.llm.arrays import (
    TokenizedTexts,
    to_code_points,
    distinct,
    hash_ngrams,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_starts,
    translate,
)
from uptake_atlas.llm.corpus import (
    Columns,
    WorkerCachedModel,
    pack_keyed_rows,
    select_keyed_texts,
    map_texts,
    text_udf,
)
from uptake_atlas.llm.wand import BlockMaxIndex
from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.workspace import materialise

SEGMENT_WORDS = 32
INDEX_WORDS = 500_000

# Standard BM25 constants for term saturation and length normalisation.
_K1, _B = 1.2, 0.75
_BLOCK_BYTES = 1 << 17
_LEAK_FIELDS = {
    "item": "long",
    "bm25": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "start": "long",
    "end": "long",
}


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a document contains a benchmark item.

    The overlap of a part (question or answer) is the fraction of its words covered by n-grams of length ``run_words``
    that also occur in the document. The parts that reach ``min_overlap`` must together match ``min_words`` words, or
    ``min_overlap`` of the item's words if that is fewer, so a common answer alone does not flag a document. A
    contiguous match of ``long_run_words`` words of the item is a leak regardless of overlap.

    A part shorter than one n-gram must match in full. If it is too short to be a leak on its own, it counts only when
    it occurs near the other part.
    """

    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    long_run_words: int = 13

    @property
    def segment_words(self) -> int:
        """Segment length in words. Segments overlap by half and are long enough that every n-gram fits in one."""
        return max(SEGMENT_WORDS, 2 * self.run_words)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``(item_id, text)`` into ``(item_id, question, answer)``.

    If the text has several sentences, the last one is the answer.
    """
    text = F.coalesce("text", F.lit(""))
    leading_sentences = F.regexp_extract(text, r"(?s)^(.*[.!?])\s+\S", 1)
    question = F.when(leading_sentences == "", text).otherwise(leading_sentences)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Return one row per document (``row_key``) and leaked ``item_id``, with the match scores and text span.

    ``items`` has ``item_id``, ``question`` and ``answer``. Words are case-insensitive alphanumeric tokens. A part that
    is null or has no words gets a null overlap, an item with no words never matches, and duplicate rows count once.
    ``start`` and ``end`` are code point offsets spanning the first to the last shared n-gram.

    Items are indexed in shards of about ``index_words`` words to bound task memory. Shards are built on the executors,
    and each costs one pass over the documents. BM25 statistics are computed over all items.
    """
    if not 0 < rule.min_overlap <= 1 or min(rule.run_words, rule.min_words) < 1:
        raise ValueError(
            "Shares must be above 0 and at most 1, and numbers of words at least 1."
        )
    if rule.long_run_words < 2 * rule.run_words - 1:
        raise ValueError(
            "A long run needs 2 * run_words - 1 words, to hold a run of the question or of the answer."
        )
    tokenize_udf = text_udf(_word_hash_lists, "array<long>")
    part_cols = [
        tokenize_udf(F.coalesce(F.col(part).cast("string"), F.lit(""))).alias(part)
        for part in ("question", "answer")
    ]
    tokenized = items.select("item_id", *part_cols).distinct()
    tokenized = tokenized.selectExpr(
        "item_id",
        "size(question) AS question_words",
        "concat(question, answer) AS words",
    )
    keyed_items = materialise(
        tokenized.withColumn("item", F.monotonically_increasing_id())
    ).where("size(words) > 0")

    part_arrays = F.expr(
        "array(slice(words, 1, question_words), slice(words, question_words + 1, size(words)))"
    )
    item_parts = keyed_items.select(
        "item", F.explode(part_arrays).alias("words")
    ).where("size(words) > 0")
    last_start = F.greatest(F.size("words") - rule.segment_words, F.lit(0))
    stride = rule.segment_words // 2
    starts = F.sequence(F.lit(0), last_start + (stride - 1), F.lit(stride))
    segment_arrays = F.transform(
        starts,
        lambda start: F.slice(
            "words", F.least(start, last_start) + 1, rule.segment_words
        ),
    )
    segments = item_parts.select("item", F.explode(segment_arrays).alias("words"))
    n_segments, total_words = segments.agg(F.count("*"), F.sum(F.size("words"))).first()
    terms = segments.select("item", F.explode(F.array_distinct("words")).alias("term"))
    idf = terms.groupBy("term").agg(
        F.log1p((n_segments + 0.5 - F.count("*")) / (F.count("*") + 0.5)).alias("idf")
    )

    shard = F.pmod(
        F.xxhash64("item"), F.lit(-(-(total_words or 1) // index_words))
    ).alias("shard")
    index_rows = keyed_items.select(
        shard, F.struct("item", "question_words", "words").alias("held")
    )
    weights = terms.select(shard, "term").distinct().join(idf, "term")
    for extra_rows in (
        segments.select(shard, F.struct("item", "words").alias("segment")),
        weights.select("shard", F.struct("term", "idf").alias("weight")),
    ):
        index_rows = index_rows.unionByName(extra_rows, allowMissingColumns=True)
    build_index = partial(
        _serialise_index, total_words / n_segments if n_segments else 0.0, rule
    )
    shards = materialise(
        index_rows.groupBy("shard").applyInArrow(
            lambda table: build_index(table), "shard long, packed binary"
        )
    )

    texts = select_keyed_texts(docs)
    null_cols = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in _LEAK_FIELDS.items()
    )
    shard_leaks = [texts.limit(0).select("row_key", *null_cols)]
    schema = ", ".join(map(" ".join, _LEAK_FIELDS.items()))
    for index in _load_shard_indexes(shards):
        shard_leaks.append(
            materialise(
                map_texts(
                    texts, partial(_find_block_leaks, index, rule), schema, _BLOCK_BYTES
                ).distinct()
            )
        )
    leaks = union_by_name(shard_leaks).join(
        keyed_items.select("item", "item_id"), "item"
    )
    return leaks.select("row_key", "item_id", *_LEAK_FIELDS).drop("item")


def contamination_report(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and maximum overlaps (0 if none).

    Duplicate rows are all reported, and null or empty text is never contaminated. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    overlap_cols = ("question_overlap", "answer_overlap")
    max_overlaps = (F.max(name).alias(name) for name in overlap_cols)
    leaks_by_doc = (
        find_leaks(docs, items, rule)
        .groupBy("row_key")
        .agg(F.collect_set("item_id").alias("item_ids"), *max_overlaps)
    )
    report = (
        select_keyed_texts(docs)
        .select("row_key")
        .join(materialise(leaks_by_doc), "row_key", "left")
        .fillna(0, overlap_cols)
    )
    item_ids = F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids")
    return report.select(
        "row_key.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        item_ids,
        *overlap_cols,
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``."""
    contaminated_keys = materialise(
        find_leaks(docs, items, rule).select("row_key").distinct()
    )
    return (
        pack_keyed_rows(docs)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )


class _ItemIndex:
    """One shard of items: their words and a BM25 index, scaled so each segment's lowest-scoring n-gram scores 1."""

    def __init__(
        self,
        items: pa.Table,
        segments: pa.Table,
        weights: pa.Table,
        mean_length: float,
        rule: LeakRule,
    ) -> None:
        sorted_items = items.sort_by("item")
        self.items = sorted_items["item"].to_numpy()
        self.question_words = sorted_items["question_words"].to_numpy()
        word_lists = sorted_items["words"].combine_chunks()
        self.words = word_lists.flatten().to_numpy().view(np.uint64)
        self.offsets = lengths_to_offsets(word_lists.value_lengths())

        self.terms = pd.Index(weights["term"].to_numpy())
        self.item_of_segment = np.searchsorted(self.items, segments["item"].to_numpy())
        word_lists = segments["words"].combine_chunks()
        lengths = word_lists.value_lengths().to_numpy()
        words = word_lists.flatten().to_numpy()
        postings = owners(lengths) << 32 | self.terms.get_indexer(words)
        postings, posting_of_word, term_freqs = np.unique(
            postings, return_inverse=True, return_counts=True
        )
        segment_ids = postings >> 32
        term_ids = postings & 0xFFFFFFFF
        saturation = (
            term_freqs
            * (_K1 + 1)
            / (term_freqs + _K1 * (1 - _B + _B * lengths[segment_ids] / mean_length))
        )
        impacts = weights["idf"].to_numpy()[term_ids] * saturation
        normalised_impacts = impacts / np.bincount(segment_ids, impacts)[segment_ids]
        self.thresholds = _min_run_shares(
            posting_of_word, normalised_impacts, lengths, rule.run_words
        )
        self.postings = BlockMaxIndex(
            term_ids, segment_ids, normalised_impacts / self.thresholds[segment_ids]
        )

        # A minor part is too short to be a leak without the other part, so the other part retrieves the item.
        item_lengths = np.diff(self.offsets)[self.item_of_segment]
        is_too_short = lengths < np.minimum(
            rule.min_words, rule.min_overlap * item_lengths
        )
        self.is_minor = (
            (lengths < rule.run_words) & is_too_short & (2 * lengths < item_lengths)
        )
        ngram_sizes = np.minimum(lengths, rule.run_words)
        self._runs = {}
        for ngram_size in distinct(ngram_sizes[~self.is_minor]).tolist():
            is_selected = (ngram_sizes == ngram_size) & ~self.is_minor
            starts = concat_ranges(
                lengths_to_offsets(lengths)[:-1][is_selected],
                lengths[is_selected] - ngram_size + 1,
            )
            self._runs[ngram_size] = pd.Index(
                distinct(hash_ngrams(words.view(np.uint64), ngram_size)[starts])
            )

    def query_terms(self, words: np.ndarray) -> np.ndarray:
        """Map words to term ids. Words outside every indexed n-gram cannot contribute to a match and get -1."""
        term_ids = np.full(len(words), -1)
        for ngram_size, ngrams in self._runs.items():
            positions = _coverage_mask(
                ngrams.get_indexer(hash_ngrams(words, ngram_size)) >= 0, ngram_size
            )
            term_ids[positions] = self.terms.get_indexer(
                words[positions].view(np.int64)
            )
        return term_ids

    def parts(self, item_idx: int) -> list[np.ndarray]:
        """Return the word hashes of an item's question and answer."""
        return np.split(
            self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]],
            [self.question_words[item_idx]],
        )


class _StoredIndex:
    """A shard's index, loaded lazily by each task from a Parquet file on a mounted filesystem."""

    def __init__(self, path: str, shard: int) -> None:
        self._path = path
        self._shard = shard
        self._index = None

    def get(self) -> _ItemIndex:
        """Return this task's copy of the index, loading it on first use."""
        if self._index is None:
            shard_table = pq.read_table(
                self._path,
                filters=[("shard", "=", self._shard)],
                partitioning=None,
                use_threads=False,
            )
            self._index = cloudpickle.loads(shard_table["packed"][0].as_buffer())
        return self._index


def _serialise_index(mean_length: float, rule: LeakRule, rows: pa.Table) -> pa.Table:
    tables = (
        pa.Table.from_struct_array(rows[column].drop_null())
        for column in ("held", "segment", "weight")
    )
    serialised = cloudpickle.dumps(_ItemIndex(*tables, mean_length, rule))
    return pa.table({"shard": rows["shard"][:1], "packed": [serialised]})


def _load_shard_indexes(
    shards: DataFrame,
) -> Iterator[_StoredIndex | WorkerCachedModel[_ItemIndex]]:
    """Yield a handle to each materialised shard index, broadcasting it if only Spark can read the storage."""
    for shard, file_uri in sorted(
        shards.select("shard", F.input_file_name()).collect()
    ):
        if path := _mounted_path(file_uri):
            yield _StoredIndex(path, shard)
        else:
            serialised = shards.where(F.col("shard") == shard).first()["packed"]
            yield WorkerCachedModel(shards.sparkSession, cloudpickle.loads(serialised))


def _mounted_path(uri: str) -> str | None:
    parsed = urlparse(uri)
    return unquote(parsed.path) if parsed.scheme == "file" else None


def _min_run_shares(
    postings: np.ndarray,
    normalised_impacts: np.ndarray,
    lengths: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """Return the minimum normalised n-gram score of each segment. ``postings`` maps each word to its posting."""
    ngram_counts = np.maximum(lengths - ngram_size, 0) + 1
    offsets = lengths_to_offsets(lengths)
    segment_ids = owners(ngram_counts)
    positions = np.add.outer(
        concat_ranges(offsets[:-1], ngram_counts), np.arange(ngram_size)
    )
    ngram_postings = np.sort(
        postings[np.minimum(positions, offsets[segment_ids + 1, None] - 1)]
    )
    # Query terms are deduplicated, so count a repeated word only once.
    scores = (
        normalised_impacts[ngram_postings] * (np.diff(ngram_postings, prepend=-1) != 0)
    ).sum(axis=1)
    return np.minimum.reduceat(scores, find_run_starts(segment_ids))


def _tokenize(texts: Sequence[str]) -> TokenizedTexts:
    code_points, text_offsets = to_code_points(texts)
    words = hash_words(
        translate(code_points, lambda char: ord(char.lower()[0]) * char.isalnum()),
        text_offsets,
    )
    text_starts = text_offsets[:-1].repeat(np.diff(words.offsets))
    return words._replace(
        starts=words.starts - text_starts, ends=words.ends - text_starts
    )


def _word_hash_lists(texts: list[str]) -> Sequence:
    words = _tokenize(texts)
    return to_list_array(words.hashes.view(np.int64), np.diff(words.offsets))


def _find_block_leaks(
    stored: _StoredIndex | WorkerCachedModel[_ItemIndex],
    rule: LeakRule,
    texts: list[str],
) -> Columns:
    index, words = stored.get(), _tokenize(texts)
    leaks = []
    for (text_idx, item_idx), (bm25, start, end) in _retrieve_candidates(
        index, rule.segment_words, words
    ).items():
        parts = index.parts(item_idx)
        item_length = sum(map(len, parts))
        window = slice(
            max(start - item_length, words.offsets[text_idx]),
            min(end + item_length, words.offsets[text_idx + 1]),
        )
        match_counts, positions = zip(
            *(
                _find_shared_runs(part, words.hashes[window], rule.run_words)
                for part in parts
            )
        )
        overlaps = [
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, parts)
        ]
        matched_parts = [
            part_idx
            for part_idx, overlap in enumerate(overlaps)
            if (overlap or 0) >= rule.min_overlap
        ]
        has_enough_words = sum(
            match_counts[part_idx] for part_idx in matched_parts
        ) >= min(rule.min_words, rule.min_overlap * item_length)
        leak_positions = [
            positions[part_idx] for part_idx in matched_parts if has_enough_words
        ]
        if item_length >= rule.long_run_words:
            leak_positions.append(
                _find_shared_runs(
                    np.concatenate(parts), words.hashes[window], rule.long_run_words
                )[1]
            )
        if any(map(len, leak_positions)):
            span = np.concatenate(leak_positions) + window.start
            leaks.append(
                (
                    text_idx,
                    index.items[item_idx],
                    bm25,
                    *overlaps,
                    words.starts[span.min()],
                    words.ends[span.max()],
                )
            )
    return {
        name: [leak[field_idx] for leak in leaks]
        for field_idx, name in enumerate(("row", *_LEAK_FIELDS))
    }


def _retrieve_candidates(
    index: _ItemIndex, stride: int, words: TokenizedTexts
) -> dict[tuple[int, int], tuple[float, int, int]]:
    """Map each candidate (text, item) pair to its best score and the word range spanned by its matching passages."""
    passage_words = 2 * stride
    passages_per_text = 1 + -(
        -np.maximum(np.diff(words.offsets) - passage_words, 0) // stride
    )
    text_of_passage = owners(passages_per_text)
    starts = (
        words.offsets[text_of_passage] + concat_ranges(0, passages_per_text) * stride
    )
    lengths = np.minimum(passage_words, words.offsets[text_of_passage + 1] - starts)
    term_ids = index.query_terms(words.hashes)[concat_ranges(starts, lengths)]
    queries = distinct((owners(lengths) << 32 | term_ids)[term_ids >= 0])

    hits = defaultdict(list)
    # Allow for floating-point error: the impacts of a segment's lowest-scoring n-gram may sum to just under 1.
    for passage, segment, score in zip(
        *index.postings.search(queries >> 32, queries & 0xFFFFFFFF, 1 - 1e-9)
    ):
        if not index.is_minor[segment]:
            normalised_score = round(score * index.thresholds[segment], 9)
            hits[text_of_passage[passage], index.item_of_segment[segment]].append(
                (normalised_score, starts[passage])
            )
    return {
        key: (
            max(matches)[0],
            min(start for _, start in matches),
            max(start for _, start in matches) + passage_words,
        )
        for key, matches in hits.items()
    }


def _find_shared_runs(
    part: np.ndarray, text: np.ndarray, max_ngram_size: int
) -> tuple[int, np.ndarray]:
    """Return the number of words of ``part`` covered by shared n-grams, and the positions covered in ``text``."""
    ngram_size = max(min(max_ngram_size, len(part)), 1)
    part_ngrams = hash_ngrams(part, ngram_size)
    text_ngrams = hash_ngrams(text, ngram_size)
    return len(
        _coverage_mask(np.isin(part_ngrams, text_ngrams), ngram_size)
    ), _coverage_mask(np.isin(text_ngrams, part_ngrams), ngram_size)


def _coverage_mask(is_start: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the distinct word positions covered by the n-grams that start where ``is_start`` is true."""
    return distinct(
        np.add.outer(np.flatnonzero(is_start), np.arange(ngram_size)).ravel()
    )
