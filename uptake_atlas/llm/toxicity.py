"""Toxicity scoring from the log-likelihood ratio between a toxic and an ordinary (non-toxic) language model.

Two independently trained models would differ mostly by noise: the minority class covers fewer rare words, and each
class has its own language mix. Each model therefore weights its class-specific n-gram count by the evidence that the
n-gram indicates toxicity, and otherwise falls back to the count pooled over both classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from uptake_atlas.llm.arrays import distinct, find_run_starts
from uptake_atlas.llm.corpus import (
    Columns,
    WorkerCachedModel,
    map_texts,
    iter_text_blocks,
    text_or_empty,
)
from uptake_atlas.llm.fitting import fit_platt_scaling_distributed, get_labelled_texts
from uptake_atlas.llm.kneser_ney import (
    SHARED_ORDER,
    ALPHABET_SIZE,
    KneserNey,
    Shard,
    character_ngrams,
    assign_shards,
)
from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.workspace import materialise

ORDER = 6
MAX_MODEL_GRAMS = 3_000_000
THRESHOLD = 0.7

_NUM_FOLDS = 3
# Minimum toxic-to-ordinary frequency ratio for a toxic indicator, and the log-likelihood ratio that gives full weight.
_LEAST_RATIO, _FULL_EVIDENCE = 4, 8
_TALLY_BYTES, _TALLY_ROWS = 1 << 21, 1 << 15
_CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class LanguageModels:
    """The ordinary and toxic language models, stored as a materialised table of ``gram`` and per-class counts."""

    counts: DataFrame
    order: int
    shards: int


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, plus the Platt scaling parameters that convert their margin to log-odds."""

    languages: LanguageModels
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = ORDER,
    *,
    max_model_grams: int = MAX_MODEL_GRAMS,
) -> ToxicityModel:
    """Fit a model on the full text of every document in ``labels`` (``doc_id``, ``label`` 1 if toxic).

    No n-grams are pruned. ``max_model_grams`` does not affect scores: a model that approaches it is applied in shards,
    with one pass over the texts per shard. Scores are calibrated on the out-of-fold margins of all labelled texts.
    Without usable labels, every score is 0.5.
    """
    if not 1 <= order <= 7:
        raise ValueError("The order must lie between 1 and 7.")
    if max_model_grams < 1:
        raise ValueError("max_model_grams must be at least 1.")
    examples = get_labelled_texts(docs, labels).withColumn(
        "fold", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS))
    )
    ngram_counts = _count_ngrams(examples, order)
    totals = (
        ngram_counts.agg(
            *(F.sum(name).alias(name) for name in ngram_counts.columns[1:])
        )
        .fillna(0)
        .first()
    )

    def fit_models(folds: Sequence[int]) -> LanguageModels:
        counts = materialise(_class_counts(ngram_counts, totals, folds))
        # Shard sizes are skewed, so target half of the limit on average.
        num_shards = (
            -(-2 * counts.count() // max_model_grams) if order > SHARED_ORDER else 1
        )
        return LanguageModels(counts, order, max(num_shards, 1))

    def score_fold(fold: int) -> DataFrame:
        holdout_df = examples.filter(F.col("fold") == fold).select("label", "text")
        models = fit_models(
            [train_fold for train_fold in range(_NUM_FOLDS) if train_fold != fold]
        )
        return materialise(
            _with_log_likelihoods(holdout_df, models).select(
                "label", _margin().alias("margin")
            )
        )

    calibration = fit_platt_scaling_distributed(
        union_by_name(map(score_fold, range(_NUM_FOLDS)))
    )
    return ToxicityModel(fit_models(range(_NUM_FOLDS)), *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and both per-character log-likelihoods for each row.

    Null texts and texts without letters or digits favour neither model and have log-likelihoods of 0.

    Null and duplicate ids pass through unchanged. Long texts are not truncated, other columns are ignored, and an
    empty input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    score = 1 / (1 + F.exp(-(model.slope * _margin() + model.intercept)))
    return _with_log_likelihoods(texts, model.languages).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        F.col("toxic").alias("toxic_log_likelihood"),
        F.col("ordinary").alias("ordinary_log_likelihood"),
    )


def _margin() -> Column:
    # The square root dampens outliers from very short texts, which would otherwise flatten the calibration curve.
    return F.expr("signum(toxic - ordinary) * sqrt(abs(toxic - ordinary))")


def _with_log_likelihoods(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Replace ``text`` with its per-character log-likelihood under each model, as ``ordinary`` and ``toxic``."""

    def apply_model(df: DataFrame, model: KneserNey) -> DataFrame:
        cached_model = WorkerCachedModel(df.sparkSession, model)

        def score_batch(batch: list[str]) -> Columns:
            return dict(zip(_CLASSES, cached_model.get().mean_log_likelihoods(batch).T))

        return map_texts(df, score_batch, "ordinary double, toxic double")

    counts = models.counts
    order = models.order
    num_shards = models.shards
    if num_shards == 1:
        return apply_model(texts, KneserNey(*_counts_to_arrays(counts), order))

    keyed_df = texts.withColumn("digest", F.unhex(F.md5("text")))
    bigrams = _counts_to_arrays(_bigram_continuation_counts(counts))

    def score_shard(shard_id: int) -> DataFrame:
        shard_counts = _counts_to_arrays(
            counts.filter(assign_shards(F.col("gram"), num_shards) == shard_id)
        )
        return materialise(
            apply_model(
                keyed_df,
                KneserNey(*shard_counts, order, Shard(shard_id, num_shards, *bigrams)),
            )
        )

    # Duplicate rows collapse when summing across shards, so count them and restore them afterwards.
    sums = ((F.avg(name) * num_shards).alias(name) for name in _CLASSES)
    num_copies = (F.count("*") / num_shards).cast("long").alias("copies")
    summed_df = (
        union_by_name(map(score_shard, range(num_shards)))
        .groupBy(*keyed_df.drop("text").columns)
        .agg(*sums, num_copies)
    )
    return summed_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("digest", "copies")


def _bigram_continuation_counts(counts: DataFrame) -> DataFrame:
    """Count, per class, the distinct characters that precede each bigram at the end of an n-gram."""
    trigram, bigram = (
        (F.col("gram") % ALPHABET_SIZE**length).alias("gram")
        for length in (SHARED_ORDER + 1, SHARED_ORDER)
    )
    trigrams = counts.groupBy(trigram).agg(
        *(F.bool_or(F.col(name) > 0).alias(name) for name in _CLASSES)
    )
    return trigrams.groupBy(bigram).agg(
        *(F.count_if(name).alias(name) for name in _CLASSES)
    )


def _counts_to_arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow().sort_by("gram")
    return table["gram"].to_numpy(), np.column_stack([table[name] for name in _CLASSES])


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's term frequency (``uses``) and document frequency (``users``) per fold and class."""

    def count_values(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        grams = np.concatenate(arrays)
        arrays.clear()
        grams.sort()
        starts = find_run_starts(grams)
        return grams[starts], np.diff(starts, append=len(grams))

    def count_block(block: pa.RecordBatch) -> pa.Table:
        all_grams, distinct_per_doc = [], []
        for sub_block in iter_text_blocks([block]):
            grams, offsets = character_ngrams(sub_block["text"].to_pylist(), order)
            all_grams.append(grams)
            distinct_per_doc.append(
                np.concatenate(
                    [distinct(grams[start:end]) for start, end in pairwise(offsets)]
                )
            )
        (grams, term_freqs), (_, doc_freqs) = count_values(all_grams), count_values(
            distinct_per_doc
        )
        group = pa.repeat(block["group"][0], len(grams))
        return pa.table(
            {"gram": grams, "group": group, "uses": term_freqs, "users": doc_freqs}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_batches = (
            batch.filter(batch["group"].to_numpy() == group)
            for batch in batches
            for group in groups
        )
        for block in iter_text_blocks(group_batches, _TALLY_BYTES):
            yield from count_block(block).to_batches(_TALLY_ROWS)

    groups = range(2 * _NUM_FOLDS)
    texts = examples.selectExpr("fold * 2 + label AS group", "text")
    sums = [
        F.sum(F.when(F.col("group") == group, F.col(name)).otherwise(0)).alias(
            f"{name}_{group}"
        )
        for name in ("uses", "users")
        for group in groups
    ]
    partial_counts = texts.mapInArrow(
        count_partition, "gram long, group int, uses long, users long"
    )
    return materialise(partial_counts.groupBy("gram").agg(*sums))


def _class_counts(
    ngram_counts: DataFrame, totals: Row, folds: Sequence[int]
) -> DataFrame:
    """Compute both models' n-gram counts from the given folds.

    Evidence is based on document frequency, so a single text cannot make an n-gram a toxic indicator.
    """

    def sum_by_class(metric: str) -> tuple[list[Column], list[float]]:
        """Return each class's count of an n-gram, and the class's share of the total count."""
        class_columns = [
            [f"{metric}_{2 * fold + label}" for fold in folds] for label in (0, 1)
        ]
        sizes = [
            1 + sum(totals[column] for column in columns) for columns in class_columns
        ]
        return [sum(map(F.col, columns)) for columns in class_columns], [
            size / sum(sizes) for size in sizes
        ]

    (term_freqs, tf_shares), (doc_freqs, doc_shares) = sum_by_class(
        "uses"
    ), sum_by_class("users")
    lifts = [
        freq / (sum(doc_freqs) * share) for freq, share in zip(doc_freqs, doc_shares)
    ]
    evidence = sum(
        F.coalesce(freq * F.log(lift), F.lit(0)) for freq, lift in zip(doc_freqs, lifts)
    )
    is_indicator = (doc_freqs[1] > 1) & (lifts[1] >= _LEAST_RATIO * lifts[0])
    weight = F.when(
        is_indicator, F.exp(F.least(evidence - _FULL_EVIDENCE, F.lit(0)))
    ).otherwise(0)
    weighted_df, weight, pooled = (
        ngram_counts.filter(sum(term_freqs) > 0).withColumn("trust", weight),
        F.col("trust"),
        sum(term_freqs),
    )
    counts = (
        (weight * freq / share + (1 - weight) * pooled).cast("float")
        for freq, share in zip(term_freqs, tf_shares)
    )
    return weighted_df.select("gram", *counts).toDF("gram", *_CLASSES)
