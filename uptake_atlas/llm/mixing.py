"""Temperature-based source mixing: each source's weight is its share of the tokens raised to an exponent.

An exponent of 1 preserves the corpus proportions and 0 weights all sources equally. Each source fills its token quota
with full epochs over its documents, followed by a partial epoch. Each epoch is a block permutation: the source is
hashed into about sqrt(n) blocks of sqrt(n) documents and both levels are permuted, so no task sorts an entire source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake_atlas.llm.corpus import row_key, text_or_empty
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.workspace import materialise

_BISECTION_STEPS = 50
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target settings for the mix.

    The exponent is the largest whose weights reach ``entropy`` times the entropy of uniform weights, increased if
    needed so that no source exceeds ``max_epochs`` epochs. ``budget`` is in tokens and defaults to the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Solve for the exponent of a corpus in which ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
    if not 0 <= target.entropy <= 1 or not 0 <= budget <= target.max_epochs * (
        sizes @ source_counts
    ):
        raise ValueError(
            "The entropy must lie between 0 and 1, and the budget between 0 and max_epochs corpora."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return (
            entropy
            >= target.entropy * np.log(source_counts.sum()) - _ROUNDING_TOLERANCE
        )

    def within_max_epochs(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= target.max_epochs + _ROUNDING_TOLERANCE

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(within_max_epochs, 1.0, 0.0),
    )


def build_mix_schedule(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per use of a document: ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``token_offset`` in its
    source's stream, ``position`` from 0 to 1 in the whole mix, the source's ``weight`` and the ``exponent``.

    ``tokens`` is a column of token counts and defaults to the word count. A document is included if its midpoint falls
    within the quota, so a source misses its quota by at most half a document. Null is treated as its own source.
    Documents with a zero or null token count are excluded, and rows are deduplicated on id, text and source.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _build_schedule(docs, target, tokens).drop("key")


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return the mix schedule followed by each document's other columns. Schedule columns win on name collisions."""
    schedule = materialise(_build_schedule(docs, target, tokens))
    keyed_rows = docs.select(_key().alias("key"), F.struct("*").alias("row"))
    unique_rows = keyed_rows.groupBy("key").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    )
    schedule_cols = schedule.drop("key").columns
    scheduled_docs = unique_rows.join(schedule, "key").withColumn(
        "row", F.col("row").dropFields(*schedule_cols)
    )
    return scheduled_docs.select(*schedule_cols, "row.*")


def _key() -> Column:
    return F.struct(
        row_key().alias("document"), F.col("source").cast("string").alias("source")
    )


def _build_schedule(
    docs: DataFrame, target: MixTarget, tokens: Column | None
) -> DataFrame:
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(r"\S+")) if tokens is None else tokens
    )
    token_counts = docs.groupBy(_key().alias("key")).agg(
        F.max(tokens.cast("long")).alias("n_tokens")
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialise(token_counts.filter("n_tokens > 0")).withColumn(
        "group", F.struct("key.source")
    )
    quotas = _compute_quotas(doc_sizes, target)

    block_id = F.pmod(F.xxhash64("key", F.lit(target.seed)), "blocks").alias("block")
    doc_blocks = doc_sizes.join(quotas.select("group", "blocks"), "group").select(
        "key", "n_tokens", "group", block_id
    )
    blocks = (
        doc_blocks.groupBy("group", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(quotas, "group")
    )
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) div tokens")))
    )
    preceding_tokens = _permuted_prefix_sum(
        "block_tokens", ["group", "epoch"], "block", target.seed
    )
    block_starts = block_epochs.withColumn(
        "start", F.col("epoch") * F.col("tokens") + preceding_tokens
    ).filter("start < quota")

    offset = F.col("start") + _permuted_prefix_sum(
        "n_tokens", ["group", "block", "epoch"], "key", target.seed
    )
    doc_epochs = skew_join(doc_blocks, block_starts, ["block", "group"]).withColumn(
        "token_offset", offset
    )
    position = F.expr("(token_offset + n_tokens / 2) / quota").alias("position")
    return doc_epochs.filter("2 * token_offset + n_tokens < 2 * quota").select(
        "key",
        "key.document.doc_id",
        "key.source",
        "n_tokens",
        "epoch",
        "token_offset",
        position,
        "weight",
        "exponent",
    )


def _compute_quotas(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's ``tokens``, ``blocks``, ``weight`` and ``quota``, along with the ``exponent``."""
    n_blocks = F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    sources = materialise(
        doc_sizes.groupBy("group").agg(F.sum("n_tokens").alias("tokens"), n_blocks)
    )
    # Safe to collect: N tokens allow fewer than sqrt(2N) distinct sizes, regardless of the number of sources.
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes = histogram["tokens"].to_numpy()
    counts = histogram["count"].to_numpy()
    budget = int(sizes @ counts) if target.budget is None else target.budget
    exponent = solve_exponent(sizes, counts, budget, target) if len(sizes) else 1.0
    weight = F.pow("tokens", F.lit(exponent)) / float(sizes**exponent @ counts)
    weighted = sources.withColumns({"weight": weight, "exponent": F.lit(exponent)})
    return weighted.withColumn(
        "quota", F.round(F.col("weight") * budget).cast("long")
    ).filter("quota > 0")


def _permuted_prefix_sum(
    value_col: str, partition_cols: list[str], id_col: str, seed: int
) -> Column:
    """Return the exclusive prefix sum of ``value_col`` over a seeded permutation of each window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(
        F.xxhash64(id_col, *partition_cols, F.lit(seed)), id_col
    )
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, bound: float
) -> float:
    """Bisect for the value closest to ``bound`` that satisfies ``predicate``, which must hold at ``feasible``."""
    if predicate(bound):
        return bound
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + bound) / 2
        feasible, bound = (
            (midpoint, bound) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible
