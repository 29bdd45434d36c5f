"""Jobs that run the operators on the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.filesystem import literal_path
from uptake_atlas.llm.chats import format_chats
from uptake_atlas.llm.decontamination import contamination_report, split_items
from uptake_atlas.llm.fingerprints import cluster_near_duplicates
from uptake_atlas.llm.jaccard import jaccard_groups
from uptake_atlas.llm.licences import fit_licence_model, licence_report
from uptake_atlas.llm.line_dedup import dedupe_lines
from uptake_atlas.llm.mixing import build_mix_schedule
from uptake_atlas.llm.quality import fit_quality, score_quality
from uptake_atlas.llm.token_counts import count_tokens
from uptake_atlas.llm.toxicity import fit_toxicity, score_toxicity


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table from a data directory."""
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)`` from the ``quality`` or ``toxic`` column of the labels table."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its cluster of near duplicates by edit distance."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are ``held_out`` of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, folds=3)
    model = fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _with_held_out_flag(score_toxicity(docs, model), is_held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the documents are ``held_out`` of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, folds=5)
    model = fit_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _with_held_out_flag(score_quality(docs, model), is_held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return contamination_report(read_corpus_table(spark, data_dir, "documents"), items)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that duplicate an earlier line within two edits."""
    return dedupe_lines(read_corpus_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that are a snapshot of a longer conversation."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence family that each document declares."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return licence_report(docs, fit_licence_model(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with over 2,048 tokens."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule that rebalances the sources, with a token budget equal to the corpus size."""
    return build_mix_schedule(read_corpus_table(spark, data_dir, "documents"))


JOBS = (
    near_copies,
    toxicity_scores,
    quality_scores,
    benchmark_contamination,
    jaccard_join,
    line_dedup,
    formatted_chats,
    licence_scan,
    token_counts,
    temperature_mix,
)


def _is_in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by the CRC-32 of the id as a string, which any tool can reproduce. Null ids have no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _with_held_out_flag(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )
