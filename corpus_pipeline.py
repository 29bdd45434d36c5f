"""Build a training mix from raw documents: quality filter, line and near-duplicate dedup, decontamination, mixing.

Each stage processes the full output of the previous one. That output is materialised as Parquet in the cluster's
shared storage and read back, so losing an executor recomputes at most part of one stage.

Null ids, texts and sources, duplicate rows and empty tables are handled as each stage's operator defines. Extra
columns are preserved unless their name collides with a column added by the mixing stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.llm.decontamination import split_items, remove_contaminated
from uptake_atlas.llm.jaccard import remove_near_duplicates
from uptake_atlas.llm.line_dedup import remove_duplicate_lines
from uptake_atlas.llm.mixing import mix_sources
from uptake_atlas.llm.quality import fit_quality, drop_low_quality
from uptake_atlas.llm.queries import read_corpus_table, read_labels
from uptake_atlas.workspace import materialise, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels in ``sf_dir`` and drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality(docs, read_labels(spark, sf_dir, "quality"))
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, drop emptied documents and recompute ``n_chars``."""
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return remove_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return remove_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling. Return one row per document occurrence, with its mix ``position``."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_temperature),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for ``sf_dir``. Each stage's intermediate tables are freed once its output is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materialise(stage(spark, docs, sf_dir), scoped=False)
    return docs
