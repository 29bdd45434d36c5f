"""Topic modelling of the projects' ``why_important`` notes.

A single note is too short to infer a topic from, but notes on the same project share one. Themes are
therefore learnt by clustering per-project TF-IDF vectors, which down-weight boilerplate phrases. Each
note is then assigned to the nearest theme by cosine similarity. The vocabulary size is not capped:
weights and themes are stored in DataFrames, and feature hashing is used only for the clustering step.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from uptake_atlas.functions.names import extract_portfolio
from uptake_atlas.operators.joins import with_group_total
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import materialise

NUM_THEMES = 12
NO_THEME = -1

# K-means can split one theme and conflate two others. Over-clustering and then merging avoids both.
_CLUSTERS_PER_THEME = 3
_TERMS_PER_LABEL = 6
_WORD_PATTERN = r"\p{L}{2,}"
_HASHED_DIMENSIONS = 1024
# Effectively disable the iteration limit, so that K-means always runs to convergence.
_UNLIMITED_ITERATIONS = 2**31 - 1


@job
def note_themes(
    spark: SparkSession, data_dir: str, themes: int = NUM_THEMES, seed: int = 1
) -> DataFrame:
    """Return ``(portfolio, theme, terms, notes, weight)``: each theme's top terms and share of a portfolio's notes.

    Every note is processed in full and counted once. Notes with no words, or only stop words, get theme -1.
    """
    notes = materialise(
        _tokenize_notes(read_table(spark, data_dir, "portfolio_exports"))
    )
    tokens = notes.select("note", "project", "copies", F.explode("words").alias("word"))
    if tokens.isEmpty():
        labelled = notes.withColumns({"theme": F.lit(NO_THEME), "terms": F.lit("")})
    else:
        term_counts = materialise(
            tokens.groupBy("project", "word").agg(F.sum("copies").alias("uses"))
        )
        idf = F.log(
            (notes.select("project").distinct().count() + 1) / F.count("*")
        ).alias("rarity")
        idf_weights = materialise(term_counts.groupBy("word").agg(idf))
        centroids = _compute_theme_centroids(
            term_counts.join(idf_weights, "word"), themes, seed
        )
        assignments = _assign_nearest_themes(tokens, idf_weights, centroids).join(
            _label_themes(centroids), "theme"
        )
        labelled = notes.join(assignments, "note", "left").fillna(
            {"theme": NO_THEME, "terms": ""}
        )
    counts = materialise(
        labelled.groupBy("portfolio", "theme", "terms").agg(
            F.sum("copies").alias("notes")
        )
    )
    return with_group_total(counts, ["portfolio"], "notes").selectExpr(
        *counts.columns, "notes / total AS weight"
    )


def _tokenize_notes(exports: DataFrame) -> DataFrame:
    """Deduplicate notes per project, returning each note's row count and distinct words, excluding stop words."""
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = F.array_except(
        F.regexp_extract_all(F.lower("why_important"), F.lit(_WORD_PATTERN), 0),
        stop_words,
    ).alias("words")
    note_id = F.monotonically_increasing_id().alias("note")
    project_id = F.xxhash64("portfolio", "project_name")
    return (
        exports.filter("why_important IS NOT NULL")
        .groupBy(
            extract_portfolio("file_name").alias("portfolio"),
            "project_name",
            "why_important",
        )
        .agg(F.count("*").alias("copies"))
        .select(note_id, "portfolio", project_id.alias("project"), words, "copies")
    )


def _compute_theme_centroids(
    term_stats: DataFrame, themes: int, seed: int
) -> DataFrame:
    """Return ``(theme, word, strength)``: the mean of the L2-normalised TF-IDF vectors of each theme's projects."""
    tfidf = term_stats.selectExpr(
        "project", "word", "uses * rarity AS weight", "pow(uses * rarity, 2) AS square"
    )
    normalised = with_group_total(tfidf, ["project"], "square").selectExpr(
        "project", "word", "weight / sqrt(total) AS weight"
    )
    normalised = materialise(normalised)
    word_hash = F.xxhash64("word")
    # Signed feature hashing makes collisions tend to cancel out rather than accumulate.
    buckets = normalised.groupBy(
        "project", F.pmod(word_hash, F.lit(_HASHED_DIMENSIONS)).alias("slot")
    )
    bucket_sums = buckets.agg(
        F.sum(F.signum(word_hash) * F.col("weight")).alias("weight")
    ).groupBy("project")
    vectors = materialise(
        bucket_sums.agg(
            _to_dense_vectors(F.collect_list(F.struct("slot", "weight"))).alias("slots")
        )
    )
    # Zeros compress well on disk but would bloat the K-means cache, so use the assembler to get sparse vectors.
    assembler = VectorAssembler(inputCols=["slots"], outputCol="features")
    vectors = assembler.transform(
        vectors.withColumn("slots", array_to_vector("slots"))
    ).drop("slots")

    num_clusters = themes * _CLUSTERS_PER_THEME
    model = KMeans(
        k=num_clusters, seed=seed, solver="row", tol=0.01, maxIter=_UNLIMITED_ITERATIONS
    ).fit(vectors)
    cluster_to_theme = _merge_clusters(
        np.array(model.clusterCenters()), model.summary.clusterSizes, themes
    )
    project_themes = model.transform(vectors).select(
        "project", F.lit(cluster_to_theme)[F.col("prediction")].alias("theme")
    )
    theme_sizes = F.lit(
        np.bincount(
            cluster_to_theme, model.summary.clusterSizes[: len(cluster_to_theme)]
        ).tolist()
    )
    mean_weight = (F.sum("weight") / theme_sizes[F.col("theme")]).alias("strength")
    return materialise(
        normalised.join(project_themes, "project")
        .groupBy("theme", "word")
        .agg(mean_weight)
    )


@F.arrow_udf(ArrayType(FloatType()))
def _to_dense_vectors(entries: pa.Array) -> pa.Array:
    vectors, (indexes, weights) = (
        np.zeros((len(entries), _HASHED_DIMENSIONS), np.float32),
        entries.flatten().flatten(),
    )
    vectors[entries.value_parent_indices().to_numpy(), indexes.to_numpy()] = (
        weights.to_numpy()
    )
    return pa.array(list(vectors), pa.list_(pa.float32()))


def _assign_nearest_themes(
    tokens: DataFrame, idf_weights: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return ``(note, theme)``, choosing the centroid with highest cosine similarity to the note's IDF-weighted words."""
    norms = dict(
        sorted(
            centroids.groupBy("theme")
            .agg(F.sqrt(F.sum(F.pow("strength", 2))))
            .collect()
        )
    )
    theme = F.col("theme")
    strength = F.col("strength")
    theme_weights = F.array(
        *(
            F.sum(F.when(theme == theme_id, strength / norm).otherwise(0))
            for theme_id, norm in norms.items()
        )
    )
    word_weights = materialise(
        centroids.groupBy("word")
        .agg(theme_weights.alias("pulls"))
        .join(idf_weights, "word")
    )
    dot_products = F.array(
        *(F.sum(F.col("rarity") * F.col("pulls")[index]) for index in range(len(norms)))
    )
    scored = (
        tokens.join(word_weights, "word")
        .groupBy("note")
        .agg(dot_products.alias("pulls"))
    )
    best_position = F.array_position("pulls", F.array_max("pulls")).cast("int")
    return scored.select(
        "note", F.element_at(F.lit(list(norms)), best_position).alias("theme")
    )


def _merge_clusters(
    centroids: np.ndarray, sizes: list[int], target_count: int
) -> list[int]:
    """Merge clusters by Ward linkage until ``target_count`` remain; return each original cluster's new label."""
    weights = np.maximum(sizes, 1)
    labels = np.arange(len(centroids))

    def ward_cost(pair: tuple[int, int]) -> float:
        a, b = pair
        return ((centroids[a] - centroids[b]) ** 2).sum() / (
            1 / weights[a] + 1 / weights[b]
        )

    for _ in range(len(centroids) - target_count):
        target, source = min(
            itertools.combinations(np.unique(labels), 2), key=ward_cost
        )
        centroids[target] = np.average(
            centroids[[target, source]], axis=0, weights=weights[[target, source]]
        )
        weights[target] += weights[source]
        labels[labels == source] = target
    return np.unique(labels, return_inverse=True)[1].tolist()


def _label_themes(centroids: DataFrame) -> DataFrame:
    """Return ``(theme, terms)``, labelling each theme with words weighted highly in it and rare in other themes."""
    relevance_window = Window.partitionBy("theme").orderBy(
        F.expr("strength * strength / total").desc(), "word"
    )
    ranked = with_group_total(centroids, ["word"], "strength").withColumn(
        "rank", F.row_number().over(relevance_window)
    )
    terms = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).word, ", "
    ).alias("terms")
    return materialise(
        ranked.filter(F.col("rank") <= _TERMS_PER_LABEL).groupBy("theme").agg(terms)
    )
