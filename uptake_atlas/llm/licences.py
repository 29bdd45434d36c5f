"""Detect licence statements with a trained paragraph classifier. No Python runs on the executors.

A logistic regression on binary unigram and bigram features predicts each paragraph's licence family. The ``unknown``
class covers background text and licences outside the known families, and the odds against that class are calibrated
on held-out examples. A prediction is confirmed if the paragraph contains most of one of the family's templates.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.llm.corpus import select_keyed_texts, let
from uptake_atlas.llm.fitting import fit_platt_scaling, sample_by_lowest_hash
from uptake_atlas.llm.licence_texts import FAMILIES, UNKNOWN, labelled_paragraphs
from uptake_atlas.operators.frames import with_column_no_pushdown
from uptake_atlas.operators.joins import bloom_prefilter
from uptake_atlas.workspace import materialise

MAX_BACKGROUND_PARAGRAPHS = 2000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.6

# A newline ends a paragraph unless it is a mid-sentence line wrap, where the next line continues in lower case.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?![^\p{L}\n]*\p{Ll}))"
# Bias feature, added once per paragraph. Its weights are the intercepts, and its count gives a row's number of copies.
_BIAS_GRAM = ""
_NOTICE_WORDS = 20
_NOTICE_VARIANTS = 16
_STATEMENT_VARIANTS = 3
_VARIANT_CONTEXTS = 512
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier. Its table sizes depend only on the templates, not on the corpus.

    ``weights`` maps each ``gram`` to its contribution to every family's log-odds against ``unknown``. ``templates``
    has one row per ``template`` and bigram (``gram``), with the template's ``family`` and bigram count (``grams``).
    ``calibration`` is the Platt scaling slope and intercept.
    """

    weights: DataFrame
    templates: DataFrame
    calibration: tuple[float, float] = (1.0, 0.0)


def fit_licence_model(
    docs: DataFrame, max_background: int = MAX_BACKGROUND_PARAGRAPHS
) -> LicenceModel:
    """Train on augmented templates, using at most ``max_background`` paragraphs of ``docs`` as background text."""
    rows = [
        {"template": i, "family": family, "text": text}
        for i, (family, text) in enumerate(labelled_paragraphs())
    ]
    labelled = _create_table(
        docs.sparkSession, rows, "template int, family string, text string"
    )
    labelled = labelled.select("template", "family", _tokenize("text").alias("words"))
    template_bigrams = labelled.filter(F.col("family") != UNKNOWN).withColumn(
        "pairs", _bigrams(F.col("words"))
    )
    templates = template_bigrams.select(
        "template",
        "family",
        F.size("pairs").alias("grams"),
        F.explode("pairs").alias("gram"),
    )

    examples = materialise(
        _build_training_examples(
            labelled, _sample_background_paragraphs(docs, templates, max_background)
        ).repartition(2)
    )
    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vectorizer = vectorizer.fit(
        labelled.select(_unigrams_and_bigrams(F.col("words")).alias("grams"))
    )
    label = F.array_position(F.lit([UNKNOWN, *FAMILIES]), F.col("family")) - 1
    train_df = vectorizer.transform(examples.filter("NOT held_out")).withColumn(
        "label", label
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=2e-5, standardization=False, tol=1e-3
    ).fit(train_df)

    coefficients = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    bias = (intercepts[1:] - intercepts[0]).round(4).tolist()
    gram_weights = zip(
        vectorizer.vocabulary, (coefficients[1:] - coefficients[0]).T.round(4).tolist()
    )
    rows = [
        {"gram": gram, "weights": weights}
        for gram, weights in [*gram_weights, (_BIAS_GRAM, bias)]
    ]
    weights = _create_table(
        docs.sparkSession, rows, "gram string, weights array<double>"
    )
    uncalibrated_model = LicenceModel(weights, templates)
    holdout_df = examples.filter("held_out").select(
        "example", (F.col("family") != UNKNOWN).alias("known"), "grams"
    )
    margins = (
        _classify(holdout_df, uncalibrated_model)
        .select("margin", F.col("known").cast("double"))
        .collect()
    )
    return LicenceModel(
        weights, templates, fit_platt_scaling(*np.array(sorted(margins)).T)
    )


def find_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Return the paragraphs whose probability of stating a known licence is at least ``min_probability``.

    The output columns are ``row_key``, ``paragraph_no``, ``paragraph``, the predicted ``family``, its ``probability``,
    ``template_share`` (the highest fraction of bigrams matched in any of that family's templates) and ``confirmed``
    (whether that fraction reaches ``min_template_share``). Matching ignores case and punctuation. Duplicate rows are
    counted once.
    """
    paragraph_keys = ["row_key", "paragraph_no"]
    texts = select_keyed_texts(docs)
    classified = _classify(
        _split_paragraphs(texts).select(
            *paragraph_keys,
            let(_tokenize("paragraph"), _unigrams_and_bigrams).alias("grams"),
        ),
        model,
    )
    candidates = classified.filter(F.col("known_probability") >= min_probability)
    predictions = materialise(
        candidates.select(*paragraph_keys, "family", "probability").dropDuplicates(
            paragraph_keys
        )
    )

    licence_paragraphs = materialise(
        _split_paragraphs(
            bloom_prefilter(texts, predictions, "row_key").distinct()
        ).join(predictions, paragraph_keys)
    )
    template_shares = _compute_template_shares(
        licence_paragraphs.select(
            *paragraph_keys, _tokenize("paragraph").alias("words")
        ),
        model.templates,
    )
    scored = licence_paragraphs.join(
        template_shares, [*paragraph_keys, "family"], "left"
    ).fillna(0, "template_share")
    is_confirmed = (F.col("template_share") >= min_template_share).alias("confirmed")
    return scored.select(
        *paragraph_keys,
        "paragraph",
        "family",
        "probability",
        "template_share",
        is_confirmed,
    )


def licence_report(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``licence``, ``probability``, confirmed ``families`` and ``unconfirmed`` families.

    ``licence`` is the family of the most probable confirmed prediction, with ties going to the earliest paragraph.
    If none is confirmed, as for a null or empty text, it is ``unknown`` and ``probability`` is null.

    Null and duplicate ids are preserved. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    is_confirmed = F.col("confirmed")
    sort_key = F.when(
        is_confirmed, F.struct("probability", -F.col("paragraph_no"), "family")
    )
    summaries = (
        find_licences(docs, model)
        .groupBy("row_key")
        .agg(
            F.max(sort_key).alias("best"),
            F.collect_set(F.when(is_confirmed, F.col("family"))).alias("families"),
            F.collect_set(F.when(~is_confirmed, F.col("family"))).alias("unconfirmed"),
        )
    )
    report = (
        select_keyed_texts(docs)
        .select("row_key")
        .join(materialise(summaries), "row_key", "left")
    )
    family_cols = (
        F.sort_array(F.coalesce(col_name, F.array())).alias(col_name)
        for col_name in ("families", "unconfirmed")
    )
    licence = F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence")
    return report.select("row_key.doc_id", licence, "best.probability", *family_cols)


def _create_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return materialise(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    exploded = F.posexplode_outer(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph_no", "paragraph"
    )
    return texts.select("*", exploded).drop("text")


def _tokenize(col_name: str) -> Column:
    return F.regexp_extract_all(F.lower(col_name), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.array_distinct(bigrams)


def _unigrams_and_bigrams(words: Column) -> Column:
    return F.concat(F.array_distinct(words), _bigrams(words))


def _classify(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Replace ``grams`` with the predicted ``family``, its ``probability`` and the ``margin`` over ``unknown``."""
    keys = paragraphs.drop("grams").columns
    gram_col = F.explode_outer(F.concat("grams", F.lit([_BIAS_GRAM]))).alias("gram")
    matches = paragraphs.select(*keys, gram_col).join(
        F.broadcast(model.weights), "gram"
    )
    logits = (
        F.sum(F.col("weights")[i]) / F.count_if(F.col("gram") == _BIAS_GRAM)
        for i in range(len(FAMILIES))
    )
    scored = with_column_no_pushdown(
        matches.groupBy(*keys).agg(F.array(*logits).alias("odds")),
        "top",
        F.array_max("odds"),
    )
    softmax_denominator = F.aggregate(
        "odds", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("top"))
    )
    margins = with_column_no_pushdown(scored, "rivals", softmax_denominator).withColumn(
        "margin", F.col("top") + F.log("rivals")
    )
    slope, intercept = model.calibration
    known_probability = 1 / (1 + F.exp(-(slope * F.col("margin") + intercept)))
    family = F.element_at(
        F.lit(FAMILIES), F.array_position("odds", F.col("top")).cast("int")
    )
    return margins.withColumns(
        {
            "family": family,
            "known_probability": known_probability,
            "probability": known_probability / F.col("rivals"),
        }
    )


def _compute_template_shares(paragraphs: DataFrame, templates: DataFrame) -> DataFrame:
    """For each paragraph and ``family``, return the highest fraction of a template's bigrams found in ``words``."""
    keys = paragraphs.drop("words").columns
    bigrams = paragraphs.select(
        *keys, F.explode(_bigrams(F.col("words"))).alias("gram")
    )
    matches = bigrams.join(F.broadcast(templates), "gram")
    template_shares = matches.groupBy(*keys, "family", "template").agg(
        (F.count("*") / F.max("grams")).alias("share")
    )
    return template_shares.groupBy(*keys, "family").agg(
        F.max("share").alias("template_share")
    )


def _sample_background_paragraphs(
    docs: DataFrame, templates: DataFrame, max_paragraphs: int
) -> DataFrame:
    """Return the ``words`` of a sample of corpus paragraphs, excluding those that resemble a template."""
    paragraphs = _split_paragraphs(
        sample_by_lowest_hash(
            select_keyed_texts(docs), F.xxhash64("row_key"), max_paragraphs
        )
    )
    sample = paragraphs.orderBy(F.xxhash64("row_key", "paragraph_no")).limit(
        max_paragraphs
    )
    sample = materialise(
        sample.select(_tokenize("paragraph").alias("words")).distinct()
    )
    template_shares = _compute_template_shares(
        sample.selectExpr("words AS whole", "words"), templates
    )
    template_matches = template_shares.filter("template_share >= 0.5").selectExpr(
        "whole AS words"
    )
    return materialise(
        sample.join(template_matches, "words", "left_anti").repartition(1)
    )


def _build_training_examples(labelled: DataFrame, background: DataFrame) -> DataFrame:
    """Build ``(example, family, grams, held_out)`` rows from background, labelled and augmented paragraphs.

    Each labelled paragraph appears unchanged and as augmented variants. Odd-numbered variants are prefixed with a
    background paragraph, and variants of long notices have about 10% of their words dropped.
    """
    is_notice = F.size("words") >= _NOTICE_WORDS
    variant = F.col("variant")
    n_variants = F.when(is_notice, _NOTICE_VARIANTS).otherwise(_STATEMENT_VARIANTS)
    variants = labelled.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), n_variants - 1))
    )
    example_id = F.xxhash64("template", "variant")
    context_buckets = background.groupBy(
        F.pmod(F.xxhash64("words"), F.lit(_VARIANT_CONTEXTS)).alias("slot")
    )
    bucket = F.pmod(example_id, F.lit(_VARIANT_CONTEXTS))
    with_context = variants.withColumn("slot", bucket).join(
        context_buckets.agg(F.min("words").alias("setting")), "slot", "left"
    )
    retained_words = F.filter(
        "words",
        lambda _, i: ~is_notice
        | (variant == 0)
        | (F.xxhash64(example_id, i) % 10 != 0),
    )
    words = F.concat(
        F.coalesce(F.when(variant % 2 == 1, F.col("setting")), F.array()),
        retained_words,
    )

    augmented_examples = with_context.select(
        example_id.alias("example"),
        "family",
        words.alias("words"),
        (variant > 0).alias("is_spare"),
    )
    background_examples = background.select(
        F.xxhash64("words"), F.lit(UNKNOWN), "words", F.lit(True)
    )
    is_held_out = F.col("is_spare") & (F.hash("example") % _HOLDOUT_MODULUS == 0)
    examples = augmented_examples.union(background_examples).withColumns(
        {"grams": _unigrams_and_bigrams(F.col("words")), "held_out": is_held_out}
    )
    return examples.select("example", "family", "grams", "held_out")
