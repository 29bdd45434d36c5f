"""Exact similarity joins that prune candidate pairs before comparing them.

The set operators take ``memberships``: distinct, non-null ``(owner, item)`` rows, which are read several times.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import spread
from uptake_atlas.operators.joins import (
    SALT_COLUMN,
    bloom_prefilter,
    bit_mask,
    salted_join,
    salt_join_sides,
    skew_join,
)
from uptake_atlas.operators.ordering import with_position
from uptake_atlas.workspace import materialise

# Sets up to this size may contain only frequent items, so they are matched on multi-item signatures.
_SMALL_SET_SIZE = 16
_SIGNATURE_ITEMS = 3
_MAX_WINDOW_ITEMS = 1000
_MASK_BITS = 62
_PAIRS_PER_TASK = 500_000
_ITEMS_PER_SALT = 200


def find_single_edit_links(words: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect all distinct values of ``word`` at Levenshtein distance 1.

    Two such words are equal after deleting one character from one or both. Words that share a deletion
    variant are linked to one representative rather than pairwise, which gives the same connected components.
    """
    word = F.col("word")
    delete_position = F.col("cut")
    deletions = spread(words, "word").select(
        "word", F.explode(F.sequence(F.lit(0), F.length(word))).alias("cut")
    )
    variants = deletions.withColumn(
        "rest",
        F.when(delete_position == 0, word).otherwise(
            F.overlay(word, F.lit(""), delete_position, F.lit(1))
        ),
    )
    # Window partitions stay small: at most one word per deleted position and character.
    variant_window = Window.partitionBy("rest").orderBy("cut")
    unedited_word = F.min(F.when(delete_position == 0, word)).over(variant_window)
    min_word_at_position = F.min(word).over(variant_window.rangeBetween(0, 0))
    return variants.select(
        F.coalesce(unedited_word, min_word_at_position).alias("a"), word.alias("b")
    ).filter("a != b")


def find_cooccurring_items(
    memberships: DataFrame, min_shared: int, pairs_per_task: int = _PAIRS_PER_TASK
) -> DataFrame:
    """Return ``(item_a, item_b, shared, owners_a, owners_b)`` for item pairs with at least ``min_shared`` common owners.

    A qualifying pair always has an owner outside the ``min_shared - 1`` largest. Those few owners would
    generate most of the pairs, so they are excluded from the self-join and counted through a per-item
    bit mask instead. The remaining pairs are counted in tasks of about ``pairs_per_task`` pairs.
    """
    owner_sizes = materialise(memberships.groupBy("owner").count())
    largest_owners = [
        row.owner
        for row in owner_sizes.orderBy(F.desc("count"), "owner").take(
            min(min_shared - 1, _MASK_BITS)
        )
    ]
    owner_bit = F.coalesce(
        *(
            F.when(F.col("owner") == owner, 1 << index)
            for index, owner in enumerate(largest_owners)
        ),
        F.lit(0),
    )
    item_stats = memberships.groupBy("item").agg(
        F.count("*").alias("owners"), F.bit_or(owner_bit.cast("long")).alias("mask")
    )
    items = materialise(
        item_stats.filter(F.col("owners") >= min_shared).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )

    # Spark would size these partitions by input rows, but the number of pairs is quadratic in the input.
    estimated_pairs = (
        owner_sizes.filter(owner_bit == 0)
        .agg(F.expr("sum(count * (count + 1) / 2)"))
        .first()[0]
        or 0
    )
    num_partitions = max(
        math.ceil(estimated_pairs / pairs_per_task),
        memberships.sparkSession.sparkContext.defaultParallelism,
    )
    remaining_memberships = materialise(
        memberships.filter(owner_bit == 0)
        .join(items, "item")
        .select("owner", "id", "mask")
    )
    sides = salt_join_sides(
        *(
            remaining_memberships.toDF("owner", f"id_{suffix}", f"mask_{suffix}")
            for suffix in "xy"
        ),
        ["owner"],
        _ITEMS_PER_SALT,
    )
    salted_left, replicated_right = (
        side.repartition(num_partitions, "owner", SALT_COLUMN) for side in sides
    )
    pairs = salted_left.join(replicated_right, ["owner", SALT_COLUMN]).filter(
        "id_x < id_y"
    )
    pairs = pairs.selectExpr("id_x", "id_y", "bit_count(mask_x & mask_y) AS masked")
    partitioned_pairs = pairs.repartition(num_partitions, "id_x", "id_y")
    counts = partitioned_pairs.groupBy("id_x", "id_y").agg(
        (F.count("*") + F.max("masked")).alias("shared")
    )
    counts = counts.filter(F.col("shared") >= min_shared)
    for side in "xy":
        counts = counts.join(
            items.select(F.col("id").alias(f"id_{side}"), F.struct("*").alias(side)),
            f"id_{side}",
        )
    first = F.least("x", "y")
    second = F.greatest("x", "y")
    return counts.select(
        first.item.alias("item_a"),
        second.item.alias("item_b"),
        "shared",
        first.owners.alias("owners_a"),
        second.owners.alias("owners_b"),
    )


def find_similar_sets(
    memberships: DataFrame, min_jaccard: Fraction, min_size: int
) -> DataFrame:
    """Return ``(owner_a, owner_b, shared, jaccard)`` for set pairs with a Jaccard similarity of at least ``min_jaccard``.

    Only sets with at least ``min_size`` items are compared. With items ordered by ascending frequency, two
    similar sets must overlap in their first few items (prefix filtering: Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection"). Each set also has a 64-bit sketch with one bit set per
    item, and the Hamming distance between two sketches is a lower bound on the sets' symmetric difference.
    Only pairs that pass both filters are verified, using joins so that no set has to fit in a single task.
    """
    owner_id = F.monotonically_increasing_id()
    sketch = F.bit_or(bit_mask(F.xxhash64("item"))).alias("sketch")
    size = F.col("size")
    partner_size = F.col("partner_size")
    owner_stats = (
        memberships.groupBy("owner")
        .agg(F.count("*").alias("size"), sketch)
        .filter(size >= min_size)
    )
    owners = materialise(owner_stats.withColumn("id", owner_id))
    item_frequencies = materialise(
        memberships.groupBy("item").agg(F.count("*").alias("owners"))
    )
    item_ranks = with_position(item_frequencies, ["owners", "item"]).select(
        "item", "position"
    )
    # Encode owners and items as integer IDs to reduce the size of the large shuffles below.
    with_ids = skew_join(skew_join(memberships, item_ranks, "item"), owners, "owner")
    members = materialise(
        with_ids.selectExpr("id AS owner", "position AS item", "size", "sketch")
    )
    ranked = materialise(_with_item_positions(members))

    signatures = materialise(
        _prefix_signatures(
            ranked,
            min_jaccard,
            min(_SIGNATURE_ITEMS, math.ceil(min_jaccard * min_size)),
        )
    )
    smaller_side = signatures.filter("fits_smaller").select(
        "owner", "size", "sketch", "signature"
    )
    larger_side = signatures.selectExpr(
        "owner AS partner", "size AS partner_size", "sketch AS theirs", "signature"
    )
    max_overlap = F.floor(
        (size + partner_size - F.expr("bit_count(sketch ^ theirs)")) / 2
    )
    candidates = materialise(
        salted_join(
            smaller_side,
            bloom_prefilter(larger_side, smaller_side, "signature"),
            ["signature"],
        )
        .filter("size < partner_size OR size = partner_size AND owner < partner")
        .filter(size >= _ceil_fraction(partner_size, min_jaccard))
        .filter(
            max_overlap
            >= _ceil_fraction(size + partner_size - max_overlap, min_jaccard)
        )
        .select("owner", "size", "partner", "partner_size")
        .distinct()
    )

    def get_candidate_items(id_col: str) -> DataFrame:
        return bloom_prefilter(
            members.select(F.col("owner").alias(id_col), "item"), candidates, id_col
        )

    shared_items = candidates.join(get_candidate_items("owner"), "owner").join(
        get_candidate_items("partner"), ["partner", "item"], "left_semi"
    )
    overlap_counts = shared_items.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    overlap = F.col("shared")
    union_size = size + partner_size - overlap
    similar_pairs = overlap_counts.filter(
        overlap >= _ceil_fraction(union_size, min_jaccard)
    )
    for id_col in ("owner", "partner"):
        similar_pairs = similar_pairs.join(
            owners.select("id", "owner").toDF(id_col, f"{id_col}_name"), id_col
        )
    return similar_pairs.select(
        F.least("owner_name", "partner_name").alias("owner_a"),
        F.greatest("owner_name", "partner_name").alias("owner_b"),
        "shared",
        (overlap / union_size).alias("jaccard"),
    )


def _with_item_positions(members: DataFrame) -> DataFrame:
    """Add each item's ``position`` in its set. Only sets too large for a window need a distributed sort."""
    fits_window = F.col("size") <= _MAX_WINDOW_ITEMS
    position = (
        F.row_number().over(Window.partitionBy("owner").orderBy("item")) - 1
    ).cast("long")
    large_sets = with_position(members.filter(~fits_window), ["item"], ["owner"])
    return (
        members.filter(fits_window)
        .withColumn("position", position)
        .unionByName(large_sets)
    )


def _prefix_signatures(
    ranked: DataFrame, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Return a hash signature for each combination of items that could be the first a set shares with a similar set.

    A pair is matched on ``width`` items if its smaller set has at most ``_SMALL_SET_SIZE`` items, otherwise
    on one. The overlap must cover a larger fraction of the smaller set, so that side of the join uses only
    the signatures marked ``fits_smaller``.
    """
    size = F.col("size")

    def select_prefix_items(signature_width: int, in_size_class: Column) -> DataFrame:
        def is_in_prefix(min_overlap_ratio: Fraction) -> Column:
            return (
                F.col("position")
                < size - _ceil_fraction(size, min_overlap_ratio) + signature_width
            )

        fits_smaller = in_size_class & is_in_prefix(2 * min_jaccard / (1 + min_jaccard))
        signature_columns = {
            "signature": F.xxhash64("item"),
            "fits_smaller": fits_smaller,
        }
        return (
            ranked.filter(is_in_prefix(min_jaccard))
            .withColumns(signature_columns)
            .select("owner", "size", "sketch", *signature_columns)
        )

    single_item_signatures = select_prefix_items(1, F.lit(True)).filter(
        size > _SMALL_SET_SIZE
    )
    small_set_prefixes = select_prefix_items(width, size <= _SMALL_SET_SIZE).filter(
        size <= int(_SMALL_SET_SIZE / min_jaccard)
    )
    remaining_items = F.collect_list(F.struct("signature", "fits_smaller")).alias(
        "rest"
    )
    combinations = small_set_prefixes.groupBy("owner", "size", "sketch").agg(
        remaining_items
    )
    combinations = combinations.withColumns(
        {"signature": F.lit(0), "fits_smaller": F.lit(True)}
    )
    for _ in range(width):
        combinations = combinations.selectExpr(
            "*", "posexplode(rest) AS (place, next)"
        ).selectExpr(
            "owner",
            "size",
            "sketch",
            "signature ^ next.signature AS signature",
            "fits_smaller AND next.fits_smaller AS fits_smaller",
            "slice(rest, place + 2, size(rest)) AS rest",
        )
    return combinations.drop("rest").unionByName(single_item_signatures)


def _ceil_fraction(count: Column, share: Fraction) -> Column:
    """Return ``count * share``, rounded up."""
    return F.ceil(count * share.numerator / share.denominator)
