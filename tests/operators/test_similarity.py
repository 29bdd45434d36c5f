from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from uptake_atlas.operators import similarity
from uptake_atlas.operators.similarity import (
    find_cooccurring_items,
    find_single_edit_links,
    find_similar_sets,
)
from uptake_atlas.workspace import materialise


@pytest.fixture(scope="module")
def sets():
    """Return clusters of similar sets of varied sizes, skewed by one very common item and one owner of every item."""
    rng = random.Random(1)
    items = [f"item {index}" for index in range(120)]
    items_by_owner = {"everything": {*items, "popular"}}
    for cluster in range(60):
        base_items = rng.sample(items, rng.choice([4, 5, 6, 9, 14, 16, 18, 22, 40]))
        for member in range(5):
            items_by_owner[f"owner {member} of {cluster}"] = {
                item for item in [*base_items, "popular"] if rng.random() < 0.9
            }
    return items_by_owner


def memberships(spark, items_by_owner):
    rows = [(owner, item) for owner, items in items_by_owner.items() for item in items]
    return materialise(spark.createDataFrame(rows, "owner string, item string"))


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(7, 10), 5), (Fraction(1, 2), 2)]
)
def test_similar_sets_match_brute_force_jaccard(spark, sets, threshold, min_size):
    eligible_owners = sorted(owner for owner in sets if len(sets[owner]) >= min_size)
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_owners, 2)
    ]
    expected = [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if shared >= threshold * union
    ]
    assert len(expected) > 200
    assert_same_rows(
        find_similar_sets(memberships(spark, sets), threshold, min_size), expected
    )


def test_candidate_pairs_sharing_only_a_rare_item_are_pruned(spark, monkeypatch):
    rng, materialised_dfs = random.Random(1), []
    sets = {
        f"owner {index}": set(map(str, rng.sample(range(300), 20)))
        for index in range(200)
    }
    sets |= {
        "large": set(map(str, range(1100))),
        "less large": set(map(str, range(900))),
    }

    def materialise_spy(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(similarity, "materialise", materialise_spy)
    assert_same_rows(
        find_similar_sets(memberships(spark, sets), Fraction(7, 10), 5),
        [("large", "less large", 900, 9 / 11)],
    )
    assert [df.count() for df in materialised_dfs if "partner" in df.columns] == [1]


@pytest.mark.parametrize("min_shared", [1, 5, 12])
def test_cooccurrence_counts_match_brute_force_with_skewed_owners(
    spark, sets, min_shared
):
    owner_counts = Counter(item for items in sets.values() for item in items)
    pair_counts = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, shared, owner_counts[a], owner_counts[b])
        for (a, b), shared in pair_counts.items()
        if shared >= min_shared
    ]
    assert_same_rows(
        find_cooccurring_items(memberships(spark, sets), min_shared), expected
    )


def test_cooccurrence_partition_count_scales_with_pair_count(spark):
    items = [f"item {index:02}" for index in range(40)]
    cooccurrences = find_cooccurring_items(
        memberships(spark, dict.fromkeys("abcdef", items)), 2, pairs_per_task=200
    )
    partition_counts = re.findall(
        r"hashpartitioning\((?:id_x#\w+, id_y|owner#\w+, _salt)#\w+, (\d+)\)",
        get_query_plan(cooccurrences),
    )
    assert (
        len(partition_counts) == 3 and min(map(int, partition_counts)) >= 5 * 780 / 200
    )
    assert_same_rows(
        cooccurrences, [(a, b, 6, 6, 6) for a, b in combinations(items, 2)]
    )


def test_single_edit_links_give_same_components_as_brute_force(spark):
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("abcd", k=rng.randint(5, 7))) for _ in range(400)}
        | {"xyzzy", "xzyzy"},
        key=len,
    )

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    def connected_components(links):
        component_by_word = {word: frozenset([word]) for word in words}
        for a, b in links:
            merged = component_by_word[a] | component_by_word[b]
            component_by_word.update(dict.fromkeys(merged, merged))
        return component_by_word

    actual = collect_rows(
        find_single_edit_links(spark.createDataFrame(words, "string").toDF("word"))
    )
    assert connected_components(actual) == connected_components(
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )
