"""Test the approximate and model-based jobs against exact results and held-out data."""

from __future__ import annotations

import math
import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_reference_query,
)
from tests.tables import with_row_ids, read_table_rows
from uptake_atlas.plans.adoption.recommend import recommend_projects
from uptake_atlas.plans.adoption.themes import NO_THEME, note_themes
from uptake_atlas.plans.areas.segments import MEASURES, area_segments
from uptake_atlas.plans.dashboards.legends import approx_layer_quantiles
from uptake_atlas.plans.history.forecast import TRAINING_CUTOFF, predict_adoption
from uptake_atlas.plans.history.trends import approx_portfolio_reach
from uptake_atlas.sqlspec import build_sql


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_layer = group_by_key(
        ((level, metric), row[metric])
        for level, profile in (("lsoa", "lsoa_profile"), ("la", "authority_profile"))
        for row in run_reference_query(data_dir, profile)
        for metric in ("bame_pct", "over_65_pct")
        if row[metric] is not None
    )
    quantiles = approx_layer_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(
        (*layer, percentile)
        for layer in values_by_layer
        for percentile in range(10, 100, 10)
    )
    for row in quantiles:
        values = sorted(values_by_layer[row.level, row.metric])
        ranks = range(
            bisect_left(values, row.value) + 1, bisect_right(values, row.value) + 1
        )
        assert row.value_count == len(values)
        assert any(
            abs(rank - len(values) * row.percentile / 100) <= 0.001 * len(values) + 1
            for rank in ranks
        )


def test_reach_estimates_are_close_to_exact_counts(spark, data_dir):
    names = group_by_key(
        (
            (row["file_name"].replace(".csv", ""), f"{row['exported_at']:%Y-%m}"),
            row["name"].replace("STP: ", "ICS: "),
        )
        for row in read_table_rows(data_dir, "export_history")
        if row["name"] is not None
    )
    estimates = approx_portfolio_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(names)
    for row in estimates:
        cumulative_names = set().union(
            *(
                names[key]
                for key in names
                if key[0] == row.portfolio and key[1] <= row.month
            )
        )
        assert row.organisations == pytest.approx(len(set(names[row[:2]])), rel=0.03)
        assert row.organisations_to_date == pytest.approx(
            len(cumulative_names), rel=0.03
        )


def test_segments_are_compact_and_converged(spark, larger_dir):
    areas = area_segments(spark, larger_dir).toArrow().to_pandas()
    complete_rows = [
        row
        for row in run_reference_query(larger_dir, "lsoa_profile")
        if None not in map(row.get, MEASURES)
    ]
    measures = group_by_key(
        (row["lsoa_code"], [row[measure] for measure in MEASURES])
        for row in complete_rows
    )
    points, segments = areas[list(MEASURES)].to_numpy(), areas["segment"].to_numpy()
    assert sorted(areas["lsoa_code"]) == sorted(measures)
    assert np.allclose(
        points, [np.mean(measures[code], axis=0) for code in areas["lsoa_code"]]
    )

    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


def test_identical_areas_share_one_segment(spark, tables):
    data_dir = tables(
        boundary_features=with_row_ids(("lsoa", code) for code in "ABC"),
        lsoa_ethnicity=[(code, 0.1) for code in "AAABC"],
        lsoa_age=[(code, 1, 1, 1, 1) for code in "ABC"],
        lsoa_deprivation=[(code, None, None, 4) for code in "ABC"],
    )
    assert (
        area_segments(spark, data_dir).groupBy("segment").count().first()["count"] == 3
    )


def test_predictions_beat_base_rate_on_held_out_organisations(spark, largest_dir):
    predictions = predict_adoption(spark, largest_dir)
    assert_matches_sql(
        predictions.drop("is_test", "probability"),
        largest_dir,
        build_sql("open_engagements"),
    )
    rows = predictions.collect()
    assert all(
        row.is_test == (zlib.crc32(row.name.encode()) % 5 == 0)
        and 0 <= row.probability <= 1
        for row in rows
    )
    base_rate = np.mean([row.adopted for row in rows if not row.is_test])
    labels, probabilities = np.array(
        [(row.adopted, row.probability) for row in rows if row.is_test]
    ).T
    assert len(labels) >= 500
    assert np.mean((labels - probabilities) ** 2) <= 0.75 * np.mean(
        (labels - base_rate) ** 2
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tables, data_dir):
    def is_held_out_after_cutoff(row):
        name = (row["name"] or "").replace("STP: ", "ICS: ")
        return (
            row["exported_at"] >= TRAINING_CUTOFF and zlib.crc32(name.encode()) % 5 == 0
        )

    history = [
        row | {"stage": "6"} if is_held_out_after_cutoff(row) else row
        for row in read_table_rows(data_dir, "export_history")
    ]
    altered_dir = tables(export_history=[tuple(row.values()) for row in history])
    original_df, altered_df = (
        predict_adoption(spark, input_dir).drop("adopted")
        for input_dir in (data_dir, altered_dir)
    )
    assert_same_rows(altered_df, collect_rows(original_df))


def test_recommendations_exclude_known_projects_and_beat_popularity_baseline(
    spark, data_dir
):
    known_projects = group_by_key(
        (row["name"], row["project_name"])
        for row in run_reference_query(data_dir, "memberships")
    )
    held_out = {}
    for name, projects in known_projects.items():
        if len(projects) >= 5:
            _, held_out[name] = min(
                (zlib.crc32(f"{name}|{project}".encode()), project)
                for project in projects
            )
            projects.remove(held_out[name])
    popularity = Counter(
        project for projects in known_projects.values() for project in projects
    )
    popularity_ranking = sorted(
        popularity, key=lambda project: (-popularity[project], project)
    )

    recommendations = group_by_key(
        (row.name, row) for row in sorted(recommend_projects(spark, data_dir).collect())
    )
    hits = baseline_hits = 0
    for name, projects in known_projects.items():
        candidates, rows = [
            project for project in popularity_ranking if project not in projects
        ], recommendations[name]
        scores = [row.score for row in rows]
        assert [row.position for row in rows] == list(range(1, len(candidates[:5]) + 1))
        assert len({row.project_name for row in rows} & set(candidates)) == len(rows)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        assert all(
            row.is_hidden == (row.project_name == held_out.get(name)) for row in rows
        )
        hits += sum(row.is_hidden for row in rows)
        baseline_hits += held_out.get(name) in candidates[:5]
    assert len(held_out) < 500 or hits >= 1.1 * baseline_hits


def test_synthetic_themes_are_recovered_despite_boilerplate(spark, tables):
    rng = random.Random(1)
    topics = {
        "Falls": ["falls", "hip", "fractures", "frailty", "balance", "stairs"],
        "Lungs": ["asthma", "inhaler", "breathing", "oxygen", "wheeze", "cough"],
        "Sugar": ["glucose", "insulin", "diabète", "diet", "sensor", "feet"],
    }
    # Synthetic notes: a boilerplate phrase followed by words sampled from the portfolio's topic.
    exports = [
        (
            f"{topic}.csv",
            None,
            f"Project {project}",
            None,
            None,
            "The board wants progress: " + " ".join(rng.sample(words, 3)),
        )
        for topic, words in topics.items()
        for project in range(6)
        for _ in range(10)
    ]
    exports += [
        ("Odd.csv", None, None, None, None, note)
        for note in ("😀 42", "", None, "The board. " * 2000 + "INSULIN diet")
    ]
    rows = note_themes(
        spark, tables(portfolio_exports=with_row_ids(exports)), themes=3
    ).collect()

    row_by_topic = {row.portfolio: row for row in rows if row.portfolio in topics}
    assert {
        topic: set(row.terms.split(", ")) for topic, row in row_by_topic.items()
    } == {key: set(topics[key]) for key in topics}
    assert all((row.notes, row.weight) == (60, 1.0) for row in row_by_topic.values())
    assert {row.theme: row.notes for row in rows if row.portfolio == "Odd"} == {
        NO_THEME: 2,
        row_by_topic["Sugar"].theme: 1,
    }
