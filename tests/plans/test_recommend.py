from __future__ import annotations

import random

from tests.comparing import assert_same_rows, collect_rows
from tests.planning import plans_written
from uptake_atlas.plans.adoption import recommend
from uptake_atlas.workspace import materialise


def test_input_is_scanned_only_for_indexing_and_ranking_strategies_agree(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = [
        (f"O{org_id}", f"P{project_id}")
        for org_id in range(150)
        for project_id in rng.sample(range(200), rng.randint(1, 9))
    ]
    rows += [("Nearly all", f"P{project_id}") for project_id in range(197)]
    memberships_df = materialise(
        spark.createDataFrame(rows, "name string, project_name string")
    )
    with plans_written() as plans:
        suggestions = collect_rows(recommend.suggest_projects(memberships_df))
    assert "".join(plans).count(memberships_df.inputFiles()[0].split("/")[-2]) == 3
    assert len(suggestions) >= 150 * recommend.NUM_SUGGESTIONS

    monkeypatch.setattr(recommend, "_LEADING_PLACES", 0)
    assert_same_rows(recommend.suggest_projects(memberships_df), suggestions)
