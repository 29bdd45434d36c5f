"""Test every job on edge-case, random, sample and empty tables."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, get_query_plan
from tests.planning import plans_written
from uptake_atlas.registry import all_jobs
from uptake_atlas.sqlspec import has_sql, build_sql

JOBS = all_jobs()
DATA_DIR_FIXTURES = ("awkward_dir", "random_dir", "sample_dir", "empty_dir")
UNSCALABLE_PLAN_PATTERN = "Cartesian|NestedLoop|BatchEvalPython"


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, get_query_plan(result_df))
    if has_sql(name):
        assert_matches_sql(result_df, data_dir, build_sql(name))
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Yield futures for the selected checks, run concurrently because small jobs leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)

    def submit_checks(fixture_names):
        cases = [
            (params["name"], params["folder"])
            for params in selected_params
            if params["folder"] in fixture_names
        ]
        return {
            case: pool.submit(check, spark, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }

    # Capturing a write's query plan means planning it twice, which is slow, so only do it for the first dataset.
    with plans_written(forbidden=UNSCALABLE_PLAN_PATTERN):
        plan_checked_futures = submit_checks(DATA_DIR_FIXTURES[:1])
        wait(plan_checked_futures.values())
    yield plan_checked_futures | submit_checks(DATA_DIR_FIXTURES[1:])
    pool.shutdown(cancel_futures=True)


def test_every_job_has_docstring():
    assert all(inspect.getdoc(job) for job in JOBS.values())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("name", "unread_column", "pushed_filter"),
    [
        ("lsoa_profile", "geometry", "EqualTo(layer,lsoa)"),
        ("authority_profile", "geometry", "Not(StringStartsWith(area_code,E09))"),
        ("source_freshness", "content", "In(dataset"),
        ("stage_funnel", "why_important", "IsNotNull(project_name)"),
        ("reconcile_api_projects", "why_important", "EqualTo(entity,Project)"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, name, unread_column, pushed_filter
):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert pushed_filter in plan
    assert unread_column not in plan
