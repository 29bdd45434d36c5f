from __future__ import annotations

from types import SimpleNamespace

import pytest

from uptake_atlas.session import run_concurrently
from uptake_atlas.workspace import materialise, new_temp_path, get_session_folder


def test_materialise_writes_to_checkpoint_dir(spark):
    df = materialise(spark.range(5))
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


@pytest.mark.parametrize("choice", [None, "false"])
def test_materialise_preserves_session_config(spark, choice):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if choice:
        session.conf.set(config_key, choice)
    run_concurrently(
        session, *[lambda: materialise(session.range(5).repartition(2))] * 3
    )
    assert session.conf.get(config_key, None) == choice


def test_temp_paths_are_unique(spark):
    assert new_temp_path(spark, "table") != new_temp_path(spark, "table")


def test_cluster_without_checkpoint_dir_raises():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_session_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
