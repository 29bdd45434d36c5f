"""Fault injection helpers that fail a job at a chosen commit to simulate losing the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest

from uptake_atlas import filesystem


def fail_before_commit(folder: str) -> AbstractContextManager[None]:
    """Fail the block after it writes a version under ``folder`` but before it commits that version."""
    return _inject_commit_failure(folder, finish=False)


def fail_after_commit(folder: str) -> AbstractContextManager[None]:
    """Fail the block immediately after it commits a version under ``folder``."""
    return _inject_commit_failure(folder, finish=True)


def list_paths(folder: str) -> set[Path]:
    """List all paths under a folder recursively, for asserting that nothing was written or deleted."""
    return set(Path(folder).rglob("*"))


@contextmanager
def _inject_commit_failure(folder: str, finish: bool) -> Iterator[None]:
    original_create_text = filesystem.create_text

    def failing_create_text(spark, path, text):
        is_target = f"/{folder}/" in path
        if finish or not is_target:
            original_create_text(spark, path, text)
        if is_target:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(filesystem, "create_text", failing_create_text)
        yield
