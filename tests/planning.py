"""Capture the query plans of a job's intermediate writes, which do not appear in the plan of its result."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparing import get_query_plan


@contextmanager
def plans_written(forbidden: str | None = None) -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written, from any thread, while the context is active.

    Raises ``AssertionError`` if a plan matches the ``forbidden`` regex.
    """
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plan = get_query_plan(df)
        assert forbidden is None or not re.search(forbidden, plan), plan
        plans.append(plan)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_plan)
        yield plans
