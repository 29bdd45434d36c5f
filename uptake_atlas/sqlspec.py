"""DuckDB reference queries, stored alongside the jobs, that independently specify each job's output.

Each ``.sql`` file is named after the result it computes. Its first line may declare dependencies on
other queries that it reads as tables: ``-- uses: combined_report, sites``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)")


def has_sql(name: str) -> bool:
    """Return whether the named job has a reference query."""
    return name in _find_sql_files()


def build_sql(name: str) -> str:
    """Build a self-contained query over the input tables, inlining its dependencies as CTEs."""
    ctes = [
        f"{cte} AS MATERIALIZED (\n{_read_statement(cte)}\n)"
        for cte in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.match(_read_statement(name))
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


def _read_statement(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
