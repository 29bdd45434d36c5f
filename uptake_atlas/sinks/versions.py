"""Versioned output folders with atomic commits.

A dataset is replaced by writing the next version alongside the previous one and then adding a commit marker.
Readers use only committed versions, so they never see a partial write, and a run interrupted at
any point can safely be restarted. This module never deletes anything: :func:`find_obsolete_folders`
lists the folders that an operator may remove.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from uptake_atlas import filesystem

_VERSION_MARKER_FILE = "_version.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


@dataclass
class Version:
    """A version's number, path, writer metadata (``details``) and the versions it depends on (``builds_on``)."""

    number: int
    path: str
    details: dict[str, Any]
    builds_on: list[int] = field(default_factory=list)


class VersionedFolder:
    """Manage the versions under one path. Supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def current(self, as_of: int | None = None) -> Version | None:
        """Return the latest committed version, at or before ``as_of`` if given, or ``None`` if there is none."""
        return next(self._finished(as_of), None)

    def current_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        current = self.current()
        return current.number if current else -1

    def in_use(self, as_of: int | None = None) -> list[Version]:
        """Return the :meth:`current` version, followed by the versions it depends on."""
        versions = self._finished(as_of)
        current = next(versions, None)
        if current is None:
            return []
        dependencies = (
            version for version in versions if version.number in current.builds_on
        )
        return [current, *itertools.islice(dependencies, len(current.builds_on))]

    def superseded(self) -> list[str]:
        """Return older, unreferenced version folders. The previous version is retained for slow readers and replays."""
        recent_numbers = [
            version.number for version in itertools.islice(self._finished(), 2)
        ]
        retained_paths = {
            version.path for number in recent_numbers for version in self.in_use(number)
        }
        return [
            path
            for number, path in self._folders()
            if number <= max(recent_numbers, default=-1) and path not in retained_paths
        ]

    @contextmanager
    def writing(self, number: int | None = None, **details: Any) -> Iterator[Version]:
        """Yield a new version, by default with the next number, and commit it if the block succeeds."""
        number = self.current_number() + 1 if number is None else number
        version = Version(
            number, f"{self._path}/v{number:010d}-{uuid.uuid4().hex[:8]}", details
        )
        yield version
        marker = json.dumps(
            {"details": version.details, "builds_on": version.builds_on}
        )
        filesystem.create_text(
            self._spark, f"{version.path}/{_VERSION_MARKER_FILE}", marker
        )

    def _folders(self) -> list[tuple[int, str]]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch,
                filesystem.list_subfolders(self._spark, self._path),
            ),
        )
        return sorted(
            ((int(match[1]), f"{self._path}/{match[0]}") for match in matches),
            reverse=True,
        )

    def _finished(self, as_of: int | None = None) -> Iterator[Version]:
        for number, path in self._folders():
            in_range = as_of is None or number <= as_of
            if in_range and (
                marker := filesystem.read_text(
                    self._spark, f"{path}/{_VERSION_MARKER_FILE}"
                )
            ):
                yield Version(number, path, **json.loads(marker))


def find_obsolete_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the folders under ``path`` that can be deleted without affecting any dataset or store."""
    yield from VersionedFolder(spark, path).superseded()
    for name in itertools.filterfalse(
        _VERSION_NAME_PATTERN.fullmatch, filesystem.list_subfolders(spark, path)
    ):
        yield from find_obsolete_folders(spark, f"{path}/{name}")
