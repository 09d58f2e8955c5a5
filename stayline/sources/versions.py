"""Versioned output that is replaced atomically, so readers never see a partial write.

Each write goes to a new numbered folder and is committed by creating an empty marker file last:

    out/v000001/_DONE    a previous version
    out/v000002/_DONE    the current version
    out/v000003/         an interrupted run; ignored

Nothing is deleted, so a failed rerun leaves the last committed version in place. Concurrent
writers to the same folder are not supported.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from stayline.sources import filesystem

_COMMIT_MARKER = "_DONE"
_FOLDERS_PER_LISTING = 16


class Version(NamedTuple):
    """A numbered version folder. The label is set by the writer and stored in the commit marker's name."""

    number: int
    path: str
    label: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder containing the version history of one output."""

    spark: SparkSession
    root: str

    def published(
        self, predicate: Callable[[int], bool] = lambda number: True
    ) -> Iterator[Version]:
        """Yield committed versions, newest first, lazily listing only those whose number matches `predicate`."""
        numbers = list(filter(predicate, self._numbers()))
        for start in range(0, len(numbers), _FOLDERS_PER_LISTING):
            folder_names = ",".join(
                map(_folder_name, numbers[start : start + _FOLDERS_PER_LISTING])
            )
            markers = filesystem.glob(
                self.spark, f"{self.root}/{{{folder_names}}}/{_COMMIT_MARKER}*"
            )
            yield from sorted(map(self._marked, markers), reverse=True)

    def latest(self) -> Version | None:
        """Return the latest committed version, or `None` if there is none."""
        return next(self.published(), None)

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = max(self._numbers(), default=0) + 1
        version = Version(number, f"{self.root}/{_folder_name(number)}", label)
        yield version
        marker = f"{_COMMIT_MARKER}.{label}" if label else _COMMIT_MARKER
        filesystem.create_marker(self.spark, f"{version.path}/{marker}")

    def _marked(self, marker_path: str) -> Version:
        _, folder, filename = marker_path.rsplit("/", 2)
        return Version(
            int(folder.removeprefix("v")),
            f"{self.root}/{folder}",
            label=filename.partition(".")[2],
        )

    def _numbers(self) -> list[int]:
        """Return all version numbers, including uncommitted ones, in descending order."""
        matches = (
            re.search(r"/v(\d+)\Z", path)
            for path in filesystem.glob(self.spark, f"{self.root}/v*")
        )
        return sorted({int(match[1]) for match in matches if match}, reverse=True)


def fingerprint(payload: object) -> str:
    """Return the SHA-256 hash of a JSON-serializable `payload`, for use as a version label."""
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()


def _folder_name(number: int) -> str:
    return f"v{number:06d}"
