"""Merge-on-read Parquet tables, updated incrementally through atomic commits.

Plain Parquet cannot be updated in place, and rewriting a large table for every increment would cost
far more than the increment. Each commit is therefore a version folder with only the new rows of each
table, and the latest commit takes precedence on read. Incomplete commits are never visible.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace

from stayline.functions.measures import bin_index
from stayline.functions.templates import apply_template, quoted
from stayline.partitioning import (
    hash_join,
    group_by_high_cardinality,
    repartition_by_input_size,
)
from stayline.schema import OFFSET, STAY_ID, Columns, to_ddl
from stayline.sources import filesystem
from stayline.sources.scratch import empty_frame, write_and_read
from stayline.sources.versions import Version, VersionedFolder

# Compaction requires this many eligible recent segments. A segment is eligible if it is small, or at most twice
# the size of all newer ones combined. This bounds write amplification; the byte limit caps each compaction.
COMMITS_BEFORE_COMPACTION = 16
SMALL_COMMIT_BYTES = 16 << 20
MAX_COMPACTED_BYTES = 8 << 30

_METADATA_COLUMNS = {"_commit": "int", "_cleared": "boolean"}
_STAY_FILES = ".stay_files"
_MINUTES_PER_BLOCK = 16_384


@dataclass(frozen=True)
class Table:
    """An append-only table.

    Attributes:
        by_stay: Whether to optimize for reading a few stays at a time. If set, rows are clustered
            by stay and every commit writes a stay-to-file index.
        time: Optional minute offset column, used to split a very long stay across files.
    """

    name: str
    columns: Columns
    by_stay: bool = field(default=False, kw_only=True)
    time: str | None = field(default=None, kw_only=True)

    def current_rows(self, history_df: DataFrame) -> DataFrame:
        """Return the rows of the commit history that have not been superseded."""
        return history_df

    def compacted(self, history_df: DataFrame) -> DataFrame:
        """Reduce the rows of consecutive commits to the smallest equivalent set."""
        return self.current_rows(history_df)


@dataclass(frozen=True)
class MinutesTable(Table):
    """A table of partial event pivots, merged per stay and minute by taking each column's maximum."""

    by_stay: bool = field(default=True, kw_only=True)
    time: str | None = field(default=OFFSET, kw_only=True)

    def compacted(self, history_df: DataFrame) -> DataFrame:
        non_key_columns = (
            name for name in history_df.columns if name not in (STAY_ID, OFFSET)
        )
        return group_by_high_cardinality(history_df, STAY_ID, OFFSET).agg(
            *apply_template(non_key_columns, "max({0})")
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table whose rows are upserted by `key`."""

    key: tuple[str, ...]

    def current_rows(self, history_df: DataFrame) -> DataFrame:
        non_key_columns = (name for name in history_df.columns if name not in self.key)
        return history_df.groupBy(*self.key).agg(
            *apply_template(non_key_columns, "max_by({0}, _commit)")
        )


@dataclass(frozen=True)
class StayTable(Table):
    """A table in which a commit replaces all rows of each stay that it writes or clears."""

    def current_rows(self, history_df: DataFrame) -> DataFrame:
        latest_commits_df = history_df.groupBy(STAY_ID).agg(
            F.max("_commit").alias("_commit")
        )
        return hash_join(
            history_df, latest_commits_df, [STAY_ID, "_commit"], "left_semi"
        )


@dataclass(frozen=True)
class Commit:
    """The changes from one load, with at most one write per table."""

    version: Version

    def write(
        self, table: Table, rows: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Write rows and read them back. Stays in `clear` get a tombstone that supersedes their earlier rows."""
        cast_exprs = (
            f"CAST({quoted(name)} AS {dtype})" for name, dtype in table.columns.items()
        )
        changes_df = rows.selectExpr(*cast_exprs, "false AS _cleared")
        if clear is not None:
            tombstones_df = clear.selectExpr(STAY_ID, "true AS _cleared")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_commit", lit(self.version.number))
        return _drop_tombstones(table, _store(table, changes_df, self.version.path))


class Segment(NamedTuple):
    """A folder containing the rows of commits `first` through `last`."""

    first: int
    last: int
    path: str


class TableStore:
    """A folder of tables that are committed together. Supports one writer and one compaction at a time."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[Table]) -> None:
        self.spark = spark
        self.tables = tables
        self._versions = VersionedFolder(spark, root)
        self._compactions = VersionedFolder(spark, f"{root}/compacted")

    def segments(self) -> list[Segment]:
        """Return the active segments, newest first."""
        compacted = []
        for version in self._compactions.published():
            segment = Segment(*map(int, version.label.split("-")), version.path)
            if not compacted or segment.last < compacted[-1].first:
                compacted.append(segment)
        uncompacted = self._versions.published(
            lambda number: not any(s.first <= number <= s.last for s in compacted)
        )
        return sorted(
            [*compacted, *(Segment(v.number, v.number, v.path) for v in uncompacted)],
            reverse=True,
        )

    def last_label(self) -> str | None:
        """Return the label of the latest commit, which lets a writer detect a replayed load."""
        latest_version = self._versions.latest()
        return latest_version.label if latest_version else None

    @contextmanager
    def commit(self, label: str = "") -> Iterator[Commit]:
        """Start a commit whose writes are published atomically if the block exits without an error."""
        with self._versions.new_version(label) as version:
            yield Commit(version)

    def read(self, table: Table, stays: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally filtered to `stays`. Later commits do not affect it.

        For a `by_stay` table, only the files that contain those stays are read.
        """
        paths = folders = self._folders(table, self.segments())
        if stays is not None and table.by_stay and folders:
            paths = self._files_of(folders, stays)
        if not paths:
            return empty_frame(self.spark, table.columns)
        history_df = self._history(table, paths)
        if stays is not None:
            history_df = hash_join(
                history_df, stays.select(STAY_ID), [STAY_ID], "left_semi"
            )
        return _drop_tombstones(
            table, table.current_rows(history_df) if len(folders) > 1 else history_df
        )

    def compact(self) -> None:
        """Compact small recent commits once enough have accumulated. Safe to run concurrently with the writer."""
        candidates, total_bytes = [], 0
        for segment in self.segments():
            size = filesystem.size(self.spark, segment.path)
            if (
                candidates
                and size > max(SMALL_COMMIT_BYTES, 2 * total_bytes)
                or total_bytes + size > MAX_COMPACTED_BYTES
            ):
                break
            candidates.append(segment)
            total_bytes += size
        if len(candidates) < COMMITS_BEFORE_COMPACTION:
            return
        with self._compactions.new_version(
            f"{candidates[-1].first}-{candidates[0].last}"
        ) as version:
            for table in self.tables:
                if folders := self._folders(table, candidates):
                    _store(
                        table,
                        table.compacted(self._history(table, folders)),
                        version.path,
                    )

    def _folders(self, table: Table, segments: Sequence[Segment]) -> list[str]:
        paths = (f"{segment.path}/{table.name}" for segment in segments)
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _files_of(self, folders: Sequence[str], stays: DataFrame) -> list[str]:
        index_df = self.spark.read.schema(f"{STAY_ID} bigint, file string").parquet(
            *(f + _STAY_FILES for f in folders)
        )
        folder_uri = regexp_replace("_metadata.file_path", f"{_STAY_FILES}/[^/]+$", "/")
        files_df = index_df.select(
            STAY_ID, concat(folder_uri, "file").alias("uri")
        ).join(stays, STAY_ID, "left_semi")
        return [unquote(row.uri) for row in files_df.select("uri").distinct().collect()]

    def _history(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            to_ddl({**table.columns, **_METADATA_COLUMNS})
        ).parquet(*paths)


def _store(table: Table, rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{table.name}"
    if not table.by_stay:
        return write_and_read(rows, path)
    time_bins = [bin_index(table.time, _MINUTES_PER_BLOCK)] if table.time else []
    stored_df = write_and_read(
        repartition_by_input_size(rows, STAY_ID, *time_bins).sortWithinPartitions(
            STAY_ID
        ),
        path,
    )
    stored_df.select(
        STAY_ID, col("_metadata.file_name").alias("file")
    ).distinct().write.parquet(path + _STAY_FILES)
    return stored_df


def _drop_tombstones(table: Table, rows: DataFrame) -> DataFrame:
    return rows.where("NOT _cleared").selectExpr(*map(quoted, table.columns))
