"""A job's output folder: named tables in Parquet or CSV with headers, published atomically per run.

    out/v000002/all_stays/
    out/v000002/all_data/
    out/v000002/_TABLES      manifest of the run's tables and their paths
    out/v000002/_DONE        commit marker that publishes the tables atomically

See `stayline.sources.versions` for version numbering.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from stayline.schema import Columns, to_ddl
from stayline.sources import filesystem
from stayline.sources.scratch import create_scratch_folder, write_and_read
from stayline.sources.versions import VersionedFolder

_TABLE_LIST = "_TABLES"
# Standard CSV with quotes escaped by doubling. Strings round-trip untrimmed; empty strings become null.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit the file size: a multiline CSV file is not splittable, so it is read by a single task.
_ROWS_PER_FILE = 5_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured with the library's CSV dialect."""
    return df.write.format("csv").options(
        **CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE
    )


def csv_reader(spark: SparkSession, columns: Columns) -> DataFrameReader:
    """Return a reader for `csv_writer` output that fails on mismatched headers and malformed values."""
    return (
        spark.read.format("csv")
        .schema(to_ddl(columns))
        .options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
        .option("multiLine", "string" in columns.values())
    )


@dataclass(frozen=True)
class RunReader:
    """A reader for the snapshot of one run's tables, unaffected by later runs."""

    spark: SparkSession
    folder: str
    paths: dict[str, str]

    def path(self, table_name: str) -> str:
        """Return the path of a table's folder."""
        if table_name not in self.paths:
            raise FileNotFoundError(f"no finished table {table_name} in {self.folder}")
        return self.paths[table_name]

    def read_csv(self, table_name: str, columns: Columns) -> DataFrame:
        """Read a CSV table."""
        return csv_reader(self.spark, columns).load(self.path(table_name))

    def read_parquet(self, table_name: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.path(table_name))


class RunWriter(RunReader):
    """A writer for a run in progress. Each table may be written once, and threads may write concurrently."""

    def add(self, table_name: str) -> str:
        """Register a table with the run and return its output path."""
        self.paths[table_name] = f"{self.folder}/{table_name}"
        return self.paths[table_name]

    def write_csv(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV files with headers and read it back.

        A sorted DataFrame keeps its order when the files are read in file name order.
        """
        csv_writer(df).save(self.add(table_name))
        return self.read_csv(table_name, dict(df.dtypes))

    def write_parquet(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet files and read it back."""
        return write_and_read(df, self.add(table_name))


class OutputFolder:
    """A folder of versioned runs. Defaults to a scratch folder that lasts until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else create_scratch_folder(spark, "output", scoped=False)
        )
        self._versions = VersionedFolder(spark, self.root)

    def current(self) -> RunReader:
        """Return a reader for the latest published run, or one with no tables if there is no such run."""
        version = self._versions.latest()
        if version is None:
            return RunReader(self.spark, self.root, {})
        manifest = json.loads(
            filesystem.read_text(self.spark, f"{version.path}/{_TABLE_LIST}")
        )
        return RunReader(
            self.spark,
            version.path,
            {name: f"{self.root}/{path}" for name, path in manifest.items()},
        )

    @contextmanager
    def new_run(self, keep_others: bool = False) -> Iterator[RunWriter]:
        """Start a run whose tables are published atomically if the block exits without an error.

        By default, the run contains only the tables it writes. With `keep_others`, the current
        run's other tables are carried over by reference, without being copied.
        """
        inherited_paths = self.current().paths if keep_others else {}
        with self._versions.new_version() as version:
            run = RunWriter(self.spark, version.path, inherited_paths)
            yield run
            manifest = {
                name: path.removeprefix(f"{self.root}/")
                for name, path in sorted(run.paths.items())
            }
            filesystem.write_text(
                self.spark,
                f"{version.path}/{_TABLE_LIST}",
                json.dumps(manifest, indent=1),
            )

    def write_csv(self, table_name: str, df: DataFrame) -> DataFrame:
        """Add or replace one CSV table, such as a report, keeping the other current tables."""
        with self.new_run(keep_others=True) as run:
            return run.write_csv(table_name, df)

    def write_parquet(self, table_name: str, df: DataFrame) -> DataFrame:
        """Add or replace one Parquet table, keeping the other current tables."""
        with self.new_run(keep_others=True) as run:
            return run.write_parquet(table_name, df)
