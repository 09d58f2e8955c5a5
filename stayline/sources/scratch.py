"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stayline import partitioning
from stayline.schema import Columns
from stayline.session import is_local
from stayline.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    It may be unset only in local mode, where the system temp folder is used instead.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str, scoped: bool = True) -> str:
    """Create a shared scratch folder, deleted on application exit or, if `scoped`, when the active scope ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"stayline-{label}")
    if scoped and (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scoped scratch folders created inside the block when it exits.

    Can also decorate a job that returns only data it has written to its output folder.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def single_row_frame(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as empty and can eliminate from joins."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return single_row_frame(spark).selectExpr(*null_exprs).limit(0)


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so that it can be reused without recomputation.

    The result survives executor loss, supports column pruning, and gives Spark accurate size
    statistics for deciding whether to use a broadcast join.
    """
    return write_and_read(
        frame, f"{create_scratch_folder(frame.sparkSession, label)}/table"
    )


def materialize_series(series_df: DataFrame, label: str) -> DataFrame:
    """Materialize a wide series, which compresses so well that it must be read in small splits."""
    spark = series_df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/table"
    # A row group is read by a single task, so cap its size at the split size.
    series_df.write.option(
        "parquet.block.size", partitioning.PARQUET_BYTES_PER_TASK
    ).parquet(path)
    return partitioning.read_in_splits(
        spark, lambda reader: reader.schema(series_df.schema).parquet(path)
    )
