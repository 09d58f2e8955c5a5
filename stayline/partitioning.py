"""Helpers that scale scan and shuffle parallelism with input size, and join without buffering the larger side.

Spark sizes shuffle partitions by compressed bytes and never exceeds the session's configured number
of shuffle partitions. A wide time series is sparse: it compresses very well in a shuffle, but needs far
more memory in a sort or aggregation. With Spark's defaults, per-task memory grows with table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, GroupedData, SparkSession

from stayline.session import SHUFFLE_PARTITIONS

PARQUET_BYTES_PER_TASK = 4 << 20
# A scan task only buffers rows for the next shuffle, so it can handle the input of several sort tasks.
_TASKS_PER_SPLIT = 4
# Approximate ratio of a table's text size to its Parquet size.
_TEXT_RATIO = 8
# A stored series is mostly nulls and repeated values, so scale its size by its measure count divided by this.
_MEASURES_PER_COUNT = 4
_UNKNOWN_SIZE = 2**63 - 1


def read_in_splits(
    spark: SparkSession, read: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Load a Parquet table via `read` in splits of a few megabytes, or one row group if that is larger.

    A task writing to many shuffle partitions buffers all of its rows, and a default Spark split can
    contain over ten million. Split size comes from the session that created the scan, so large tables
    are read in a copy of the session to leave the caller's configuration unchanged.
    """
    df = read(spark.read)
    split_bytes = _TASKS_PER_SPLIT * PARQUET_BYTES_PER_TASK
    if _input_bytes(df) <= split_bytes:
        return df
    num_measures = sum(dtype == "double" for _, dtype in df.dtypes)
    split_bytes = (
        split_bytes * _MEASURES_PER_COUNT // max(num_measures, _MEASURES_PER_COUNT)
    )
    default_split_bytes = spark._jconf.filesMaxPartitionBytes()
    open_cost_bytes = spark._jconf.filesOpenCostInBytes()
    if default_split_bytes <= split_bytes:
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        open_cost_bytes * split_bytes // default_split_bytes,
    )
    # A union uses the session of its left side. The optimizer then prunes that side because it is empty.
    return spark.createDataFrame([], df.schema).limit(0).union(read(scan_session.read))


def repartition_by_input_size(
    rows: DataFrame, *keys: str | Column, ranges: bool = False
) -> DataFrame:
    """Repartition by `keys` so that each task handles a few megabytes of input, regardless of total size.

    Uses hash partitioning, or range partitioning if `ranges` is set. If the input needs at most
    one task per core, Spark chooses the partition count.
    """
    num_partitions = _estimate_partitions(rows)
    repartition = rows.repartitionByRange if ranges else rows.repartition
    return repartition(num_partitions, *keys) if num_partitions else repartition(*keys)


def group_by_high_cardinality(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality keys, where groups are small and their number grows with the input.

    A task keeps all of its groups in memory, and an aggregation's own shuffle cannot be given more partitions.
    Large inputs are therefore repartitioned first, so pass only the columns that the aggregation needs.
    """
    num_partitions = _estimate_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys) if num_partitions else rows
    ).groupBy(*keys)


def hash_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a much smaller table, such as one row per stay. Each task holds only its partition of that table.

    Without a broadcast, Spark would sort the large side in too few tasks. A shuffle hash join streams
    the large side instead, and still lets Spark split skewed partitions.
    """
    if _estimate_partitions(rows) and not _fits_broadcast(lookup_df):
        lookup_df = lookup_df.hint("shuffle_hash")
    return rows.join(lookup_df, list(keys), how)


def is_large(rows: DataFrame) -> bool:
    """Return whether a DataFrame's input needs more partitions than Spark would use by default."""
    return _estimate_partitions(rows) is not None


def _estimate_partitions(rows: DataFrame) -> int | None:
    """Return the partition count needed for a DataFrame's input, or None if Spark's default is sufficient."""
    spark = rows.sparkSession
    required_partitions = math.ceil(_input_bytes(rows) / PARQUET_BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    # With fewer partitions than configured, a downstream join would trigger another shuffle.
    return max(required_partitions, shuffle_partitions)


def _fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's input size as equivalent narrow Parquet bytes. Sources of unknown size count as 0."""
    if rows.isStreaming:
        return 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and (size := leaf.relation().sizeInBytes()) < _UNKNOWN_SIZE
        ):
            num_measures = leaf.schema().catalogString().count(":double")
            size = max(size, size * num_measures // _MEASURES_PER_COUNT)
            total_bytes += (
                size // _TEXT_RATIO
                if leaf.relation().toString().lower() in ("csv", "text")
                else size
            )
    return total_bytes
