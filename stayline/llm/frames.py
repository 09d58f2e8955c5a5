"""Shared DataFrame transformations. All are skew-safe: none sends a large group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from stayline.session import default_settings
from stayline.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)

ROW_KEY = "struct<id: long, content: long>"
# Applied while materializing a table: clean up shuffle files afterwards and keep Arrow batches small.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_SALT = "_salt"
_SALTS_PRESENT = "_salts_present"
_SALTS = 64
_RANGE, _CARRIED = "_range", "_carried"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder so that it survives executor loss."""
    return materialize_result(df.sparkSession, purpose, lambda: df)


def materialize_result(
    spark: SparkSession, purpose: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then clean up its shuffle files and intermediate tables."""
    path = f"{create_scratch_folder(spark, purpose)}/table"
    with default_settings(spark, _MATERIALIZE_CONF), scratch_scope():
        return write_and_read(build(), path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a key for joining results back to their rows, even if ids are null or duplicated.

    Its fields are nullable to match a materialized key. Otherwise a join would add a cast and an extra shuffle.
    """
    return struct(xxhash64(id_column), xxhash64(*content_columns)).cast(ROW_KEY)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row, keeping only the groups that satisfy `having`.

    Unlike a window function, this aggregates before the shuffle and joins back on a salt hashed from
    `spread_by`. Keys must not be null.
    """
    salted, groups = _salted_groups(rows, keys, spread_by, aggregates)
    if having is not None:
        groups = groups.where(having)
    return salted.join(_explode_salts(groups), [*keys, _SALT]).drop(_SALT)


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `rows` to a lookup table with one row per key, salting the join key to handle skew."""
    salted, groups = _salted_groups(rows, keys, spread_by, ())
    return salted.join(
        _explode_salts(groups.join(lookup, list(keys))), [*keys, _SALT], "left"
    ).drop(_SALT)


def _salted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    aggregates: Sequence[Column],
) -> tuple[DataFrame, DataFrame]:
    """Return the salted rows and their group aggregates, including a bitmask of each group's salts."""
    salted = rows.withColumn(_SALT, pmod(xxhash64(*spread_by), lit(_SALTS)).cast("int"))
    salt_mask = bit_or(expr(f"shiftleft(1L, {_SALT})")).alias(_SALTS_PRESENT)
    return salted, salted.groupBy(*keys).agg(salt_mask, *aggregates)


def _explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group only for the salts its rows use, which limits the fan-out of small groups."""
    salts = F.filter(
        sequence(lit(0), lit(_SALTS - 1)),
        lambda salt: bit_get(_SALTS_PRESENT, salt) == 1,
    )
    return groups.withColumn(_SALT, explode(salts)).drop(_SALTS_PRESENT)


def range_partition(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Range-partition the rows and materialize them with their partition ids, for `with_prefix_sums`."""
    return stored(
        rows.repartitionByRange(*order_by).withColumn(_RANGE, spark_partition_id()),
        "ranges",
    )


def with_prefix_sums(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **values: Column,
) -> DataFrame:
    """Add each named value's exclusive prefix sum: its sum over the preceding rows of the same group.

    `partitioned` must come from `range_partition(rows, *keys, *order_by)`. Each partition is summed
    independently, starting from an offset row that holds the total of the preceding partitions.
    Only those partition totals are shuffled to a single task.
    """
    rows = partitioned.withColumns(values)
    preceding = (Window.unboundedPreceding, -1)
    offset_window = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(*preceding)
    local_window = (
        Window.partitionBy(*keys, _RANGE)
        .orderBy(desc(_CARRIED), *order_by)
        .rowsBetween(*preceding)
    )
    offsets = (
        rows.groupBy(*keys, _RANGE)
        .agg(*(F.sum(name).alias(name) for name in values))
        .withColumns(
            {name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in values}
        )
    )
    return (
        rows.withColumn(_CARRIED, lit(False))
        .unionByName(offsets.withColumn(_CARRIED, lit(True)), allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(local_window) for name in values})
        .where(~col(_CARRIED))
        .drop(_CARRIED)
    )
