"""Compare the datasets written by two runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, every, lit, struct, when

from stayline.partitioning import repartition_by_input_size
from stayline.plans.cohort import DIAGNOSES
from stayline.plans.extraction import read_dataset
from stayline.schema import (
    DIAGNOSIS,
    DIAGNOSIS_CODES,
    OFFSET,
    STAY_ID,
    require_columns,
    value_columns,
)
from stayline.sources.outputs import OutputFolder

TOLERANCE = 1e-6


def compare_runs(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Return the `differences` between the current runs of two output folders, without modifying either.

    Diagnosis codes are not stable across runs, so diagnoses are compared by text.
    """

    def read_with_diagnosis_text(folder: str) -> DataFrame:
        tables = OutputFolder(spark, folder).current()
        df = read_dataset(tables).join(
            tables.read_parquet(DIAGNOSES).select(*DIAGNOSIS_CODES), DIAGNOSIS, "left"
        )
        return df.drop(DIAGNOSIS).withColumnRenamed("diagnosis", DIAGNOSIS)

    return differences(
        read_with_diagnosis_text(old_dir), read_with_diagnosis_text(new_dir)
    )


def differences(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per stay and bin that was `added`, `removed` or `changed` between two datasets.

    `changed_columns` lists the differing columns in sorted order. Comparisons are null-safe, and doubles
    within `tolerance` are treated as equal. `whole_stay` is true if the stay exists in only one dataset.
    Series length is bounded in a dataset, so a window over an entire stay is safe.
    """
    require_columns(old_df.columns, new_df.columns, "the old dataset")
    require_columns(new_df.columns, old_df.columns, "the new dataset")
    column_names = sorted(value_columns(new_df))
    dtypes = dict(new_df.dtypes)
    before = col("before")
    after = col("after")
    stay_window = Window.partitionBy(STAY_ID)

    def column_differs(name: str) -> Column:
        is_unequal = ~before[name].eqNullSafe(after[name])
        if dtypes[name] != "double":
            return is_unequal
        return is_unequal & coalesce(
            F.abs(before[name] - after[name]) > tolerance, lit(True)
        )

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return repartition_by_input_size(
            df.select(STAY_ID, OFFSET, struct(*column_names).alias(name)),
            STAY_ID,
            OFFSET,
        )

    changed_columns = concat_ws(
        ",", *(when(column_differs(name), name) for name in column_names)
    )
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        pack_values(old_df, "before")
        .join(pack_values(new_df, "after"), [STAY_ID, OFFSET], "full")
        .select(
            STAY_ID,
            OFFSET,
            change_kind.alias("change_kind"),
            when(change_kind == "changed", changed_columns).alias("changed_columns"),
        )
        .withColumn(
            "whole_stay",
            every(col("change_kind") == "added").over(stay_window)
            | every(col("change_kind") == "removed").over(stay_window),
        )
        .where(~col("changed_columns").eqNullSafe(""))
    )
