"""Combine stored time series from any producer into a single table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, size, when

from stayline.partitioning import group_by_high_cardinality
from stayline.plans.extraction import ALL_DATA, SERIES_FOLDERS, write_all_data
from stayline.schema import OFFSET, STAY_ID, dataset_columns
from stayline.sources.csv_input import find_missing_columns, rename_columns
from stayline.sources.csv_tree import PATH, CsvTree
from stayline.sources.outputs import OutputFolder
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.stay_exports import STAY_SERIES
from stayline.study import DEFAULT_STUDY, Study

SKIPPED_FILES = "skipped_files"
# Tables that may contain a run's series, in priority order. Only the first one present is read.
_SERIES_TABLES = (ALL_DATA, STAY_SERIES, SERIES_FOLDERS)
# Group 1 captures the path of a run's table or a stored stage; group 2 captures its output folder.
_OUTPUT_PATH_PATTERN = r"^(((?:[^/]+/)*?)(?:v\d{6,}/[^/]+|stages/[^/]+/v\d{6,}))/"
_CSV_NAME_PATTERN = r"\.csv(\.(gz|bz2|zst))?$"


@scratch_scope()
def combine_batches(
    spark: SparkSession,
    batch_root: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Combine all CSV series under `batch_root`, write them as `all_data`, and return the result.

    Columns are mapped using each file's own header. Item names are accepted as aliases for variables,
    and missing columns are null. In output folders written by this library, only one copy of the current
    run's series is read. All other files are listed in `skipped_files` with a reason. A line with extra
    fields or a duplicate (stay, bin) key fails the job before anything is published.
    """
    tree = CsvTree(spark, batch_root)
    is_csv = col(PATH).rlike(_CSV_NAME_PATTERN)
    is_current = _is_current(tree, batch_root)
    item_to_variable = dict(zip(study.items, study.variables))
    headers_df = tree.headers(is_csv & is_current).withColumn(
        "header", rename_columns(item_to_variable)
    )
    has_key = col("header").isNotNull() & (
        size(find_missing_columns([STAY_ID, OFFSET])) == 0
    )
    has_variable = size(find_missing_columns(study.variables)) < len(study.variables)
    series_df = tree.rows(
        is_csv & is_current,
        headers_df.where(has_key & has_variable),
        dataset_columns(study.variables),
    )
    combined_df = materialize(series_df, "series")

    if (
        duplicate := group_by_high_cardinality(
            combined_df.select(STAY_ID, OFFSET), STAY_ID, OFFSET
        )
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(
            f"stay {duplicate[STAY_ID]}, bin {duplicate[OFFSET]} is stored more than once in {batch_root}"
        )

    skip_reason = (
        when(~is_current, "not the current series of its output folder")
        .when(~is_csv, "not named as CSV")
        .when(~has_key, "lacks the stay or the offset")
        .when(~has_variable, "holds no variable")
    )
    skipped_df = (
        tree.files.join(headers_df, PATH, "left")
        .select(PATH, skip_reason.alias("reason"))
        .dropna()
    )
    with OutputFolder(spark, output_dir).new_run(keep_others=True) as tables:
        tables.write_parquet(SKIPPED_FILES, skipped_df)
        return write_all_data(combined_df, tables)


def _is_current(tree: CsvTree, root: str) -> Column:
    """Build a predicate matching files outside any output folder or in their folder's current series table."""
    table_path, root = regexp_extract(PATH, _OUTPUT_PATH_PATTERN, 1), root.rstrip("/")
    folders_df = (
        tree.files.where(table_path != "")
        .select(regexp_extract(PATH, _OUTPUT_PATH_PATTERN, 2))
        .distinct()
    )
    current_paths = [""]
    for (folder,) in folders_df.collect():
        paths = (
            OutputFolder(tree.files.sparkSession, f"{root}/{folder}").current().paths
        )
        current_paths += [
            paths[name].removeprefix(f"{root}/")
            for name in _SERIES_TABLES
            if name in paths
        ][:1]
    return table_path.isin(current_paths)
