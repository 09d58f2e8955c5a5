"""Readers for deliveries: folders that each contain the three raw CSV tables for a batch of stays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    regexp_extract,
    size,
    struct,
    substring_index,
    when,
)

from stayline.functions.parsing import is_one_of
from stayline.schema import FILE_ORDER
from stayline.sources.csv_input import (
    CsvFiles,
    CsvFolder,
    CsvTexts,
    filter_valid_lines,
    find_missing_columns,
)
from stayline.sources.tables import RAW_TABLES, RawTable, Records

DELIVERY_ID = "deliveryid"
_FILE_NAMES = [table.csv_name for table in RAW_TABLES]


@dataclass(frozen=True)
class Deliveries:
    """Delivered files, backed by a folder or an archive table.

    Attributes:
        source: The CSV source that reads and parses the files.
        files: The source's files, each with its `deliveryid` and `filename`.
    """

    source: CsvFiles
    files: DataFrame

    @classmethod
    def from_table(cls, texts_df: DataFrame) -> Deliveries:
        """Load files archived in a table of `filepath`, `deliveryid`, `filename` and `filetext`."""
        source = CsvTexts(texts_df)
        return cls(source, source.files)

    @classmethod
    def from_folder(cls, spark: SparkSession, inbox_path: str) -> Deliveries:
        """Load files from `<inbox_path>/<deliveryid>/`, skipping folders with non-numeric names."""
        source = CsvFolder(spark, inbox_path, _FILE_NAMES)
        files_df = source.files.withColumns(
            {
                DELIVERY_ID: regexp_extract(
                    "relative_path", r"^(\d+)/[^/]+$", 1
                ).try_cast("bigint"),
                "filename": substring_index("filepath", "/", -1),
            }
        )
        return cls(source, files_df.where(col(DELIVERY_ID).isNotNull()))

    def without(self, rejected_df: DataFrame) -> Deliveries:
        """Return the deliveries whose ID is not in `rejected_df`."""
        return Deliveries(
            self.source,
            self.files.join(rejected_df.select(DELIVERY_ID), DELIVERY_ID, "left_anti"),
        )

    def checked_files(self) -> DataFrame:
        """Return the files with an expected name, with their validation `status` and `missing_columns`."""
        missing_columns = coalesce(
            *(
                when(col("filename") == t.csv_name, find_missing_columns(t.columns))
                for t in RAW_TABLES
            )
        )
        status = (
            when(col("header").isNull(), "empty")
            .when(col("missing_columns").isNotNull(), "bad_header")
            .otherwise("ok")
        )
        return (
            self.files.where(is_one_of("filename", _FILE_NAMES))
            .withColumn(
                "missing_columns", nullif(array_join(missing_columns, ","), lit(""))
            )
            .withColumn("status", status)
        )

    def stray_files(self) -> DataFrame:
        """Return the `filepath` of files ignored for having an unexpected name or being outside a delivery."""
        return self.source.files.select("filepath").join(
            self.checked_files(), "filepath", "left_anti"
        )

    def statuses(self) -> DataFrame:
        """Return the status of each expected file per delivery: `absent`, `empty`, `bad_header` or `ok`."""
        expected_df = (
            self.files.select(DELIVERY_ID)
            .distinct()
            .withColumn("filename", explode(lit(_FILE_NAMES)))
        )
        return expected_df.join(
            self.checked_files(), [DELIVERY_ID, "filename"], "left"
        ).select(
            DELIVERY_ID,
            "filename",
            coalesce("status", lit("absent")).alias("status"),
            "missing_columns",
            "filepath",
        )

    def lines(self) -> DataFrame:
        """Parse the data lines of the files with an expected name, without extracting typed columns."""
        return self.source.parse(
            self.files.where(is_one_of("filename", _FILE_NAMES)), {}
        )

    def line_counts(self) -> DataFrame:
        """Count data lines, and those with too few or too many fields, for each file that has any."""
        return (
            self.lines()
            .groupBy("filepath")
            .agg(
                count("*").alias("data_lines"),
                count_if(col("surplus") < 0).alias("short_lines"),
                count_if(col("surplus") > 0).alias("rejected_lines"),
            )
        )

    def parse(self, table: RawTable) -> DataFrame:
        """Parse a table's files with `CsvFiles.parse`, skipping files that are missing required columns."""
        is_valid_file = (col("filename") == table.csv_name) & (
            size(find_missing_columns(table.columns)) == 0
        )
        return self.source.parse(self.files.where(is_valid_file), table.columns)

    def records(self) -> Records:
        """Return the valid rows of all deliveries, with file path and line number as their sort key."""

        def read_table(table: RawTable) -> DataFrame:
            valid_df = filter_valid_lines(self.parse(table))
            return valid_df.select(
                *table.columns, struct("filepath", "line_no").alias(FILE_ORDER)
            )

        return Records(read_table, keyed=False)
