"""The three raw input tables shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from stayline.partitioning import read_in_splits
from stayline.schema import (
    CHARTING_INPUT,
    LAB_INPUT,
    PATIENT_INPUT,
    Columns,
    require_columns,
)
from stayline.sources.csv_input import read_csv_table, read_rejected_lines

INPUT_FORMATS = ("csv", "parquet")
REJECTED_LINES = "rejected_lines"
REJECTED_COLUMNS = {"filepath": "string", "rejected_line": "string"}


class RawTable(NamedTuple):
    """A raw table's name, CSV file name and required columns."""

    name: str
    csv_name: str
    columns: Columns

    def path(self, input_dir: str, input_format: str) -> str:
        """Return the table's path under `input_dir`, which may be a file or a directory."""
        basename = self.csv_name if input_format == "csv" else f"{self.name}.parquet"
        return f"{input_dir}/{basename}"


PATIENT = RawTable("patient", "patient.csv", PATIENT_INPUT)
LAB = RawTable("lab", "lab.csv", LAB_INPUT)
CHARTING = RawTable("nursecharting", "nurseCharting.csv", CHARTING_INPUT)
RAW_TABLES = (PATIENT, LAB, CHARTING)


class Records:
    """The patient, lab and nurse charting tables, each opened lazily on first access.

    Attributes:
        keyed: Whether stay ids in the patient table are known to be unique and non-null.
            This holds for database extracts, but not necessarily for delivered text files.
        list_rejected: For CSV input, a function that returns the lines rejected for having extra fields.
    """

    def __init__(
        self,
        open_table: Callable[[RawTable], DataFrame],
        keyed: bool = True,
        list_rejected: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.open_table = open_table
        self.keyed = keyed
        self.list_rejected = list_rejected

    @classmethod
    def of(cls, patient: DataFrame, lab: DataFrame, charting: DataFrame) -> Records:
        """Create `Records` from existing DataFrames, regardless of their source."""
        dfs = {PATIENT.name: patient, LAB.name: lab, CHARTING.name: charting}
        return cls(lambda table: dfs[table.name])

    @classmethod
    def read(
        cls, spark: SparkSession, input_dir: str, input_format: str = "parquet"
    ) -> Records:
        """Read the raw tables from `input_dir`, at the paths given by `RawTable.path`."""
        if input_format not in INPUT_FORMATS:
            raise ValueError(
                f"unknown input format {input_format!r}; use one of {INPUT_FORMATS}"
            )

        def open_table(table: RawTable) -> DataFrame:
            path = table.path(input_dir, input_format)
            if input_format == "parquet":
                return read_in_splits(spark, lambda reader: reader.parquet(path))
            return read_csv_table(spark, path, table.columns, ordered=table is PATIENT)

        def list_rejected() -> DataFrame:
            rejected_dfs = (
                read_rejected_lines(spark, table.path(input_dir, "csv"))
                for table in RAW_TABLES
            )
            return reduce(DataFrame.union, rejected_dfs)

        if input_format == "parquet":
            return cls(open_table)
        return cls(open_table, keyed=False, list_rejected=list_rejected)

    def check(self) -> None:
        """Eagerly open all three tables and raise if a table or required column is missing."""
        for table, df in zip(RAW_TABLES, (self.patient, self.lab, self.charting)):
            require_columns(df.columns, table.columns, table.name)

    def where(self, condition: Column) -> Records:
        """Filter all three tables by `condition`."""
        return Records(
            lambda table: self.open_table(table).where(condition), self.keyed
        )

    @cached_property
    def patient(self) -> DataFrame:
        return self.open_table(PATIENT)

    @cached_property
    def lab(self) -> DataFrame:
        return self.open_table(LAB)

    @cached_property
    def charting(self) -> DataFrame:
        return self.open_table(CHARTING)
