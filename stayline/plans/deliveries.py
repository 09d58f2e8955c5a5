"""Jobs that ingest and validate CSV deliveries and extract datasets from them.

Files are read from the `csv_files.parquet` table in `data_dir`. With `inbox=True`, `data_dir`
is instead a folder of files laid out as `<deliveryid>/<filename>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.functions.templates import apply_template
from stayline.plans.extraction import write_dataset
from stayline.plans.stages import Extraction
from stayline.session import run_concurrently
from stayline.sources.csv_input import filter_valid_lines, rejected_lines
from stayline.sources.deliveries import DELIVERY_ID, Deliveries
from stayline.sources.outputs import OutputFolder
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.tables import CHARTING, LAB, PATIENT, REJECTED_LINES, RawTable
from stayline.study import DEFAULT_STUDY, Study

REJECTED_DELIVERIES = "refused_deliveries"
UNEXPECTED_FILES = "stray_files"


def open_deliveries(
    spark: SparkSession, data_dir: str, inbox: bool = False
) -> Deliveries:
    """The delivered files of a data folder or an inbox."""
    if inbox:
        return Deliveries.from_folder(spark, data_dir)
    return Deliveries.from_table(spark.read.parquet(f"{data_dir}/csv_files.parquet"))


def ingest(deliveries: Deliveries, table: RawTable, output: OutputFolder) -> DataFrame:
    """Parse one table's files into typed rows, each with its `filepath` and `line_no`.

    Invalid input is written separately: `<table>_bad_files` lists files with missing columns, and
    `<table>_rejected_lines` contains lines with extra fields.
    """
    bad_files_df = (
        deliveries.checked_files()
        .where((col("filename") == table.csv_name) & (col("status") == "bad_header"))
        .select("filepath", "missing_columns")
    )

    with output.new_run(keep_others=True) as tables:
        parsed_df, _ = run_concurrently(
            output.spark,
            lambda: materialize(deliveries.parse(table), "lines"),
            lambda: tables.write_parquet(f"{table.name}_bad_files", bad_files_df),
        )
        tables.write_parquet(f"{table.name}_rejected_lines", rejected_lines(parsed_df))
    return filter_valid_lines(parsed_df)


def read_patient_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: bool = False,
) -> DataFrame:
    """Run `ingest` on every delivered `patient.csv`."""
    return ingest(
        open_deliveries(spark, data_dir, inbox),
        PATIENT,
        OutputFolder(spark, output_dir),
    )


def read_lab_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: bool = False,
) -> DataFrame:
    """Run `ingest` on every delivered `lab.csv`."""
    return ingest(
        open_deliveries(spark, data_dir, inbox), LAB, OutputFolder(spark, output_dir)
    )


def read_charting_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: bool = False,
) -> DataFrame:
    """`ingest` for every delivered `nurseCharting.csv`."""
    return ingest(
        open_deliveries(spark, data_dir, inbox),
        CHARTING,
        OutputFolder(spark, output_dir),
    )


def validate_csv_files(
    spark: SparkSession, data_dir: str, *, inbox: bool = False
) -> DataFrame:
    """Return the status of each expected file in each delivery, with line counts for valid files."""
    deliveries = open_deliveries(spark, data_dir, inbox)
    count_columns = apply_template(
        ("data_lines", "short_lines", "rejected_lines"),
        "IF(status = 'ok', coalesce({0}, 0), NULL)",
    )
    return (
        deliveries.statuses()
        .join(deliveries.line_counts(), "filepath", "left")
        .select(DELIVERY_ID, "filename", "status", "missing_columns", *count_columns)
    )


@scratch_scope()
def extract_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    *,
    inbox: bool = False,
) -> DataFrame:
    """Extract one dataset from all deliveries whose three files are valid, and return `all_data`.

    Patients are matched across deliveries. `refused_deliveries` lists the files that caused a delivery
    to be rejected, with their status. `stray_files` lists unexpected files, which are not read, and
    `rejected_lines` lists lines with extra fields in accepted deliveries.
    """
    deliveries = open_deliveries(spark, data_dir, inbox)
    with OutputFolder(spark, output_dir).new_run() as tables:
        invalid_files_df = deliveries.statuses().where(col("status") != "ok")
        accepted_deliveries = deliveries.without(
            tables.write_parquet(REJECTED_DELIVERIES, invalid_files_df)
        )
        return run_concurrently(
            spark,
            lambda: write_dataset(
                Extraction(accepted_deliveries.records(), study), tables
            ),
            lambda: tables.write_parquet(UNEXPECTED_FILES, deliveries.stray_files()),
            lambda: tables.write_parquet(
                REJECTED_LINES, rejected_lines(accepted_deliveries.lines())
            ),
        )[0]
