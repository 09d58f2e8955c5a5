"""Tests for reading raw CSV. All files here, including the malformed ones, are synthetic."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import substring_index

from stayline import OutputFolder, rules
from stayline.plans.deliveries import (
    extract_from_deliveries,
    ingest,
    validate_csv_files,
)
from stayline.schema import STAY_ID, MissingColumnsError
from stayline.sources.csv_input import CsvTexts, filter_valid_lines, read_csv_table
from stayline.sources.deliveries import Deliveries
from stayline.sources.tables import CHARTING, LAB
from tests.comparison import assert_same_rows
from tests.records import (
    csv_text,
    make_dataframe,
    generate_edge_case_deliveries,
    table,
    to_sorted_tuples,
    write_files,
    write_tables,
)

COLUMNS = {STAY_ID: "bigint", "note": "string"}


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """Return a directory holding the same deliveries as a Parquet table and as files under `inbox`."""
    root_dir = tmp_path_factory.mktemp("delivered files")
    files = generate_edge_case_deliveries(seed=2)
    write_files(root_dir, {file["filepath"]: file["filetext"] for file in files})
    return write_tables(root_dir, csv_files=files)


def test_parses_csv_dialect_edge_cases(spark, tmp_path):
    lines = [
        f'\ufeff"note",extra,{STAY_ID}',
        '"a, ""b"" \\",x,1',
        "",
        " padded ,,+2",
        '"NA",x,12:30',
        "short",
        "surplus,x,5,",
        "bare\rreturn,x,6",
    ]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    df = read_csv_table(spark, f"{tmp_path}/in.csv", COLUMNS, ordered=True).orderBy(
        "filerow"
    )
    assert [row[:2] for row in df.collect()] == [
        (1, 'a, "b" \\'),
        (2, " padded "),
        (None, None),
        (None, "short"),
        (6, "bare\rreturn"),
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    notes=st.lists(st.text('",\\ aNé\u2028\U0001f600', max_size=6), min_size=50),
    quote_all=st.booleans(),
)
def test_arbitrary_text_round_trips(spark, notes, quote_all):
    rows = list(enumerate([*notes, 'long, "note" ' * 20_000]))
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    text = csv_text(
        (dict(zip(COLUMNS, row)) for row in rows), list(COLUMNS), quoting=quoting
    )
    source = CsvTexts(
        make_dataframe(
            spark, {"filepath": "string", "filetext": "string"}, [("file", text)]
        )
    )
    parsed_rows = to_sorted_tuples(
        filter_valid_lines(source.parse(source.files, COLUMNS)), *COLUMNS
    )
    assert parsed_rows == [
        (i, None if note in rules.MISSING_TOKENS else note) for i, note in rows
    ]


def test_preserves_row_order_across_files_and_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, ids in {
        "a.csv": range(300, 290, -1),
        "b.csv": [],
        "c.csv": range(290, 0, -1),
    }.items():
        (tmp_path / name).write_text(
            csv_text(({STAY_ID: i} for i in ids), list(COLUMNS))
        )
    df = read_csv_table(spark, str(tmp_path), COLUMNS, ordered=True).orderBy("filerow")
    assert [row[STAY_ID] for row in df.collect()] == list(range(300, 0, -1))


def test_missing_file_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_table(spark, f"{tmp_path}/in.csv", COLUMNS)
    for text in ["", f"{STAY_ID},Note\n"]:
        (tmp_path / "in.csv").write_text(text)
        with pytest.raises(MissingColumnsError, match="note"):
            read_csv_table(spark, f"{tmp_path}/in.csv", COLUMNS)


def test_header_mismatch_across_files_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{STAY_ID},note\n1,x\n")
    (tmp_path / "b.csv").write_text(f"note,{STAY_ID}\ny,2\n")
    with pytest.raises(Exception, match="differ in layout"):
        read_csv_table(spark, str(tmp_path), COLUMNS).collect()


def test_ingest_reports_rejected_lines_and_bad_files(spark):
    header = ",".join(LAB.columns)
    file_contents = [f"{header}\n\n1,2,pH,7,8\n1,2,pH\n", f"{STAY_ID},labname\n1,pH\n"]
    files = [
        {"filepath": str(i), "filename": "lab.csv", "filetext": text}
        for i, text in enumerate(file_contents)
    ]
    output = OutputFolder(spark)
    ingested_df = ingest(
        Deliveries.from_table(table(spark, "csv_files", files)), LAB, output
    )
    assert to_sorted_tuples(ingested_df) == [("0", 4, 1, 2, "pH", None)]
    assert to_sorted_tuples(output.current().read_parquet("lab_rejected_lines")) == [
        ("0", 3, "1,2,pH,7,8")
    ]
    assert to_sorted_tuples(output.current().read_parquet("lab_bad_files")) == [
        ("1", "labresult,labresultoffset")
    ]


def test_parsing_split_files_matches_table_source(spark, delivered, configure):
    table_source = Deliveries.from_table(
        spark.read.parquet(f"{delivered}/csv_files.parquet")
    )
    expected = table_source.parse(CHARTING).toArrow()
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "30000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_df = Deliveries.from_folder(spark, f"{delivered}/inbox").parse(CHARTING)
    assert_same_rows(
        lines_df.withColumn("filepath", substring_index("filepath", "/", -3)), expected
    )


def test_folder_validation_matches_table_validation(spark, delivered):
    folder_report_df = validate_csv_files(spark, f"{delivered}/inbox", inbox=True)
    assert_same_rows(folder_report_df, validate_csv_files(spark, delivered))


def test_reports_rejected_deliveries_with_reason(spark, delivered):
    output = OutputFolder(spark)
    assert (
        extract_from_deliveries(
            spark, f"{delivered}/inbox", output.root, inbox=True
        ).count()
        > 0
    )
    rejected_df = output.current().read_parquet("refused_deliveries")
    reasons = set(to_sorted_tuples(rejected_df, "deliveryid", "status"))
    assert reasons == {(5, "absent"), (6, "empty"), (7, "bad_header"), (9, "absent")}
