"""Builders for raw test rows. All patients, values and malformed strings here are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stayline import Records
from stayline.schema import CHARTING_INPUT, LAB_INPUT, PATIENT_INPUT, STAY_ID
from stayline.sources.tables import RAW_TABLES

BASE_TIMESTAMP = datetime(2024, 1, 1)
INFINITY = float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LOAD_TIME_COLUMNS = {"loadedat": "timestamp_ntz"}
_COLUMNS_BY_TABLE = {
    "patient": {
        **PATIENT_INPUT,
        "hospitalid": "bigint",
        "filerow": "bigint",
        **_LOAD_TIME_COLUMNS,
    },
    "lab": {
        "labid": "bigint",
        **LAB_INPUT,
        "labresultrevisedoffset": "bigint",
        **_LOAD_TIME_COLUMNS,
    },
    "nursecharting": {
        "nursingchartid": "bigint",
        **CHARTING_INPUT,
        "nursingchartentryoffset": "bigint",
        **_LOAD_TIME_COLUMNS,
    },
    "csv_files": {
        "filepath": "string",
        "deliveryid": "bigint",
        "filename": "string",
        "filetext": "string",
    },
}
_row_id_counter = itertools.count(1)


def stay(stay_id: int | None, **columns) -> dict:
    """Build a patient row that meets the cohort criteria unless overridden by `columns`."""
    defaults = {
        "uniquepid": f"person-{stay_id}",
        "age": "50",
        "apacheadmissiondx": "Sepsis",
        "hospitaldischargeyear": 2023,
        "hospitaldischargestatus": "Alive",
        "unitdischargestatus": "Alive",
    }
    return {
        STAY_ID: stay_id,
        **defaults,
        "filerow": next(_row_id_counter),
        "loadedat": BASE_TIMESTAMP,
        **columns,
    }


def result(
    stay_id: int | None, offset: int | None, name: str | None, value, **columns
) -> dict:
    """Build a lab result row."""
    row = dict(
        zip(LAB_INPUT, (stay_id, offset, name, None if value is None else str(value)))
    )
    return {
        "labid": next(_row_id_counter),
        **row,
        "loadedat": BASE_TIMESTAMP,
        **columns,
    }


def make_charting_row(
    stay_id: int | None, offset: int | None, label, name, value, **columns
) -> dict:
    """Build a nurse charting row."""
    row = dict(
        zip(
            CHARTING_INPUT,
            (stay_id, offset, label, name, None if value is None else str(value)),
        )
    )
    return {
        "nursingchartid": next(_row_id_counter),
        **row,
        "loadedat": BASE_TIMESTAMP,
        **columns,
    }


def make_heart_rate_row(
    stay_id: int | None, offset: int | None, value=80, **columns
) -> dict:
    """Build a nurse charting row for a heart rate measurement."""
    return make_charting_row(
        stay_id, offset, "Heart Rate", "Heart Rate", value, **columns
    )


def make_hourly_heart_rates(stay_id: int, hours: Iterable[int]) -> list[dict]:
    """Build one heart rate row for each of the given hours."""
    return [make_heart_rate_row(stay_id, 60 * hour, 60 + hour % 50) for hour in hours]


def make_dataframe(
    spark: SparkSession, columns: dict[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, using `columns` as the schema."""
    return spark.createDataFrame(
        _to_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    )


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the named raw table."""
    return spark.createDataFrame(_to_arrow_table(_COLUMNS_BY_TABLE[name], rows))


def make_records(spark: SparkSession, patient=(), lab=(), nursecharting=()) -> Records:
    """Create `Records` from the given patient, lab and nurse charting rows."""
    table_rows = (patient, lab, nursecharting)
    return Records.of(
        *(
            table(spark, raw_table.name, rows)
            for raw_table, rows in zip(RAW_TABLES, table_rows)
        )
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def write_tables(
    output_dir: Path, base: Path | None = None, **tables: Sequence[dict]
) -> str:
    """Write all raw tables as Parquet, appending the given rows to those from directory `base`, if set."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in _COLUMNS_BY_TABLE.items():
        arrow_table = _to_arrow_table(columns, tables.get(name, ()))
        if base:
            base_table = pq.read_table(base / f"{name}.parquet", columns=list(columns))
            arrow_table = pa.concat_tables(
                [base_table.cast(arrow_table.schema), arrow_table]
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_files(output_dir: Path, contents_by_path: dict[str, str]) -> str:
    """Write each string to its relative path under `output_dir`, without newline translation."""
    for path, text in contents_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(text.encode())
    return str(output_dir)


def csv_text(
    rows: Iterable[dict], columns: Sequence[str], null_value: str = "", **dialect
) -> str:
    """Serialize the rows as CSV, with a header and one line per row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(columns)
    for row in rows:
        fields = (
            null_value if row.get(name) is None else str(row[name]) for name in columns
        )
        writer.writerow(field.replace("\r", " ").replace("\n", " ") for field in fields)
    return buffer.getvalue()


_LAB_ITEMS = [
    ("glucose", 130),
    ("bedside glucose", 140),
    ("pH", 7.3),
    ("FiO2", 40),
    ("sodium", 140),
    ("lactate", 2),
    ("Glucose", 130),
    ("NA", 1),
    (None, 1),
]
_CHARTED_ITEMS = [
    ("Heart Rate", "Heart Rate", 85),
    ("Heart Rate", "Value", 85),
    ("Heart Rate", "heart_rate", 85),
    ("Heart Rate", ' odd, "name"\r\n\\', 85),
    ("Heart Rate", None, 85),
    ("Heart Rate", "N/A", 85),
    ("O2 Saturation", "O2 Saturation", 90),
    ("O2 Saturation", "FiO2", 50),
    ("Respiratory Rate", "Respiratory Rate", 20),
    ("Respiratory Rate", "glucose", 99),
    ("MAP (mmHg)", "Value", 65),
    ("Arterial Line MAP (mmHg)", None, 65),
    ("Arterial Line MAP (mmHg)", "Temperature (F)", 150),
    ("Temperature (F)", "Value", 98),
    (None, "Temperature (F)", 98),
    ("Temperature", "Temperature (C)", 37),
    ("BP", "Non-Invasive BP Systolic", 120),
    ("BP", "Invasive BP Systolic", 120),
    ("BP", "Non-Invasive BP Diastolic", 60),
    ("Glasgow coma score", "Eyes", 3),
    ("Glasgow coma score", "Motor", 5),
    ("Glasgow coma score", "Verbal", 4),
    ("Glasgow coma score", "GCS Total", 12),
    ("Pain Score", "Value", 3),
    ("", "null", 1),
]
_EDGE_CASE_VALUES = [
    None,
    "",
    "NA",
    "nan",
    "inf",
    "-Infinity",
    "1e999",
    "1E3",
    "-0",
    "+5",
    ".5",
    "5.",
    " 70\t",
    "70\n",
    "70\u2028",
    "\u00a070",
    "７０",
    "98.6F",
    "1d",
    "0x1p3",
    "1_000",
    "<5",
    'said "no", twice\\',
    "9" * 400 + "x",
]
# Widely spaced offsets, including values on both sides of bin and time block boundaries.
_EDGE_CASE_OFFSETS = [
    None,
    -525_600,
    -7681,
    -7680,
    -60,
    -59,
    0,
    59,
    1439,
    1440,
    4090,
    4096,
    4200,
    7679,
    7680,
    184_300,
    184_330,
    245_700,
    245_760,
    245_900,
    2**40,
]
_EDGE_CASE_PATIENT_VALUES = {
    "uniquepid": [None, "NA", "shared", "shared ", "twice"],
    "gender": [None, "Female", "Male", "female"],
    "age": [
        None,
        "> 89",
        "17",
        "17.9",
        "89.9",
        " 54",
        "5e1",
        "inf",
        "1e30",
        "81 y",
        "16",
    ],
    "ethnicity": [None, "Asian", "Hispanic", " Caucasian", "Native American"],
    "apacheadmissiondx": [
        None,
        "nodx",
        "N/A",
        "sepsis",
        'Fall, "bad"\\',
        "café",
        "cafe\u0301",
    ],
    "hospitaldischargeyear": [None, 2022, 2024],
    "admissionheight": [0.0, 1.7, 170.0, float("nan"), INFINITY],
    "admissionweight": [0.0, 80.0, 900.0, float("nan")],
    "hospitaladmitoffset": [-500, 0, 30],
    "hospitaldischargestatus": [None, "Expired", "alive"],
    "unitdischargeoffset": [None, -5, 0, 600],
    "unitdischargestatus": [None, "Expired"],
    "hospitalid": [None, 2],
    "filerow": [1, 2],
}


def generate_edge_case_records(
    seed: int, stay_ids: Sequence[int]
) -> dict[str, list[dict]]:
    """Generate random raw rows with many nulls, duplicates, ties, invalid values and late arrivals."""
    rng = random.Random(seed)

    def pick_load_time() -> datetime:
        return BASE_TIMESTAMP + timedelta(
            hours=rng.choice([-9000, -5000, -5000, -1, -1, 0, 4000])
        )

    def pick_value(typical: float) -> str | float | None:
        return (
            rng.choice(_EDGE_CASE_VALUES)
            if rng.random() < 0.2
            else round(typical * rng.uniform(0.8, 1.2))
        )

    tables = {"patient": [], "lab": [], "nursecharting": []}
    for stay_id in stay_ids:
        overrides = {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_PATIENT_VALUES.items()
            if rng.random() < 0.3
        }
        defaults = {
            "hospitalid": 1,
            "unitdischargeoffset": 2000,
            "loadedat": pick_load_time(),
        }
        tables["patient"].append(stay(stay_id, **{**defaults, **overrides}))
    for stay_id in [*stay_ids, None, 10**15]:
        offsets = [
            rng.randrange(-120, 2400, 10) for _ in range(rng.choice([0, 3, 25, 60, 60]))
        ]
        for offset in offsets + rng.sample(_EDGE_CASE_OFFSETS, len(offsets) // 5):
            entry_offset = rng.choice([None, -10, 0, 61, 2000])
            for name, typical in rng.choices(_LAB_ITEMS, k=rng.choice([0, 0, 1, 4])):
                extra_columns = {
                    "labresultrevisedoffset": rng.choice([None, 5, 9]),
                    "loadedat": pick_load_time(),
                }
                row = result(
                    stay_id, offset, name, pick_value(typical), **extra_columns
                )
                tables["lab"] += [row] * rng.choice([1, 1, 2])
            for label, name, typical in rng.choices(
                _CHARTED_ITEMS, k=rng.choice([0, 1, 3, 30])
            ):
                extra_columns = {
                    "nursingchartentryoffset": entry_offset,
                    "loadedat": pick_load_time(),
                }
                row = make_charting_row(
                    stay_id, offset, label, name, pick_value(typical), **extra_columns
                )
                tables["nursecharting"] += [row] * rng.choice([1, 1, 2])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_edge_case_deliveries(seed: int) -> list[dict]:
    """Generate CSV files in various dialects, with malformed lines and some invalid deliveries."""
    rng, file_contents = random.Random(seed), {}
    for delivery_id in range(1, 9):
        # The ID ranges overlap, so some patients and stays appear in two deliveries.
        tables = generate_edge_case_records(
            seed + delivery_id, range(4 * delivery_id, 4 * delivery_id + 5)
        )
        tables["patient"] += [
            stay(None),
            stay(4 * delivery_id + 2, uniquepid=f"other-{delivery_id}"),
        ]
        for raw_table in RAW_TABLES:
            columns = rng.sample(
                [*raw_table.columns, "extra, quoted"], len(raw_table.columns) + 1
            )
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            text = csv_text(
                tables[raw_table.name],
                columns,
                rng.choice(["", "NA", "<NA>"]),
                quoting=quoting,
            )
            header, *lines = text.removesuffix("\n").split("\n")
            malformed_lines = [
                "",
                " ",
                header,
                lines[0] + ",",
                "12:30",
                "+7, 7,99999999999999999999,3000000000",
            ]
            lines = [
                rng.choice(["", "\ufeff"]) + header,
                *lines[:2],
                *malformed_lines,
                *lines[2:],
            ]
            line_ending = rng.choice(["\n", "\r\n"])
            file_contents[delivery_id, raw_table.csv_name] = line_ending.join(
                lines
            ) + rng.choice(["", line_ending])
    del file_contents[5, "lab.csv"]
    file_contents[6, "lab.csv"] = ""
    file_contents[6, "nurseCharting.csv"] = "\ufeff"
    file_contents[7, "patient.csv"] = (
        file_contents[7, "patient.csv"]
        .replace("gender", "Gender")
        .replace("age", "Age")
    )
    file_contents[7, "lab.csv"] = "\n" + file_contents[7, "lab.csv"]
    file_contents[8, "lab.csv"] = ",".join(LAB_INPUT)
    file_contents[9, "notes.txt"] = "nothing was sent"
    return [
        {
            "filepath": f"inbox/{delivery_id}/{name}",
            "deliveryid": delivery_id,
            "filename": name,
            "filetext": text,
        }
        for (delivery_id, name), text in file_contents.items()
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for all four raw tables."""
    return {
        **generate_edge_case_records(seed, range(-3, 40)),
        "csv_files": generate_edge_case_deliveries(seed),
    }


def _to_arrow_table(columns: dict[str, str], rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)
