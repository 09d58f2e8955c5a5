"""Column names and types of the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Column names mapped to Spark SQL types, in table order.
Columns = Mapping[str, str]

STAY_ID = "patientunitstayid"
PERSON_ID = "uniquepid"
HOSPITAL_ID = "hospitalid"
DIAGNOSIS = "apacheadmissiondx"
HOSPITAL_STATUS = "hospitaldischargestatus"
UNIT_STATUS = "unitdischargestatus"
FILE_ORDER = "filerow"
LOADED_AT = "loadedat"

OFFSET = "itemoffset"
ENTRY_OFFSET = "entryoffset"
ITEM = "itemname"
LABEL = "itemlabel"
VALUE = "itemvalue"

# Required columns of each raw table for an extraction. Inputs may have extra columns.
PATIENT_INPUT: Columns = {
    STAY_ID: "bigint",
    PERSON_ID: "string",
    "gender": "string",
    "age": "string",
    "ethnicity": "string",
    DIAGNOSIS: "string",
    "hospitaldischargeyear": "int",
    "hospitaldischargeoffset": "bigint",
    "admissionheight": "double",
    "hospitaladmitoffset": "bigint",
    "admissionweight": "double",
    HOSPITAL_STATUS: "string",
    "unitdischargeoffset": "bigint",
    UNIT_STATUS: "string",
}
LAB_INPUT: Columns = {
    STAY_ID: "bigint",
    "labresultoffset": "bigint",
    "labname": "string",
    "labresult": "string",
}
CHARTING_INPUT: Columns = {
    STAY_ID: "bigint",
    "nursingchartoffset": "bigint",
    "nursingchartcelltypevallabel": "string",
    "nursingchartcelltypevalname": "string",
    "nursingchartvalue": "string",
}

# The cohort schema is the patient input without the person ID, with string columns encoded as integers.
COHORT: Columns = {
    name: "int" if dtype == "string" else dtype
    for name, dtype in PATIENT_INPUT.items()
    if name != PERSON_ID
}
DEMOGRAPHICS: Columns = {
    name: dtype
    for name, dtype in COHORT.items()
    if name not in ("hospitaldischargeyear", "hospitaldischargeoffset")
}
DIAGNOSIS_CODES: Columns = {DIAGNOSIS: "int", "diagnosis": "string"}
EVENTS: Columns = {STAY_ID: "bigint", OFFSET: "bigint", ITEM: "string", VALUE: "double"}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def series_columns(variables: Iterable[str]) -> Columns:
    """Return the schema of a wide series: stay ID, minute or bin offset, and one column per variable."""
    return {STAY_ID: "bigint", OFFSET: "bigint", **dict.fromkeys(variables, "double")}


def dataset_columns(variables: Iterable[str]) -> Columns:
    """Return the schema of the model-ready table: a wide series followed by the stay's demographics."""
    return {**series_columns(variables), **DEMOGRAPHICS}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(
    available: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise `MissingColumnsError` if any required column is missing. Names must match exactly."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns: {', '.join(missing)}"
        )


def value_columns(series_df: DataFrame) -> list[str]:
    """Return the non-key columns of a wide series."""
    return [name for name in series_df.columns if name not in (STAY_ID, OFFSET)]
