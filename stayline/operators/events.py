"""Convert raw lab results and nurse charting to long-format events: stay, minute, item and value."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nanvl, when

from stayline import rules
from stayline.functions.measures import null_as_nan, fahrenheit_to_celsius, is_plausible
from stayline.functions.parsing import is_one_of, lookup, null_if_missing, parse_number
from stayline.schema import (
    CHARTING_INPUT,
    ENTRY_OFFSET,
    EVENTS,
    ITEM,
    LAB_INPUT,
    LABEL,
    LOADED_AT,
    OFFSET,
    STAY_ID,
    VALUE,
    require_columns,
)
from stayline.study import DEFAULT_STUDY, Study


def annotate_lab(lab: DataFrame, names: Collection[str] = rules.LAB_NAMES) -> DataFrame:
    """Conform lab rows to the `annotate_events` schema, flagging tests in `names` as `selected`."""
    require_columns(lab.columns, LAB_INPUT, "lab")
    conformed = lab.select(
        *_lineage_columns(lab, "lab", "labid", "labresultrevisedoffset"),
        expr(f"bigint(labresultoffset) AS {OFFSET}"),
        expr(f"string(NULL) AS {LABEL}"),
        null_if_missing("labname").alias("raw_name"),
        expr("string(labresult) AS raw_value"),
        is_one_of("labname", names).alias("selected"),
    )
    canonical_name = lookup("raw_name", rules.LAB_ALIASES, col("raw_name"))
    return conformed.withColumns(
        {ITEM: canonical_name, VALUE: parse_number("raw_value")}
    )


def annotate_charting(
    charting: DataFrame,
    labels: Collection[str] = rules.CHARTING_LABELS,
    names: Collection[str] = rules.CHARTING_NAMES,
) -> DataFrame:
    """Conform charting rows to the `annotate_events` schema, flagging label or name matches as `selected`."""
    require_columns(charting.columns, CHARTING_INPUT, "nurse charting")
    label_col = "nursingchartcelltypevallabel"
    name_col = "nursingchartcelltypevalname"
    conformed = charting.select(
        *_lineage_columns(
            charting, "nurse", "nursingchartid", "nursingchartentryoffset"
        ),
        expr(f"bigint(nursingchartoffset) AS {OFFSET}"),
        null_if_missing(label_col).alias(LABEL),
        null_if_missing(name_col).alias("raw_name"),
        expr("string(nursingchartvalue) AS raw_value"),
        (is_one_of(label_col, labels) | is_one_of(name_col, names)).alias("selected"),
    )
    raw_name = col("raw_name")
    item_name = when(raw_name == rules.PLACEHOLDER_NAME, col(LABEL)).otherwise(raw_name)
    parsed = conformed.withColumns({ITEM: item_name, VALUE: parse_number("raw_value")})

    canonical_name = lookup(ITEM, rules.CHARTING_NAME_ALIASES, col(ITEM))
    celsius = when(raw_name == rules.FAHRENHEIT_NAME, fahrenheit_to_celsius(VALUE))
    return parsed.withColumns(
        {
            ITEM: lookup(LABEL, rules.CHARTING_LABEL_ALIASES, canonical_name),
            VALUE: celsius.otherwise(col(VALUE)),
        }
    )


def annotate_events(
    lab: DataFrame, charting: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Union both raw event tables into one schema with raw and cleaned values. Supports streaming.

    Columns: `source`, `row_id`, `loadedat`, `entryoffset`, the stay id and `itemoffset`; the raw
    `itemlabel`, `raw_name` and `raw_value`; `selected`, which flags rows included in the study; and the
    cleaned `itemname` and `itemvalue`. Spark prunes any columns that are not used downstream.
    """
    charting_events = annotate_charting(
        charting, study.charting_labels, study.charting_names
    )
    return charting_events.unionByName(annotate_lab(lab, study.lab_names))


def select_study_events(
    lab: DataFrame, charting: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the `annotate_events` rows selected by the study, including duplicates."""
    return annotate_events(lab, charting, study).where("selected")


def clean_lab(lab: DataFrame, names: Collection[str] = rules.LAB_NAMES) -> DataFrame:
    """Return the selected tests as long-format events. Non-numeric values are kept as nulls."""
    return annotate_lab(lab, names).where("selected").select(*EVENTS)


def clean_charting(
    charting: DataFrame,
    labels: Collection[str] = rules.CHARTING_LABELS,
    names: Collection[str] = rules.CHARTING_NAMES,
) -> DataFrame:
    """Return the selected items as long-format events, with canonical names and temperatures in Celsius."""
    return annotate_charting(charting, labels, names).where("selected").select(*EVENTS)


def has_stay_and_offset() -> Column:
    """Check that an event has the non-null stay id and offset needed to place it on a timeline."""
    return expr(f"{STAY_ID} IS NOT NULL AND {OFFSET} IS NOT NULL")


def filter_by_items(
    events: DataFrame, items: Collection[str] = rules.VARIABLE_ITEMS
) -> DataFrame:
    """Keep events whose cleaned name is in `items`."""
    return events.where(is_one_of(ITEM, items))


def filter_plausible(events: DataFrame) -> DataFrame:
    """Keep events for standard variables whose value is within the variable's bounds."""
    return events.where(is_plausible())


def resolve_duplicates(events: DataFrame) -> DataFrame:
    """Deduplicate by stay, minute and item, keeping the maximum value, or null if any value is missing.

    `copies` is the input row count. Events without a stay id or offset are dropped. Supports streaming.
    """
    resolved_value = nanvl(F.max(null_as_nan(VALUE)), lit(None))
    return (
        events.where(has_stay_and_offset())
        .groupBy(STAY_ID, OFFSET, ITEM)
        .agg(resolved_value.alias(VALUE), count("*").alias("copies"))
    )


def _lineage_columns(
    df: DataFrame, source: str, id_col: str, entry_offset_col: str
) -> list[Column]:
    """Build the lineage columns. Only the stay id is required, as plain files have no row id or load time."""
    row_id = id_col if id_col in df.columns else "bigint(NULL)"
    entry_offset = entry_offset_col if entry_offset_col in df.columns else "NULL"
    loaded_at = LOADED_AT if LOADED_AT in df.columns else "CAST(NULL AS timestamp_ntz)"
    return [
        expr(f"'{source}' AS source"),
        expr(f"{row_id} AS row_id"),
        expr(f"{loaded_at} AS {LOADED_AT}"),
        expr(f"bigint({entry_offset}) AS {ENTRY_OFFSET}"),
        expr(f"bigint({STAY_ID}) AS {STAY_ID}"),
    ]
