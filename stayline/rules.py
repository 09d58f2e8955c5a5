"""Clinical constants: extracted items, aliases, category codes and plausible ranges."""

from __future__ import annotations

import re
from typing import NamedTuple


def column_name(item: str) -> str:
    """Convert an item name to its wide-format column name, e.g. `MAP (mmHg)` to `map_mmhg`."""
    return re.sub(r"\W+", "_", item.lower()).strip("_")


class Measure(NamedTuple):
    """A measured quantity with its normal value, used for imputation, and its plausible range."""

    item: str
    normal: float
    low: float
    high: float

    @property
    def column(self) -> str:
        return column_name(self.item)

    def clamp(self, value: float) -> float:
        """Clamp a scalar to the plausible range."""
        return float(min(max(value, self.low), self.high))


# Hourly series variables, in column order. Fields: item, normal value, lower bound, upper bound.
# The normal value for FiO2 is a fraction while its bounds are percentages, so imputed FiO2 is clipped
# to 15. Existing datasets depend on this; a study can override the normal value with 21.
VARIABLES = (
    Measure("glucose", 128, 33, 1200),
    Measure("Invasive BP Diastolic", 56, 0, 375),
    Measure("Invasive BP Systolic", 118, 0, 375),
    Measure("O2 Saturation", 98, 0, 100),
    Measure("Respiratory Rate", 19, 0, 100),
    Measure("Motor", 6, 0, 6),
    Measure("Eyes", 4, 0, 5),
    Measure("MAP (mmHg)", 77, 14, 330),
    Measure("Heart Rate", 86, 0, 350),
    Measure("GCS Total", 15, 2, 16),
    Measure("Verbal", 5, 1, 5),
    Measure("pH", 7.4, 6.3, 10),
    Measure("FiO2", 0.21, 15, 110),
    Measure("Temperature (C)", 36, 26, 45),
)
# Height (cm) and weight (kg), measured once at admission.
BODY_MEASURES = (
    Measure("admissionheight", 170, 100, 240),
    Measure("admissionweight", 81, 30, 250),
)

VARIABLE_ITEMS = tuple(variable.item for variable in VARIABLES)
VARIABLE_COLUMNS = tuple(variable.column for variable in VARIABLES)
NORMAL_VALUES = {m.column: float(m.normal) for m in VARIABLES + BODY_MEASURES}
BOUNDS = {m.column: (float(m.low), float(m.high)) for m in VARIABLES + BODY_MEASURES}

# Lab tests to extract, and aliases mapped to their canonical test names.
LAB_NAMES = ("bedside glucose", "glucose", "pH", "FiO2")
LAB_ALIASES = {"bedside glucose": "glucose"}

# A charting row is extracted if either its group label or its item name is listed.
CHARTING_LABELS = (
    "Glasgow coma score",
    "Heart Rate",
    "O2 Saturation",
    "Respiratory Rate",
    "MAP (mmHg)",
    "Arterial Line MAP (mmHg)",
)
CHARTING_NAMES = (
    "Non-Invasive BP Systolic",
    "Invasive BP Systolic",
    "Non-Invasive BP Diastolic",
    "Invasive BP Diastolic",
    "Temperature (C)",
    "Temperature (F)",
)
# Charting aliases mapped to their canonical variables, by item name and by group label.
CHARTING_NAME_ALIASES = {
    "Non-Invasive BP Systolic": "Invasive BP Systolic",
    "Non-Invasive BP Diastolic": "Invasive BP Diastolic",
    "Temperature (F)": "Temperature (C)",
}
CHARTING_LABEL_ALIASES = {"Arterial Line MAP (mmHg)": "MAP (mmHg)"}
PLACEHOLDER_NAME = "Value"
FAHRENHEIT_NAME = "Temperature (F)"

# Integer codes for categorical columns. Unlisted or null values map to the unknown code.
GENDER_CODES = {"Female": 1, "Male": 2}
ETHNICITY_CODES = {
    "Asian": 1,
    "African American": 2,
    "Caucasian": 3,
    "Hispanic": 4,
    "Native American": 5,
}
UNKNOWN_CATEGORY = 0
ALIVE, EXPIRED, UNKNOWN_STATUS = 0, 1, 2
STATUS_CODES = {"Alive": ALIVE, "Expired": EXPIRED}
NO_DIAGNOSIS = "nodx"

# Ages above 89 are masked in the source data.
MASKED_AGE_TEXT = "> 89"
MASKED_AGE = 90
UNKNOWN_AGE = -1

# Strings that represent missing values in the source files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440
