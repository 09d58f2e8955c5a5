"""Study configuration for an extraction."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from stayline import rules
from stayline.schema import DEMOGRAPHICS, OFFSET, STAY_ID

FILL_STRATEGIES = ("zero", "back", "forward", "normal")


def require_fill_strategy(strategy: str) -> None:
    """Raise `ValueError` unless `strategy` is one of `FILL_STRATEGIES`."""
    if strategy not in FILL_STRATEGIES:
        raise ValueError(
            f"unknown fill strategy {strategy!r}; use one of {FILL_STRATEGIES}"
        )


@dataclass(frozen=True)
class Study:
    """Extraction settings for a study, validated on construction.

    Attributes:
        min_age, max_age: Inclusive age bounds of the cohort; a masked age is treated as 90.
        lab_names, charting_labels, charting_names: The raw items to read.
        items: The cleaned item names that become columns of the series.
        bin_minutes: Bin width in minutes.
        shifted: Columns whose values are shifted to the stay's previous observation before binning.
            This leaks future values into earlier bins; pass `()` for a causal dataset.
        fill: Imputation strategy for missing values; one of `FILL_STRATEGIES`.
        normals, bounds: Per-column overrides of the default normal value and range.
        min_bins, max_bins: Inclusive bounds on the number of non-empty bins a stay needs to be included.
    """

    min_age: int = 18
    max_age: int = 89
    lab_names: tuple[str, ...] = rules.LAB_NAMES
    charting_labels: tuple[str, ...] = rules.CHARTING_LABELS
    charting_names: tuple[str, ...] = rules.CHARTING_NAMES
    items: tuple[str, ...] = rules.VARIABLE_ITEMS
    bin_minutes: int = rules.MINUTES_PER_HOUR
    shifted: tuple[str, ...] = ("glucose",)
    fill: str = "normal"
    normals: Mapping[str, float] = field(default_factory=dict)
    bounds: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    min_bins: int = 15
    max_bins: int = 200

    def __post_init__(self) -> None:
        require_fill_strategy(self.fill)
        if self.bin_minutes < 1:
            raise ValueError("bin_minutes must be positive")
        ranges = {
            "age": (self.min_age, self.max_age),
            "bins": (self.min_bins, self.max_bins),
        }
        for name, (low, high) in [*ranges.items(), *self.bounds.items()]:
            if low > high:
                raise ValueError(f"the lower bound of {name} exceeds the upper bound")

        variables = set(self.variables) - {"", STAY_ID, OFFSET, *DEMOGRAPHICS}
        if not variables or len(variables) < len(self.items):
            raise ValueError("there must be items, each with a column name of its own")
        measures = variables | {measure.column for measure in rules.BODY_MEASURES}
        unknown_columns = (set(self.shifted) - variables) | (
            {*self.normals, *self.bounds} - measures
        )
        if unknown_columns:
            raise ValueError(
                f"not measured in this study: {', '.join(sorted(unknown_columns))}"
            )

    @property
    def variables(self) -> tuple[str, ...]:
        """Column names of `items`."""
        return tuple(rules.column_name(item) for item in self.items)


DEFAULT_STUDY = Study()
