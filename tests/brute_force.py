"""A pure-Python, per-stay reference implementation of the hourly series for testing the Spark plans."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence


def compute_expected_bins(
    events: Iterable[tuple],
    items: Sequence[str],
    bin_width: int,
    shifted: Sequence[str],
) -> list[tuple]:
    """Aggregate `(stay, offset, item, value)` events into `(stay, bin, *item_values)` rows."""
    events_by_stay = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for stay_id, offset, item, value in events:
        if stay_id is not None and offset is not None:
            events_by_stay[stay_id][offset][item].append(value)

    rows = []
    for stay_id, by_offset in events_by_stay.items():
        offsets, bins = sorted(by_offset), defaultdict(list)
        for offset, next_offset in zip(offsets, [*offsets[1:], None]):
            row = [
                _resolve_duplicates(
                    by_offset[next_offset if item in shifted else offset][item]
                )
                for item in items
            ]
            if any(value is not None for value in row):
                bins[math.trunc(offset / bin_width)].append(row)
        rows += [
            (stay_id, bin_index, *map(_last_or_mean, zip(*bin_rows)))
            for bin_index, bin_rows in bins.items()
        ]
    return rows


def _resolve_duplicates(duplicates: list) -> float | None:
    return None if None in duplicates else max(duplicates, default=None)


def _last_or_mean(column: Sequence) -> float | None:
    non_null_values = [value for value in column if value is not None]
    if column[-1] is not None or not non_null_values:
        return column[-1]
    mean = sum(non_null_values) / len(non_null_values)
    return None if math.isnan(mean) else mean
