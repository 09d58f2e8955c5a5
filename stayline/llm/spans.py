"""Column expressions for splitting text into words and working with text spans.

A span is a half-open range of zero-based byte offsets into the UTF-8 encoded text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

SPANS = "array<struct<start: int, end: int>>"
_WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split a text on ASCII whitespace. A null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, as split by `words`."""
    return size(words(text)).cast("long")


def has_word(text: Column) -> Column:
    """Return whether a text contains anything other than ASCII whitespace."""
    return coalesce(text.rlike(_WORD), lit(False))


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in order.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        opening_spans = F.filter(
            sorted_spans,
            lambda s, i: (i == 0) | (s.start > get(sorted_spans, i - 1).end),
        )
        closing_spans = F.filter(
            sorted_spans,
            lambda s, i: (i == size(sorted_spans) - 1)
            | (get(sorted_spans, i + 1).start > s.end),
        )
        return zip_with(opening_spans.start, closing_spans.end, span)

    return _evaluate_once(
        zip_with(sort_array(spans.start), sort_array(spans.end), span), merge_sorted
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring covered by each span."""
    return _evaluate_once(
        text.cast("binary"),
        lambda text_bytes: transform(
            spans,
            lambda s: text_bytes.substr(s.start + 1, s.end - s.start).cast("string"),
        ),
    )


def cut_spans(text: Column, spans: Column) -> Column:
    """Remove already merged spans from a text, leaving the rest unchanged. A null text stays null."""
    gaps = zip_with(
        concat(array(lit(0)), spans.end),
        concat(spans.start, array(octet_length(text))),
        span,
    )
    return when(size(spans) > 0, array_join(extract_spans(text, gaps), "")).otherwise(
        text
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]
