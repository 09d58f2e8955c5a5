"""Detect and remove benchmark contamination in training text using a suffix automaton.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and every
non-alphanumeric ASCII character is a word delimiter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
)

from stayline.llm.arrays import (
    LOWER_CASE_ALPHANUMERIC,
    hash_words,
    iter_batch_slices,
    ranges,
    find_runs,
    split_words,
)
from stayline.llm.frames import (
    range_partition,
    row_key,
    stored,
    with_prefix_sums,
    unique_column_name,
)
from stayline.llm.spans import SPANS, cut_spans, has_word, merge_spans, extract_spans
from stayline.llm.suffix_automaton import Automaton, build_automaton, find_windows

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MATCH_DDL = f"n_words long, longest_match long, items array<string>, spans {SPANS}"
_MATCH = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the thresholds at which a match counts as a leak.

    Items without words never match. Rows with the same id belong to the same item, and a null id is
    treated as an empty string.

    Attributes:
        length_limit: A match of at least this many words is a leak.
        coverage_limit: A match covering at least this fraction of an item's words is also a leak.
        automaton_bytes: Soft limit on item text per broadcast automaton; the last item may exceed it.
            Larger benchmarks are split into shards, each requiring one pass over the corpus.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_column: str = "text"
    length_limit: int = 10
    coverage_limit: float = 1.0
    automaton_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.length_limit < 1 or not 0 < self.coverage_limit <= 1:
            raise ValueError(
                "length_limit must be positive, and coverage_limit above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id and the benchmark overlap of its full text.

    `n_words` is the total word count and `n_hit` is the number of leaked words. `spans` holds the leaked
    spans, `items` the matching item ids as sorted strings, and `longest_match` the most consecutive
    words that a leak shares with a single item. Null text has no words. Rows are evaluated
    independently, so ids may be null or duplicated. Other columns are ignored.
    """
    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    leaked_text = array_join(extract_spans(col("text"), col("match.spans")), " ")
    return _with_benchmark_matches(texts_df, benchmark, "id", "text", "match").select(
        col("id").alias(id_column),
        "match.*",
        regexp_count(leaked_text, lit(_WORD)).cast("long").alias("n_hit"),
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans reported by `find_leaks` from each text, leaving other columns unchanged.

    A document is dropped only if removing spans leaves it blank. Null and empty texts are kept.
    """
    match_column = unique_column_name(docs, "match")
    text = col(text_column)
    spans = col(match_column)["spans"]
    return (
        _with_benchmark_matches(docs, benchmark, id_column, text_column, match_column)
        .withColumn(text_column, cut_spans(text, spans))
        .where((size(spans) == 0) | has_word(text))
        .drop(match_column)
    )


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: Benchmark,
    id_column: str,
    text_column: str,
    match_column: str,
) -> DataFrame:
    """Add match results as `match_column`. No shuffle is needed if the benchmark fits in one automaton."""
    first_shard, *extra_shards = _split_benchmark(benchmark)
    match = col(match_column)
    matched_df = docs.withColumn(
        match_column, _build_matcher(first_shard, benchmark)(text_column)
    )
    if extra_shards:
        join_key = unique_column_name(matched_df, "row")
        hits_column = unique_column_name(matched_df, "others")
        texts_df = docs.select(
            row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
        )
        shard_results = (
            texts_df.select(
                "row", _build_matcher(shard, benchmark)("text").alias("match")
            )
            for shard in extra_shards
        )
        hits_df = reduce(
            DataFrame.union,
            (
                stored(df.where(size("match.items") > 0), "leaks")
                for df in shard_results
            ),
        )
        hits_by_row_df = hits_df.groupBy(col("row").alias(join_key)).agg(
            collect_set("match").alias(hits_column)
        )
        matched_df = (
            matched_df.withColumn(join_key, row_key(id_column, text_column))
            .join(hits_by_row_df, join_key, "left")
            .withColumn(
                match_column,
                coalesce(aggregate(hits_column, match, _merge_matches), match),
            )
            .drop(join_key, hits_column)
        )
    return matched_df.withColumn(
        match_column, match.withField("spans", merge_spans(match["spans"]))
    )


def _merge_matches(one: Column, other: Column) -> Column:
    return (
        one.withField(
            "longest_match", greatest(one["longest_match"], other["longest_match"])
        )
        .withField("items", sort_array(array_union(one["items"], other["items"])))
        .withField("spans", concat(one["spans"], other["spans"]))
    )


def _split_benchmark(benchmark: Benchmark) -> list[DataFrame]:
    """Split the benchmark items into shards small enough to collect to the driver."""
    items = benchmark.items.select(
        coalesce(col(benchmark.id_column).cast("string"), lit("")).alias("item"),
        coalesce(benchmark.text_column, lit("")).alias("text"),
    )
    item_bytes = octet_length("item") + octet_length("text") + 1
    n_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 0) / benchmark.automaton_bytes
    )
    if n_shards <= 1:
        return [items]
    offsets_df = stored(
        with_prefix_sums(
            range_partition(items, "item", "text"),
            [],
            ["item", "text"],
            offset=item_bytes,
        ),
        "items",
    )
    return [
        offsets_df.where(floor(col("offset") / benchmark.automaton_bytes) == shard_id)
        for shard_id in range(n_shards)
    ]


def _build_matcher(items: DataFrame, benchmark: Benchmark) -> Callable[[str], Column]:
    """Build and broadcast a suffix automaton for `items`, and return a UDF that scans a text column."""
    table = items.select("item", "text").toArrow()
    words = split_words(table["text"].combine_chunks(), LOWER_CASE_ALPHANUMERIC)
    vocabulary, token_ids = np.unique(hash_words(words), return_inverse=True)
    entries = [
        (
            item_id,
            token_ids[start:end].tolist(),
            _min_match_length(end - start, benchmark),
        )
        for item_id, (start, end) in zip(
            table["item"].to_pylist(), pairwise(words.first.tolist())
        )
        if end > start
    ]
    min_length = min((window_size for _, _, window_size in entries), default=1)
    automaton_broadcast = items.sparkSession.sparkContext.broadcast(
        (vocabulary, *build_automaton(entries))
    )

    @arrow_udf(_MATCH_DDL)
    def match(texts: pa.Array) -> pa.Array:
        vocab_hashes, *states = automaton_broadcast.value
        batch_results = (
            _scan_texts(texts[batch], Automaton(*states), vocab_hashes, min_length)
            for batch in iter_batch_slices(texts)
        )
        return pa.array(
            [result for results in batch_results for result in results], _MATCH
        )

    # Prevent the optimizer from duplicating the UDF call when pushing down a filter on its result.
    return match.asNondeterministic()


def _min_match_length(n_words: int, benchmark: Benchmark) -> int:
    """Return the minimum number of consecutive words from an item that counts as a leak."""
    return min(
        benchmark.length_limit,
        max(1, math.ceil(round(benchmark.coverage_limit * n_words, 9))),
    )


def _scan_texts(
    texts: pa.Array, automaton: Automaton, vocabulary: np.ndarray, min_length: int
) -> Iterator[dict]:
    """Yield the match result for each text.

    An out-of-vocabulary word resets the automaton, so only runs of at least `min_length` in-vocabulary
    words are scanned, each followed by the out-of-vocabulary word that terminates it.
    """
    words = split_words(texts, LOWER_CASE_ALPHANUMERIC)
    token_ids = (
        pc.index_in(hash_words(words), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    starts, lengths = find_runs(token_ids >= 0)
    is_candidate = (lengths >= min_length) & (token_ids[starts] >= 0)
    scan_indices = ranges(starts[is_candidate], lengths[is_candidate] + 1)
    for text_idx, (low, high) in enumerate(
        pairwise(np.searchsorted(scan_indices, words.first).tolist())
    ):
        longest_match, item_ids, spans = 0, set(), []
        for position, window_size, match_length, matched_ids in find_windows(
            automaton, token_ids[scan_indices[low:high]].tolist()
        ):
            last_idx = scan_indices[low + position]
            text_offset = words.origins[text_idx]
            start = words.starts[last_idx - window_size + 1] - text_offset
            end = words.ends[last_idx] - text_offset
            while spans and start <= spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
            longest_match = max(longest_match, match_length)
            item_ids |= matched_ids
        n_words = words.first[text_idx + 1] - words.first[text_idx]
        yield {
            "n_words": n_words,
            "longest_match": longest_match,
            "items": sorted(item_ids),
            "spans": spans,
        }
