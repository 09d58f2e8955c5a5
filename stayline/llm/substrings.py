"""Find and remove long duplicate substrings in a corpus using seed-and-extend matching.

1. Winnow. Each window of `min_words` words selects its smallest `anchor_words`-gram hash as its
   anchor. Identical windows select the same anchor, so no repeat is missed. Adjacent windows usually
   share an anchor; the words they cover together form that anchor's context.
2. Seed. Join documents on their anchors and drop anchors that occur only once.
3. Extend. Seeds with identical contexts match immediately. If an anchor has several distinct contexts,
   extend one representative of each to every `min_words`-word window around the anchor, and match on
   those windows.
4. Merge. Combine each document's overlapping matches into maximal repeats.

Matching groups by fingerprint instead of comparing pairs, so even a widely duplicated passage costs
only one row per occurrence. A fingerprint combines the anchor's 64-bit hash with the hash of the words
being compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    size,
    struct,
)

from stayline.llm.arrays import (
    WHITESPACE_TO_SPACE,
    Words,
    hash_words,
    make_phrase_hasher,
    iter_batch_slices,
    ranges,
    find_runs,
    split_words,
)
from stayline.llm.frames import (
    ROW_KEY,
    row_key,
    stored,
    materialize_result,
    unique_column_name,
    with_group_aggregates,
)
from stayline.llm.spans import SPANS, cut_spans, has_word, merge_spans, extract_spans

_CANDIDATE_DDL = f"row {ROW_KEY}, anchor long, fingerprint long, start int, end int"
_OCCURRENCE_KEYS = ["row", "start"]


def find_repeats(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, maximal repeated passages and remaining text of each input row.

    Words are split on ASCII whitespace and compared without normalisation. A word is repeated if it
    belongs to a sequence of `min_words` words that also occurs elsewhere, even in the same text. All
    occurrences are reported, including the first. `spans` locates the repeats with their trailing
    whitespace, `repeats` contains their text, and `kept_text` is the remainder.

    Null, empty and short texts have no repeats and are returned unchanged. Ids may be null or
    non-unique, and duplicate rows count as repeats of each other. Other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    text, spans = col("text"), col("spans")
    return _with_spans(texts, min_words, anchor_words, "id", "text", "spans").select(
        col("id").alias(id_column),
        spans,
        extract_spans(text, spans).alias("repeats"),
        cut_spans(text, spans).alias("kept_text"),
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each document, leaving other columns unchanged.

    A document is dropped only if removing its repeats leaves no words. Null and empty texts are kept.
    """
    spans_column = unique_column_name(docs, "spans")
    text = col(text_column)
    spans = col(spans_column)
    return (
        _with_spans(docs, min_words, anchor_words, id_column, text_column, spans_column)
        .withColumn(text_column, cut_spans(text, spans))
        .where((size(spans) == 0) | has_word(text))
        .drop(spans_column)
    )


def _with_spans(
    docs: DataFrame,
    min_words: int,
    anchor_words: int,
    id_column: str,
    text_column: str,
    spans_column: str,
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = docs.select(
        row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
    )
    repeated_spans = materialize_result(
        docs.sparkSession,
        "repeats",
        lambda: _find_repeated_spans(texts, min_words, anchor_words),
    )
    join_key = unique_column_name(docs, "row")
    return (
        docs.withColumn(join_key, row_key(id_column, text_column))
        .join(repeated_spans.toDF(join_key, spans_column), join_key, "left")
        .withColumn(spans_column, coalesce(spans_column, array().cast(SPANS)))
        .drop(join_key)
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the merged spans of each row that contains a repeat."""
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = stored(
        texts.mapInArrow(winnow, f"{_CANDIDATE_DDL}, word int, windows int"), "anchors"
    )
    has_multiple_contexts = (F.min("fingerprint") != F.max("fingerprint")).alias(
        "forks"
    )
    seeds = stored(
        _filter_repeated_keys(anchors, ["anchor"], has_multiple_contexts), "seeds"
    )

    # Identical contexts have identical extensions, so extend only one. `min` is deterministic across task retries.
    seeds_to_extend = (
        seeds.where("forks")
        .groupBy("anchor", "fingerprint")
        .agg(F.min(struct("row", "word", "windows")).alias("first"))
        .select("anchor", "first.*")
        .groupBy("row")
        .agg(collect_list(struct("anchor", "word", "windows")).alias("seeds"))
    )
    extend = partial(_extend_seeds, min_words=min_words)
    extensions = stored(
        texts.join(seeds_to_extend, "row").mapInArrow(extend, _CANDIDATE_DDL),
        "extensions",
    )

    full_matches, partial_matches = (
        _filter_repeated_keys(candidates, ["anchor", "fingerprint"]).select(
            "row", "start", "end"
        )
        for candidates in (seeds, extensions)
    )
    matches = (
        full_matches.union(partial_matches)
        .groupBy("row")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    return matches.withColumn("spans", merge_spans(col("spans")))


def _filter_repeated_keys(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    occurrences = count("*").alias("occurrences")
    return with_group_aggregates(
        df,
        keys,
        _OCCURRENCE_KEYS,
        occurrences,
        *aggregates,
        having=col("occurrences") > 1,
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor with its context, which covers `windows` windows starting at word index `word`."""
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in iter_batch_slices(input_batch["text"])
    ):
        words = split_words(batch["text"], WHITESPACE_TO_SPACE)
        window_starts = ranges(
            words.first[:-1], np.maximum(np.diff(words.first) - min_words + 1, 0)
        )
        if not len(window_starts):
            continue
        hash_phrase = make_phrase_hasher(hash_words(words))
        positions = np.arange(len(words.starts) - anchor_words + 1)
        ngram_hashes = hash_phrase(positions, positions + anchor_words)
        anchor_positions = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        run_starts, window_counts = find_runs(anchor_positions)
        start_word = window_starts[run_starts]
        end_word = start_word + window_counts + min_words - 1
        text_idx = np.searchsorted(words.first, start_word, "right") - 1
        columns = {
            "row": batch["row"].take(text_idx),
            "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
            "fingerprint": hash_phrase(start_word, end_word).view(np.int64),
            **_byte_spans(words, text_idx, start_word, end_word),
            "word": (start_word - words.first[text_idx]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
        yield pa.record_batch(columns)


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend each seed's anchor to every window of `min_words` words within its context."""
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in iter_batch_slices(input_batch["text"])
    ):
        words = split_words(batch["text"], WHITESPACE_TO_SPACE)
        anchors, word_offsets, window_counts = (
            field.to_numpy() for field in batch["seeds"].flatten().flatten()
        )
        seed_text_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["seeds"])
        )
        start_word = ranges(words.first[seed_text_idx] + word_offsets, window_counts)
        text_idx = np.repeat(seed_text_idx, window_counts)
        columns = {
            "row": batch["row"].take(text_idx),
            "anchor": np.repeat(anchors, window_counts),
            "fingerprint": make_phrase_hasher(hash_words(words))(
                start_word, start_word + min_words
            ).view(np.int64),
            **_byte_spans(words, text_idx, start_word, start_word + min_words),
        }
        yield pa.record_batch(columns)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return (minima & index_mask).view(np.int64)


def _byte_spans(
    words: Words, text_idx: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert half-open word ranges to byte spans in each text, ending at the next word or the end of the text."""
    next_word_start = np.append(words.starts, len(words.data))[end_word]
    text_offset = words.origins[text_idx]
    end = np.minimum(next_word_start, words.origins[text_idx + 1] - 1)
    return {
        "start": (words.starts[start_word] - text_offset).astype(np.int32),
        "end": (end - text_offset).astype(np.int32),
    }
