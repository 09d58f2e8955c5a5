"""Exact document frequencies of word shingles.

Most shingles occur in a single text, and only the number of such shingles matters. Postings are
therefore shuffled as packed arrays into size-bounded buckets, which drop single-text shingles and emit
posting lists for the shared ones. To avoid skew, a frequent shingle keeps one marker posting in its
bucket. Its other postings are salted across buckets and aggregated by Spark into many short lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, inline, size

from stayline.llm.arrays import (
    LOWER_CASE_ALPHANUMERIC,
    Words,
    hash_words,
    make_phrase_hasher,
    iter_batch_slices,
    ranges,
    find_runs,
    split_words,
)
from stayline.llm.frames import stored, with_group_aggregates

_POSTING_DTYPE = np.dtype(
    [("shingle", "<i8"), ("text_key", "<i8"), ("tf", "<i4"), ("frequent", "?")]
)
_INDEX_DDL = "shingle long, df long, postings array<struct<text_key: long, tf: int>>"
_POSTINGS_PER_BUCKET = 500_000
_BYTES_PER_BATCH = 2 << 20
# Postings are twice the size of their text. Each pass shuffles one shard of the shingles, then frees it.
_PASSES = 2
# A shingle is frequent if it occurs in more than this many of the texts that a task processes together.
_FREQUENT_THRESHOLD = 16


def shingle_count(text: Column, width: int) -> Column:
    """Count the shingles in a text, including duplicates."""

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_batch_slices(texts):
            counts[row_slice] = _shingles_per_text(
                split_words(texts[row_slice], LOWER_CASE_ALPHANUMERIC), width
            )
        return pa.array(counts)

    return count_shingles(text)


def find_shared_shingles(texts: DataFrame, width: int, total: int) -> DataFrame:
    """Return `text_key`, `shingle`, `tf` and `df` for each distinct text and each shingle it shares with another.

    `texts` contains `text` and its hash `text_key`, and `total` is its total shingle count. Duplicate
    texts are counted once.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(total / _PASSES / _POSTINGS_PER_BUCKET))

    def build_shard_index(shard: int) -> DataFrame:
        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_batch_slices(batch["text"], _BYTES_PER_BATCH):
                    yield _pack_postings(
                        _build_postings(batch[row_slice], width, shard, _PASSES),
                        num_buckets,
                    )

        # Sort so that a retried task batches the same texts together and salts the same postings.
        blocks = texts.sortWithinPartitions("text_key").mapInArrow(
            emit_postings, "bucket long, postings binary"
        )
        return stored(
            blocks.groupBy("bucket").applyInArrow(_count_bucket, _INDEX_DDL), "shingles"
        )

    index = reduce(DataFrame.union, map(build_shard_index, range(_PASSES)))
    posting = col("postings")[0]
    posting_lists = (
        index.where(col("df").isNull())
        .groupBy("shingle", (posting["text_key"] % num_buckets).alias("list"))
        .agg(collect_set(posting).alias("postings"))
    )
    frequent = with_group_aggregates(
        posting_lists, ["shingle"], ["list"], F.sum(size("postings")).alias("df")
    ).drop("list")
    return (
        index.where(col("df").isNotNull())
        .unionByName(frequent)
        .select("shingle", "df", inline("postings"))
    )


def _shingles_per_text(words: Words, width: int) -> np.ndarray:
    """Count shingles per text. A text with at least one word but fewer than `width` counts as one shingle."""
    word_counts = np.diff(words.first)
    return np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))


def _build_postings(
    batch: pa.RecordBatch, width: int, shard: int = 0, num_shards: int = 1
) -> np.ndarray:
    """Build one posting per distinct text and shingle in the given hash shard, sorted by shingle."""
    text_keys, unique_idx = np.unique(batch["text_key"].to_numpy(), return_index=True)
    words = split_words(batch["text"].take(unique_idx), LOWER_CASE_ALPHANUMERIC)
    counts = _shingles_per_text(words, width)
    start_word = ranges(words.first[:-1], counts)
    text_idx = np.repeat(np.arange(len(text_keys)), counts)
    end_word = np.minimum(start_word + width, words.first[text_idx + 1])
    shingles = make_phrase_hasher(hash_words(words))(start_word, end_word).view(
        np.int64
    )
    selected_idx = np.flatnonzero((shingles >> 48) % num_shards == shard)
    occurrences = np.zeros(len(selected_idx), _POSTING_DTYPE)
    occurrences["shingle"], occurrences["text_key"] = (
        shingles[selected_idx],
        text_keys[text_idx[selected_idx]],
    )
    postings, term_frequencies = _deduplicate_postings(occurrences)
    postings["tf"] = term_frequencies
    return postings


def _deduplicate_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one posting per (shingle, text) pair, sorted by shingle, and each pair's occurrence count."""
    order = np.argsort(postings["shingle"])
    shingles = postings["shingle"][order]
    starts, lengths = find_runs(shingles)
    tied_idx = ranges(starts[lengths > 1], lengths[lengths > 1])
    order[tied_idx] = order[tied_idx][
        np.lexsort((postings["text_key"][order[tied_idx]], shingles[tied_idx]))
    ]
    starts, counts = find_runs(shingles, postings["text_key"][order])
    distinct = postings.take(order[starts])
    distinct["frequent"][
        np.searchsorted(starts, np.flatnonzero(postings["frequent"][order]), "right")
        - 1
    ] = True
    return distinct, counts


def _mark_frequent(postings: np.ndarray) -> np.ndarray:
    """Flag frequent shingles in the sorted `postings`, in place.

    Return a mask of their postings, excluding the first of each shingle, which serves as its marker.
    """
    starts, lengths = find_runs(postings["shingle"])
    is_overflow = np.repeat(lengths > _FREQUENT_THRESHOLD, lengths)
    postings["frequent"] |= is_overflow
    is_overflow[starts] = False
    return is_overflow


def _pack_postings(postings: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack postings into one row per bucket, keeping each text's postings adjacent for shuffle compression."""
    is_overflow = _mark_frequent(postings)
    bucket_ids = (
        postings["shingle"] ^ np.where(is_overflow, postings["text_key"], 0)
    ) % num_buckets
    order = np.argsort((bucket_ids << 32) | (postings["text_key"] & 0xFFFFFFFF))
    starts, _ = find_runs(bucket_ids[order])
    offsets = np.append(starts, len(order)) * _POSTING_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(postings.take(order).tobytes()),
    ]
    blocks = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "postings": blocks.cast(pa.binary())}
    )


def _count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per shared shingle in a bucket, or one row per posting with a null `df` if it is frequent.

    When the buffer exceeds its size limit, postings of frequent shingles are flushed early.
    """
    buffer = bytearray()
    max_bytes = 2 * _POSTINGS_PER_BUCKET * _POSTING_DTYPE.itemsize
    for block in (block for batch in batches for block in batch["postings"]):
        buffer += block.as_buffer()
        if len(buffer) > max_bytes:
            postings, _ = _deduplicate_postings(np.frombuffer(buffer, _POSTING_DTYPE))
            is_overflow = _mark_frequent(postings)
            yield _build_uncounted_batch(postings[is_overflow])
            buffer = bytearray(postings[~is_overflow].tobytes())
            max_bytes = max(max_bytes, 2 * len(buffer))
    postings, _ = _deduplicate_postings(np.frombuffer(buffer, _POSTING_DTYPE))
    starts, lengths = find_runs(postings["shingle"])
    is_frequent = np.logical_or.reduceat(postings["frequent"], starts)
    yield _build_uncounted_batch(
        postings.take(ranges(starts[is_frequent], lengths[is_frequent]))
    )
    is_shared = ~is_frequent & (lengths > 1)
    yield _build_posting_lists(
        postings.take(ranges(starts[is_shared], lengths[is_shared])),
        lengths[is_shared],
        pa.array(lengths[is_shared]),
    )


def _build_uncounted_batch(postings: np.ndarray) -> pa.RecordBatch:
    return _build_posting_lists(
        postings, np.ones(len(postings), np.int64), pa.nulls(len(postings), pa.int64())
    )


def _build_posting_lists(
    postings: np.ndarray, lengths: np.ndarray, df: pa.Array
) -> pa.RecordBatch:
    offsets = np.append(0, np.cumsum(lengths))
    entries = pa.StructArray.from_arrays(
        [postings["text_key"].copy(), postings["tf"].copy()], ["text_key", "tf"]
    )
    posting_lists = pa.ListArray.from_arrays(offsets, entries)
    return pa.record_batch(
        {
            "shingle": postings["shingle"][offsets[:-1]],
            "df": df,
            "postings": posting_lists,
        }
    )
