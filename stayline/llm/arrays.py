"""Splitting and hashing a batch of texts with NumPy, inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = 0x20
# Byte translations that define words: whatever separates two words becomes a space.
WHITESPACE_TO_SPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
LOWER_CASE_ALPHANUMERIC = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one onto values that look independent."""
    mixed = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with the given starts and lengths, one after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of equal rows."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def iter_batch_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Consecutive rows with about `size` bytes of text, which bounds a task's working arrays."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    starts, _ = find_runs(ends // size)
    return (slice(low, high) for low, high in pairwise([*starts.tolist(), len(texts)]))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The bytes of every text; a null has none."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Words(NamedTuple):
    """The words of several texts, numbered through.

    Attributes:
        data: The translated texts, joined by spaces.
        starts, ends: Where each word lies in `data`.
        origins: Where each text begins in `data`.
        first: The number of each text's first word, and finally the number of all words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array, translation: bytes) -> Words:
    """Find the words of every text; a null has none."""
    raw = encode_utf8(texts)
    data = np.frombuffer(
        b" ".join([b"", *raw, b" " * 8]).translate(translation), np.uint8
    )
    inside = data != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    origins = np.cumsum([1, *(len(text) + 1 for text in raw)])
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, origins, np.searchsorted(starts, origins))


def hash_words(words: Words, prefix: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word, or of its first `prefix` bytes."""
    eights = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    starts = words.starts
    lengths = words.ends - words.starts
    if prefix is not None:
        lengths = np.minimum(lengths, prefix)
    seeds = lengths.view(np.uint64) * np.uint64(_GOLDEN)
    hashes = mix64(seeds ^ (eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[longer] - done
        piece = eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[longer] = mix64(hashes[longer] ^ piece)
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            words.data[starts[word] : starts[word] + lengths[word]]
        )
    return hashes


def make_phrase_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the words from `starts` up to `ends`, in constant time per phrase."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(_GOLDEN, -1, 1 << 64), np.uint64))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    return lambda starts, ends: mix64((sums[ends] - sums[starts]) * inverses[starts])


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the positions at which the lists begin and end."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.concatenate(
        [[0], np.cumsum(lengths, dtype=np.int64)]
    )
