"""Token counts cached by content digest, so each text is encoded only once within and across runs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from stayline.llm.arrays import iter_batch_slices
from stayline.llm.frames import salted_left_join, row_key, stored
from stayline.sources import filesystem
from stayline.sources.scratch import empty_frame, create_scratch_folder

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_ENCODE_BATCH_BYTES = 1 << 17
_SPLIT_BATCH_BYTES = 24 << 20


@dataclass(frozen=True)
class TokenizerSpec:
    """The contents of a tokenizer file and the library that loads it.

    Attributes:
        drops_white_space: Whether the tokenizer splits on whitespace and discards it. If so, texts
            that differ only in whitespace share a cache entry, and a task encodes each distinct
            word once. Leave it disabled for tokenizers that preserve spaces.
    """

    content: bytes
    library: str
    drops_white_space: bool = False

    @classmethod
    def read(cls, path: str | Path, drops_white_space: bool = False) -> TokenizerSpec:
        """Read a local `.json` (`tokenizers`) or `.model` (`sentencepiece`) file."""
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"unknown kind of tokenizer file {path.name!r}; use one of {list(_LIBRARIES)}"
            )
        return cls(path.read_bytes(), _LIBRARIES[path.suffix], drops_white_space)

    @property
    def version(self) -> str:
        """A digest of everything that affects a token count, other than the text."""
        config = (
            f"{self.library} {metadata.version(self.library)} {self.drops_white_space} "
        )
        return hashlib.sha256(config.encode() + self.content).hexdigest()


class TokenCountCache:
    """An append-only Parquet cache of token counts for one tokenizer version, keyed by content digest.

    Entries never go stale, so an interrupted run leaves the cache valid.
    Concurrent writes to the same folder are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: TokenizerSpec
    ) -> None:
        self.spark = spark
        self.path = f"{folder}/tokenizer={vocabulary.version}"

    def read(self) -> DataFrame:
        """Return the `digest` and `n_tokens` of every cache entry."""
        if not filesystem.exists(self.spark, self.path):
            return empty_frame(self.spark, {"digest": "binary", "n_tokens": "long"})
        return self.spark.read.schema("digest binary, n_tokens long").parquet(self.path)

    def append(self, entries: DataFrame) -> None:
        """Append entries to the cache."""
        entries.write.mode("append").parquet(self.path)


def count_tokens(
    docs: DataFrame,
    vocabulary: TokenizerSpec,
    cache_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, UTF-8 size (`n_bytes`) and full-text token count (`n_tokens`).

    Digests of the normalised texts are joined to the cache. One row per distinct cache miss is
    encoded and its count appended. Without `cache_dir`, an empty temporary cache is used.

    No special tokens, truncation or padding are applied. Null text is treated as empty, invalid UTF-8
    is replaced with U+FFFD for encoding, and ids may be null or non-unique. Other columns are ignored.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(
        spark, cache_dir or create_scratch_folder(spark, "token-cache"), vocabulary
    )
    keyed_docs = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column).alias("row"),
        coalesce(text_column, lit("")).alias("text"),
    )
    digest = unhex(sha2(_normalise_text(col("text"), vocabulary), 256)).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = stored(keyed_docs.select("id", "row", digest, n_bytes), "digests")

    distinct_digests = digests.groupBy("digest").agg(F.min("row").alias("row"))
    cache_misses = stored(
        distinct_digests.join(cache.read(), "digest", "left_anti"), "misses"
    )
    if not cache_misses.isEmpty():
        uncached_texts = (
            keyed_docs.select("row", "text")
            .join(cache_misses, "row")
            .dropDuplicates(["row"])
        )
        n_tokens = _make_token_count_udf(spark, vocabulary)(make_valid_utf8("text"))
        cache.append(uncached_texts.select("digest", n_tokens.alias("n_tokens")))

    token_counts = salted_left_join(
        digests, cache.read().dropDuplicates(["digest"]), ["digest"], spread_by=["id"]
    )
    return token_counts.select(col("id").alias(id_column), "n_bytes", "n_tokens")


def _normalise_text(text: Column, vocabulary: TokenizerSpec) -> Column:
    """Collapse and trim whitespace if it cannot affect the token count."""
    if not vocabulary.drops_white_space:
        return text
    return trim(
        regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )


def _make_token_count_udf(
    spark: SparkSession, vocabulary: TokenizerSpec
) -> Callable[[Column], Column]:
    broadcast_content = spark.sparkContext.broadcast(vocabulary.content)
    library = vocabulary.library
    count_batch = (
        _count_by_words if vocabulary.drops_white_space else _count_by_full_text
    )

    @arrow_udf("long")
    def compute_token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_encoder(library, broadcast_content.value)
        for texts in batches:
            yield pa.array(count_batch(texts, encode))

    return compute_token_counts


def _load_encoder(library: str, content: bytes) -> Callable[[list[str]], list]:
    """Return a function that tokenizes texts on a single thread, since Spark already uses all cores."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: processor.encode(texts, num_threads=1)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _count_by_full_text(
    texts: pa.Array, encode: Callable[[list[str]], list]
) -> np.ndarray:
    batches = (
        encode(texts[row_slice].to_pylist())
        for row_slice in iter_batch_slices(texts, _ENCODE_BATCH_BYTES)
    )
    return np.fromiter(
        (len(tokens) for batch in batches for tokens in batch), np.int64, len(texts)
    )


def _count_by_words(texts: pa.Array, encode: Callable[[list[str]], list]) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in iter_batch_slices(texts, _SPLIT_BATCH_BYTES):
        word_lists = pc.ascii_split_whitespace(texts[row_slice])
        words = word_lists.flatten().dictionary_encode()
        prefix_sums = np.zeros(len(words) + 1, np.int64)
        np.cumsum(
            _count_by_full_text(words.dictionary, encode)[words.indices.to_numpy()],
            out=prefix_sums[1:],
        )
        counts[row_slice] = np.diff(prefix_sums[word_lists.offsets.to_numpy()])
    return counts
