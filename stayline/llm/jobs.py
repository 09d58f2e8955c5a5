"""Jobs that run the operators on a folder of corpus tables, each stored as `<name>.parquet`.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, toxic (for a subset of the documents)
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
embeddings     vec_id, embedding
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, crc32, sha2, size, to_json

from stayline.llm.chats import format_chats
from stayline.llm.decontamination import Benchmark, find_leaks
from stayline.llm.language import identify_languages, train_language_model
from stayline.llm.mixing import DataMixture
from stayline.llm.near_duplicates import find_duplicate_clusters
from stayline.llm.neighbours import nearest_neighbours
from stayline.llm.spans import word_count, words
from stayline.llm.substrings import find_repeats
from stayline.llm.token_counts import TokenizerSpec, count_tokens
from stayline.llm.toxicity import train_toxicity_model, score_toxicity
from stayline.llm.warc import (
    as_captures,
    resolve_revisits,
    read_archives,
    write_archives,
)
from stayline.sources.outputs import OutputFolder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_id(n_folds: int) -> Column:
    """Assign each document to a deterministic fold based only on its id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def training_mix(docs: DataFrame) -> DataMixture:
    """Build a mixture with a budget of 1.5x the corpus, cyclic source weights 5, 2, 1, and at most two epochs."""
    return DataMixture(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold_id(4) == 2
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files in `archives`, then read back each page's record metadata."""
    with OutputFolder(spark, output_dir).new_run() as tables:
        write_archives(
            as_captures(read_table(spark, folder, "pages")), tables.add("archives")
        )
    return resolve_revisits(
        read_archives(spark, tables.path("archives"), payloads=False)
    ).select(
        col("capture_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_spec = TokenizerSpec.read(path, drops_white_space=True)
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_spec, cache_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that match benchmark items, and hash the matched item ids."""
    benchmark = Benchmark(read_table(spark, folder, "benchmark"))
    return find_leaks(read_table(spark, folder, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that belong to duplicate passages, and hash the remaining words."""
    deduplicated = find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        words(col("kept_text")).alias("kept"),
        word_count(array_join("repeats", " ")).alias("n_removed"),
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words `training_mix` samples from each document, along with its source's target."""
    return training_mix(read_table(spark, folder, "documents")).report()


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format the maximal conversations as ChatML, with their training spans serialized as JSON."""
    chats = format_chats(read_table(spark, folder, "conversations"))
    return chats.withColumn("trained_spans", to_json("trained_spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = nearest_neighbours(
        vectors.where(col("vec_id") % 100 == 0), vectors, k=10
    )
    return neighbours.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return find_duplicate_clusters(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding a fifth of the documents out of training for evaluation."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold_id(5) == 0
    )
    model = train_toxicity_model(
        docs.where(~col("held_out")), read_table(spark, folder, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )
