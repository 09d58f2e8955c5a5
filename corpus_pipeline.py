"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
corpus tables. Every stage except the last returns documents with the input schema.

All stages accept null or duplicate ids, process texts of any length without truncation, pass extra
columns through unchanged, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from stayline.llm.decontamination import Benchmark, remove_leaks
from stayline.llm.frames import materialize_result
from stayline.llm.jobs import read_table, training_mix
from stayline.llm.near_duplicates import drop_near_duplicates
from stayline.llm.substrings import remove_repeats
from stayline.llm.toxicity import drop_toxic, train_toxicity_model


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows are kept once, and id ties are broken by hash.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 35 or more words that occurs more than once in the corpus.

    Documents left without words, such as long duplicate rows, are dropped. Null and empty texts are kept.
    """
    return _update_char_counts(remove_repeats(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark items in `sf_dir`.

    Documents left without words are dropped. Null and empty texts are kept, and duplicate rows have
    the same spans removed.
    """
    return _update_char_counts(
        remove_leaks(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, one row per sample, with `epoch` and `position`.

    Texts without words are excluded, null is treated as its own source, and duplicate rows count once.
    Ties are broken by hash. Existing `epoch` and `position` columns are overwritten.
    """
    return training_mix(docs).documents()


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
