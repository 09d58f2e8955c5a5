"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions that per-term weights cannot express, such as an insult
combined with the mention of a group. Terms are words and their prefixes, so the model generalises
across inflected forms of a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from stayline.llm.arrays import (
    LOWER_CASE_ALPHANUMERIC,
    flatten,
    hash_words,
    iter_batch_slices,
    find_runs,
    split_words,
)
from stayline.llm.factorization import (
    TrainingConfig,
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from stayline.llm.frames import stored
from stayline.sources.scratch import scratch_scope

_TERM_BITS = 31
_PREFIX_BYTES = (4, 5, 6, 7, 8)
# A term's feature value grows with its count per 200 words. Text lengths are smoothed by adding 100 words,
# so that a single word in a very short text is not overweighted.
_PER_WORDS, _ADDED_WORDS = 200, 100
# Critical value of the likelihood-ratio (G-test) statistic at p = 0.01.
_CHI_SQUARE_THRESHOLD = 6.63
_MIN_SCALE = 0.25
_SPARSE_ROWS_DDL = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed feature terms, their scale factors, and the fitted factorization machine."""

    terms: np.ndarray
    scales: np.ndarray
    machine: FactorizationMachine


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_discriminative_terms: int = 8_192,
    max_common_terms: int = 512,
    fitting: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of at most `max_examples` labelled documents, sampled by id hash.

    Spark extracts and counts the terms. The features are the `max_discriminative_terms` terms that best
    separate the classes, plus the `max_common_terms` most frequent terms, which may matter only in
    interactions. Each is scaled by the log ratio of its per-class rates (Wang and Manning, 2012). The
    three limits bound both the data collected to the driver and the model size.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. An id with
    both labels is treated as toxic, and examples are deduplicated on terms and label. Null text is
    treated as empty. Without usable training data, the model flags no text as toxic.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )

    @arrow_udf(_SPARSE_ROWS_DDL)
    def extract_terms(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_arrow(_hash_terms(batch[row_slice]))
                for row_slice in iter_batch_slices(batch)
            ]
        )

    with scratch_scope():
        labelled_terms = texts.join(broadcast(sampled_labels), "id").select(
            "label", extract_terms("text").alias("row")
        )
        examples = stored(labelled_terms.distinct(), "examples")
        terms, scales = _select_terms(
            examples, max_discriminative_terms, max_common_terms
        )

        @arrow_udf(_SPARSE_ROWS_DDL)
        def extract_features(rows: pa.Array) -> pa.Array:
            return _to_arrow(_build_features(_from_arrow(rows), terms, scales))

        features = examples.select(
            xxhash64("label", "row").alias("key"),
            "label",
            extract_features("row").alias("row"),
        )
        table = features.toArrow().sort_by("key")
    rows = _from_arrow(table["row"].combine_chunks())
    return ToxicityModel(
        terms,
        scales,
        fit_factorization_machine(rows, table["label"].to_numpy(), len(terms), fitting),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a full-text `score` from 0 to 1, and `predicted`, which is 1 if the score is at least `threshold`.

    Each row is scored independently, including duplicates, with no shuffle. Null or empty text scores
    the same as text with no known terms. Existing `score` and `predicted` columns are overwritten.
    """
    scored = docs.withColumn(
        "score", _score_column(docs.sparkSession, model, text_column)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter out documents that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.where(_score_column(docs.sparkSession, model, text_column) < threshold)


def _score_column(
    spark: SparkSession, model: ToxicityModel, text_column: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(
        (model.terms, model.scales, *model.machine)
    )

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        terms, scales, *parameters = broadcast_model.value
        scores = np.zeros(len(texts))
        for row_slice in iter_batch_slices(texts):
            scores[row_slice] = FactorizationMachine(*parameters).probabilities(
                _build_features(_hash_terms(texts[row_slice]), terms, scales)
            )
        return pa.array(scores)

    return predict_toxicity(text_column)


def _select_terms(
    examples: DataFrame, max_discriminative_terms: int, max_common_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the feature terms and their scale factors. Return empty arrays unless both classes are present."""
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.int32), np.zeros(0)
    total = class_counts[0] + class_counts[1]
    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")

    def entropy(positives: Column, negatives: Column) -> Column:
        return sum(
            when(n > 0, n * log((positives + negatives) / n)).otherwise(0)
            for n in (positives, negatives)
        )

    conditional_entropy = entropy(toxic_count, clean_count) + entropy(
        class_counts[1] - toxic_count, class_counts[0] - clean_count
    )
    information_gain = (
        entropy(lit(class_counts[1]), lit(class_counts[0])) - conditional_entropy
    )
    log_ratio = log(
        (toxic_count / class_counts[1] + 2 / total)
        / (clean_count / class_counts[0] + 2 / total)
    )
    term_stats = stored(
        examples.select("label", explode("row.columns").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .where(col("texts") > 1)
        .withColumns(
            {
                "evidence": 2 * information_gain,
                "scale": greatest(F.abs(log_ratio), lit(_MIN_SCALE)),
            }
        ),
        "terms",
    )
    selected_terms = (
        term_stats.where(col("evidence") >= _CHI_SQUARE_THRESHOLD)
        .orderBy(desc("evidence"), "term")
        .limit(max_discriminative_terms)
        .union(term_stats.orderBy(desc("texts"), "term").limit(max_common_terms))
        .toArrow()
    )
    terms, unique_idx = np.unique(selected_terms["term"].to_numpy(), return_index=True)
    return terms, selected_terms["scale"].to_numpy()[unique_idx]


def _hash_terms(texts: pa.Array) -> SparseRows:
    """Build a sparse matrix with one row per text and one column per possible term hash."""
    words = split_words(texts, LOWER_CASE_ALPHANUMERIC)
    word_counts = np.diff(words.first)
    row_bits = np.repeat(np.arange(len(texts)) << _TERM_BITS, word_counts)
    shift = np.uint64(64 - _TERM_BITS)
    cell_keys = [row_bits | (hash_words(words) >> shift).view(np.int64)]
    for prefix_length in _PREFIX_BYTES:
        longer_idx = np.flatnonzero(words.ends - words.starts > prefix_length)
        words = words._replace(
            starts=words.starts[longer_idx], ends=words.ends[longer_idx]
        )
        row_bits = row_bits[longer_idx]
        cell_keys.append(
            row_bits | (hash_words(words, prefix_length) >> shift).view(np.int64)
        )
    cell_keys = np.sort(np.concatenate(cell_keys))
    starts, term_counts = find_runs(cell_keys)
    row_idx = cell_keys[starts] >> _TERM_BITS
    terms = cell_keys[starts] & ((1 << _TERM_BITS) - 1)
    values = np.log1p(
        (term_counts * (_PER_WORDS / (word_counts + _ADDED_WORDS))[row_idx]).astype(
            np.float32
        )
    )
    return SparseRows(
        np.searchsorted(row_idx, np.arange(len(texts) + 1)),
        terms.astype(np.int32),
        values,
    )


def _build_features(
    rows: SparseRows, terms: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Select and scale the model's features from the output of `_hash_terms`."""
    columns = pc.index_in(rows.columns, pa.array(terms)).fill_null(-1).to_numpy()
    known_idx = np.flatnonzero(columns >= 0)
    return SparseRows(
        np.searchsorted(known_idx, rows.edges),
        columns[known_idx],
        rows.values[known_idx] * scales[columns[known_idx]],
    )


def _to_arrow(rows: SparseRows) -> pa.StructArray:
    list_arrays = (
        pa.ListArray.from_arrays(rows.edges, field)
        for field in (rows.columns, rows.values.astype(np.float32))
    )
    return pa.StructArray.from_arrays(list(list_arrays), ["columns", "values"])


def _from_arrow(rows: pa.StructArray) -> SparseRows:
    columns, offsets = flatten(rows.field("columns"))
    return SparseRows(offsets, columns, flatten(rows.field("values"))[0])
