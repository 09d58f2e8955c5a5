"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from stayline.llm.arrays import iter_batch_slices, encode_utf8

UNDETERMINED = "und"
# The matrix is broadcast, so its size is capped at 128 MB, or 256 languages at the default bucket count.
MAX_MATRIX_CELLS = 1 << 25
_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class CharNgrams:
    """Feature hasher that maps lower-cased n-grams of 1 to `longest` characters to `2 ** bits` buckets."""

    longest: int = 3
    bits: int = 17

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-bucket matrix in chunks of (text indices, start offsets, bucket ids).

        A long text spans several chunks. Texts are padded with spaces so that no n-gram spans two texts.
        """
        padding = " " * max(self.longest - 1, 1)
        for batch_slice in iter_batch_slices(texts):
            padded = [
                text.decode(errors="replace").lower() + padding
                for text in encode_utf8(texts[batch_slice])
            ]
            code_points = np.frombuffer(
                "".join([padding, *padded]).encode("utf-32-le"), np.uint32
            )
            offsets = np.cumsum([len(padding), *map(len, padded)])
            for start in range(len(padding), len(code_points), _CHARS_PER_BATCH):
                end = min(start + _CHARS_PER_BATCH, len(code_points))
                text_indices = np.arange(
                    np.searchsorted(offsets, start, "right") - 1,
                    np.searchsorted(offsets, end),
                )
                text_starts = np.maximum(offsets[text_indices] - start, 0)
                hashes = np.ones(end - start, np.uint32)
                for lag in range(self.longest):
                    hashes += code_points[start - lag : end - lag]
                    hashes *= np.uint32(0x9E3779B1)
                    yield batch_slice.start + text_indices, text_starts, hashes >> np.uint32(
                        32 - self.bits
                    )


@dataclass(frozen=True)
class LanguageModel:
    """Languages in sorted order, their log priors, and a bucket-by-language log-probability matrix."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharNgrams


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    grams: CharNgrams = CharNgrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a naive Bayes model on the labelled texts, counting n-grams per partition and summing the counts.

    Rows with a null text or language are ignored, and duplicate rows are counted each time. Empty
    input gives a model with no languages. Raises `ValueError` if the matrix would exceed `MAX_MATRIX_CELLS`.
    """
    n_buckets = 1 << grams.bits
    labelled = docs.select(
        col(language_column).alias("language"), col(text_column).alias("text")
    ).dropna()
    docs_per_language = dict(
        labelled.groupBy("language").count().take(MAX_MATRIX_CELLS // n_buckets + 1)
    )
    if len(docs_per_language) * n_buckets > MAX_MATRIX_CELLS:
        raise ValueError(f"too many languages for {n_buckets} buckets; lower `bits`")
    languages = sorted(docs_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                for _, _, bucket_ids in grams.of(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    counts_by_language[language] += np.bincount(
                        bucket_ids, minlength=n_buckets
                    )
        for language, bucket_counts in counts_by_language.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": nonzero * len(languages) + languages.index(language),
                    "n": bucket_counts[nonzero],
                }
            )

    cells = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((n_buckets, len(languages)), smoothing)
    counts.ravel()[cells["cell"].to_numpy()] += cells["sum(n)"].to_numpy()
    doc_counts = np.array(
        [docs_per_language[language] for language in languages], float
    )
    log_probabilities = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, grams
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and `score`, its posterior probability.

    Each row, including duplicates, is scored independently with no shuffle. A text that is null or
    has no letters gets `und` and score 0, as does every text if the model has no languages. Ties
    go to the first language in sorted order. Existing `lang_pred` and `score` columns are overwritten.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    grams = model.grams
    log_priors = model.log_priors
    labels = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf("language string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(log_priors):
            log_joint = np.tile(log_priors, (len(texts), 1))
            for rows, text_starts, bucket_ids in grams.of(texts):
                log_joint[rows] += np.add.reduceat(
                    broadcast_matrix.value.take(bucket_ids, axis=0),
                    text_starts,
                    dtype=float,
                )
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            label_indices[has_letter] = log_joint.argmax(axis=1)[has_letter]
            scores[has_letter] = (
                1
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                    has_letter
                ]
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), pa.array(scores)], ["language", "score"]
        )

    prediction = classify(text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )
