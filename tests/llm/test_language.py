import math
from collections import Counter

import pyarrow as pa
import pytest

from stayline.llm.language import CharNgrams, identify_languages, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    get_physical_plan,
    with_clashing_columns,
)

LABELLED_TEXTS = [
    ("the cat sat on the mat", "en"),
    ("where is the weather", "en"),
    ("Die Straße ist schön", "de"),
    ("unlabelled", None),
    (None, "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(LABELLED_TEXTS, "text string, lang string")
    )


def grams(text):
    padded = f"  {text.lower()}  "
    return [
        padded[end - n : end] for end in range(3, len(padded) + 1) for n in (1, 2, 3)
    ]


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["The", "ist", "STRAßE", "i"]
    for text, row in zip(
        texts, identify_languages(documents(spark, texts), model).collect()
    ):
        joint_probs = {}
        for language in ("de", "en"):
            training_texts = [
                sample for sample, label in LABELLED_TEXTS if label == language
            ]
            counts = Counter(
                gram for sample in training_texts for gram in grams(sample)
            )
            total = counts.total() + 0.1 * 2**17
            joint_probs[language] = len(training_texts) * math.prod(
                (counts[gram] + 0.1) / total for gram in grams(text)
            )
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        assert row.score == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-5
        )


def test_long_texts_are_not_truncated(spark, model):
    text = "the cat sat " * 25_000 + "die straße ist schön " * 40_000
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "de"
    assert sum(
        len(ngrams) for _, _, ngrams in CharNgrams().of(pa.array(["a", text]))
    ) == 3 * (len(text) + 5)


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS * 2)), model
    )
    rows = result.collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert all(
        row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1 for row in rows[4:8]
    )
    assert [row.lang_pred for row in rows[:8]] == [row.lang_pred for row in rows[8:]]
    assert_clashing_columns_intact(result)
    assert "Exchange" not in get_physical_plan(result)


def test_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [("same", "b"), ("same", "a")], "text string, lang string"
    )
    assert (
        identify_languages(docs, train_language_model(docs))
        .select("lang_pred", "score")
        .collect()
        == [("a", 0.5)] * 2
    )


def test_empty_tables(spark, model):
    empty_df = spark.createDataFrame([], "text string, lang string")
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(documents(spark, ["words"]), train_language_model(empty_df))
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_oversized_model_matrix(spark):
    with pytest.raises(ValueError, match="too many languages"):
        train_language_model(
            spark.createDataFrame(LABELLED_TEXTS, "text string, lang string"),
            grams=CharNgrams(bits=25),
        )
