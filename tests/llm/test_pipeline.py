"""Pipeline tests on synthetic documents, using "grobnik" as a placeholder for a toxic word."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    random_words,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {i: " ".join(random_words(i, 150, 3_000)) for i in range(60)}
LONG_TEXT = " ".join(random_words(200, 50_000, 3_000))
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, "said twice", "en", None, 10),
    (3, "said twice", "en", None, 10),
    (None, "no id", None, "web", None),
    (4, LONG_TEXT, "en", "books", len(LONG_TEXT)),
]
EXPECTED_IDS_BY_STAGE = {
    "toxicity": [1, 2, 3, 3, None, 4],
    "near_dedup": [1, 3, None, 4],
    "substring_dedup": [1, 2, 3, 3, None, 4],
    "decontamination": [1, 2, 3, 3, None, 4],
    "source_mixing": [3, 3, None, None, 4],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = " ".join(random_words(100, 60, 3_000))
    benchmark_item = " ".join(random_words(101, 15, 3_000))
    texts = {
        **CLEAN_TEXTS,
        1: f"{passage} {CLEAN_TEXTS[1]}",
        2: f"{passage} {CLEAN_TEXTS[2]}",
        3: f"{benchmark_item} {CLEAN_TEXTS[3]}",
        60: CLEAN_TEXTS[4],
        61: f"{CLEAN_TEXTS[5]} more",
        62: None,
        **{
            i: " ".join([*random_words(i, 100, 3_000), *["grobnik"] * 3])
            for i in range(70, 90)
        },
    }
    tables = {
        "documents": (
            [(i, text, "en", "web", len(text or "")) for i, text in texts.items()],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(i, int(i >= 70)) for i in range(10, 85)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, benchmark_item)], "item_id long, text string"),
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_pipeline_applies_all_stages(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id: row.text.strip() for row in rows} == CLEAN_TEXTS
    assert all(row.n_chars == len(row.text) for row in rows)
    assert Counter(row.epoch for row in rows) == {0: 60, 1: 30}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    docs = with_clashing_columns(spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA))
    result = stage(spark, docs, folder)
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        EXPECTED_IDS_BY_STAGE[name]
    )
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert_clashing_columns_intact(result)
    assert stage(spark, docs.limit(0), folder).collect() == []
