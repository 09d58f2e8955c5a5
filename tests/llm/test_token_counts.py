import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stayline.llm import token_counts
from stayline.llm.token_counts import TokenCountCache, TokenizerSpec, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's  two\nlines",
    "It's two lines",
    "an <|endoftext|> inside",
    "word " * 30_000,
    "one",
]
TEXT_FRAGMENTS = [
    "a",
    "Σ",
    "'s",
    "'",
    "é",
    "́",
    "7",
    "!",
    "<|endoftext|>",
    *" \t\n\v\f\r\x1c\x85\xa0 ",
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return TokenizerSpec.read(
        tokenizer_path("word_bpe_49k.json"), drops_white_space=True
    )


@pytest.fixture(scope="module")
def encode(vocabulary):
    return token_counts._load_encoder(vocabulary.library, vocabulary.content)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(spark, name):
    path = str(tokenizer_path(name))
    texts = [text or "" for text in TEXTS]
    if name.endswith(".model"):
        tokens = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        tokens = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    spec = TokenizerSpec.read(path, drops_white_space=name.startswith("word"))
    counts_df = count_tokens(with_clashing_columns(documents(spark, TEXTS)), spec)
    assert sorted(counts_df.collect()) == [
        (i, len(text.encode()), len(tokens[i])) for i, text in enumerate(texts)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_per_word_counting_matches_full_text_encoding(encode, texts):
    assert token_counts._count_by_words(pa.array(texts), encode).tolist() == list(
        map(len, encode(texts))
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, vocabulary
):
    first_cache, second_cache = (
        TokenCountCache(spark, str(tmp_path / name), vocabulary)
        for name in ("first", "second")
    )
    count_tokens(
        documents(spark, ["a cat", " a\ncat", "a cat", "dog"]),
        vocabulary,
        str(tmp_path / "first"),
    )
    assert first_cache.read().count() == 2

    # Inflate the cached counts to distinguish cache hits from recomputed values.
    second_cache.append(
        first_cache.read().withColumn("n_tokens", col("n_tokens") + 100)
    )
    new_docs = documents(spark, ["a cat", "bird", "bird"])
    counts_df = count_tokens(new_docs, vocabulary, str(tmp_path / "second"))
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [102, 1, 1]
    assert second_cache.read().count() == 3

    modified_spec = TokenizerSpec(
        vocabulary.content + b" ", vocabulary.library, drops_white_space=True
    )
    counts_df = count_tokens(new_docs, modified_spec, str(tmp_path / "second"))
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [2, 1, 1]


def test_handles_null_ids_duplicate_ids_and_empty_table(spark, vocabulary):
    docs = spark.createDataFrame(
        [(None, "a"), (1, "a b"), (1, "a b"), (1, "a b c")], "doc_id long, text string"
    )
    assert sorted(row.n_tokens for row in count_tokens(docs, vocabulary).collect()) == [
        1,
        2,
        2,
        3,
    ]
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
