import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.decontamination import Benchmark, find_leaks, remove_leaks
from stayline.llm.suffix_automaton import build_automaton, find_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    get_physical_plan,
    random_words,
    with_clashing_columns,
)

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def benchmark(spark, items, **limits):
    return Benchmark(
        with_clashing_columns(
            spark.createDataFrame(items, "item_id long, text string")
        ),
        **limits,
    )


def windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def normalise_and_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 5)), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_automaton_finds_all_windows_and_longest_matches(item_specs, text):
    items = [
        (str(i), words, min(width, len(words)))
        for i, (words, width) in enumerate(item_specs)
    ]
    item_ngrams = {
        ngram
        for _, words, _ in items
        for width in range(1, 13)
        for ngram in windows(words, width)
    }
    expected = {
        (
            end,
            width,
            max(
                n
                for n in range(1, end + 2)
                if tuple(text[end + 1 - n : end + 1]) in item_ngrams
            ),
            item_id,
        )
        for item_id, words, width in items
        for end, window in enumerate(windows(text, width), width - 1)
        if window in windows(words, width)
    }
    matches = find_windows(build_automaton(items), text)
    assert {
        (*match, item_id) for *match, item_ids in matches for item_id in item_ids
    } == expected


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_leaks_match_brute_force_regardless_of_benchmark_sharding(
    spark, automaton_bytes
):
    items = [
        (i, " ".join(random_words(i, length, 2)))
        for i, length in zip((2, 10, 9, 9), (30, 40, 7, 25))
    ]
    items += [(20, "ÜNÏ"), (21, "cödé, 語"), (22, None), (23, "--"), (None, "ONE")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join(random_words(seed, seed * 3, 2)).upper() for seed in range(30)),
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, items, automaton_bytes=automaton_bytes),
    )
    for text, row in zip(texts, sorted(leaks_df.collect()), strict=True):
        words = normalise_and_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            width = min(10, len(normalise_and_tokenize(item_text)))
            for start, window in enumerate(windows(words, width) if width else ()):
                if window in windows(normalise_and_tokenize(item_text), width):
                    hit_positions.update(range(start, start + width))
                    matched_ids.add("" if item_id is None else str(item_id))
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
        )


def test_removes_only_leaked_spans(spark):
    leak = " ".join(random_words(1, 12))
    filler = " ".join(random_words(2, 200_000))
    rows = [
        (1, f"Héllo: {leak}!\nBye"),
        (1, leak),
        (None, f"{filler} {leak}"),
        (3, None),
        (3, None),
        (4, " "),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    cleaned_df = remove_leaks(docs_df, benchmark(spark, [(1, leak)]))
    assert [row.text for row in cleaned_df.collect()] == [
        "Héllo: !\nBye",
        f"{filler} ",
        None,
        None,
        " ",
    ]
    assert cleaned_df.columns == docs_df.columns
    assert_clashing_columns_intact(cleaned_df)
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_coverage_limit_detects_partial_match_of_short_item(spark):
    docs_df = documents(spark, ["x a b c x", "x a b x d e"])
    leaks_df = find_leaks(
        docs_df, benchmark(spark, [(1, "a b c d e")], coverage_limit=0.6)
    )
    assert leaks_df.select("n_hit", "longest_match").collect() == [(3, 3), (0, 0)]


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a")])).collect() == []
    )
    assert remove_leaks(documents(spark, ["a b"]), benchmark(spark, [])).collect() == [
        (0, "a b")
    ]
