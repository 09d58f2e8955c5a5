from collections import Counter

import pytest

from stayline.llm.substrings import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    random_words,
    split,
    with_clashing_columns,
)


def deduplicate_by_brute_force(texts, window_size):
    windows = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in map(split, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(texts, windows):
        removed = {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(window_size)
        }
        yield [word for i, word in enumerate(split(text)) if i not in removed]


@pytest.mark.parametrize(("min_words", "anchor_words"), [(35, 10), (12, 3), (8, 8)])
def test_repeats_match_brute_force(spark, min_words, anchor_words):
    passage = random_words(0, 120)
    overlapping_docs = [
        random_words(n, n % 7) + passage[n : n + 30 + n % 9] + random_words(-n, n % 5)
        for n in range(1, 90, 2)
    ]
    other_docs = [
        *(random_words(seed, 150, vocabulary=2) for seed in range(10)),
        ["ha"] * 35,
        ["ho"] * 36,
        ["é", "語", "c"] * 40,
        random_words(200, 50) + ["once"] + random_words(200, 50),
        random_words(201, 200_000) + passage[60:],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" \n".join, overlapping_docs),
        *map(" ".join, other_docs),
    ]
    rows = sorted(
        find_repeats(documents(spark, texts), min_words, anchor_words).collect()
    )
    assert [split(row.kept_text) for row in rows] == list(
        deduplicate_by_brute_force(texts, min_words)
    )


def test_repeats_are_maximal_and_min_length_is_inclusive(spark):
    long, exact, short = (
        " ".join(random_words(seed, length))
        for seed, length in enumerate((200, 35, 34))
    )
    texts = [f"a{n} {long} b{n}\n{exact} c{n}  {short} d{n}" for n in range(300)]
    rows = find_repeats(documents(spark, texts)).collect()
    assert all(row.repeats == [f"{long} ", f"{exact} "] for row in rows)
    assert {row.kept_text for row in rows} == {
        f"a{n} b{n}\nc{n}  {short} d{n}" for n in range(300)
    }


def test_remove_repeats_handles_null_and_duplicate_ids(spark):
    duplicated, shared, unique = (" ".join(random_words(seed, 40)) for seed in range(3))
    rows = [
        (1, duplicated),
        (1, duplicated),
        (1, unique),
        (None, f"{shared} end"),
        (None, f"start {shared}"),
        (2, None),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = remove_repeats(docs)
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(1, unique), (None, "end"), (None, "start "), (2, None)]
    )
    assert deduplicated_df.columns == docs.columns
    assert_clashing_columns_intact(deduplicated_df)


def test_empty_table(spark):
    assert find_repeats(documents(spark, [])).collect() == []
