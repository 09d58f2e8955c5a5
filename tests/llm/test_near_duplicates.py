import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import near_duplicates, shingles
from stayline.llm.arrays import mix64
from stayline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from stayline.llm.weighted_minhash import band_keys
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    random_words,
    with_clashing_columns,
)


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def cluster_by_brute_force(texts):
    counts = {
        text: Counter(zip(*(text.split()[i:] for i in range(5)))) for text in texts
    }
    doc_freqs = Counter(
        shingle for term_freqs in counts.values() for shingle in term_freqs
    )
    idf = {
        shingle: 1 + math.log(len(counts) / n) / math.log(len(counts))
        for shingle, n in doc_freqs.items()
    }
    weights = [
        {shingle: tf * idf[shingle] for shingle, tf in counts[text].items()}
        for text in texts
    ]
    total_weights, labels = [
        sum(doc_weights.values()) for doc_weights in weights
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        if overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("block_shingles", [200_000, 3_000])
def test_clusters_match_brute_force_across_block_sizes(spark, block_shingles):
    base = random_words(0, 200)
    variants = [apply_random_edits(base, 1 + seed % 6, seed) for seed in range(160)]
    variants += [
        apply_random_edits(parent, 2, seed)
        for seed, parent in enumerate(variants[:30], 1_000)
    ]
    chain = [random_words(1, 150)]
    for seed in range(6):
        chain.append(apply_random_edits(chain[-1], 2, seed))
    repetitive = [
        random_words(2, 10) * 10,
        random_words(2, 10) * 11,
        random_words(2, 10) * 30,
    ]
    texts = [
        " ".join(words)
        for words in (
            *variants,
            base,
            base,
            *chain,
            *repetitive,
            *(random_words(n, 80) for n in range(3, 30)),
        )
    ]
    expected = cluster_by_brute_force(texts)
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(block_shingles=block_shingles)
    )
    assert sorted(clusters_df.collect()) == [
        (i, label, expected.count(label), i == label)
        for i, label in enumerate(expected)
    ]


def test_tiles_pair_distant_texts_with_all_close_texts_but_not_each_other(spark):
    close_keys = range(3)
    distant_keys = range(3, 2_000)
    members_df = spark.createDataFrame(
        [
            (0, key, 100, key in close_keys, key < 2)
            for key in (*close_keys, *distant_keys)
        ],
        "pivot long, text_key long, load int, close boolean, attached boolean",
    )
    assignments = near_duplicates._assign_tiles(
        members_df, block_shingles=1_000
    ).collect()
    tiles = {
        key: {(row.block, row.visit) for row in assignments if row.text_key == key}
        for key in close_keys
    }
    for key in close_keys:
        assert {
            row.text_key for row in assignments if (row.block, row.visit) in tiles[key]
        } >= set(distant_keys)
    assert len(assignments) < 3 * len(distant_keys)


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    keys = mix64(np.arange(300, dtype=np.uint64))
    weights_a = rng.uniform(0.2, 9, 300)
    for weights_b in (
        weights_a * 2,
        weights_a * rng.uniform(0.6, 1.4, 300),
        rng.permutation(weights_a),
    ):
        collision_rate = (
            band_keys(keys, weights_a, 4_000, 1)
            == band_keys(keys[::-1], weights_b[::-1], 4_000, 1)
        ).mean()
        assert collision_rate == pytest.approx(
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum(),
            abs=0.025,
        )


def test_oversized_bucket_flushes_frequent_postings_uncounted(monkeypatch):
    monkeypatch.setattr(shingles, "_POSTINGS_PER_BUCKET", 10)
    batches = (
        pa.record_batch({"text_key": [key], "text": ["a line in every text"]})
        for key in range(100)
    )
    results = list(
        shingles._count_bucket(
            shingles._pack_postings(shingles._build_postings(batch, 5), 1)
            for batch in batches
        )
    )
    flushed = pa.Table.from_batches(results)
    assert max(map(len, results)) <= 21
    assert sorted(
        posting["text_key"] for (posting,) in flushed["postings"].to_pylist()
    ) == list(range(100))
    assert flushed["df"].null_count == 100


def test_keeps_one_row_per_cluster(spark):
    long_doc = random_words(5, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE!"),
        (21, "two"),
        (21, "two"),
        (21, "three"),
        (None, "two"),
    ]
    rows += [
        (None, "alone"),
        (30, " ".join(long_doc)),
        (31, " ".join(apply_random_edits(long_doc, 50, 0))),
    ]
    rows += [(32, " ".join(long_doc[:30_000] + random_words(6, 30_000)))]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 2, 3, 4, 5, 6, 7, 21, 21, None, 30, 32]
    )
    assert deduplicated_df.columns == docs.columns
    assert_clashing_columns_intact(deduplicated_df)


def test_empty_table(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []
