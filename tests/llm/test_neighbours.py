import math

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import neighbours
from stayline.llm.neighbours import nearest_neighbours
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("blocks", [{}, {"query_block": 8, "candidate_block": 70}])
def test_neighbours_match_brute_force_across_block_sizes(spark, blocks):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(300, 16)) * 10.0 ** rng.integers(-3, 4, (300, 1))
    clustered = 1 + rng.normal(size=(100, 16)) * 1e-4
    vectors = (
        np.vstack([scattered, clustered, np.ones((200, 16))])
        .astype(np.float32)
        .astype(float)
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    neighbours_df = nearest_neighbours(df.where("vec_id % 20 = 0"), df, **blocks)
    expected = []
    for query in range(0, len(vectors), 20):
        distances = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        ranked = [
            candidate
            for candidate in np.argsort(distances, kind="stable")
            if candidate != query
        ]
        expected += [
            (query, rank, candidate, distances[candidate])
            for rank, candidate in enumerate(ranked[:10], 1)
        ]
    assert sorted(neighbours_df.collect()) == expected


def test_distance_bounds_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(4_000, 64))
    table = pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()})
    candidate_mask = neighbours._candidate_pair_mask(
        neighbours._QuantizedBlock(table[:50]),
        neighbours._QuantizedBlock(table),
        10,
        True,
    )
    assert candidate_mask.sum(axis=1).min() >= 10 and candidate_mask.mean() < 0.02


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 1.0])]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert sorted(nearest_neighbours(df, df).collect()) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]
    assert nearest_neighbours(df, df.limit(0)).collect() == []
    assert nearest_neighbours(df.limit(0), df).collect() == []
