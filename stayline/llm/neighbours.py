"""Exact k-nearest-neighbour search using a block matrix join on int8 codes, with error-bound pruning.

Each pair of query block and candidate block is processed in one task, where dot products of int8 codes
estimate every distance to within the two vectors' quantisation errors. A pair is pruned if its lower
bound exceeds the query's k-th smallest upper bound. The remaining distances are recomputed in double
precision, and heaps select the top k within and then across blocks. No true neighbour is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from stayline.llm.arrays import flatten
from stayline.llm.frames import stored

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "distance": pa.float64(), "neighbour_id": pa.int64()}
)
_CELLS_PER_TILE = 1 << 20
# Up to this many dimensions, int8 dot products are exact in single precision, which is fastest in BLAS.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // (127 * 127)
# Allows for floating-point error in computing the bounds, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-7


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    query_block: int = 16_384,
    candidate_block: int = 8_192,
) -> DataFrame:
    """Find each query's `k` nearest candidates by Euclidean distance, or all of them if there are fewer.

    Returns `query_id`, a 1-based `rank`, `neighbour_id` and `distance`; ties go to the smaller id. Ids must
    be integers. A task holds about `query_block` plus `candidate_block` vectors, however similar they are.

    A row is dropped if its id is null, or if its vector is null, all zeros or has a null or non-finite
    component. Duplicate ids keep the vector that sorts first. Only vectors of the same length are
    compared. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        stored(_filter_valid_vectors(df, id_column, vector_column), "vectors")
        for df in (queries, candidates)
    )
    n_query_blocks = max(1, math.ceil(queries.count() / query_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))
    left = queries.withColumn("row", _own(n_query_blocks)).withColumn(
        "column", _explode_block_ids(n_candidate_blocks)
    )
    right = candidates.withColumn("row", _explode_block_ids(n_query_blocks)).withColumn(
        "column", _own(n_candidate_blocks)
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        neighbours = (
            _search_blocks(query_table, candidate_table, k, exclude_self)
            if len(query_table) and len(candidate_table)
            else ()
        )
        return pa.Table.from_struct_array(
            pa.array(neighbours, pa.struct(_RESULT_SCHEMA))
        )

    def merge_top_k(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pairs_by_batch = (
            zip(batch["distance"].to_pylist(), batch["neighbour_id"].to_pylist())
            for batch in batches
        )
        distances, ids = zip(
            *heapq.nsmallest(k, (pair for pairs in pairs_by_batch for pair in pairs))
        )
        ranks = np.arange(1, len(ids) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "query_id": [key[0].as_py()] * len(ids),
                "rank": ranks,
                "neighbour_id": ids,
                "distance": distances,
            }
        )

    block_keys = ("row", "column", "length")
    return (
        left.groupBy(*block_keys)
        .cogroup(right.groupBy(*block_keys))
        .applyInArrow(search, "query_id long, distance double, neighbour_id long")
        .groupBy("query_id")
        .applyInArrow(
            merge_top_k, "query_id long, rank int, neighbour_id long, distance double"
        )
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        rows.select(
            col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
        )
        .where(col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", size("vector"))
    )


def _own(n_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


class _QuantizedBlock:
    """Vectors with their int8 codes. `errors` bound the distance between a vector and its dequantised code."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        self.vectors = (
            flatten(rows["vector"])[0].astype(np.float64).reshape(len(rows), -1)
        )
        self.scales = np.maximum(
            np.abs(self.vectors).max(axis=1) / 127, np.finfo(float).tiny
        )
        codes = np.rint(self.vectors / self.scales[:, None]).astype(np.int8)
        decoded = codes * self.scales[:, None]
        self.codes = codes.astype(
            np.float32 if codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        self.squares = np.square(decoded).sum(axis=1)
        self.errors = np.linalg.norm(
            self.vectors - decoded, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(self.squares)


def _search_blocks(
    query_table: pa.Table, candidate_table: pa.Table, k: int, exclude_self: bool
) -> Iterator[tuple[int, float, int]]:
    """Yield (query id, distance, neighbour id) for each query's `k` nearest neighbours in one candidate block."""
    candidates = _QuantizedBlock(candidate_table)
    queries_per_tile = max(1, _CELLS_PER_TILE // len(candidate_table))
    for start in range(0, len(query_table), queries_per_tile):
        queries = _QuantizedBlock(query_table.slice(start, queries_per_tile))
        pair_mask = _candidate_pair_mask(queries, candidates, k, exclude_self)
        for query_id, vector, candidate_mask in zip(
            queries.ids.tolist(), queries.vectors, pair_mask
        ):
            distances = np.sqrt(
                np.square(candidates.vectors[candidate_mask] - vector).sum(axis=1)
            )
            for pair in heapq.nsmallest(
                k, zip(distances.tolist(), candidates.ids[candidate_mask].tolist())
            ):
                yield query_id, *pair


def _candidate_pair_mask(
    queries: _QuantizedBlock, candidates: _QuantizedBlock, k: int, exclude_self: bool
) -> np.ndarray:
    """Return a boolean mask of the query-candidate pairs in a tile that the error bounds cannot prune."""
    dot_products = (
        (queries.codes @ candidates.codes.T)
        * queries.scales[:, None]
        * candidates.scales
    )
    approx_distances = np.sqrt(
        np.maximum(queries.squares[:, None] + candidates.squares - 2 * dot_products, 0)
    )
    errors = queries.errors[:, None] + candidates.errors
    excluded = exclude_self & (queries.ids[:, None] == candidates.ids)
    approx_distances[excluded] = np.inf
    kth_index = min(k, len(candidates.ids)) - 1
    kth_upper_bound = np.partition(approx_distances + errors, kth_index, axis=1)[
        :, kth_index, None
    ]
    return ~(excluded | (approx_distances - errors > kth_upper_bound))
