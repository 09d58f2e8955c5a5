"""Approximate nearest-neighbour search over stays, avoiding an all-pairs comparison.

Each tree hashes a stay by which side of each random hyperplane it lies on. Sorting by that hash code
tends to place similar stays together (Bawa, Condie and Ganesan, "LSH Forest", 2005), so the sorted rows
are split into equal-sized cells (buckets) and each cell is searched separately. This takes one sort
regardless of tree depth. A single tree separates some true neighbours, so trees are added until recall,
measured against an exact search for a sample of probe stays, reaches the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, xxhash64

from stayline.models.scaling import stay_profiles
from stayline.operators.ranking import number_rows
from stayline.plans.stages import Extraction
from stayline.schema import STAY_ID, to_ddl, value_columns
from stayline.session import register_module_by_value
from stayline.sources.scratch import (
    empty_frame,
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)
from stayline.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)
register_module_by_value(__name__)

_LINK_COLUMNS = {STAY_ID: "bigint", "similar_stay": "bigint", "distance": "double"}
_NUM_HYPERPLANES = 62
_MIN_CELLS = 4


def nearest_stays(
    profiles: DataFrame,
    k: int = 5,
    recall: float = 0.9,
    cell_size: int = 1024,
    num_probes: int = 256,
    trees_per_pass: int = 8,
    max_passes: int = 50,
) -> DataFrame:
    """Return `k` approximate nearest neighbours per profile, ranked by `place`, at the target `recall`.

    `profiles` has the stay id and standardised numeric columns. Distances are Euclidean and exact.
    Each cell holds more than `k` stays, but at most `cell_size` and at most a quarter of the total.
    Each pass adds `trees_per_pass` trees and estimates recall on `num_probes` stays. Raises
    `RuntimeError` if the target is not reached within `max_passes`.
    """
    if cell_size < 4 * (k + 1):
        raise ValueError("cells must have room for several times k stays")
    spark = profiles.sparkSession
    num_stays = profiles.count()
    num_cells = max(
        1, math.ceil(num_stays / cell_size), min(_MIN_CELLS, num_stays // (k + 1))
    )
    kth_distances = _exact_kth_distances(profiles, k, num_probes)

    neighbours = empty_frame(spark, _LINK_COLUMNS)
    scratch_dir = create_scratch_folder(spark, "neighbours")
    for first_tree in range(0, max_passes * trees_per_pass, trees_per_pass):
        tree_ids = range(first_tree, first_tree + trees_per_pass)
        with scratch_scope():
            links = neighbours.select(*_LINK_COLUMNS).union(
                _search_trees(profiles, tree_ids, num_stays, num_cells, k)
            )
            neighbours = write_and_read(
                _top_k_links(links, k), f"{scratch_dir}/{tree_ids.stop}-trees"
            )
        probe_links = neighbours.where(col(STAY_ID).isin(list(kth_distances))).collect()
        hits = sum(
            link["distance"] <= kth_distances[link[STAY_ID]] for link in probe_links
        )
        log.info(
            "%d trees find %d of the probes' %d neighbours",
            tree_ids.stop,
            hits,
            len(probe_links),
        )
        if hits >= recall * len(probe_links):
            return neighbours
    raise RuntimeError(
        f"a recall of {recall} was not reached; use larger cells or more passes"
    )


def approx_similar_stays(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return five approximate nearest neighbours for every stay, based on its physiological profile."""
    return nearest_stays(stay_profiles(Extraction.read(spark, data_dir, study)))


def _search_trees(
    profiles: DataFrame, tree_ids: range, stays: int, num_cells: int, k: int
) -> DataFrame:
    """For each tree, link every profile to its `k` nearest neighbours in the same cell."""
    features = value_columns(profiles)

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree_id in tree_ids:
                yield batch.assign(
                    tree=tree_id,
                    code=_hyperplane_codes(batch[features].to_numpy(), tree_id),
                )

    hashed = profiles.mapInPandas(
        hash_batches,
        to_ddl({**dict(profiles.dtypes), "tree": "bigint", "code": "bigint"}),
    )
    # Each tree contains every stay exactly once, so one global row number splits all trees into cells.
    numbered = number_rows(
        hashed.withColumn("tie", xxhash64("tree", STAY_ID)),
        ["tree", "code", "tie"],
        "number",
    )
    return numbered.groupBy(
        expr(f"number * {num_cells} div {max(stays, 1)}")
    ).applyInPandas(
        lambda cell_pdf: _find_nearest_links(cell_pdf, cell_pdf, features, k),
        to_ddl(_LINK_COLUMNS),
    )


def _hyperplane_codes(points: np.ndarray, tree_id: int) -> np.ndarray:
    """Hash points by random hyperplanes, decoded as a Gray code so consecutive codes are adjacent regions."""
    hyperplanes = np.random.default_rng(tree_id).normal(
        size=(points.shape[1] + 1, _NUM_HYPERPLANES)
    )
    sign_bits = points @ hyperplanes[1:] > hyperplanes[0]
    return np.logical_xor.accumulate(sign_bits, axis=1) @ (
        1 << np.arange(_NUM_HYPERPLANES)[::-1]
    )


def _exact_kth_distances(
    profiles: DataFrame, k: int, num_probes: int
) -> dict[int, float]:
    """Return the exact distance to the `k`-th nearest neighbour for a sample of `num_probes` stays."""
    probe_rows = profiles.orderBy(xxhash64(STAY_ID)).take(num_probes)
    probes_pdf = pd.DataFrame(probe_rows, columns=profiles.columns)
    search_batch = partial(
        _find_nearest_links, probes_pdf, features=value_columns(profiles), k=k
    )

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(search_batch, batches)

    neighbours = _top_k_links(
        profiles.mapInPandas(search_batches, to_ddl(_LINK_COLUMNS)), k
    )
    return dict(neighbours.groupBy(STAY_ID).agg(F.max("distance")).collect())


def _top_k_links(links: DataFrame, k: int) -> DataFrame:
    """Deduplicate links and keep the `k` nearest for each stay."""
    distance_window = Window.partitionBy(STAY_ID).orderBy("distance", "similar_stay")
    return (
        links.groupBy(STAY_ID, "similar_stay")
        .agg(F.min("distance").alias("distance"))
        .select(
            STAY_ID,
            row_number().over(distance_window).alias("place"),
            "similar_stay",
            "distance",
        )
        .where(col("place") <= k)
    )


def _find_nearest_links(
    seekers: pd.DataFrame, others: pd.DataFrame, features: list[str], k: int
) -> pd.DataFrame:
    """Link each query stay in `seekers` to its `k` nearest candidates in `others`, excluding self-matches."""
    others = others.sort_values(STAY_ID)
    query_ids = seekers[STAY_ID].to_numpy()
    candidate_ids = others[STAY_ID].to_numpy()
    sq_distances = np.where(query_ids[:, None] == candidate_ids, np.inf, 0.0)
    for feature in features:
        sq_distances += np.square(
            seekers[feature].to_numpy()[:, None] - others[feature].to_numpy()
        )
    links, query_idx = [], np.arange(len(seekers))
    for _ in range(k):
        nearest_idx = sq_distances.argmin(axis=1)
        link_arrays = (
            query_ids,
            candidate_ids[nearest_idx],
            np.sqrt(sq_distances[query_idx, nearest_idx]),
        )
        links.append(pd.DataFrame(dict(zip(_LINK_COLUMNS, link_arrays))))
        sq_distances[query_idx, nearest_idx] = np.inf
    return pd.concat(pdf[np.isfinite(pdf["distance"])] for pdf in links)
