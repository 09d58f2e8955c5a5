"""Sampling and comparing weighted sets of shingles, inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stayline.llm.arrays import flatten, ranges, mix64

# Lets a similarity that equals the threshold pass, whatever the order of its sums.
TOLERANCE = 1e-9
_SHINGLES_PER_BATCH = 128


def band_keys(
    shingles: np.ndarray, weights: np.ndarray, bands: int, band_size: int
) -> np.ndarray:
    """A key for each band of improved consistent weighted samples (Ioffe, 2010).

    Two sets draw the same sample with a probability equal to their weighted Jaccard similarity.
    Each shingle and sample hashes to four exponential variates. They give the method's two Gamma
    variates, r = e1 + e2 and c = e3 + e4, and its uniform offset e1 / r, which is independent of r.
    """
    samples = np.arange(bands * band_size)
    seeds = mix64(np.arange(2 * len(samples), dtype=np.uint64))
    lowest = np.full(len(samples), np.inf, np.float32)
    drawn = np.zeros(len(samples), np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        some = slice(start, start + _SHINGLES_PER_BATCH)
        bits = mix64(shingles[some, None] ^ seeds).view(np.uint32) >> np.uint32(9)
        uniform = (
            bits.view(np.int32).astype(np.float32) + np.float32(0.5)
        ) * np.float32(2**-23)
        e1, e2, e3, e4 = np.hsplit(-np.log(uniform), 4)
        r = e1 + e2
        step = np.floor((np.log(weights[some, None]).astype(np.float32) + e1) / r)
        log_a = np.log(e3 + e4) - r * step - e2
        winner = log_a.argmin(axis=0)
        better = log_a[winner, samples] < lowest
        lowest[better] = log_a[winner, samples][better]
        drawn[better] = (
            shingles[some][winner]
            + step[winner, samples].astype(np.int64).view(np.uint64)
        )[better]
    return (
        mix64(drawn ^ seeds[samples])
        .reshape(bands, band_size)
        .sum(axis=1)
        .view(np.int64)
    )


def label_verified_clusters(texts: pa.Table, threshold: float) -> np.ndarray:
    """Label the rows of a tile so that two share a label if verified links connect them.

    Rows marked `attached` are known to be connected already. Each row marked `probing` is compared with
    all rows that share a band with it and are not yet in its class. `shingles` and `weights` hold what a
    text shares with any other, and `mass` is the weight of all its shingles.
    """
    shingles, edges = flatten(texts["shingles"])
    weights = flatten(texts["weights"])[0]
    mass = texts["mass"].to_numpy()
    bands = flatten(texts["bands"])[0].reshape(len(texts), -1)
    distinct, columns = np.unique(shingles, return_inverse=True)
    starts = edges[:-1]
    lengths = np.diff(edges)
    shared = np.add.reduceat(weights, edges[:-1])

    def similar(row: int, others: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return others[
            overlap >= (threshold - TOLERANCE) * (mass[row] + mass[others] - overlap)
        ]

    labels = np.where(texts["attached"].to_numpy(), -1, np.arange(len(texts)))
    waiting = np.ones(len(texts), bool)
    dense = np.zeros(len(distinct))
    for row in np.flatnonzero(texts["probing"].to_numpy()):
        waiting[row] = False
        others = np.flatnonzero(waiting & (labels != labels[row]))
        others = similar(row, others, np.minimum(shared[row], shared[others]))
        others = others[(bands[others] == bands[row]).any(axis=1)]
        if not len(others):
            continue
        own = slice(edges[row], edges[row + 1])
        theirs = ranges(starts[others], lengths[others])
        dense[columns[own]] = weights[own]
        common = np.minimum(dense[columns[theirs]], weights[theirs])
        dense[columns[own]] = 0
        linked = similar(
            row,
            others,
            np.add.reduceat(common, np.cumsum(lengths[others]) - lengths[others]),
        )
        labels[np.isin(labels, labels[linked])] = labels[row]
    return labels
