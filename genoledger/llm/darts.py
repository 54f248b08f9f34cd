"""Weighted MinHash signatures (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's hash seeds a Poisson process of points ("darts") on a weight-by-rank plane, averaging one per unit area.
A dart hits a set if its weight is below that of its element. Each dart is assigned to one signature coordinate, which
keeps its lowest-rank hit. The probability that two sets agree in a coordinate equals their weighted Jaccard
similarity. Computing ``k`` coordinates takes about ``elements + k log k`` darts instead of ``elements * k`` hashes.
"""

from __future__ import annotations

import math

import numpy as np

from genoledger.llm.batches import (
    expand_runs,
    mix64,
    sizes_to_offsets,
    rehash,
    split_by_budget,
)

_DART_BATCH_SIZE = 30_000


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of 64-bit dart fingerprints per set, with all zeros for an empty set.

    The sets are concatenated in ``elements`` (64-bit hashes) and ``weights`` (positive); ``sizes`` gives their lengths.
    """
    offsets = sizes_to_offsets(sizes)
    signatures = np.zeros((len(sizes), num_hashes), np.uint64)
    pending_sets = np.flatnonzero(sizes)
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending_sets):
        incomplete_sets = []
        for start, stop in split_by_budget(
            sizes[pending_sets] + num_darts, _DART_BATCH_SIZE
        ):
            batch_sets = pending_sets[start:stop]
            set_idx, position = expand_runs(sizes[batch_sets])
            element_idx = offsets[batch_sets][set_idx] + position
            ranks = _compute_min_hit_ranks(
                elements[element_idx],
                weights[element_idx],
                set_idx,
                num_darts,
                num_hashes,
            )
            signatures[batch_sets] = mix64(ranks.view(np.uint64))
            incomplete_sets.append(batch_sets[np.isinf(ranks).any(axis=1)])
        pending_sets = np.concatenate(incomplete_sets)
        num_darts = 1.5 * num_darts
    return signatures


def _compute_min_hit_ranks(
    elements: np.ndarray,
    weights: np.ndarray,
    set_idx: np.ndarray,
    num_darts: float,
    num_hashes: int,
) -> np.ndarray:
    """Return the minimum rank per set and coordinate over roughly the first ``num_darts`` hits, or infinity if none."""
    max_rank = num_darts / np.bincount(set_idx, weights)

    # Region n covers weights from 2**n - 1 to 2**(n + 1) - 1, so even large weights need only a few regions.
    element_idx, region = expand_runs(np.ceil(np.log2(1 + weights)).astype(np.int64))
    width = np.exp2(region)
    weight_threshold = (weights[element_idx] + 1) / width - 1
    height = max_rank[set_idx[element_idx]] * width

    # Split each region along the rank axis into unit-area cells, each with a Poisson-distributed dart count.
    region_idx, level = expand_runs(np.ceil(height).astype(np.int64))
    cell_hashes = rehash(rehash(elements[element_idx], region)[region_idx], level)
    cell_idx, dart_idx = expand_runs(_POISSON_TABLE[cell_hashes.view(np.uint16)[::4]])
    dart_hashes = rehash(cell_hashes[cell_idx], dart_idx)
    region_idx = region_idx[cell_idx]
    scaled_rank = level[cell_idx] + dart_hashes.view(np.uint32)[::2] / 2**32
    is_hit = (scaled_rank <= height[region_idx]) & (
        dart_hashes.view(np.uint16)[2::4] < (weight_threshold * 2**16)[region_idx]
    )
    coordinate = (dart_hashes.view(np.uint16)[3::4].astype(np.int64) * num_hashes) >> 16

    min_ranks = np.full(len(max_rank) * num_hashes, np.inf)
    flat_idx = (set_idx[element_idx] * num_hashes)[region_idx] + coordinate
    np.minimum.at(
        min_ranks, flat_idx, np.where(is_hit, scaled_rank / width[region_idx], np.inf)
    )
    return min_ranks.reshape(-1, num_hashes)


def _build_poisson_table() -> np.ndarray:
    """Build an inverse CDF lookup table that maps each 16-bit value to a Poisson sample with mean 1."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


_POISSON_TABLE = _build_poisson_table()
