"""The k-skyband (Papadias et al., 2005) of points sorted by precedence.

A point dominates a later one if its gain is no lower and its cost no higher. For any score that
increases with gain and decreases with cost, with ties broken in favor of the earlier point, each of
the top k points has fewer than k dominators.
"""

import numpy as np

_BRUTE_FORCE_POINTS = 256


def compute_skyband(gains: np.ndarray, costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the points with fewer than ``k`` dominators, in ascending order."""
    return _filter_dominated(gains, costs, np.zeros(len(gains), np.int64), k)


def _filter_dominated(
    gains: np.ndarray, costs: np.ndarray, n_dominators: np.ndarray, k: int
) -> np.ndarray:
    """Return the skyband indices, given each point's ``n_dominators`` among earlier points.

    Only skyband points need to be counted as dominators: anything dominated by a pruned point is
    also dominated by k skyband points.
    """
    if len(gains) <= _BRUTE_FORCE_POINTS:
        dominated_by = (gains[:, None] <= gains) & (costs[:, None] >= costs)
        return np.flatnonzero(n_dominators + np.tril(dominated_by, -1).sum(axis=1) < k)
    mid = len(gains) // 2
    left = _filter_dominated(gains[:mid], costs[:mid], n_dominators[:mid], k)
    n_dominators = n_dominators[mid:] + _count_dominators(
        gains[left], costs[left], gains[mid:], costs[mid:]
    )
    right = mid + np.flatnonzero(n_dominators < k)
    return np.append(
        left,
        right[
            _filter_dominated(
                gains[right], costs[right], n_dominators[n_dominators < k], k
            )
        ],
    )


def _count_dominators(
    gains: np.ndarray, costs: np.ndarray, min_gains: np.ndarray, max_costs: np.ndarray
) -> np.ndarray:
    """For each query ``i``, count the points with gain >= ``min_gains[i]`` and cost <= ``max_costs[i]``.

    Points that meet the gain threshold form a prefix when sorted by descending gain. As in a Fenwick
    tree, the prefix splits into a few power-of-two blocks, each of which is binary searched by cost.
    """
    gain_order = np.argsort(-gains)
    sorted_costs = np.sort(costs)
    prefix_lengths = np.searchsorted(-gains[gain_order], -min_gains, "right")
    cost_ranks = np.searchsorted(sorted_costs, costs[gain_order])
    rank_limits = np.searchsorted(sorted_costs, max_costs, "right")
    counts = np.zeros(len(prefix_lengths), np.int64)
    stride = len(gains) + 1
    for level in range(len(gains).bit_length()):
        block_keys = np.sort((np.arange(len(gains)) >> level) * stride + cost_ranks)
        queries = np.flatnonzero(prefix_lengths >> level & 1)
        block = (prefix_lengths[queries] >> level) - 1
        positions = np.searchsorted(block_keys, block * stride + rank_limits[queries])
        counts[queries] += positions - (block << level)
    return counts
