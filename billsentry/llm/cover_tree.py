"""Cover trees (Beygelzimer et al., 2006) over unit vectors, with dual-tree traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log2

import numpy as np

from billsentry.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Exceeds the rounding error of a distance, so bounds cause no false negatives or false positives.
TOLERANCE = 1e-6
# Maximum nodes compared at once per side. This bounds memory regardless of a level's width.
_CHUNK_SIZE = 512


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree with nodes in breadth-first order, each covering ``points[start:stop]``.

    A node's centre is its first point, and ``radius`` is the distance from the centre to its
    farthest point. The children of node ``i`` are ``range(children[i], children[i + 1])``. A leaf
    holds a single point. ``order`` maps each point to its index in the original input.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Cover each node with balls of half its level's radius, skipping single-child levels."""
        order = np.arange(len(points))
        nodes = [(0, len(points))]
        radii = []
        fanout = []
        for start, stop in nodes:
            radius, child_ranges = 0.0, []
            if stop - start > 1:
                radius, centres = _assign_child_centres(points[order[start:stop]])
                centre_order = np.argsort(centres, kind="stable")
                order[start:stop] = order[start + centre_order]
                child_ranges = list(
                    pairwise((start + run_offsets(centres[centre_order])).tolist())
                )
            radii.append(radius)
            fanout.append(len(child_ranges))
            nodes.extend(child_ranges)
        start, stop = np.array(nodes).T
        return cls(
            points[order],
            order,
            start,
            stop,
            np.array(radii),
            lengths_to_offsets(fanout) + 1,
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.stop[nodes] - self.start[nodes] == 1

    def below(
        self, nodes: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the children of the nodes selected by ``mask``, with parent indices into ``nodes``.

        A leaf is treated as its own child. Each chunk contains only leaves or only internal nodes.
        """
        fanout = self.children[nodes + 1] - self.children[nodes]
        child_counts = np.maximum(fanout, 1) * mask
        children = concat_ranges(
            np.where(fanout, self.children[nodes], nodes), child_counts
        )
        parents = np.repeat(np.arange(len(nodes)), child_counts)
        leaf_mask = self.is_leaf(children)
        for indices in (np.flatnonzero(leaf_mask), np.flatnonzero(~leaf_mask)):
            for offset in range(0, len(indices), _CHUNK_SIZE):
                chunk = indices[offset : offset + _CHUNK_SIZE]
                yield children[chunk], parents[chunk]

    def sums_below(self, point_values: np.ndarray) -> np.ndarray:
        """Return, for each node, the sum of the values of its points."""
        prefix_sums = lengths_to_offsets(point_values)
        return prefix_sums[self.stop] - prefix_sums[self.start]

    def sums_above(self, node_values: np.ndarray) -> np.ndarray:
        """Return, for each point, the sum of the values of the nodes that contain it."""
        deltas = np.zeros(len(self.points) + 1, np.int64)
        np.add.at(deltas, self.start, node_values)
        np.subtract.at(deltas, self.stop, node_values)
        return np.cumsum(deltas[:-1])

    def spokes(self, nodes: np.ndarray) -> np.ndarray:
        """Return edges from each point in ``nodes`` (row 0) to the centre of its node (row 1)."""
        start = self.start[nodes]
        sizes = self.stop[nodes] - self.start[nodes]
        return np.array([concat_ranges(start, sizes), np.repeat(start, sizes)])


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[np.ndarray]:
    """Yield (left, right) node pairs whose pairwise cosines are all at least ``threshold``.

    Each matching pair of points is covered by exactly one node pair. Both trees are traversed
    together while the distance bounds are inconclusive. Node pairs too far apart for any match are
    pruned, and those close enough for all points to match are emitted without descending further,
    so a cluster of near-duplicates produces a single pair.
    """

    def traverse(
        left_nodes: np.ndarray, right_nodes: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        all_match, may_match = _check_link_bounds(
            left, left_nodes, right, right_nodes, threshold
        )
        if (linked := candidates & all_match).any():
            rows, columns = np.nonzero(linked)
            yield np.array([left_nodes[rows], right_nodes[columns]])
        unresolved = candidates & may_match & ~all_match
        for left_children, rows in left.below(left_nodes, unresolved.any(axis=1)):
            child_candidates = unresolved[rows]
            for right_children, columns in right.below(
                right_nodes, child_candidates.any(axis=0)
            ):
                yield from traverse(
                    left_children,
                    right_children,
                    child_candidates.take(columns, axis=1),
                )

    root = np.zeros(1, np.int64)
    return traverse(root, root, np.ones((1, 1), bool))


def _check_link_bounds(
    left: CoverTree,
    left_nodes: np.ndarray,
    right: CoverTree,
    right_nodes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over node pairs: whether all point pairs match, and whether any might."""
    cosines = left.centres(left_nodes) @ right.centres(right_nodes).T
    if left.is_leaf(left_nodes).all() and right.is_leaf(right_nodes).all():
        is_match = cosines >= threshold
        return is_match, is_match
    excess_distance = chord_distance(cosines) - chord_distance(threshold)
    margin = left.radius[left_nodes, None] + right.radius[right_nodes] + TOLERANCE
    return excess_distance <= -margin, excess_distance <= margin


def _assign_child_centres(points: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the covering radius around the first point and each point's centre at the next level.

    A ball's centre is its first point. The first ball shares its parent's centre, and the centres
    are separated by more than the ball radius.
    """
    distances = chord_distance(points @ points[0])
    radius = float(distances.max())
    if radius < TOLERANCE:
        return radius, np.arange(len(points))
    ball_radius = 2.0 ** (ceil(log2(radius)) - 1)
    centres = np.zeros(len(points), np.int64)
    uncovered = np.flatnonzero(distances > ball_radius)
    while len(uncovered):
        remaining = points[uncovered]
        unassigned = np.ones(len(uncovered), bool)
        for candidate, in_ball in enumerate(
            remaining[:_CHUNK_SIZE] @ remaining.T >= 1 - ball_radius**2 / 2
        ):
            if unassigned[candidate]:
                centres[uncovered[unassigned & in_ball]] = uncovered[candidate]
                unassigned &= ~in_ball
        uncovered = uncovered[unassigned]
    return radius, centres
