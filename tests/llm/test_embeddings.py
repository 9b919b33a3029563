from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from billsentry.llm.cover_tree import CoverTree, find_linked_nodes
from billsentry.llm.embeddings import cluster_embeddings
from tests.builders import row_multiset
from tests.llm.corpus import connected_components, min_non_null, add_conflicting_columns

NAN, INF = float("nan"), float("inf")
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [NAN, 1.0, 1.0],
    [-INF, 1.0, 1.0],
]


def l2_normalize(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=-1, keepdims=True)
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def reference_groups(rows: list[tuple], threshold: float) -> Counter:
    valid_vectors = {
        n: l2_normalize(np.array(vector))
        for n, (_, vector, label) in enumerate(rows)
        if label is not None and vector not in INVALID_EMBEDDINGS
    }
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(valid_vectors.items(), 2)
        if rows[i][2] == rows[j][2]
        and len(left) == len(right)
        and left @ right >= threshold
    ]
    degree = Counter(node for edge in edges for node in edge)
    cluster_ids = [
        min_non_null(rows[n][0] for n in group)
        for group in connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], degree[n], cluster_ids[n], row[0] == cluster_ids[n])
        for n, row in enumerate(rows)
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> list[list[int]]:
    """Expand the node pairs from the dual-tree traversal into sorted pairs of point indices."""
    trees = CoverTree.build(left), CoverTree.build(right)
    pairs = []
    for nodes in np.hstack(list(find_linked_nodes(*trees, threshold))).T:
        indices = (
            tree.order[tree.start[n] : tree.stop[n]].tolist()
            for tree, n in zip(trees, nodes)
        )
        pairs.extend(map(list, product(*indices)))
    return sorted(pairs)


@pytest.mark.parametrize("cell_rows", [6, 1024])
def test_clusters_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(10)
    cluster = rng.normal(size=32) + 0.27 * rng.normal(size=(120, 32))
    vectors = [
        *rng.normal(size=(300, 4)).tolist(),
        *cluster.tolist(),
        *INVALID_EMBEDDINGS,
        *INVALID_EMBEDDINGS,
    ]
    vectors += [[1.0, 2.0, 3.0]] * 9 + [
        [1e300, 2e300, 3e300],
        [1e-300, 2e-300, 3e-300],
    ] * 3
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, [0, 0, 1, None][n % 4]) for n, vector in zip(ids, vectors)]
    rows += [
        (-1, [5.0, 1.0], 0),
        (-1, [5.0, 1.0], 0),
        (None, [5.0, 1.1], 0),
        (None, [1.0], 0),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    result_df = cluster_embeddings(
        add_conflicting_columns(df), 0.93, "label", cell_rows
    )
    assert row_multiset(result_df) == reference_groups(rows, 0.93)


@pytest.mark.parametrize("cell_rows", [50, 1024])
def test_clusters_of_varying_density_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(12)
    stddevs = (1e-9, 1e-3, 0.05, 0.15, 0.3)
    clusters = [
        rng.normal(size=8) + stddev * rng.normal(size=(70, 8)) for stddev in stddevs
    ]
    vectors = np.vstack(clusters).tolist()
    rows = [
        (n, vector, 0) for n, vector in enumerate(vectors + vectors[::3] + vectors[::7])
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert row_multiset(
        cluster_embeddings(df, 0.93, "label", cell_rows)
    ) == reference_groups(rows, 0.93)


def test_compares_all_vectors_without_blocking_key(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.9301, 0.3673]), (3, [0.9299, -0.3679])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result_df = cluster_embeddings(df, 0.93)
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


@pytest.mark.parametrize("threshold", [-0.2, 0.5, 0.93, 0.9999])
@pytest.mark.parametrize("dimensions", [2, 5, 40])
def test_dual_tree_traversal_finds_each_pair_once(dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    left, right = l2_normalize(rng.normal(size=(2, 300, dimensions)))
    left[:20] = right[:20] = left[0]
    expected = np.argwhere(left @ right.T >= threshold).tolist()
    assert find_similar_pairs(left, right, threshold) == expected


def test_finds_all_pairs_with_thousands_of_nodes_per_level():
    rng = np.random.default_rng(13)
    centers = rng.normal(size=(1500, 64))[np.arange(2200) % 1500]
    left, right = l2_normalize(centers + 0.27 * rng.normal(size=(2, 2200, 64)))
    assert (
        find_similar_pairs(left, right, 0.93)
        == np.argwhere(left @ right.T >= 0.93).tolist()
    )


def test_near_duplicate_cluster_is_linked_at_root_node():
    tree = CoverTree.build(
        l2_normalize(1 + 0.01 * np.random.default_rng(14).normal(size=(3000, 16)))
    )
    assert [pairs.tolist() for pairs in find_linked_nodes(tree, tree, 0.93)] == [
        [[0], [0]]
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        l2_normalize(np.random.default_rng(11).normal(size=(1500, 3)))
    )
    is_leaf = np.diff(tree.children) == 0
    assert sorted(tree.order[tree.start[is_leaf]]) == list(range(1500))
    for node in np.flatnonzero(~is_leaf):
        children = np.arange(tree.children[node], tree.children[node + 1])
        child_scale = 2 ** (np.ceil(np.log2(tree.radius[node])) - 1)
        assert [*tree.start[children], tree.stop[node]] == [
            tree.start[node],
            *tree.stop[children],
        ]
        assert tree.radius[children].max() <= child_scale
        centers = tree.centres(children)
        assert all(
            np.linalg.norm(a - b) > child_scale for a, b in combinations(centers, 2)
        )
        subtree_points = tree.points[tree.start[node] : tree.stop[node]]
        max_distance = np.linalg.norm(subtree_points - centers[0], axis=1).max()
        assert max_distance == pytest.approx(tree.radius[node], abs=1e-7)
