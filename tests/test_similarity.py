import numpy as np
import pytest

from billsentry.operators.similarity import (
    find_top_matches,
    find_candidate_pairs,
    find_similar_pairs,
)
from tests.builders import get_physical_plan, measure_shuffle

NORMS = [0.8, 0.6]
SCHEMA = "id long, kind int, trait long, weight double"


@pytest.fixture(scope="module")
def dense() -> np.ndarray:
    """Return a dense matrix of vectors with many rare features and a few common ones.

    Includes near-duplicates and a large group of identical vectors.
    """
    rng = np.random.default_rng(0)
    rates = np.append(1.5 / np.arange(1, 401), np.full(6, 0.4))
    counts = rng.poisson(rates, (400, len(rates))).astype(float)
    counts[200:260] = counts[:60] + rng.poisson(rates / 5, (60, len(rates)))
    counts[300:] = counts[7]
    for columns, target_norm in zip((slice(400), slice(400, None)), NORMS):
        counts[:, columns] /= np.sqrt(rates[columns])
        row_norms = np.linalg.norm(counts[:, columns], axis=1, keepdims=True)
        counts[:, columns] *= target_norm / np.maximum(row_norms, 1e-9)
    return counts


def to_sparse_df(spark, matrix):
    nonzero_indices = np.argwhere(matrix).tolist()
    rows = [
        (row, int(feature >= 400), feature, float(matrix[row, feature]))
        for row, feature in nonzero_indices
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(("threshold", "block"), [(0.3, 20), (0.7, 2048)])
def test_similar_pairs_match_brute_force(spark, dense, threshold, block):
    similarities = np.triu(dense[:300] @ dense[:300].T, 1).round(9)
    pairs = find_similar_pairs(
        to_sparse_df(spark, dense[:300]), NORMS, threshold, block
    ).collect()
    assert (
        sorted(sorted(row[:2]) for row in pairs)
        == np.argwhere(similarities >= threshold).tolist()
    )
    assert all(
        row.similarity == pytest.approx(similarities[*sorted(row[:2])]) for row in pairs
    )


def test_candidate_generation_avoids_cross_join_and_prunes_most_pairs(spark, dense):
    candidates_df = find_candidate_pairs(to_sparse_df(spark, dense[:300]), NORMS, 0.7)
    assert "Cartesian" not in get_physical_plan(
        candidates_df
    ) and "NestedLoop" not in get_physical_plan(candidates_df)
    assert candidates_df.count() < 0.03 * 300 * 299 / 2


def test_top_matches_equal_brute_force_with_many_identical_vectors(spark, dense):
    similarities = (dense @ dense.T).round(9)
    np.fill_diagonal(similarities, 0)
    matches_df = find_top_matches(to_sparse_df(spark, dense), NORMS, 0.5, 2).select(
        "id", "rank", "other"
    )
    assert sorted(matches_df.collect()) == [
        (vector_id, rank, match_id)
        for vector_id, scores in enumerate(similarities)
        for rank, match_id in enumerate(np.argsort(-scores, kind="stable")[:2], 1)
        if scores[match_id] >= 0.5
    ]


def test_finds_all_pairs_when_vectors_exceed_packing_limit(spark, dense):
    feature_counts = np.count_nonzero(dense[:300], axis=1)
    similarities = np.triu(dense[:300] @ dense[:300].T, 1).round(9)
    vectors_df = to_sparse_df(spark, dense[:300])
    pairs = find_similar_pairs(
        vectors_df, NORMS, 0.4, 20, packed_traits=int(np.median(feature_counts))
    ).collect()
    assert (
        sorted(sorted(row[:2]) for row in pairs)
        == np.argwhere(similarities >= 0.4).tolist()
    )


def test_top_matches_avoids_shuffling_all_near_duplicate_pairs(spark):
    near_duplicates = np.random.default_rng(1).uniform(0.5, 1, (600, 3))
    near_duplicates *= NORMS[0] / np.linalg.norm(near_duplicates, axis=1, keepdims=True)
    vectors_df = to_sparse_df(spark, near_duplicates)
    matches = []
    shuffle_metrics = measure_shuffle(
        spark,
        lambda: matches.extend(
            find_top_matches(vectors_df, NORMS, 0.5, 1, block=250).collect()
        ),
    )
    similarities = (near_duplicates @ near_duplicates.T).round(9)
    np.fill_diagonal(similarities, 0)
    assert sorted((row.id, row.other) for row in matches) == list(
        enumerate(similarities.argmax(axis=1))
    )
    assert shuffle_metrics["rows"] < 600 * 599 / 4
