from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64

from billsentry.llm.simhash import (
    build_bucket_masks,
    find_close_pairs,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    generate_text,
    min_non_null,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        words[pos : pos + 3] for pos in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    texts = [*EDGE_CASE_TEXTS, "two words", generate_text(rng, 40_000)]
    for n_variants in (60, 10, 3, 1):
        words = generate_text(rng, 600).split()
        for _ in range(n_variants):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    return [*rows, rows[-1], rows[-1], (None, texts[10]), (None, "only without an id")]


def reference_groups(rows) -> list[set[int]]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j) for i, j in pairs if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    ]
    return connected_components(len(rows), edges)


@pytest.mark.parametrize("tile_rows", [3, 8192])
def test_clusters_match_brute_force(spark, rows, tile_rows):
    actual = cluster_by_simhash(documents(spark, rows), tile_rows=tile_rows).collect()
    clusters = reference_groups(rows)
    assert (
        max(len({rows[member][1] for member in cluster}) for cluster in clusters) > 20
    )
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (
            doc_id,
            reference_fingerprint(text),
            min_non_null(rows[member][0] for member in cluster),
        )
        for (doc_id, text), cluster in zip(rows, clusters)
    )


def test_keeps_one_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    clusters = set(map(frozenset, reference_groups(rows)))
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_non_null(rows[member][0] for member in cluster) for cluster in clusters
    )


@pytest.mark.parametrize("size", [1, 64, 300])
@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_counters_find_exactly_the_pairs_within_hamming_radius(radius, size):
    rng = Random(radius)
    centers = [rng.getrandbits(64) for _ in range(4)]
    bit_flips = (rng.sample(range(64), rng.randint(0, 6)) for _ in range(size))
    fingerprints = [
        rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    actual = np.hstack(
        list(
            find_close_pairs(
                np.array(fingerprints, np.uint64), np.full(size, size), radius
            )
        )
    )
    assert sorted(map(tuple, actual.T.tolist())) == [
        (i, j)
        for i, j in combinations(range(size), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("n_prints", "n_masks"), [(0, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_a_bucket_mask_unaffected(n_prints, n_masks):
    masks = build_bucket_masks(n_prints, 3)
    assert len(masks) == n_masks
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
