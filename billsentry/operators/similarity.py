"""Exact similarity joins of sparse vectors using weighted prefix filtering (Bayardo et al., 2007).

Vectors are stored as rows of ``id``, ``kind`` (feature group), ``trait`` (feature hash) and a
positive ``weight``. Similarity is the dot product. Kinds are numbered from 0, each feature belongs
to one kind, and a vector's L2 norm within a kind is at most that kind's entry in ``max_norms``.

With features ordered from rarest to most frequent, a pair cannot reach the threshold on its
frequent features alone. It must share a rare feature that is in both *prefixes*, so only prefix
features are used as join keys. Vectors that share a feature are scored within their partition, so
pairs below the threshold are never shuffled or stored.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
)

from billsentry.operators.joins import lookup_join, spread
from billsentry.operators.tiles import (
    repartition_by_tile,
    iter_range_pairs,
    rebatch_by_tile,
)
from billsentry.session import stage_table

# Round similarities so that results do not depend on floating-point summation order.
DECIMAL_PLACES = 9
VECTORS_PER_BLOCK = 2048
# Larger vectors are joined feature by feature instead of being packed and replicated per feature.
MAX_PACKED_FEATURES = 1024

# A feature shared by more than this fraction of a tile's pairs is cheaper as a dense column.
_DENSE_FEATURE_FRACTION = 1 / 400


def find_top_matches(
    vectors: DataFrame,
    max_norms: Sequence[float],
    threshold: float,
    k: int,
    block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return each ``id``'s top ``k`` matches (``other``) that meet ``threshold``, with their ``rank``.

    Ties are broken by the smaller id. Among identical vectors, only the first ``k + 1`` can appear
    as a match. The rest reuse the matches of the last of those, which avoids a quadratic number of
    pairs for large groups of duplicates.
    """
    digest = bit_xor(xxhash64("trait", F.round("weight", DECIMAL_PLACES + 3)))
    digests = stage_table(
        vectors.groupBy("id").agg(digest.alias("digest")), "vector-digests"
    )
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    retained = digests.withColumn("place", duplicate_rank).filter(col("place") <= k + 1)
    last_retained = retained.groupBy("digest").agg(F.max("id").alias("last"))
    representatives = lookup_join(digests, last_retained, ["digest"]).selectExpr(
        "id", "least(id, last) AS one"
    )
    representatives = stage_table(representatives, "stand-ins")

    search_vectors = lookup_join(
        vectors, representatives.filter("id = one"), ["id"], "semi"
    )
    pairs = find_similar_pairs(
        search_vectors, max_norms, threshold, block, best=k
    ).selectExpr("stack(2, one, other, other, one) AS (one, other)", "similarity")
    rank = row_number().over(
        Window.partitionBy("one").orderBy(desc("similarity"), "other")
    )
    top_matches = pairs.withColumn("rank", rank).filter(col("rank") <= k)
    return representatives.join(stage_table(top_matches, "best-matches"), "one").drop(
        "one"
    )


def find_similar_pairs(
    vectors: DataFrame,
    max_norms: Sequence[float],
    threshold: float,
    block: int = VECTORS_PER_BLOCK,
    best: int | None = None,
    packed_traits: int = MAX_PACKED_FEATURES,
) -> DataFrame:
    """Return each unordered pair (``one``, ``other``) whose ``similarity`` meets ``threshold``.

    If ``best`` is set, a pair may be pruned when both of its vectors have that many better matches.
    Apart from this pruning, ``block`` and ``packed_traits`` do not affect which pairs are found.
    """
    vectors = stage_table(vectors, "vectors")
    oversized_ids = vectors.groupBy("id").count().filter(col("count") > packed_traits)
    oversized_ids = stage_table(oversized_ids.select("id"), "long-vectors")
    prefix_index = build_prefix_index(vectors, max_norms, threshold).select(
        "id", "trait"
    )
    pairs = _score_pairs_by_tile(
        lookup_join(vectors, oversized_ids, ["id"], "anti"),
        prefix_index,
        threshold,
        block,
        best,
    )
    if not oversized_ids.isEmpty():
        candidates = find_candidate_pairs(
            vectors, max_norms, threshold, block, longer_than=packed_traits
        )
        pairs = pairs.union(
            _score_pairs_by_join(vectors, stage_table(candidates, "candidate-pairs"))
        )
    return (
        pairs.groupBy("one", "other")
        .agg(F.max("similarity").alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def find_candidate_pairs(
    vectors: DataFrame,
    max_norms: Sequence[float],
    threshold: float,
    block: int = VECTORS_PER_BLOCK,
    longer_than: int = 0,
) -> DataFrame:
    """Return the pairs whose similarity upper bound meets ``threshold``.

    ``one`` is the vector with fewer features, and ``other`` has more than ``longer_than`` features.
    To limit skew, the vectors of a frequent feature are joined in tiles of about ``block`` by
    ``block``. Within a kind, the dot product is bounded both by the product of the suffix norms and
    by the product of the maximum bucket norms times the number of shared hash buckets.
    """
    prefix_index = lookup_join(
        build_prefix_index(vectors, max_norms, threshold),
        _build_vector_signatures(vectors, len(max_norms)),
        ["id"],
    )
    prefix_index = stage_table(prefix_index, "prefixes")
    is_oversized = col("size") > longer_than
    block_counts = prefix_index.groupBy("trait").agg(
        ceil(count("*") / block).alias("rows"),
        ceil(count_if(is_oversized) / block).alias("columns"),
    )
    prefix_index = lookup_join(
        prefix_index, block_counts.filter(col("columns") > 0), ["trait"]
    )

    def build_join_side(
        df: DataFrame, struct_name: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        packed = df.withColumn(
            struct_name, struct("size", "id", "rest", "masks", "peaks")
        )
        tile_keys = (
            pmod(xxhash64("id"), f"{hash_axis}s").alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )
        return spread(
            packed.select("trait", struct_name, *tile_keys), "trait", "row", "column"
        )

    a, b = col("a"), col("b")
    upper_bound = sum(
        least(
            a.rest[kind] * b.rest[kind],
            a.peaks[kind]
            * b.peaks[kind]
            * bit_count(a.masks[kind].bitwiseAND(b.masks[kind])),
        )
        for kind in range(len(max_norms))
    )
    is_shorter = (a.size < b.size) | ((a.size == b.size) & (a.id < b.id))
    left = build_join_side(prefix_index, "a", "row", "column")
    right = build_join_side(prefix_index.filter(is_oversized), "b", "column", "row")
    return (
        left.join(right.hint("merge"), ["trait", "row", "column"])
        .filter(is_shorter & _meets_threshold(upper_bound, threshold))
        .select(a.id.alias("one"), b.id.alias("other"))
        .distinct()
    )


def build_prefix_index(
    vectors: DataFrame, max_norms: Sequence[float], threshold: float
) -> DataFrame:
    """Return each vector's prefix: the shared features whose suffix can still reach ``threshold``.

    ``rest`` holds the suffix norm per kind, covering that feature and all more frequent ones.
    Features of similar frequency are aggregated into one tier, so a very large vector is summed
    across tasks and its features never need to be sorted in a single task.
    """
    tiers = vectors.groupBy("trait").agg(floor(4 * log2(count("*"))).alias("tier"))
    shared_features = lookup_join(vectors, tiers.filter("tier > 0"), ["trait"])
    kinds = range(len(max_norms))
    squared_weight = col("weight") ** 2
    suffix_window = Window.partitionBy("id").orderBy(desc("tier"))
    squared_sums = (
        F.sum(when(col("kind") == kind, squared_weight).otherwise(0.0))
        for kind in kinds
    )
    suffix_norms = (
        sqrt(F.sum(col("squares")[kind]).over(suffix_window)) for kind in kinds
    )
    prefix_tiers = (
        shared_features.groupBy("id", "tier")
        .agg(F.array(*squared_sums).alias("squares"))
        .select("id", "tier", F.array(*suffix_norms).alias("rest"))
        .filter(
            _meets_threshold(
                sum(col("rest")[kind] * max_norms[kind] for kind in kinds), threshold
            )
        )
    )
    return lookup_join(shared_features, prefix_tiers, ["id", "tier"]).select(
        "id", "trait", "rest"
    )


def _score_pairs_by_join(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each pair's ``similarity`` by joining on features, for vectors of any size."""
    left = vectors.selectExpr("id AS one", "trait", "weight")
    right = vectors.selectExpr("id AS other", "trait", "weight AS other_weight")
    return (
        lookup_join(pairs.join(left, "one"), right, ["other", "trait"])
        .groupBy("one", "other")
        .agg(
            F.round(F.sum(col("weight") * col("other_weight")), DECIMAL_PLACES).alias(
                "similarity"
            )
        )
    )


def _score_pairs_by_tile(
    vectors: DataFrame,
    prefix_index: DataFrame,
    threshold: float,
    block: int,
    best: int | None,
) -> DataFrame:
    """Return the similar pairs, once per shared prefix feature, with the smaller id as ``one``.

    Each feature's vectors are hashed into blocks of about ``block``. Each pair of blocks is a tile.
    """
    prefix_index = stage_table(prefix_index, "prefixes")
    block_counts = prefix_index.groupBy("trait").count().filter("count > 1")
    block_counts = block_counts.select(
        "trait", ceil(col("count") / block).alias("blocks")
    )
    packed = (
        spread(vectors, "id")
        .groupBy("id")
        .agg(collect_list(struct("trait", "weight")).alias("cells"))
        .selectExpr("id", "cells.trait AS traits", "cells.weight AS weights")
    )
    block_id = pmod(xxhash64("id"), "blocks")
    paired_block_id = col("facing")
    tiles = (
        lookup_join(lookup_join(prefix_index, block_counts, ["trait"]), packed, ["id"])
        .withColumn("facing", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "trait",
                least(block_id, paired_block_id),
                greatest(block_id, paired_block_id),
            ),
        )
        .select(
            "tile",
            signum(block_id - paired_block_id).alias("side"),
            "id",
            "traits",
            "weights",
        )
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            tile_starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1]
            matches = []
            for start, stop in pairwise([*tile_starts, len(batch)]):
                left_idx, right_idx, similarity = _find_pairs_in_tile(
                    batch[start:stop], threshold, best
                )
                matches.append((start + left_idx, start + right_idx, similarity))
            left_idx, right_idx, similarity = map(np.concatenate, zip(*matches))
            ids = {
                "one": batch["id"].take(left_idx),
                "other": batch["id"].take(right_idx),
            }
            yield pa.record_batch(ids | {"similarity": similarity})

    id_type = vectors.schema["id"].dataType.simpleString()
    return repartition_by_tile(tiles, "id").mapInArrow(
        score_batches, f"one {id_type}, other {id_type}, similarity double"
    )


def _find_pairs_in_tile(
    tile: pa.RecordBatch, threshold: float, best: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower row index, higher row index and similarity of each match in the tile.

    The tile must be sorted by id.
    """
    side = tile["side"].to_numpy()
    left_rows = np.flatnonzero(side <= 0)
    right_rows = np.flatnonzero(side >= 0)
    products = _dot_products(tile.take(left_rows), tile.take(right_rows))
    row, column = np.nonzero(products > max(threshold - 10.0**-DECIMAL_PLACES, 0))
    left_idx = left_rows[row]
    right_idx = right_rows[column]
    similarity = products[row, column].round(DECIMAL_PLACES)
    selected = np.flatnonzero(
        (similarity >= threshold) & ((side[left_idx] != 0) | (left_idx < right_idx))
    )
    if best is not None:
        sources = np.append(left_idx[selected], right_idx[selected])
        targets = np.append(right_idx[selected], left_idx[selected])
        selected = np.tile(selected, 2)
        order = np.lexsort((targets, -similarity[selected], sources))
        rank = np.arange(len(order)) - np.searchsorted(sources[order], sources[order])
        selected = np.unique(selected[order[rank < best]])
    return (
        np.minimum(left_idx, right_idx)[selected],
        np.maximum(left_idx, right_idx)[selected],
        similarity[selected],
    )


def _dot_products(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Compute all pairwise dot products between two blocks of vectors.

    Frequent features use a dense matrix product. Rare features are accumulated pair by pair.
    """

    def to_sorted_coo(block: pa.RecordBatch) -> list[np.ndarray]:
        features = block["traits"]
        arrays = (
            features.flatten(),
            features.value_parent_indices(),
            block["weights"].flatten(),
        )
        order = np.argsort(arrays[0].to_numpy())
        return [array.to_numpy()[order] for array in arrays]

    def to_dense(
        n_rows: int, features: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, len(dense_features)))
        mask = np.isin(features, dense_features)
        matrix[rows[mask], np.searchsorted(dense_features, features[mask])] = weights[
            mask
        ]
        return matrix

    (left_features, left_rows, left_weights), (
        right_features,
        right_rows,
        right_weights,
    ) = (left_coo, right_coo) = to_sorted_coo(left), to_sorted_coo(right)
    starts, stops = (
        np.searchsorted(right_features, left_features, side)
        for side in ("left", "right")
    )
    left_counts = np.searchsorted(
        left_features, left_features, "right"
    ) - np.searchsorted(left_features, left_features)
    is_dense = left_counts * (stops - starts) > _DENSE_FEATURE_FRACTION * len(
        left
    ) * len(right)
    dense_features = np.unique(left_features[is_dense])
    products = to_dense(len(left), *left_coo) @ to_dense(len(right), *right_coo).T
    for left_idx, right_idx in iter_range_pairs(
        starts, np.where(is_dense, starts, stops)
    ):
        flat_idx = left_rows[left_idx] * len(right) + right_rows[right_idx]
        np.add.at(
            products.reshape(-1),
            flat_idx,
            left_weights[left_idx] * right_weights[right_idx],
        )
    return products


def _build_vector_signatures(vectors: DataFrame, n_kinds: int) -> DataFrame:
    """Return each vector's feature count and, per kind, its bucket bitmask and max bucket norm."""

    def aggregate_by_kind(value: Column, agg_func) -> Column:
        values_by_kind = (
            when(col("kind") == kind, value).otherwise(0) for kind in range(n_kinds)
        )
        return F.array(*map(agg_func, values_by_kind))

    return (
        vectors.groupBy("id", "kind", expr("shiftleft(1L, int(trait & 63)) AS bucket"))
        .agg(count("*").alias("size"), sqrt(F.sum(col("weight") ** 2)).alias("length"))
        .groupBy("id")
        .agg(
            F.sum("size").alias("size"),
            aggregate_by_kind(col("bucket"), bit_or).alias("masks"),
            aggregate_by_kind(col("length"), F.max).alias("peaks"),
        )
    )


def _meets_threshold(upper_bound: Column, threshold: float) -> Column:
    return upper_bound >= threshold - 10.0**-DECIMAL_PLACES
