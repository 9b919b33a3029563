"""Near-duplicate detection with SimHash, comparing 64 fingerprints at a time on bit planes."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from billsentry.llm.arrays import (
    Batches,
    slice_by_size,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
    rebatch_by_group,
)
from billsentry.llm.documents import KEY_COLUMNS, select_keyed_texts, join_results
from billsentry.operators.components import component_members, union_sets
from billsentry.operators.joins import lookup_join, spread
from billsentry.session import stage_table

HASH_SEED = 42
LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Return the key, ``fingerprint``, ``component_id`` and ``kept`` flag of each row of ``docs``.

    Two fingerprints share an edge if their Hamming distance is at most ``radius``; no such pair is
    missed. ``component_id`` is the smallest id in the connected component, and that document is
    marked ``kept``. Null ids sort last. Ties on id are broken by the smaller digest, and all exact
    duplicates of the chosen row are marked too.

    Null and empty texts have fingerprint zero and are clustered like any other. Long texts are not
    truncated: every shingle contributes. Other columns are ignored, and empty input returns no
    rows. No task compares more than about ``2 * tile_rows`` fingerprints from one bucket.
    """
    fingerprints = stage_table(
        select_keyed_texts(docs).mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            "doc_id long, digest long, fingerprint long",
        ),
        "fingerprints",
    )
    precedence = struct(col("doc_id").isNull().alias("unnamed"), *KEY_COLUMNS)
    distinct = stage_table(
        fingerprints.groupBy("fingerprint").agg(F.min(precedence).alias("first")),
        "distinct-fingerprints",
    )
    # The edges a task emits depend on row order, so sort to make task retries deterministic.
    edges = (
        spread(_assign_tiles(distinct, radius, tile_rows), "tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(partial(_find_spanning_edges, radius), "one long, other long")
    )
    members = component_members(edges).toDF("fingerprint", "component")
    clustered = distinct.join(members, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    leaders = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = lookup_join(clustered, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprints, leader_lookup, ["fingerprint"]).select(
        *KEY_COLUMNS,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (precedence == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row of ``docs`` from each cluster found by :func:`cluster_by_simhash`."""
    kept_keys = (
        cluster_by_simhash(docs, shingle_words, radius)
        .filter("kept")
        .groupBy(*KEY_COLUMNS)
        .count()
    )
    joined = join_results(docs, stage_table(kept_keys, "kept-documents"))
    # Only exact duplicates need another shuffle to be deduplicated.
    deduplicated = joined.filter(col("count") > 1).dropDuplicates(KEY_COLUMNS)
    return (
        joined.filter(col("count") == 1).unionByName(deduplicated).select("document.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the XXH64 hashes of the lowercased shingles.

    A text with fewer than ``shingle_words`` words is one shingle. Only ASCII letters are lowercased.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), 1 << 15):
        bit_counts = _unpack_bits(np.array(hashes, np.uint64)).sum(
            axis=0, dtype=np.uint16
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0, bitorder="little"), "little")


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs ``(i, j)`` within ``radius`` bits, including all with ``i < j < stops[i]``.

    Word ``planes[b, k]`` holds bit ``b`` of the 64 fingerprints in block ``k``, one per lane. Each
    query is compared with a block plane by plane, accumulating the Hamming distance in a bit-sliced
    counter. The counter is initialized to overflow when the distance exceeds the radius, and a
    block is pruned as soon as all its lanes have overflowed.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES), "edge")
    planes = np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    first_blocks = np.arange(1, len(fingerprints) + 1) // LANES
    n_blocks = (stops - 1) // LANES + 1 - first_blocks

    for chunk in slice_by_size(n_blocks, 1 << 15):
        queries = np.repeat(np.arange(chunk.start, chunk.stop), n_blocks[chunk])
        blocks = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        counter = np.zeros((counter_bits, len(blocks)), np.uint64)
        counter[[initial_count >> bit & 1 == 1 for bit in range(counter_bits)]] = (
            _ALL_LANES_MASK
        )
        overflow = np.zeros(len(blocks), np.uint64)
        for low_bit in range(32):
            # Take a plane from each half, because fingerprints in a bucket share a run of bits.
            low_diff, high_diff = (
                planes[bit, blocks]
                ^ (fingerprints[queries] >> bit & 1) * _ALL_LANES_MASK
                for bit in (low_bit, low_bit + 32)
            )
            overflow |= _carry_save_add(counter, low_diff, high_diff)
            if not (active := overflow != _ALL_LANES_MASK).all():
                queries, blocks, overflow = (
                    queries[active],
                    blocks[active],
                    overflow[active],
                )
                counter = counter[:, active]
        rows, lanes = np.nonzero(_unpack_bits(~overflow))
        pairs = np.array([queries[rows], blocks[rows] * LANES + lanes])
        yield pairs[:, (pairs[0] < pairs[1]) & (pairs[1] < len(fingerprints))]


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into bands, of which at most ``radius`` can differ. More bands mean more
    masks but more selective ones, so use the fewest that keep buckets near 256 fingerprints.
    """
    if not 0 <= radius < 16:
        raise ValueError("The radius must be from 0 to 15 bits.")
    key_bits = n_fingerprints.bit_length() - 8
    n_bands = next(n for n in count(radius + 1) if 64 * (n - radius) // n >= key_bits)
    bounds = [64 * band // n_bands for band in range(n_bands + 1)]
    bands = [(1 << stop) - (1 << start) for start, stop in zip(bounds, bounds[1:])]
    return [
        sum(matching_bands) for matching_bands in combinations(bands, n_bands - radius)
    ]


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _carry_save_add(counter: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bits to every lane with a carry-save adder, and return the lanes that overflow."""
    partial_sum = a ^ b
    carry = a & b | counter[0] & partial_sum
    counter[0] ^= partial_sum
    for plane in counter[1:]:
        plane ^= carry
        carry &= ~plane
    return carry


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in texts], np.uint64
        )
        yield batch.select(KEY_COLUMNS).append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _assign_tiles(distinct: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Replicate each fingerprint to every ``tile`` that may contain a near duplicate of it.

    Oversized buckets are salted to limit skew, and each pair of salts forms a tile.
    """
    masks = (
        np.array(build_bucket_masks(distinct.count(), radius), np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = distinct.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    n_salts = ceil(col("count") / tile_rows)
    salt = pmod(xxhash64("fingerprint"), n_salts)
    tile = xxhash64("bucket", least(salt, "partner"), greatest(salt, "partner"))
    return (
        lookup_join(bucketed, candidate_buckets, ["bucket"])
        .withColumn("partner", explode(sequence(lit(0), n_salts - 1)))
        .select(tile.alias("tile"), "fingerprint")
    )


def _find_spanning_edges(radius: int, batches: Batches) -> Batches:
    """Yield a spanning forest of the close pairs: same components, fewer edges than fingerprints."""
    for batch in rebatch_by_group(batches, "tile", rows=10_000):
        fingerprints = batch["fingerprint"].to_numpy()
        offsets = run_offsets(batch["tile"].to_numpy())
        stops = np.repeat(offsets[1:], np.diff(offsets))
        roots = np.arange(len(fingerprints))
        for pairs in find_close_pairs(fingerprints.view(np.uint64), stops, radius):
            roots = union_sets(roots, pairs)
        non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"one": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
        )
