"""Helpers for processing row pairs within a partition, so that the pairs are never shuffled.

Rows are co-located by ``tile``, a 64-bit key. The caller must bound the number of rows per tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billsentry.operators.joins import spread

PAIRS_PER_CHUNK = 1 << 18


def repartition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition by ``tile`` and sort each partition by ``tile``, then by ``sort_cols``."""
    return spread(df, "tile").sortWithinPartitions("tile", *sort_cols)


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the output of :func:`repartition_by_tile` so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start or (
            pending and pending[-1]["tile"][0].as_py() != tile_ids[-1]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_range_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, position) arrays, in chunks of about ``PAIRS_PER_CHUNK``."""
    sizes = stops - starts
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_PER_CHUNK)) + 1
    for range_indices in np.split(np.arange(len(sizes)), split_points):
        range_sizes = sizes[range_indices]
        offsets = np.repeat(stops[range_indices] - np.cumsum(range_sizes), range_sizes)
        yield np.repeat(range_indices, range_sizes), np.arange(len(offsets)) + offsets
