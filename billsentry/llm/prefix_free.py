"""Prefix-free parsing (Boucher et al., 2019) with bounded phrase length.

A *trigger* is a fixed-length string whose minimum rolling hash is at its first or last position.
Each phrase extends from one trigger through the next, so identical texts are split identically and
no phrase suffix is a prefix of another. The distance between such triggers (closed syncmers; Edgar,
2021) is bounded, so every repeat of the minimum length contains at least one.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from billsentry.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

_HASH_BASE = 0x9E3779B1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes scanned per block, small enough to fit in the CPU cache regardless of text length.
_STRIDE = 1 << 16


class Triggers(NamedTuple):
    """Parallel arrays of each trigger's text ``row``, ``start`` offset and 64-bit ``fingerprint``."""

    row: np.ndarray
    start: np.ndarray
    fingerprint: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts as sparsely as possible while every ``min_bytes`` window has a full trigger."""

    min_bytes: int

    @property
    def hashed_bytes(self) -> int:
        """The rolling hash width in bytes, always a power of two."""
        return min(8, 1 << max(0, self.min_bytes.bit_length() - 3))

    @property
    def gap(self) -> int:
        """The maximum distance in bytes between consecutive triggers. The average is half this."""
        return (self.min_bytes - self.hashed_bytes + 1) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.gap + self.hashed_bytes

    def triggers(self, texts: pa.Array) -> Triggers:
        """Return all triggers fully contained in a single text, ordered by position."""
        data, offsets = unpack_binary(texts, np.uint8)
        starts = [np.zeros(0, np.int64)]
        fingerprints = [np.zeros(0, np.int64)]
        for block_start in range(0, len(data) - self.trigger_bytes + 1, _STRIDE):
            block = data[block_start : block_start + _STRIDE + self.trigger_bytes - 1]
            hashes = _rolling_hashes(block, self.hashed_bytes)
            minima = _sliding_minima(hashes, self.gap + 1)
            positions = np.flatnonzero(
                minima == np.minimum(hashes[: len(minima)], hashes[self.gap :])
            )
            starts.append(block_start + positions)
            fingerprints.append(
                _hash_rows(sliding_window_view(block, self.trigger_bytes)[positions])
            )
        start = np.concatenate(starts)
        fingerprint = np.concatenate(fingerprints)
        row = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start + self.trigger_bytes <= offsets[row + 1]
        return Triggers(
            row[in_bounds], (start - offsets[row])[in_bounds], fingerprint[in_bounds]
        )

    def around(
        self, texts: pa.Array, triggers: Triggers, indices: np.ndarray
    ) -> list[pa.Array]:
        """Return the head and the phrase of each trigger selected by ``indices``.

        A trigger's *head* is the bytes between the previous trigger's start (exclusive), or the
        start of the text, and its own start. Its phrase extends from its start through the next
        trigger, or to the end of the text.
        """
        data, offsets = unpack_binary(texts, np.uint8)
        row = triggers.row[indices]
        last_idx = len(triggers.row) - 1
        prev_idx = np.maximum(indices - 1, 0)
        next_idx = np.minimum(indices + 1, last_idx)
        text_offset = offsets[row]
        start = triggers.start[indices]
        head_start = (triggers.start[prev_idx] + 1) * (
            (indices > 0) & (triggers.row[prev_idx] == row)
        )
        stop = np.where(
            (indices < last_idx) & (triggers.row[next_idx] == row),
            triggers.start[next_idx] + self.trigger_bytes,
            offsets[row + 1] - text_offset,
        )
        return [
            extract_binary_slices(data, text_offset + lo, hi - lo)
            for lo, hi in ((head_start, start), (start, stop))
        ]


def extract_binary_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy the given ranges of ``values`` into an Arrow binary array, one element per range."""
    return pack_binary(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each window by doubling. ``width`` must be a power of two."""
    hashes = (data + np.uint32(1)) * np.uint32(_HASH_BASE)
    for half_width in (1 << power for power in range(width.bit_length() - 1)):
        hashes = (
            hashes[:-half_width] * np.uint32(pow(_HASH_BASE, half_width, 1 << 32))
            + hashes[half_width:]
        )
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def _hash_rows(byte_matrix: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix, eight bytes at a time."""
    padded = np.zeros((len(byte_matrix), -(-byte_matrix.shape[1] // 8) * 8), np.uint8)
    padded[:, : byte_matrix.shape[1]] = byte_matrix
    hashes = np.zeros(len(byte_matrix), np.uint64)
    for word in padded.view(np.uint64).T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
