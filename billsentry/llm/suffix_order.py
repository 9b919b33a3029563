"""Corpus suffix order, derived from the suffix arrays of the dictionary and the parse.

A corpus suffix consists of a phrase suffix, up to a trigger, followed by the parse suffix that
starts at that trigger. It therefore sorts first by the phrase suffix's rank in the dictionary's
suffix array, then by the parse suffix's rank in the parse's. Spark sorts the parse; each task takes
a slice of that order, ranks the suffixes of the preceding phrases, and compares adjacent suffixes.

A slice has one row per parse suffix: the document key, the ``start`` and fingerprint of the
``trigger``, its ``head``, and a ``key`` holding the phrase symbols from that point on.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from billsentry.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from billsentry.llm.documents import KEY_COLUMNS
from billsentry.llm.prefix_free import PrefixFreeParser, extract_binary_slices


@dataclass(frozen=True)
class PhraseAlphabet:
    """Order-preserving encoding of phrases as fixed-width binary symbols.

    A symbol is the phrase's rank times ``radix``, plus its length in bytes after its first trigger.
    """

    parser: PrefixFreeParser
    n_ranks: int

    @property
    def radix(self) -> int:
        return self.parser.gap + 1

    @property
    def width(self) -> int:
        return ((self.n_ranks * self.radix).bit_length() + 7) // 8

    def encode(self, symbols: np.ndarray) -> np.ndarray:
        """Encode each symbol as an opaque big-endian value of ``width`` bytes."""
        symbol_bytes = (
            symbols.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 8 - self.width :]
        )
        return np.ascontiguousarray(symbol_bytes).view(f"V{self.width}").ravel()

    def decode(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode keys into a flat array of symbols and the offsets of each key in that array."""
        data, offsets = unpack_binary(keys, np.uint8)
        symbol_bytes = np.zeros((len(data) // self.width, 8), np.uint8)
        symbol_bytes[:, 8 - self.width :] = data.reshape(-1, self.width)
        return symbol_bytes.view(">i8").ravel().astype(np.int64), offsets // self.width


class SuffixArraySlice:
    """A contiguous range of rows from the parse's suffix array.

    With ``keep_one``, a suffix is compared only with those that precede it when ordered by digest,
    then id, then start offset.
    """

    def __init__(self, rows: pa.RecordBatch, alphabet: PhraseAlphabet, keep_one: bool):
        self._rows, self._alphabet = rows, alphabet
        self._symbols, self._offsets = alphabet.decode(rows["key"])
        lcp = common_prefix_lengths(rows["key"][:-1], rows["key"][1:]) // alphabet.width
        self._shared = _build_sparse_table(np.append(lcp, 0))
        self._age = None
        if keep_one:
            doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max)
            self._age = np.argsort(np.lexsort([rows["start"], doc_ids, rows["digest"]]))

        # The slice's dictionary has one entry per distinct (trigger, head) pair.
        self._block = owners(run_offsets(rows["trigger"].to_numpy()))
        head_ids = rows["head"].dictionary_encode().indices.to_numpy()
        _, self._examples, self._entry, _ = np.unique_all(
            self._block * len(rows) + head_ids
        )

    def matches(self) -> pa.RecordBatch:
        """Return each suffix's longest match with another suffix, from ``start`` to ``stop``.

        The match extends further for as long as the phrases ``own`` and ``other`` agree after their
        first trigger; both are null if the keys are equal. Suffixes contained in a longer match are
        omitted.
        """
        row, depth, rank = self._expanded(
            np.arange(len(self._rows)), *self._branching_ends()
        )
        neighbor = self._partners(row, rank)
        lcp = np.where(neighbor < 0, -1, self._common_phrases(row, row[neighbor]))

        # A row's suffixes are sorted longest first, so keep a later one only if its match ends no earlier.
        match_end = row * (len(self._symbols) + 2) + lcp
        is_farthest = (lcp >= 0) & (
            match_end == np.maximum.accumulate(match_end.max(axis=0))
        )
        suffix, side = np.nonzero(is_farthest.T)
        other_row, lcp = row[neighbor[side, suffix]], lcp[side, suffix]
        row, depth = row[suffix], depth[suffix]

        symbols = np.append(self._symbols, 0)
        radix = self._alphabet.radix
        mismatch_pos = self._offsets[row] + lcp
        keys_equal = mismatch_pos == self._offsets[row + 1]
        own, other = (
            symbols[pos] * ~keys_equal
            for pos in (mismatch_pos, self._offsets[other_row] + lcp)
        )
        byte_offsets = lengths_to_offsets(symbols % radix)
        trigger_start = self._rows["start"].to_numpy()[row]
        parser = self._alphabet.parser
        start = trigger_start - depth
        stop = (
            trigger_start
            + parser.trigger_bytes
            + byte_offsets[mismatch_pos]
            - byte_offsets[self._offsets[row]]
        )

        order = np.lexsort([other, mismatch_pos + row])
        selected = order[run_offsets((mismatch_pos + row)[order], other[order])[:-1]]
        max_length = (stop - start + np.minimum(own % radix, other % radix))[selected]
        selected = selected[max_length >= parser.min_bytes]
        return pa.record_batch(
            {name: self._rows[name].take(row[selected]) for name in KEY_COLUMNS}
            | {"start": start[selected], "stop": stop[selected]}
            | {"own": pa.array(own[selected], mask=keys_equal[selected])}
            | {"other": pa.array(other[selected], mask=keys_equal[selected])}
        )

    def rim(self) -> pa.RecordBatch:
        """Return the boundary suffixes, which may have a neighbor in another slice.

        Each is returned as a row with its own head. Only the first and last triggers can span slices.
        """
        row = np.flatnonzero((self._block == 0) | (self._block == self._block[-1]))
        row = row[self._outermost(row, self._entry[row])]
        entry, depth, rank, _ = self._ranked_ends(np.unique(self._entry[row]))
        row, depth, rank = self._expanded(row, entry, depth, rank)
        is_boundary = self._outermost(row, rank)
        row, depth = row[is_boundary], depth[is_boundary]
        heads, offsets = unpack_binary(self._rows["head"], np.uint8)
        head_suffixes = extract_binary_slices(heads, offsets[row + 1] - depth, depth)
        return (
            self._rows.drop_columns("head")
            .take(row)
            .append_column("head", head_suffixes)
        )

    def _ranked_ends(self, entries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the entry, length, rank and preceding byte (or -1) of every suffix of ``entries``."""
        entry_rows = self._examples[entries]
        heads = self._rows["head"].take(entry_rows)
        rank, starts = compute_suffix_ranks(heads, self._block[entry_rows])
        data, offsets = unpack_binary(heads, np.uint8)
        entry = owners(starts)
        depth = starts[entry + 1] - 1 - np.arange(len(rank))
        return (
            entries[entry],
            depth,
            rank,
            np.insert(data.astype(np.int16), offsets[:-1], -1),
        )

    def _branching_ends(self) -> list[np.ndarray]:
        """Return the dictionary suffixes where a match can start, sorted by entry, longest first.

        If all equal suffixes are preceded by the same byte, a match starting there is not
        left-maximal. A trigger with a single head therefore needs only that full head.
        """
        block = self._block[self._examples]
        has_multiple_heads = np.bincount(block)[block] > 1
        entry, depth, rank, prev_byte = self._ranked_ends(
            np.flatnonzero(has_multiple_heads)
        )
        sample_byte = np.zeros(rank.max(initial=0) + 1, np.int16)
        sample_byte[rank] = prev_byte
        is_branching = (
            np.bincount(
                rank,
                (prev_byte != sample_byte[rank]) | (prev_byte < 0),
                len(sample_byte),
            )[rank]
            > 0
        )

        singletons = np.flatnonzero(~has_multiple_heads)
        lengths = np.diff(unpack_binary(self._rows["head"], np.uint8)[1])[
            self._examples[singletons]
        ]
        columns = zip(
            (entry, depth, rank), (singletons, lengths, len(sample_byte) + singletons)
        )
        suffixes = [
            np.append(ranked[is_branching], full_heads)
            for ranked, full_heads in columns
        ]
        entry_order = np.argsort(suffixes[0], kind="stable")
        return [column[entry_order] for column in suffixes]

    def _expanded(
        self, rows: np.ndarray, entry: np.ndarray, depth: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Join ``rows`` to the given suffixes on their dictionary entry."""
        entry_offsets = np.searchsorted(entry, np.arange(len(self._examples) + 1))
        counts = np.diff(entry_offsets)[self._entry[rows]]
        suffix_indices = concat_ranges(entry_offsets[self._entry[rows]], counts)
        return np.repeat(rows, counts), depth[suffix_indices], rank[suffix_indices]

    def _partners(self, row: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Return each suffix's comparison neighbor on either side in corpus suffix order, or -1."""
        order = np.argsort(rank * len(self._rows) + row)
        positions = np.arange(len(order)) + np.array([[-1], [1]])
        if self._age is not None:
            precedence = self._age[row[order]]
            positions[0] = _previous_smaller_indices(precedence)
            positions[1] = (
                len(order) - 1 - _previous_smaller_indices(precedence[::-1])[::-1]
            )
        neighbor = np.empty_like(positions)
        neighbor[:, order] = np.append(order, -1)[positions]
        return np.where(rank[neighbor] == rank, neighbor, -1)

    def _outermost(self, row: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Flag suffixes missing a neighbor on one side, unless an equal, earlier one covers them."""
        neighbor = self._partners(row, rank)
        is_boundary = (neighbor < 0).any(axis=0)
        if self._age is None:
            return is_boundary
        keys_equal = (
            self._common_phrases(row, row[neighbor]) == np.diff(self._offsets)[row]
        )
        return is_boundary & ~(keys_equal & (neighbor >= 0)).any(axis=0)

    def _common_phrases(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return the common prefix length, in symbols, of the keys of each pair of distinct rows."""
        first = np.minimum(rows, other_rows)
        span = np.maximum(np.abs(rows - other_rows), 1)
        level = np.frexp(span)[1] - 1
        last = first + span - (1 << level)
        return np.minimum(self._shared[level, first], self._shared[level, last])


def compute_suffix_ranks(
    phrases: pa.Array, terminators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array of a dictionary and each phrase's start offset in it.

    Each phrase is its bytes followed by one symbol from ``terminators``, representing its closing
    trigger. Equal suffixes share a rank. Uses prefix doubling, except that each pass packs as many
    ranks as fit in a machine word.
    """
    data, offsets = unpack_binary(phrases, np.uint8)
    ranks = np.insert(data.astype(np.int64), offsets[1:], terminators + 256)
    lengths = np.diff(offsets) + 1
    starts = lengths_to_offsets(lengths)
    position = np.arange(len(ranks))
    end = np.repeat(starts[1:] - 1, lengths)
    depth = 1
    while depth < lengths.max(initial=0):
        rank_bits = max(1, int(ranks.max()).bit_length())
        keys = ranks
        for step in range(1, 63 // rank_bits):
            keys = keys << rank_bits | ranks[np.minimum(position + step * depth, end)]
        ranks = np.unique(keys, return_inverse=True)[1]
        depth *= 63 // rank_bits
    return ranks, starts


def common_prefix_lengths(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of strings."""
    (left_data, left_offsets), (right_data, right_offsets) = (
        unpack_binary(s, np.uint8) for s in (left, right)
    )
    lengths = np.minimum(np.diff(left_offsets), np.diff(right_offsets))
    differs = (
        left_data[concat_ranges(left_offsets[:-1], lengths)]
        != right_data[concat_ranges(right_offsets[:-1], lengths)]
    )
    mismatches = np.append(np.flatnonzero(differs), len(differs))
    starts = lengths_to_offsets(lengths)[:-1]
    return np.minimum(mismatches[np.searchsorted(mismatches, starts)] - starts, lengths)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table: ``[k, i]`` is ``min(values[i : i + 2**k])`` for in-bounds ranges."""
    table = [values]
    for level in range(len(values).bit_length() - 1):
        table.append(np.minimum(table[-1], np.roll(table[-1], -(1 << level))))
    return np.array(table)


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value before each value, or -1 if there is none."""
    table = _build_sparse_table(values.astype(np.int32))
    stop = np.arange(len(values))
    for level in reversed(range(len(table))):
        start = stop - (1 << level)
        stop = np.where((start >= 0) & (table[level, start] >= values), start, stop)
    return stop - 1
