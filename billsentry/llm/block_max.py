"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from billsentry.llm.arrays import (
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
)

# Round cosines to this many decimal places so that summation order cannot affect tie-breaking.
DECIMAL_PLACES = 12

# Posting lists that cover more than this fraction of their block are stored as dense matrix rows.
_DENSE_FRACTION = 1 / 16
# Approximate limits on the values a search holds in memory and the postings it sums at once.
_MAX_WORKING_CELLS = 1 << 20
_CACHED_POSTINGS = 1 << 14
_CELL_DTYPE = [
    ("term", "i4"),
    ("block", "i4"),
    ("start", "i4"),
    ("size", "i2"),
    ("maximum", "f4"),
]


@dataclass(frozen=True)
class SparseVectors:
    """CSR layout: vector ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray | slice) -> "SparseVectors":
        sizes = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[:-1][rows], sizes)
        return SparseVectors(
            self.terms[indices], self.weights[indices], lengths_to_offsets(sizes)
        )

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(owners(self.offsets), self.weights**2, len(self)))

    def unit(self) -> "SparseVectors":
        norms = np.repeat(self.lengths(), np.diff(self.offsets))
        return SparseVectors(self.terms, self.weights / norms, self.offsets)


class Neighbours(NamedTuple):
    """``query`` and ``example`` pairs with their ``cosine``, sorted by query, nearest first."""

    query: np.ndarray
    example: np.ndarray
    cosine: np.ndarray


class BlockMaxIndex:
    """An inverted index split into blocks of examples, with each term's maximum weight per block.

    The dot product of a query's weights and these maxima is an upper bound on its cosine with any
    example in the block. Examples are sorted by their most frequent and highest-weighted terms, so
    a block is mostly one language and the bounds prune the others. A cell (the postings of one term
    in one block) exists only where the term occurs, so the index grows with the number of postings
    regardless of vocabulary size.
    """

    def __init__(self, examples: SparseVectors, n_terms: int, block_size: int = 512):
        self._example_in = _order_examples(examples, block_size)
        self._shape = n_blocks, _ = len(self._example_in) // block_size + 1, block_size
        self._slots = np.zeros(
            len(examples.terms), np.min_scalar_type(n_blocks * block_size)
        )
        self._weights = np.zeros(len(examples.terms))
        block_cells, offset = [], 0
        for block in range(n_blocks):
            block_examples = examples.take(
                self._example_in[block * block_size :][:block_size]
            )
            order = np.argsort(block_examples.terms)
            postings = slice(offset, offset + len(block_examples.terms))
            self._slots[postings] = (
                block * block_size + owners(block_examples.offsets)[order]
            )
            self._weights[postings] = block_examples.weights[order]
            terms, starts, _, sizes = np.unique_all(block_examples.terms[order])
            # Round up so that each maximum remains an upper bound in single precision.
            maxima = np.maximum.reduceat(self._weights[postings], starts) * (1 + 1e-6)
            columns = [
                terms,
                np.full(len(terms), block),
                offset + starts,
                sizes,
                maxima,
            ]
            block_cells.append(np.rec.fromarrays(columns, _CELL_DTYPE))
            offset = postings.stop

        cells = np.concatenate(block_cells)
        is_dense = cells["size"] > max(1, _DENSE_FRACTION * block_size)
        self._dense, sparse_indices = cells[is_dense], np.flatnonzero(~is_dense)
        sparse_indices = sparse_indices[
            np.argsort(cells["term"][sparse_indices], kind="stable")
        ]
        self._first_cell = lengths_to_offsets(
            np.bincount(cells["term"][sparse_indices], minlength=n_terms)
        )
        self._blocks, self._starts, self._sizes, self._maxima = (
            cells[name][sparse_indices]
            for name in ("block", "start", "size", "maximum")
        )

        # Terms without a dense cell share the last column, whose maxima are zero.
        dense_terms, column_indices = np.unique(
            self._dense["term"], return_inverse=True
        )
        self._column = np.full(n_terms, len(dense_terms), np.int32)
        self._column[dense_terms] = np.arange(len(dense_terms))
        self._dense_maxima = np.zeros((len(dense_terms) + 1, n_blocks))
        self._dense_maxima[column_indices, self._dense["block"]] = self._dense[
            "maximum"
        ]

    @cached_property
    def _matrices(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The column indices and dense weight matrix of each block, built lazily on first use."""
        (n_blocks, block_size), matrices = self._shape, []
        for cells in (
            self._dense[self._dense["block"] == block] for block in range(n_blocks)
        ):
            postings = concat_ranges(cells["start"], cells["size"])
            rows = owners(lengths_to_offsets(cells["size"]))
            matrix = np.zeros((len(cells), block_size))
            matrix[rows, self._slots[postings] % block_size] = self._weights[postings]
            matrices.append((self._column[cells["term"]], matrix))
        return matrices

    def nearest(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return the ``k`` examples with the highest positive cosine for each unit-length query.

        Ties go to the earlier example. The block with the highest upper bound is scored first,
        followed only by blocks whose bound reaches that block's ``k``-th best cosine.
        """
        working_sizes = (
            np.prod(self._shape) + len(self._dense_maxima) + np.diff(queries.offsets)
        )
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for chunk in slice_by_size(working_sizes, _MAX_WORKING_CELLS):
            scores = self._scores(queries.take(chunk), k)
            query_ids, slots = np.nonzero(scores >= _top_k_threshold(scores, k))
            example_ids = self._example_in[slots]
            cosines = scores[query_ids, slots].round(DECIMAL_PLACES)
            order = np.lexsort([example_ids, -cosines, query_ids])
            top_k = order[
                np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
            ]
            results.append(
                (chunk.start + query_ids[top_k], example_ids[top_k], cosines[top_k])
            )
        return Neighbours(*map(np.concatenate, zip(*results)))

    def _scores(self, queries: SparseVectors, k: int) -> np.ndarray:
        """Return the cosine of each query with each slot, or zero if the slot's block is pruned."""
        n_queries = len(queries)
        n_blocks = self._shape[0]
        terms = queries.terms
        query_ids, dense_weights = owners(queries.offsets), np.zeros(
            (len(self._dense_maxima), n_queries)
        )
        dense_weights[self._column[terms], query_ids] = queries.weights
        n_cells = self._first_cell[terms + 1] - self._first_cell[terms]
        cell_ids = concat_ranges(self._first_cell[terms], n_cells)
        query_ids, weights = np.repeat(query_ids, n_cells), np.repeat(
            queries.weights, n_cells
        )
        query_block_ids = query_ids * n_blocks + self._blocks[cell_ids]
        bounds = np.bincount(
            query_block_ids, weights * self._maxima[cell_ids], n_queries * n_blocks
        ).reshape(n_queries, -1)
        bounds = bounds + dense_weights.T @ self._dense_maxima
        scores = np.zeros((n_queries, *self._shape))

        def score_blocks(mask: np.ndarray) -> None:
            for block in np.flatnonzero(mask.any(axis=0)):
                rows, (columns, matrix) = (
                    np.flatnonzero(mask[:, block]),
                    self._matrices[block],
                )
                scores[rows, block] = (
                    dense_weights[columns].take(rows, axis=1).T @ matrix
                )
            sparse_indices = np.flatnonzero(mask.ravel()[query_block_ids])
            cell_sizes = self._sizes[cell_ids[sparse_indices]].astype(np.int64)
            for chunk in slice_by_size(cell_sizes, _CACHED_POSTINGS):
                indices = sparse_indices[chunk]
                sizes = cell_sizes[chunk]
                postings = concat_ranges(self._starts[cell_ids[indices]], sizes)
                slots = (
                    np.repeat(query_ids[indices] * scores[0].size, sizes)
                    + self._slots[postings]
                )
                products = np.repeat(weights[indices], sizes) * self._weights[postings]
                np.add.at(scores.ravel(), slots, products)

        is_best_block = np.arange(n_blocks) == bounds.argmax(axis=1, keepdims=True)
        score_blocks(is_best_block)
        score_blocks(
            ~is_best_block & (bounds >= _top_k_threshold(scores[is_best_block], k))
        )
        return scores.reshape(n_queries, -1)


def _order_examples(examples: SparseVectors, batch_size: int) -> np.ndarray:
    """Return non-empty example indices sorted by most frequent term, then highest-weighted term."""
    non_empty = np.flatnonzero(np.diff(examples.offsets))
    term_frequency = np.bincount(examples.terms)
    sort_keys = np.zeros((2, len(non_empty)), np.int64)
    for start in range(0, len(non_empty), batch_size):
        batch = examples.take(non_empty[start : start + batch_size])
        for sort_key, metric in zip(
            sort_keys, (batch.weights, term_frequency[batch.terms])
        ):
            is_max = (
                metric
                == np.maximum.reduceat(metric, batch.offsets[:-1])[
                    owners(batch.offsets)
                ]
            )
            sort_key[start:][:batch_size] = np.maximum.reduceat(
                batch.terms * is_max, batch.offsets[:-1]
            )
    return non_empty[np.lexsort(sort_keys)]


def _top_k_threshold(scores: np.ndarray, k: int) -> np.ndarray:
    """Return, for each row, the lowest positive score that could tie with its ``k``-th best."""
    kth_score = (
        np.partition(scores, -k)[:, [-k]]
        if k <= scores.shape[1]
        else np.zeros((len(scores), 1))
    )
    return np.maximum(kth_score - 10.0**-DECIMAL_PLACES, 10.0**-DECIMAL_PLACES)
