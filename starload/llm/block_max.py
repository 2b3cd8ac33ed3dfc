"""Exact top-k search by inner product in a block-max inverted index."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starload.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    batch_slices,
    concat_ranges,
    find_run_starts,
)

_MAX_WORKING_CELLS = 1 << 21


class SparseRows(NamedTuple):
    """Sparse vectors in a CSR-like layout: term ids, their positive weights, and the number of terms per row."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.terms[entries], self.weights[entries], self.lengths[rows]
        )


class BlockMaxIndex:
    """Posting lists partitioned into aligned blocks of examples, with each term's maximum weight per block.

    The maxima give an upper bound on the score of any example in a block. A search scans blocks in descending order
    of that bound and stops once none can beat the k-th best score, so it returns the same scores as a full scan.

    An example matches only if it shares one of the first ``n_keys`` terms with the query. The remaining terms only
    add to the scores of matching examples, like optional clauses in a Boolean query.
    """

    def __init__(
        self, examples: SparseRows, n_terms: int, n_keys: int, block_size: int = 128
    ) -> None:
        self._n_keys = n_keys
        row_ids = lengths_to_parent_indices(examples.lengths)
        # Cluster examples into blocks by their highest-weighted term to keep the upper bounds tight.
        top_entries = np.lexsort((-examples.weights, row_ids))[find_run_starts(row_ids)]
        self._examples = row_ids[top_entries][
            np.argsort(examples.terms[top_entries], kind="stable")
        ]
        postings = examples.take(self._examples)
        blocks, slots = np.divmod(
            lengths_to_parent_indices(postings.lengths), block_size
        )
        self._block_size, self._n_blocks = block_size, -(
            -len(self._examples) // block_size
        )
        term_block_ids = postings.terms * self._n_blocks + blocks
        sort_order = np.argsort(term_block_ids, kind="stable")
        self._slots = slots[sort_order]
        self._weights = postings.weights[sort_order]
        self._starts = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, postings.weights)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` example indices and scores, best first, padded with -1 and 0 if fewer match."""
        positions = np.full((len(queries.lengths), k), -1)
        scores = np.zeros((len(queries.lengths), k))
        nonempty = np.flatnonzero(queries.lengths)
        for batch in batch_slices(
            queries.lengths[nonempty],
            _MAX_WORKING_CELLS // max(self._n_blocks, self._block_size),
        ):
            positions[nonempty[batch]], scores[nonempty[batch]] = self._search(
                queries.take(nonempty[batch]), k
            )
        return np.append(self._examples, -1)[positions], scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Search all queries in lockstep, each scanning its remaining block with the highest upper bound."""
        positions = np.full((len(queries.lengths), k), -1)
        scores = np.zeros((len(queries.lengths), k))
        term_bounds = self._maxima[queries.terms] * queries.weights[:, None]
        starts = lengths_to_offsets(queries.lengths)[:-1]
        has_key = np.logical_or.reduceat(
            (term_bounds > 0) & (queries.terms < self._n_keys)[:, None], starts
        )
        block_bounds = np.add.reduceat(term_bounds, starts) * has_key
        rows = np.arange(len(queries.lengths))
        for blocks in np.argsort(-block_bounds, axis=1, kind="stable").T:
            rows = rows[block_bounds[rows, blocks[rows]] > scores[rows, -1]]
            if not len(rows):
                break
            merged_scores = np.hstack(
                [scores[rows], self._block_scores(queries.take(rows), blocks[rows])]
            )
            merged_positions = np.hstack(
                [
                    positions[rows],
                    blocks[rows, None] * self._block_size + np.arange(self._block_size),
                ]
            )
            top_k = np.argsort(-merged_scores, axis=1, kind="stable")[:, :k]
            scores[rows], positions[rows] = np.take_along_axis(
                merged_scores, top_k, 1
            ), np.take_along_axis(merged_positions, top_k, 1)
        return positions, scores

    def _block_scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        query_ids = lengths_to_parent_indices(queries.lengths)
        term_block_ids = queries.terms * self._n_blocks + blocks[query_ids]
        n_postings = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = concat_ranges(self._starts[term_block_ids], n_postings)
        score_indices = (
            np.repeat(query_ids * self._block_size, n_postings) + self._slots[postings]
        )
        products = np.repeat(queries.weights, n_postings) * self._weights[postings]
        has_key = np.zeros(len(blocks) * self._block_size, bool)
        has_key[score_indices[np.repeat(queries.terms < self._n_keys, n_postings)]] = (
            True
        )
        return (np.bincount(score_indices, products, len(has_key)) * has_key).reshape(
            len(blocks), -1
        )
