"""Subword segmentation lattices and forward-backward computations over them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from starload.llm.arrays import from_binary_array, lengths_to_parent_indices


class PieceTrie:
    """A trie of byte-level subword pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces])
        )
        nodes = {b"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        # A node's position in this index is its id; its key packs its parent's id and its last byte.
        self._branches = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1 for prefix in nodes]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def matches(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start offsets, end offsets and piece ids of all matches that end at or before ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        results, length = [(starts[:0],) * 3], 0
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[starts + length])
            length += 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            results.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(column) for column in zip(*results)]


class Lattice:
    """A segmentation graph for a batch of words, with a node per byte boundary and an edge per piece match.

    Each method takes ``log_probabilities`` with a row per piece and a column per model. Computation is vectorized
    across words and models, and advances one byte offset at a time.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = from_binary_array(words)
        byte_to_word = lengths_to_parent_indices(np.diff(offsets))
        starts, ends, self._pieces = trie.matches(data, offsets[1:][byte_to_word])
        self._words = byte_to_word[starts]
        self._starts, self._ends = starts + self._words, ends + self._words
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._n_nodes = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations using the forward algorithm."""
        return self._path_sums(
            log_probabilities, self._firsts, self._starts, self._ends
        )[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under a single model, weighting segmentations by their probability."""
        forward = self._path_sums(
            log_probabilities, self._firsts, self._starts, self._ends
        )
        backward = self._path_sums(
            log_probabilities, self._lasts, self._ends, self._starts
        )
        edge_log_probs = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        posteriors = np.exp(edge_log_probs - forward[self._lasts[self._words]])[:, 0]
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probabilities)
        )

    def _path_sums(
        self, weights: np.ndarray, origins: np.ndarray, src: np.ndarray, dst: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total probability of all paths from a word's origin to each node."""
        log_sums = np.full((self._n_nodes, weights.shape[1]), -np.inf)
        log_sums[origins] = 0
        distances = np.abs(src - origins[self._words])
        sorted_edges = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        # Edges starting at the same distance from the origin have distinct destinations, so updates never collide.
        for edges in np.split(sorted_edges, np.cumsum(np.bincount(distances))[:-1]):
            dst_nodes = dst[edges]
            incoming = log_sums.take(src[edges], axis=0) + weights.take(
                self._pieces[edges], axis=0
            )
            log_sums[dst_nodes] = np.logaddexp(
                log_sums.take(dst_nodes, axis=0), incoming
            )
        return log_sums
