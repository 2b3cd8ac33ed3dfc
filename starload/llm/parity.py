"""Parity sketches of shingle sets.

Each shingle flips the sketch bit selected by its hash, so shared shingles cancel, and the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. Sets that meet the Jaccard threshold
therefore differ in a bounded number of bits, and by the pigeonhole principle in a bounded number of segments.

Sets are sketched per size band, where a band covers all sizes with the same bit length. For the candidate join,
the sketch has one bit per 64-bit hash, and a segment's signature is the XOR of its set bits' positions. For
pairwise comparison, the sketch is folded to a few bits per shingle.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starload.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from starload.llm.words import split_words

_HALF_WORD_BITS = np.uint64(32)


class ShingleSets(NamedTuple):
    """Flattened shingle sets: the 64-bit hashes, sorted within each set, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> ShingleSets:
        return ShingleSets(
            self.hashes[
                concat_ranges(lengths_to_offsets(self.sizes)[rows], self.sizes[rows])
            ],
            self.sizes[rows],
        )


class Segments(NamedTuple):
    """Segment ``signatures``, their row indices, and the minimum number of shared signatures per row (``needs``)."""

    signatures: np.ndarray
    rows: np.ndarray
    needs: np.ndarray


def build_shingle_sets(texts: pa.StringArray, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    n_words = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad between texts so that short texts still fill one shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.rows)) + words.rows * width] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = splitmix64(rolling_hashes[concat_ranges(starts[:-1], n_shingles)])
    rows = lengths_to_parent_indices(n_shingles)
    for row_hashes in np.split(hashes, lengths_to_offsets(n_shingles)[1:-1]):
        row_hashes.sort()
    distinct = find_run_starts(rows, hashes)
    return ShingleSets(
        hashes[distinct], np.bincount(rows[distinct], minlength=len(texts))
    )


def compute_segment_signatures(
    sets: ShingleSets, threshold: Fraction, use_lower_band: bool
) -> Segments:
    """Compute signatures for each set's non-empty segments, in its own size band or the band below.

    A pair is matched in the band of its smaller set, where it meets the minimum overlap of both sets. Sets with
    too few non-empty segments to guarantee this also get a common fallback signature.
    """
    own_bands, lowest_bands = _size_bands(sets.sizes, threshold)
    bands = own_bands - use_lower_band
    members = np.flatnonzero((sets.sizes > 0) & (bands >= lowest_bands))
    hashes, sizes = sets.take(members)
    rows = np.repeat(members, sizes)
    n_segments = ((3 << bands[members]) // 4 + 32).astype(np.uint64)
    starts = find_run_starts(
        rows,
        (hashes >> _HALF_WORD_BITS) * np.repeat(n_segments, sizes) >> _HALF_WORD_BITS,
    )
    parities = np.bitwise_xor.reduceat(hashes, starts)
    rows = rows[starts]
    # In the lower band a set only pairs with smaller sets, which tightens the bound on the symmetric difference.
    max_diff_ratio = (
        2 * (1 - threshold) / (1 + threshold)
        if use_lower_band
        else (1 - threshold) / threshold
    )
    min_overlap = (
        np.bincount(rows, minlength=len(bands))
        - sets.sizes * max_diff_ratio.numerator // max_diff_ratio.denominator
    )
    sparse_rows = members[min_overlap[members] < 1]
    parities = np.append(parities, np.zeros(len(sparse_rows), np.uint64))
    rows = np.append(rows, sparse_rows)
    return Segments(
        splitmix64(parities ^ splitmix64(bands)[rows]), rows, np.maximum(min_overlap, 1)
    )


def find_spanning_links(
    sets: ShingleSets,
    components: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> list[tuple[int, int]]:
    """Return a spanning forest of the verified matches between ``left`` and ``right`` rows.

    Rows with the same label in ``components`` are already connected. Connected rows are not compared, so a cluster
    of near-duplicates costs about one verification per row.
    """
    components = components.copy()
    links = []
    offsets = lengths_to_offsets(sets.sizes)
    own_bands, lowest_bands = _size_bands(sets.sizes, threshold)
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def count_symmetric_diff(row_a: int, row_b: int) -> int:
        hash_sets = [
            sets.hashes[offsets[row] : offsets[row + 1]] for row in (row_a, row_b)
        ]
        return len(np.setxor1d(*hash_sets, assume_unique=True))

    for band in np.unique(own_bands):
        members = np.flatnonzero((lowest_bands <= band) & (band <= own_bands))
        sketches = build_parity_sketches(sets.take(members), 8 << band)
        sizes = sets.sizes[members]
        in_own_band = own_bands[members] == band
        pending = right[members]
        for i in np.flatnonzero(left[members]):
            row, pending[i] = members[i], False
            max_diff = (
                (sizes + sizes[i])
                * max_diff_ratio.numerator
                // max_diff_ratio.denominator
            )
            eligible = (
                pending
                & (in_own_band | in_own_band[i])
                & (np.abs(sizes - sizes[i]) <= max_diff)
            )
            candidates = np.flatnonzero(
                eligible & (components[members] != components[row])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            for j in candidates[distances <= max_diff[candidates]]:
                other_row = members[j]
                if (
                    components[other_row] != components[row]
                    and count_symmetric_diff(row, other_row) <= max_diff[j]
                ):
                    components[components == components[other_row]] = components[row]
                    links.append((row, other_row))
    return links


def build_parity_sketches(sets: ShingleSets, n_bits: int) -> np.ndarray:
    """Build one parity sketch per set, with ``n_bits`` rounded up to a row of 64-bit words."""
    n_words = -(-int(n_bits) // 64)
    word_indices = (
        (sets.hashes >> _HALF_WORD_BITS) * np.uint64(n_words) >> _HALF_WORD_BITS
    ).astype(np.int64)
    sketches = np.zeros(len(sets.sizes) * n_words, np.uint64)
    np.bitwise_xor.at(
        sketches,
        lengths_to_parent_indices(sets.sizes) * n_words + word_indices,
        np.uint64(1) << (sets.hashes & np.uint64(63)),
    )
    return sketches.reshape(-1, n_words)


def _size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's own size band and the band of the smallest set it could match."""
    min_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    return np.frexp(sizes)[1].astype(np.int64), np.frexp(min_sizes)[1].astype(np.int64)
