"""Term extraction: lowercased words and their prefixes of at least four bytes.

Prefixes (edge n-grams) are a language-independent substitute for stemming, so a term also matches the inflected
and compound forms of a word. Terms are stored as 40-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_list_array,
)
from starload.llm.block_max import SparseRows
from starload.llm.words import WordCache, EncodedWords, normalize_letters, split_words

_SHORTEST, _LONGEST = 4, 24
_TERM_BITS = 40


class TermCounter:
    """Counts terms per text. Given a ``vocabulary``, counts only its terms and identifies them by index."""

    def __init__(self, vocabulary: np.ndarray | None = None) -> None:
        self._vocabulary = None if vocabulary is None else pd.Index(vocabulary)
        self._terms_of = WordCache(
            partial(_extract_word_terms, self._vocabulary), capacity=200_000
        )

    def __call__(self, texts: pa.StringArray) -> SparseRows:
        """Return term counts. With a vocabulary, texts that match it get an extra last term for their word count."""
        words = split_words(texts.cast(pa.string()))
        rows, terms, counts = self._count(words)
        if self._vocabulary is not None:
            matched = np.unique(rows)
            ends = np.searchsorted(rows, matched, "right")
            terms = np.insert(terms, ends, len(self._vocabulary))
            rows = np.insert(rows, ends, matched)
            counts = np.insert(counts, ends, np.bincount(words.rows)[matched])
        return SparseRows(terms, counts, np.bincount(rows, minlength=len(texts)))

    def _count(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, lengths = from_list_array(self._terms_of(words.distinct))
        words_with_terms = np.flatnonzero(lengths[words.codes])
        codes = words.codes[words_with_terms]
        rows = words.rows[words_with_terms]
        occurrences = terms[
            concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ]
        pairs, counts = np.unique(
            np.repeat(rows << _TERM_BITS, lengths[codes]) | occurrences,
            return_counts=True,
        )
        return *np.divmod(pairs, 1 << _TERM_BITS), counts


def _extract_word_terms(
    vocabulary: pd.Index | None, words: pa.StringArray
) -> pa.ListArray:
    """Extract terms from each run of letters in a word. A trailing space distinguishes a full run from a prefix."""
    runs = split_words(normalize_letters(words))
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(runs.distinct.take(runs.codes), " ", "")
    )
    starts, sizes, word_ids = offsets[:-1], np.diff(offsets), runs.rows
    hashes, term_batches = np.zeros(len(starts), np.uint64), []
    for length in range(1, _LONGEST + 1):
        hashes = splitmix64(hashes ^ data[starts + length - 1])
        is_term = (sizes == length) | (length >= _SHORTEST)
        term_batches.append(
            (word_ids[is_term], hashes[is_term] >> np.uint64(64 - _TERM_BITS))
        )
        starts, sizes, word_ids, hashes = (
            column[sizes > length] for column in (starts, sizes, word_ids, hashes)
        )
    word_ids, terms = (
        np.concatenate(column).astype(np.int64) for column in zip(*term_batches)
    )
    if vocabulary is not None:
        terms = vocabulary.get_indexer(terms)
        word_ids, terms = word_ids[terms >= 0], terms[terms >= 0]
    return to_list_array(
        terms[np.argsort(word_ids, kind="stable")],
        np.bincount(word_ids, minlength=len(words)),
    )
