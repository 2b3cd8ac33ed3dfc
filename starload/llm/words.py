"""Word splitting and caching. Most words repeat, so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.llm.arrays import lengths_to_parent_indices

# ASCII whitespace, for use in a regex character class. A word is a run of any other characters.
ASCII_WHITESPACE = r"\x20\x09-\x0D"


def word_array(text: Column) -> Column:
    """Split a text into an array of words. Null gives an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"[{ASCII_WHITESPACE}]"), ""
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in order, each with an index into ``distinct`` and the row of its source text."""

    distinct: pa.StringArray
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.StringArray) -> EncodedWords:
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = codes != pc.index(encoded.dictionary, "").as_py()
    return EncodedWords(
        encoded.dictionary,
        codes[non_empty],
        lengths_to_parent_indices(word_lists.value_lengths().to_numpy())[non_empty],
    )


def normalize_letters(words: pa.StringArray) -> pa.StringArray:
    """Lowercase each word, replace each run of non-letters with a single space, and trim the result."""
    return pc.ascii_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
    )


class WordCache:
    """Caches the results of ``compute`` for the first ``capacity`` distinct words, which include the common ones."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 500_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.StringArray) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        value_indices = np.full(len(distinct_words), -1)
        value_indices[input_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(hits) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_values = self._compute(new_words)
        values = pa.concat_arrays([self._values.take(hits), new_values])
        if len(self._words) < self._capacity:
            is_cacheable = pc.less_equal(pc.binary_length(new_words), 64)
            self._values = pa.concat_arrays(
                [self._values, new_values.filter(is_cacheable)]
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
        return values.take(value_indices)
