"""Byte-level BPE tokenization that caches token ids so each distinct word is encoded only once."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starload.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from starload.llm.tasks import text_batch_slices
from starload.llm.words import WordCache

_SPACE, _NEWLINE = 0x20, 0x0A
_BYTES_PER_CALL = 8 << 10


class WordEncoder:
    """Caching encoder that produces the same ids as ``tokenizers`` on full texts, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_spaces = _splits_at_spaces(json.loads(definition))
        self._ids_of = WordCache(self._encode_words)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text's ids."""
        data, offsets = from_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._splits_at_spaces:
            is_boundary[:-1] |= _find_word_ends(data)
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        token_ids, lengths = from_list_array(
            self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        )
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        token_ids = [np.empty(0, np.uint32)]
        lengths = np.zeros(len(words), np.int64)
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for batch in text_batch_slices(words, _BYTES_PER_CALL):
            encoded = self._tokenizer.encode(
                word_list[batch], is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoded.ids, np.uint32))
            lengths[batch] = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=batch.stop - batch.start
            )
        return to_list_array(np.concatenate(token_ids), lengths)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return this worker process's cached encoder, so its word cache is reused across tasks."""
    return WordEncoder(definition)


def _splits_at_spaces(config: dict) -> bool:
    """Return True if no token can span a word and its trailing whitespace. Otherwise texts are encoded unsplit."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_whitespace_tokens = any(
        token["rstrip"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_whitespace_tokens
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines that follow visible ASCII or U+00C0 to U+07FF. Neither range contains whitespace."""
    follows_word = np.zeros(len(data), bool)
    follows_word[1:] = (data[:-1] > _SPACE) & (data[:-1] < 0x7F)
    follows_word[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return follows_word & ((data == _SPACE) | (data == _NEWLINE))
