"""A BPE tokenizer with an end-of-word suffix, compiled into a deterministic transducer that counts tokens.

The transducer reads one character at a time. A state holds the character class of the current word and the
trailing bytes whose tokenization may still change, and a transition outputs the number of tokens it finalizes.
BPE has bounded lookahead, so there are finitely many states, but far more than any corpus visits. As in a lazy
DFA, each transition is compiled on first use.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

START_STATE = 0

# The normalizer and pre-tokenizer that the transducer implements, as they appear in a tokenizer file.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# A state is one of these character classes followed by its pending bytes. A quote may start a contraction.
_GAP, _LETTER, _DIGIT, _SIGN, _QUOTE = " a0!'"
_CONTRACTION_PREFIXES = {
    contraction[:2] for contraction in _CONTRACTIONS if len(contraction) > 2
}

# No token contains this character, so BPE drops it along with the end-of-word suffix.
_NO_WORD_END = "\0"

_SYMBOL_BITS = sys.maxunicode.bit_length()
_EMPTY_SLOT = -1


def check_supported(definition: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    splitters = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and splitters[0].get("pattern") == {"Regex": _WORD_PATTERN}
        and model.get("end_of_word_suffix")
        and not (
            model.get("unk_token")
            or model.get("dropout")
            or model.get("continuing_subword_prefix")
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE tokenizers with a word-end mark can be compiled"
        )


class Transducer:
    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._rules = _TransitionRules(tokenizer)
        self._special_strings = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.forget()

    def forget(self) -> None:
        """Clear the compiled states and transitions. This invalidates all previously returned state IDs."""
        self._states = [_GAP]
        self._numbers = {_GAP: START_STATE}
        self._table = _TransitionTable(1 << 16)

    @property
    def n_transitions(self) -> int:
        return self._table.size

    def input_for(self, text: str) -> str:
        """Replace each special token with a digit (both are one token and end a word), then normalize to NFC."""
        for special_token in self._special_strings:
            text = text.replace(special_token, " 0 ")
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        )

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its own start state, and return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            keys = (states << _SYMBOL_BITS) | column
            transitions = self._table.get(keys)
            if (misses := np.flatnonzero(transitions == _EMPTY_SLOT)).size:
                self._compile(np.unique(keys[misses]))
                transitions[misses] = self._table.get(keys[misses])
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts

    def _compile(self, keys: np.ndarray) -> None:
        transitions = []
        for key in keys.tolist():
            source_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
            state, count = self._rules.step(self._states[source_id], chr(symbol))
            target_id = self._numbers.setdefault(state, len(self._states))
            if target_id == len(self._states):
                self._states.append(state)
            transitions.append(target_id << 32 | count)
        self._table.add(keys, np.array(transitions, np.int64))


class _TransitionRules:
    """Computes individual transitions from the tokenizer's character classes and merges."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        tokens = (
            token.removesuffix(tokenizer.model.end_of_word_suffix)
            for token in tokenizer.get_vocab(False)
        )
        self._token_prefixes = {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        }
        self._read = lru_cache(maxsize=None)(self._read)
        self._token_ends = lru_cache(maxsize=1 << 16)(self._token_ends)

    def step(self, state: str, character: str) -> tuple[str, int]:
        total = 0
        for char_class, char_bytes in self._read(character):
            state, count = self._advance(state[0], state[1:], char_class, char_bytes)
            total += count
        return state, total

    def _read(self, character: str) -> list[tuple[str, str]]:
        """Lowercase ``character`` and return the class and byte-level encoding of each resulting character.

        Delegating to the tokenizer keeps the result consistent with its Unicode version.
        """
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        encode = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str

        def classify(char: str) -> str:
            if not split(char):
                return _GAP
            return next(
                (
                    char_class
                    for char_class in (_LETTER, _SIGN)
                    if len(split(char_class + char)) == 1
                ),
                _DIGIT,
            )

        return [
            (classify(char), encode(char)[0][0])
            for char in self._tokenizer.normalizer.normalize_str(character)
        ]

    def _advance(
        self, word_class: str, pending: str, char_class: str, char_bytes: str
    ) -> tuple[str, int]:
        count = 0
        if word_class == _QUOTE:
            if pending + char_bytes in _CONTRACTIONS:
                return _GAP, len(self._merge(pending + char_bytes))
            if pending + char_bytes in _CONTRACTION_PREFIXES:
                return _QUOTE + pending + char_bytes, 0
            word_class, pending, count = (
                (_SIGN, "'", 0) if pending == "'" else (_LETTER, pending[1:], 1)
            )
        if char_class != word_class:
            count = count + len(self._merge(pending))
            pending = ""
        if char_class == _GAP:
            return _GAP, count
        if char_class == _DIGIT:
            return _GAP, count + len(self._merge(char_bytes))
        if char_bytes == "'" and not pending:
            return _QUOTE + char_bytes, count
        pending, n_finalized = self._settle(pending + char_bytes)
        return char_class + pending, count + n_finalized

    def _settle(self, pending: str) -> tuple[str, int]:
        """Remove and count the leading tokens that no continuation of the word can change.

        The token covering the last byte must start where the remaining bytes are a prefix of some token, and the
        bytes before a token boundary merge independently. Boundaries common to all candidate starts are final.
        """
        starts = (
            start
            for start in range(len(pending))
            if pending[start:] in self._token_prefixes
        )
        final_boundaries = frozenset.intersection(
            *(self._token_ends(pending[:start]) for start in starts)
        )
        return pending[max(final_boundaries, default=0) :], len(final_boundaries)

    def _token_ends(self, prefix: str) -> frozenset[int]:
        end = 0
        return frozenset(
            end := end + len(token.value)
            for token in self._merge(prefix + _NO_WORD_END)
        )


class _TransitionTable:
    """An open-addressing hash table of non-negative integers, with vectorized lookups and inserts."""

    def __init__(self, n_slots: int) -> None:
        self._keys = np.full(n_slots, _EMPTY_SLOT, np.int64)
        self._values = np.full(n_slots, _EMPTY_SLOT, np.int64)
        self.size = 0

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys = np.append(keys, self._keys[occupied])
            values = np.append(values, self._values[occupied])
            self._keys, self._values = np.full(
                (2, 2 << self.size.bit_length()), _EMPTY_SLOT, np.int64
            )
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        mask = len(self._keys) - 1
        slots = (keys * 0x2545F4914F6CDD1D >> (64 - mask.bit_length())) & mask
        probing = np.flatnonzero(self._keys[slots] != keys)
        while (probing := probing[self._keys[slots[probing]] != _EMPTY_SLOT]).size:
            slots[probing] = (slots[probing] + 1) & mask
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots
