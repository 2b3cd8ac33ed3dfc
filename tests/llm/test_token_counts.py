"""Test the transducer's token counts against the tokenizer it was compiled from."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm import token_counts
from starload.llm.token_counts import count_tokens
from starload.llm.transducer import Transducer
from starload.llm.vocabularies import read_tokenizer_definition
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = "' 's 'r e l ll v the ing er tion a aa ! . ... 1 é e\u0301 İ 杂 <|endoftext|> <| \U0001f600".split() + [
    " "
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def machine(counting_tokenizer) -> Transducer:
    return Transducer(read_tokenizer_definition(counting_tokenizer))


@pytest.fixture(scope="module")
def count(counting_tokenizer):
    tokenizer = Tokenizer.from_file(counting_tokenizer)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=6), st.sampled_from([1, 2, 7, 32]))
def test_counts_are_independent_of_chunk_boundaries(machine, count, texts, chunk_chars):
    assert token_counts._count(
        machine, chunk_chars, pa.array(texts)
    ).to_pylist() == list(map(count, texts))


@pytest.mark.parametrize("unit", ["a", "-", "ha", "abc", "'", "\U0001f602"])
def test_transition_table_stays_small_for_long_repetitive_words(machine, count, unit):
    machine.forget()
    texts = [unit * 20_001, f"x {unit * 9_000}"]
    assert token_counts._count(machine, 37, pa.array(texts)).to_pylist() == list(
        map(count, texts)
    )
    assert machine.n_transitions < 500


def test_full_transition_table_is_cleared_without_changing_counts(
    machine, count, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 100)
    for text in (random_text(Random(1), 500), "tiny"):
        assert token_counts._count(machine, 64, pa.array([text])).to_pylist() == [
            count(text)
        ]
    assert machine.n_transitions < 100


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(
    spark, counting_tokenizer, count
):
    rows = [
        (None, "no id"),
        (0, None),
        *enumerate([*EDGE_CASE_TEXTS, random_text(Random(2), 60_000)]),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)).coalesce(2), counting_tokenizer
    )
    expected = [
        (doc_id, len((text or "").encode()), count(text), "extra")
        for doc_id, text in rows
    ]
    assert (
        collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens", "`a.b`") == expected
    )


def test_empty_input_returns_no_rows(spark, counting_tokenizer):
    assert count_tokens(documents(spark, []), counting_tokenizer).collect() == []


def test_rejects_unsupported_tokenizer(spark, packing_tokenizer):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(documents(spark, []), packing_tokenizer)
