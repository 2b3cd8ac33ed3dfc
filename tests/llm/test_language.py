"""Test language identification: segmentation lattice sums and held-out accuracy on synthetic languages."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.language import identify_languages, train_language_model
from starload.llm.lattice import Lattice, PieceTrie
from tests.comparing import collect_sorted
from tests.llm.samples import documents, random_text, with_conflicting_columns

# The first two languages share an alphabet, so only multi-character pieces distinguish them.
SYLLABLES = {"aa": "ta ne ri so lu", "bb": "at en ir os ul", "cc": "да ве ми ко лю"}
TRIE = PieceTrie([b"ab", b"ba", b"aba", b"bab", b"abab", b"bbbb", "é".encode()])
WORDS = ["", "a", "ababab", "babbbb", "éab", "bbb"]


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def random_texts_by_language(
    rng: Random, n_per_language: int, n_words: int
) -> list[tuple]:
    return [
        (None, random_text(rng, n_words, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    examples = (
        random_texts_by_language(Random(1), 60, 50)
        + [(1, "no language", None), (2, None, "dd"), (3, "tata", "aa")] * 50
    )
    return train_language_model(
        with_conflicting_columns(documents(spark, examples)),
        vocabulary,
        max_per_language=20,
    )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).random((len(TRIE.pieces), 2))
    lattice = Lattice(pa.array(WORDS), TRIE)
    counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(TRIE.pieces))
    for word, count in zip(WORDS, counts):
        segmentations = [
            (piece_ids, probabilities[piece_ids].prod(axis=0))
            for piece_ids in iter_segmentations(word.encode())
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_ids, prob in segmentations:
            np.add.at(expected_counts, piece_ids, count * prob[0] / likelihoods[-1][0])
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, :1]), counts
    ) == pytest.approx(expected_counts)


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == list(SYLLABLES) and np.exp(model.log_probabilities).sum(
        axis=0
    ) == pytest.approx(1)
    held_out_df = documents(spark, random_texts_by_language(Random(2), 40, 8))
    predictions = collect_sorted(
        identify_languages(held_out_df, model), "lang", "lang_pred", "score"
    )
    assert all(
        lang == predicted and 0.9 < score <= 1 for lang, predicted, score in predictions
    )


def test_handles_edge_case_and_long_texts(spark, model):
    rng = Random(3)
    bilingual_text = f"{random_text(rng, 10_000, SYLLABLES['aa'])} {random_text(rng, 30_000, SYLLABLES['bb'])}"
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = \u0301 \U0001f600",
        "TANE, riso!",
        "TANE, riso!",
        bilingual_text,
        "даве" * 5000,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    _, languages, scores = zip(
        *collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert (
        languages == (*["und"] * 4, "aa", "aa", "bb", "cc")
        and scores[:4] == (0,) * 4
        and min(scores[4:]) > 0.9
    )


def test_ties_resolve_to_alphabetically_first_language(spark, vocabulary):
    docs_df = documents(spark, [(1, "same", "yy"), (2, "same", "xx")])
    model = train_language_model(docs_df, vocabulary, iterations=1)
    assert (
        collect_sorted(identify_languages(docs_df, model), "lang_pred", "score")
        == [("xx", 0.5)] * 2
    )


def test_handles_empty_training_and_inference_input(spark, vocabulary, model):
    empty_model = train_language_model(documents(spark, []), vocabulary)
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).collect() == []
