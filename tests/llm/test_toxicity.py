"""Test toxicity scoring: index results against brute force, and held-out accuracy. The insults are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.block_max import BlockMaxIndex, SparseRows
from starload.llm.terms import TermCounter
from starload.llm.toxicity import train_toxicity_model, score_toxicity
from starload.operators.rows import create_small_dataframe
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def sparse(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        np.nonzero(matrix)[1], matrix[matrix > 0], (matrix > 0).sum(axis=1)
    )


def random_unit_vectors(seed: int, n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    matrix = rng.random((n_rows, 60)) * (rng.random((n_rows, 60)) < 0.03)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def labels(spark, rows: list[tuple]):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def random_post(rng: Random, toxic: bool) -> str:
    insults = [
        rng.choice(["Grumph", "snarf", "wozzle"]) + random_text(rng, 1)
        for _ in range(3 * toxic)
    ]
    return " ".join([random_text(rng, rng.randint(20, 200)), *insults])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [random_post(rng, doc_id % 5 == 0) for doc_id in range(300)] + [
        "harmless greetings snarf"
    ] * 100
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(400)
    ]
    label_rows += [(0, 0), (1, None), (None, 1), (999, 1)]
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        labels(spark, label_rows),
    )


def test_index_returns_top_k_scores_and_prunes_most_blocks(monkeypatch):
    examples = random_unit_vectors(1, 2000)
    queries = random_unit_vectors(2, 200)
    index = BlockMaxIndex(sparse(examples), 60, n_keys=55, block_size=16)
    block_reads = []
    score_blocks = index._block_scores
    monkeypatch.setattr(
        index,
        "_block_scores",
        lambda rows, blocks: block_reads.append(len(blocks))
        or score_blocks(rows, blocks),
    )
    nearest, scores = index.nearest(sparse(queries), 7)
    brute_force_scores = (
        queries @ examples.T * (queries[:, :55] @ examples[:, :55].T > 0)
    )
    assert (
        scores == pytest.approx(-np.sort(-brute_force_scores)[:, :7])
        and ((nearest >= 0) == (scores > 0)).all()
    )
    assert np.take_along_axis(brute_force_scores, nearest, 1)[
        nearest >= 0
    ] == pytest.approx(scores[nearest >= 0])
    assert sum(block_reads) < len(queries) * len(examples) / 16 / 4


def test_term_counter_counts_words_and_prefixes():
    term_counts = TermCounter()(pa.array(["Horses, horses!", "ox-cart 12", ""]))
    assert term_counts.lengths.tolist() == [
        4,
        3,
        0,
    ] and term_counts.weights.tolist() == [2, 2, 2, 2, 1, 1, 1]


def test_classifies_held_out_texts_and_returns_nearest_neighbours(spark, model):
    rng = Random(2)
    rows = [(doc_id, random_post(rng, doc_id < 30)) for doc_id in range(100)]
    for row in score_toxicity(documents(spark, rows), model).collect():
        if row.doc_id < 30:
            cosines = [neighbour.cosine for neighbour in row.neighbours]
            assert (
                row.score > 0.9
                and len(cosines) == model.k
                and cosines == sorted(cosines, reverse=True)
            )
            assert all(
                neighbour.toxic and neighbour.doc_id % 5 == 0
                for neighbour in row.neighbours
            )
        else:
            assert row.score < 0.05


def test_handles_edge_case_long_and_duplicate_texts(spark, model):
    long_toxic_text = f"{random_text(Random(3), 50_000)} snarfba grumphko wozzlemi"
    texts = [long_toxic_text, long_toxic_text, "harmless greetings", *EDGE_CASE_TEXTS]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    first, second, *others = (
        score for _, score in collect_sorted(scored_df, "doc_id", "score")
    )
    assert first == second > 0.9 and len(set(others)) == 1 and 0 < others[0] < 0.05
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 2 / 3)]
)
def test_score_is_constant_for_empty_or_single_class_training_data(spark, known, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, known))
    )
    assert (
        collect_sorted(scored_df, "score", "neighbours")
        == [(pytest.approx(score), [])] * 2
    )
