"""Test embedding deduplication against an all-pairs comparison, and the accuracy of binary code estimates."""

from __future__ import annotations

import numpy as np
import pytest

from starload.llm import binary_codes
from starload.llm.embedding_dedup import deduplicate_embeddings
from starload.operators.rows import create_small_dataframe
from tests.comparing import collect_sorted
from tests.llm.samples import find_components, with_conflicting_columns


def embeddings(spark, rows: list[tuple], element_type: str = "float"):
    return create_small_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    )


def random_vector_at_cosine(
    rng: np.random.Generator, unit_vector: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_cosine_estimates_are_unbiased_with_expected_standard_error():
    rng = np.random.default_rng(0)
    unit_vector = np.eye(64)[0]
    pair = np.array([unit_vector, random_vector_at_cosine(rng, unit_vector, 0.9)])
    z_scores = []
    for seed in range(600):
        rotated = binary_codes.rotate(pair, seed)
        codes, factors = binary_codes.encode(rotated[:1])
        estimate = binary_codes.cosine_estimators(codes, factors) @ rotated[1]
        z_scores.append(
            (estimate - 0.9) / binary_codes.standard_errors(factors, 64, 0.9)
        )
    assert abs(np.mean(z_scores)) < 0.15 and 0.9 < np.std(z_scores) < 1.1


@pytest.mark.parametrize(
    "cell_rows", [2048, 16], ids=["one cell", "many cells and tiles"]
)
def test_neighbor_counts_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    vectors = list(binary_codes.l2_normalize(rng.standard_normal((150, 48))))
    vectors += [
        random_vector_at_cosine(rng, vectors[i], cosine)
        for i in range(40)
        for cosine in (0.9799, 0.9801)
    ]
    vectors += (
        [3 * random_vector_at_cosine(rng, vectors[50], 0.99) for _ in range(200)]
        + [vectors[50]] * 40
        + [vectors[60]] * 3
    )
    for _ in range(30):
        vectors.append(random_vector_at_cosine(rng, vectors[-1], 0.985))
    matrix = np.array(vectors, np.float32)[rng.permutation(len(vectors))]
    labels = (np.arange(len(matrix)) % 7 == 0).astype(int)

    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = find_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(normalized))
    ]
    df = embeddings(
        spark, list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    )
    assert collect_sorted(deduplicate_embeddings(df, cell_rows=cell_rows)) == expected


def test_invalid_or_incomparable_rows_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    singletons = [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in rows),
    ]
    rows += [
        (None, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
    ]
    actual = collect_sorted(
        deduplicate_embeddings(
            with_conflicting_columns(embeddings(spark, rows, "double"))
        )
    )
    assert actual == [
        *singletons,
        (30, 3, 30, True),
        (31, 3, 30, False),
        *[(32, 3, 30, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(deduplicate_embeddings(embeddings(spark, []))) == []
