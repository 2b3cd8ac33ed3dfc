"""Test bottom-k sketch estimates against exact shingle sets."""

from __future__ import annotations

from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from starload.llm import fingerprints
from starload.llm.fingerprints import (
    bottom_k_sketch,
    merge_sketches,
    merge_sketches_by_key,
    with_fingerprint,
)
from starload.operators.rows import create_small_dataframe
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    shingles,
    with_conflicting_columns,
)


def estimate_overlap_metrics(spark, pairs: list[tuple]) -> list[tuple]:
    pairs_df = create_small_dataframe(spark, pairs, "first string, second string")
    sketches_df = with_fingerprint(
        with_fingerprint(pairs_df, "first", "first"), "second", "second"
    )
    first, second = F.col("first"), F.col("second")
    similarity_cols = fingerprints.estimate_jaccard(
        first, second
    ), fingerprints.estimate_containment(first, second)
    return sketches_df.select(
        *similarity_cols, fingerprints.estimate_distinct_shingles(first)
    ).collect()


def compute_exact_overlap_metrics(first: str, second: str) -> tuple:
    left, right = shingles(first), shingles(second)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def random_overlapping_texts(rng: Random, n_words: int) -> tuple[str, str]:
    shared_suffix = random_text(rng, n_words)
    return tuple(
        f"{random_text(rng, rng.randint(0, n_words))} {shared_suffix}" for _ in range(2)
    )


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        random_overlapping_texts(Random(n_words), n_words) for n_words in range(1, 60)
    ] + [("A b", "a  B"), ("a b", "b a")]
    assert estimate_overlap_metrics(spark, pairs) == [
        pytest.approx(compute_exact_overlap_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_unbiased_for_long_texts(spark):
    pairs = [random_overlapping_texts(Random(seed), 1500) for seed in range(40)] + [
        random_overlapping_texts(Random(0), 60_000)
    ]
    estimates = estimate_overlap_metrics(spark, pairs)
    exact_metrics = [compute_exact_overlap_metrics(*pair) for pair in pairs]
    errors = [
        (est[0] - exact[0], est[1] - exact[1], est[2] / exact[2] - 1)
        for est, exact in zip(estimates, exact_metrics)
    ]
    for metric_errors, std_error in zip(zip(*errors), (0.045, 0.05, 0.09)):
        assert (
            abs(mean(metric_errors)) < std_error / 2
            and max(map(abs, metric_errors)) < 4 * std_error
        )


def test_null_and_blank_texts_are_treated_as_identical(spark):
    assert estimate_overlap_metrics(
        spark, [(None, " "), ("", "word"), ("word", None)]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = random_text(Random(1), 1004).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ] * 2 + [(None, None)]
    full, first_half, second_half = (
        bottom_k_sketch(F.lit(" ".join(span)))
        for span in (words, words[:504], words[500:])
    )
    expected, merged = (
        spark.range(1).select(full, merge_sketches(first_half, second_half)).first()
    )
    assert len(expected) == fingerprints.SKETCH_SIZE and merged == expected
    assert collect_sorted(
        merge_sketches_by_key(with_fingerprint(documents(spark, chunks)), ["doc_id"])
    ) == [(None, []), (1, expected)]


def test_sketches_round_trip_through_hex_for_edge_case_and_duplicate_rows(spark):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS)] * 2
    sketches_df = with_fingerprint(with_conflicting_columns(documents(spark, rows)))
    round_trip_col = fingerprints.from_hex(fingerprints.to_hex(F.col("sketch")))
    actual = sketches_df.select("text", "sketch", round_trip_col).collect()
    assert all(
        sketch == decoded and len(sketch) == len(shingles(text))
        for text, sketch, decoded in actual
    )
    assert actual[: len(rows) // 2] == actual[len(rows) // 2 :] and not uses_python_udf(
        sketches_df
    )
    assert with_fingerprint(documents(spark, [])).collect() == []
