"""Test the LLM jobs and corpus pipeline on sample tables and synthetic edge cases."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from starload.llm import jobs
from starload.llm.__main__ import main
from starload.operators.rows import create_small_dataframe
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    shingles,
    with_conflicting_columns,
    words,
)


def read(path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read(f"{data_dir}/{table}.parquet")}


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_doc_id(medium_dir, "documents", "lang")
    predictions = jobs.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) > 0.98 * len(is_correct)


def test_toxicity_f1_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_doc_id(medium_dir, "labels", "toxic")
    predictions = jobs.document_toxicity(spark, medium_dir).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )
    assert not {row.nearest_id for row in predictions} & {
        row.doc_id for row in predictions if row.held_out
    }


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, tmp_path):
    segments = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    input_rows = read(f"{medium_dir}/documents.parquet")
    lang_filtered, non_toxic, deduped, mixed = (
        read(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    ids = [
        {row["doc_id"] for row in rows}
        for rows in (input_rows, lang_filtered, non_toxic, deduped, mixed)
    ]
    assert ids[0] >= ids[1] > ids[2] > ids[3] >= ids[4] and list(mixed[0]) == list(
        input_rows[0]
    )

    outcomes = Counter(
        (toxic, doc_id in ids[2])
        for doc_id, toxic in read_column_by_doc_id(
            medium_dir, "labels", "toxic"
        ).items()
    )
    assert (
        outcomes[0, False] < 0.02 * outcomes[0, True]
        and outcomes[1, False] > outcomes[1, True]
    )
    shingle_sets = [shingles(row["text"]) for row in deduped]
    assert all(
        a.isdisjoint(b) or 4 * len(a & b) < 3 * len(a | b)
        for a, b in combinations(shingle_sets, 2)
    )
    n_words = [
        sum(len(words(row["text"])) for row in rows) for rows in (deduped, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=10)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row["doc_id"] for row in mixed)
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    def patch_stages(**conditions: str) -> None:
        def make_filter_stage(condition: str):
            return lambda spark, docs, sf_dir: docs.filter(condition)

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_filter_stage(expr)) for name, expr in conditions.items()],
        )

    failing_condition = "raise_error('made-up failure') IS NULL"
    patch_stages(short="n_chars < 2000", english=failing_condition)
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))

    patch_stages(short=failing_condition, english="lang = 'en'")
    with pytest.raises(FileExistsError, match="already exists"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    corpus_pipeline.main(["--data", small_dir, "--output", str(tmp_path), "--resume"])

    patch_stages(short=failing_condition, english=failing_condition)
    input_rows = read(f"{small_dir}/documents.parquet")
    expected = sorted(
        (row["doc_id"],)
        for row in input_rows
        if row["n_chars"] < 2000 and row["lang"] == "en"
    )
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, small_dir, str(tmp_path), resume=True), "doc_id"
        )
        == expected
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "english",
        "english-2",
        "short",
    ]


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("chat_windows", "conversations", "conv_id"),
        ("document_fingerprints", "documents", "doc_id"),
    ],
)
def test_cli_writes_results_for_every_input_key(
    spark, small_dir, tmp_path, job, table, key
):
    main([job, "--data", small_dir, "--result", str(tmp_path / "result")])
    assert {row[key] for row in read(tmp_path / "result")} == {
        row[key] for row in read(f"{small_dir}/{table}.parquet")
    }


@pytest.mark.parametrize("n_texts", [40, 0], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, n_texts):
    texts = [*EDGE_CASE_TEXTS, *(random_text(Random(seed), 60) for seed in range(30))][
        :n_texts
    ]
    rows = [
        (n, text, "aa" if n % 3 else None, "web" if n % 2 else None)
        for n, text in enumerate(texts)
    ]
    if rows:
        rows += [rows[-1], (None, random_text(Random(99), 30_000))]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    label_rows = [(doc_id, None if doc_id % 2 else 0) for doc_id in range(n_texts)]
    create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    }
    non_alpha_ids = {
        n for n, text in enumerate(texts) if not any(map(str.isalpha, text or ""))
    }
    assert packed_ids == {row[0] for row in rows} - non_alpha_ids - {
        EDGE_CASE_TEXTS.index("same text") + 1
    }
