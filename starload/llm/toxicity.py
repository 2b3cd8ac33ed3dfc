"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words, whose signal the full vocabulary would dilute. Vectors therefore hold only the
terms that a likelihood-ratio test associates with toxic examples, plus a word-count term that distinguishes an
isolated use in a long text from frequent use. The nearest examples sharing a discriminative term cast a
similarity-weighted vote, and a logistic curve fitted to the examples' leave-one-out votes converts it to a
probability. The index size is bounded by the example and term limits, so it is broadcast and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.arrays import (
    from_list_array,
    lengths_to_parent_indices,
    to_list_array,
)
from starload.llm.block_max import BlockMaxIndex, SparseRows
from starload.llm.fingerprints import bottom_k_sketch
from starload.llm.tasks import (
    map_texts,
    prepare_session,
    split_record_batches,
    text_or_empty,
)
from starload.llm.terms import TermCounter
from starload.operators.joins import lookup
from starload.scratch import materialize_with_metrics
from starload.session import task_count

_PREDICTION_SCHEMA = "score double, neighbours array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"

# Weight of the prior vote for "clean", which stops a single low-similarity neighbour from deciding the score.
_PRIOR_WEIGHT = 0.25
# Critical value of the G statistic at p = 0.0001.
_G_TEST_CRITICAL_VALUE = 15.14
# Minimum ratio of a term's rate in toxic to clean examples. Lower values would admit words common to all long texts.
_MIN_LIFT = 3


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_toxic: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = -np.inf

    def judge(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column with the full text's ``score`` and the ``neighbours`` that voted, nearest first."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return map_texts(
            spark, text, lambda: broadcast_model.value.scorer(), _PREDICTION_SCHEMA
        )

    def scorer(self) -> Callable[[pa.StringArray], pa.StructArray]:
        count_terms = TermCounter(self.vocabulary)

        def score_batch(texts: pa.StringArray) -> pa.StructArray:
            vectors = tf_idf(count_terms(texts), self.idf)
            nearest, cosines = self.index.nearest(vectors, self.k)
            scores = _sigmoid(
                self.slope * self.votes(nearest, cosines) + self.intercept
            )
            is_valid = nearest >= 0
            fields = [
                self.example_ids[nearest[is_valid]],
                self.example_toxic[nearest[is_valid]],
                cosines[is_valid],
            ]
            neighbours = to_list_array(
                pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"]),
                is_valid.sum(axis=1),
            )
            return pa.StructArray.from_arrays(
                [scores, neighbours], ["score", "neighbours"]
            )

        return score_batch

    def votes(self, nearest: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the toxic fraction of the vote, weighting each neighbour by its cosine similarity."""
        is_toxic = np.append(self.example_toxic, False)[nearest]
        return (cosines * is_toxic).sum(axis=1) / (cosines.sum(axis=1) + _PRIOR_WEIGHT)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``neighbours`` columns, computed only from each row's full ``text``.

    A text that is null, empty or has no discriminative term gets no neighbours and the score of a zero vote, which
    is 0 if the model had no toxic examples. Ties between neighbours are broken by index order, so identical texts
    get identical scores. Duplicates are preserved and empty input gives empty output. Existing ``score`` and
    ``neighbours`` columns are overwritten; other columns pass through.
    """
    prediction = model.judge(documents.sparkSession)
    return documents.withColumns(
        {name: prediction[name] for name in ("score", "neighbours")}
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1024,
    k: int = 10,
) -> ToxicityModel:
    """Train on up to ``max_examples`` hash-sampled labelled documents, using the top ``max_terms`` terms by G-test.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are ignored, and conflicts resolve to toxic. Exact duplicates
    and most near-duplicates count as one example. Document frequencies are computed over all ``documents``.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    examples = _sample_labelled_documents(documents, labels, max_examples).repartition(
        task_count(spark)
    )
    examples, class_counts = materialize_with_metrics(
        examples, toxic=F.count_if("toxic"), clean=F.count_if(~F.col("toxic"))
    )
    vocabulary = _select_discriminative_terms(
        examples, class_counts["toxic"], class_counts["clean"], max_terms
    )
    counts = _term_counts(spark, vocabulary)
    idf = _compute_idf(
        documents.select(counts["terms"].alias("terms")), len(vocabulary)
    )
    table = examples.select(
        "doc_id",
        "toxic",
        counts["terms"].alias("terms"),
        counts["counts"].alias("counts"),
    )
    table = table.toArrow().sort_by("doc_id")
    vectors = tf_idf(
        SparseRows(
            from_list_array(table["terms"])[0], *from_list_array(table["counts"])
        ),
        idf,
    )
    index = BlockMaxIndex(vectors, len(idf), n_keys=len(vocabulary))
    model = ToxicityModel(
        vocabulary, idf, index, table["doc_id"].to_numpy(), table["toxic"].to_numpy(), k
    )
    return _calibrate(model, vectors) if class_counts["toxic"] else model


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with log-scaled term frequencies."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    rows = lengths_to_parent_indices(counts.lengths)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = lookup(
        documents.select("doc_id", text_or_empty("text").alias("text")),
        sampled_labels,
        ["doc_id"],
        "inner",
    )
    # Near-duplicates usually have the same minimum shingle hash.
    duplicate_groups = texts.groupBy("toxic", bottom_k_sketch(F.col("text"), k=1))
    deduplicated = duplicate_groups.agg(
        F.min(F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), "text")).alias(
            "first"
        )
    )
    return deduplicated.select("first.*", "toxic")


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> np.ndarray:
    """Select the terms most significantly overrepresented in toxic examples, according to the G-test."""
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)

    def count_docs_by_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_terms = TermCounter()
        for batch in split_record_batches(batches):
            term_counts = count_terms(batch["text"])
            is_toxic = np.repeat(
                batch["toxic"].to_numpy(zero_copy_only=False), term_counts.lengths
            )
            keys, counts = np.unique(
                2 * term_counts.terms + is_toxic, return_counts=True
            )
            terms, is_toxic = np.divmod(keys, 2)
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": counts * is_toxic,
                    "clean": counts * (1 - is_toxic),
                }
            )

    doc_counts = examples.mapInArrow(
        count_docs_by_term, "term bigint, toxic bigint, clean bigint"
    )
    doc_counts = doc_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    cells = [(toxic, n_toxic * pooled_rate), (clean, n_clean * pooled_rate)]
    cells += [
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
        (n_clean - clean, n_clean * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    significant = doc_counts.filter(
        (toxic / n_toxic >= _MIN_LIFT * clean / n_clean)
        & (g_statistic >= _G_TEST_CRITICAL_VALUE)
    )
    return np.sort(
        significant.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _term_counts(spark: SparkSession, vocabulary: np.ndarray) -> Column:
    def make_counter() -> Callable[[pa.StringArray], pa.StructArray]:
        count_terms = TermCounter(vocabulary)

        def count_batch(texts: pa.StringArray) -> pa.StructArray:
            terms, counts, lengths = count_terms(texts)
            fields = [to_list_array(terms, lengths), to_list_array(counts, lengths)]
            return pa.StructArray.from_arrays(fields, ["terms", "counts"])

        return count_batch

    return map_texts(
        spark, "text", make_counter, "terms array<bigint>, counts array<bigint>"
    )


def _compute_idf(documents: DataFrame, n_terms: int) -> np.ndarray:
    """Compute smoothed IDF. The word-count term is added to every document, so its frequency is the corpus size."""
    terms = documents.select(
        F.explode(F.array_union("terms", F.array(F.lit(n_terms).cast("bigint")))).alias(
            "term"
        )
    )
    doc_counts = terms.groupBy("term").count().toArrow()
    frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), n_terms + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies))


def _calibrate(model: ToxicityModel, vectors: SparseRows) -> ToxicityModel:
    """Fit Platt scaling to the examples' leave-one-out votes using Newton's method."""
    nearest, cosines = model.index.nearest(vectors, model.k + 1)
    left_out = nearest == np.arange(len(nearest))[:, None]
    left_out[:, -1] |= ~left_out.any(axis=1)
    features = np.column_stack(
        [model.votes(nearest, cosines * ~left_out), np.ones(len(nearest))]
    )
    n_toxic = model.example_toxic.sum()
    n_clean = (~model.example_toxic).sum()
    targets = np.where(
        model.example_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
    )
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (fitted * (1 - fitted))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - fitted))
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
