"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every piece. A text's likelihood is marginalized over all segmentations
rather than relying on a single one. Training uses expectation-maximization (EM), with the E-step running on the
executors. Scoring needs no shuffle, and the model's size is the number of pieces times the number of languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.columns import hash_to_unit_interval
from starload.llm.lattice import Lattice, PieceTrie
from starload.llm.tasks import (
    map_texts,
    prepare_session,
    text_or_empty,
    text_batch_slices,
)
from starload.llm.vocabularies import read_pieces
from starload.llm.words import WordCache, normalize_letters, split_words, word_array
from starload.operators.joins import lookup
from starload.scratch import materialize_with_metrics
from starload.session import task_count

UNDETERMINED = "und"

# Probability mass spread uniformly over the vocabulary, so that unseen pieces have nonzero probability.
_SMOOTHING = 0.001
_MAX_LATTICE_CELLS = 1 << 17
_MAX_CACHE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct with the full text's most likely language, ``lang_pred``, and its ``score`` from 0 to 1.

        The score is the language's posterior under a uniform prior. Words aren't independent, so the
        log-likelihoods are first divided by the square root of the word count.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return map_texts(
            spark,
            text,
            lambda: broadcast_model.value.predictor(),
            "lang_pred string, score double",
        )

    def predictor(self) -> Callable[[pa.StringArray], pa.StructArray]:
        n_columns = len(self.languages) + 1
        evidence_cache = WordCache(self._word_evidence, _MAX_CACHE_CELLS // n_columns)

        def predict_batch(texts: pa.StringArray) -> pa.StructArray:
            words = split_words(texts)
            evidence = (
                evidence_cache(words.distinct)
                .flatten()
                .to_numpy()
                .reshape(-1, n_columns)
            )
            n_words, *log_likelihoods = (
                np.bincount(words.rows, column[words.codes], len(texts))
                for column in evidence.T
            )
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.languages:
                has_words = n_words > 0
                logits = np.array(log_likelihoods)[:, has_words] / np.sqrt(
                    n_words[has_words]
                )
                labels[has_words] = np.array(self.languages, object)[
                    logits.argmax(axis=0)
                ]
                scores[has_words] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
            )

        return predict_batch

    def _word_evidence(self, words: pa.StringArray) -> pa.FixedSizeListArray:
        """Return one vector per word: a has-letter flag followed by its log-likelihood in each language."""
        encoded_words = _normalize_words(words).dictionary_encode()
        distinct_words = encoded_words.dictionary
        evidence = np.zeros((len(distinct_words), len(self.languages) + 1))
        evidence[:, 0] = pc.match_substring_regex(distinct_words, r"\pL").to_numpy(
            zero_copy_only=False
        )
        for rows in text_batch_slices(
            distinct_words, _MAX_LATTICE_CELLS // evidence.shape[1]
        ):
            evidence[rows, 1:] = Lattice(
                distinct_words[rows], self.trie
            ).log_likelihoods(self.log_probabilities)
        return pa.FixedSizeListArray.from_arrays(
            evidence[encoded_words.indices.to_numpy()].ravel(), evidence.shape[1]
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed only from each row's full ``text``.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Duplicate rows are kept, and empty input yields empty output.
    Other columns pass through; existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = model.predict(documents.sparkSession)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def train_language_model(
    examples: DataFrame,
    vocabulary_path: str,
    max_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``max_per_language`` rows per language by text hash.

    Rows with a null language or no words contribute nothing. The vocabulary is read from a rank file and stays fixed.
    """
    spark = examples.sparkSession
    prepare_session(spark)
    words = _sample_per_language(examples, max_per_language).select(
        "lang", F.explode(word_array(F.col("text"))).alias("word")
    )
    word_counts = words.groupBy("lang", "word").count().repartition(task_count(spark))
    word_counts, metrics = materialize_with_metrics(
        word_counts, languages=F.collect_set("lang")
    )
    languages = sorted(metrics["languages"])
    trie = PieceTrie(read_pieces(vocabulary_path))
    model = LanguageModel(
        languages,
        trie,
        _smoothed_log_probabilities(np.ones((len(trie.pieces), len(languages)))),
    )
    for _ in range(iterations if languages else 0):
        model = LanguageModel(
            languages,
            trie,
            _smoothed_log_probabilities(_expected_counts(word_counts, model)),
        )
    return model


def _sample_per_language(examples: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language.

    Each language is first downsampled to about twice the limit, so a common language can't overload a task.
    """
    labeled = examples.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty("text").alias("text")
    )
    rates = labeled.groupBy("lang").agg((2 * limit / F.count("*")).alias("rate"))
    sample_key = hash_to_unit_interval(F.xxhash64("text"))
    downsampled = (
        lookup(labeled, rates, ["lang"])
        .filter(sample_key < F.col("rate"))
        .select("lang", "text")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return downsampled.withColumn("place", row_number).filter(F.col("place") <= limit)


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        expected = np.zeros_like(local_model.log_probabilities)
        for batch in batches:
            for lang_index, language in enumerate(local_model.languages):
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                words = _normalize_words(lang_batch["word"].cast(pa.string()))
                counts = lang_batch["count"].to_numpy()
                for rows in text_batch_slices(words, _MAX_LATTICE_CELLS):
                    lattice = Lattice(words[rows], local_model.trie)
                    expected[:, lang_index] += lattice.expected_counts(
                        local_model.log_probabilities[:, [lang_index]], counts[rows]
                    )
        nonzero_cells = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": nonzero_cells, "expected": expected.flat[nonzero_cells]}
        )

    partial_sums = word_counts.mapInArrow(
        compute_partial_counts, "cell bigint, expected double"
    )
    sums = (
        partial_sums.groupBy("cell").agg(F.sum("expected").alias("expected")).toArrow()
    )
    broadcast_model.unpersist()
    totals = np.zeros_like(model.log_probabilities)
    totals.flat[sums["cell"].to_numpy()] = sums["expected"].to_numpy()
    return totals


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / len(counts))


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Reduce each word to its letters and prepend a space, the vocabulary's word-start marker.

    Words without letters become empty strings.
    """
    letters = normalize_letters(words)
    return pc.if_else(
        pc.equal(letters, ""), letters, pc.binary_join_element_wise("", letters, " ")
    )
