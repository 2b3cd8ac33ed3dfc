"""Predict a type for expenses that a load would otherwise drop because their type is missing.

The model is a decision list (Yarowsky 1994). Each feature, such as a word in ``particulars``,
maps to its most frequent type, and a row is classified by its highest-confidence feature.
There is one rule per feature, so prediction is a single lookup however many types typos create.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import in_dates
from starload.functions.numbers import sum_where, to_number
from starload.operators.dedup import collect_distinct_days
from starload.operators.joins import lookup
from starload.plans.expenses import normalize_text
from starload.scratch import materialize_with_metrics
from starload.session import task_count
from starload.sources.tables import POSITION_COLUMNS, expense_rows

# Pseudocount of misclassifications added to each feature, to avoid overconfidence in rare features.
_CONFIDENCE_SMOOTHING = 2
# Selecting each row's best feature requires a sort, so limit each task to about this many features.
_FEATURES_PER_TASK = 500_000
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def classify_expenses(raw: DataFrame, held_out_runs: int = 4) -> DataFrame:
    """Predict the type of unlabelled rows, and of the latest runs' labelled rows as a holdout set.

    Rows with null ``particulars`` are excluded. ``confidence`` is the smoothed training accuracy
    of the selected rule.
    """
    is_held_out = in_dates(
        "run_date", collect_distinct_days(raw, "run_date")[::-1][:held_out_runs]
    )
    is_training = F.isnotnull("actual_type") & ~is_held_out
    featurized, metrics = materialize_with_metrics(
        normalize_text(raw.dropna(subset=["particulars"]))
        .withColumn("actual_type", F.nullif("expense_name", F.lit("")))
        .withColumn(
            "words",
            F.regexp_extract_all(F.lower("particulars"), F.lit(_WORD_PATTERN), 0),
        )
        .select(
            *POSITION_COLUMNS,
            "actual_type",
            is_training.alias("training"),
            _hashed_features().alias("clues"),
        ),
        n_clues=sum_where(~F.col("training"), F.size("clues")),
    )
    n_partitions = max(
        task_count(raw.sparkSession), metrics["n_clues"] // _FEATURES_PER_TASK + 1
    )
    features = featurized.select(
        *POSITION_COLUMNS, "actual_type", "training", F.explode("clues").alias("clue")
    )
    rules = (
        features.filter("training")
        .groupBy("clue", "actual_type")
        .count()
        .groupBy("clue")
        .agg(
            (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
            F.max(F.struct("count", "actual_type"))["actual_type"].alias(
                "predicted_type"
            ),
        )
    )
    return (
        lookup(features.filter("NOT training"), rules, ["clue"])
        # Avoid skew: the latest runs are in a few files, whose tasks would otherwise sort nearly all features.
        .repartition(n_partitions, *POSITION_COLUMNS)
        .groupBy(*POSITION_COLUMNS, "actual_type")
        .agg(F.max(F.struct("confidence", "predicted_type")).alias("best"))
        .select(
            *POSITION_COLUMNS, "actual_type", "best.predicted_type", "best.confidence"
        )
    )


def predict_expense_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled expenses and predict a type for the unlabelled ones.

    Labelled rows from the four latest runs are held out and returned with both ``actual_type`` and
    the prediction, so accuracy can be evaluated from the output.
    """
    return classify_expenses(expense_rows(spark, data_dir))


def _hashed_features() -> Column:
    """Return the hashes of a row's unigrams, bigrams and log-scale payment bucket.

    Every row also gets an empty-string feature, whose rule falls back to the most common type.
    """
    words = F.col("words")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat_ws(" ", left, right),
    )
    payment_bucket = F.concat(
        F.lit("#"), F.floor(2 * F.log2(to_number(F.col("payment"))))
    )
    features = F.concat(words, bigrams, F.array(payment_bucket, F.lit("")))
    return F.array_distinct(F.transform(features, lambda feature: F.xxhash64(feature)))
