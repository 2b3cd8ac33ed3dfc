"""Cluster branches into peer groups by expense type mix using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import zero_if_null
from starload.operators.joins import lookup
from starload.operators.ordering import number_rows
from starload.scratch import materialize
from starload.session import run_concurrently
from starload.warehouse.schema import EXPENSE_FACTS
from starload.warehouse.stored import read_stored


def segment_branches(
    facts: DataFrame, n_segments: int = 4, restarts: int = 6
) -> DataFrame:
    """Assign each branch to a segment and compute its distance from the segment's centroid.

    The features are each expense type's share of the branch's facts. A segment's id is its smallest
    branch id. k-means can converge to a poor local optimum, so the lowest-cost restart is used.
    """
    counts = materialize(facts.groupBy("branch_id", "expense_type_id").count())
    feature_indices = number_rows(
        counts.select("expense_type_id").distinct(),
        ["expense_type_id"],
        "axis",
        start=0,
    )
    n_features = feature_indices.count()
    counts_by_feature = F.map_from_entries(F.collect_list(F.struct("axis", "count")))
    profiles = materialize(
        lookup(counts, feature_indices, ["expense_type_id"])
        .groupBy("branch_id")
        .agg(F.sum("count").alias("n_facts"), counts_by_feature.alias("mix"))
        .withColumn(
            "shares",
            F.transform(
                F.sequence(F.lit(0), F.lit(n_features - 1)), _expense_type_share
            ),
        )
        .select("branch_id", "n_facts", "shares")
    )
    if not n_features or n_segments == 1:
        return _with_centroid_distance(profiles.withColumn("prediction", F.lit(0)))
    points = profiles.withColumn("features", array_to_vector("shares"))
    models = run_concurrently(
        facts.sparkSession,
        *(partial(_fit_kmeans, points, n_segments, seed) for seed in range(restarts)),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _with_centroid_distance(best_model.transform(points))


def branch_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branches into four peer groups for like-for-like spend comparison.

    Returns one row per branch. A large ``centre_distance`` indicates an outlier within its segment.
    """
    return segment_branches(read_stored(spark, data_dir, EXPENSE_FACTS))


def _expense_type_share(axis: Column) -> Column:
    return zero_if_null(F.col("mix")[axis]) / F.col("n_facts")


def _fit_kmeans(points: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    # Extra initialization steps find small, distant clusters even when most branches are similar.
    return KMeans(
        k=n_segments, seed=seed, initSteps=n_segments, maxIter=50, tol=1e-6
    ).fit(points)


def _with_centroid_distance(predictions: DataFrame) -> DataFrame:
    """Compute each branch's Euclidean distance from the centroid of its segment's assigned members."""
    centroids = (
        predictions.select(
            "prediction", "branch_id", F.posexplode("shares").alias("axis", "share")
        )
        .groupBy("prediction", "axis")
        .agg(F.avg("share").alias("mean"), F.min("branch_id").alias("segment_id"))
        .groupBy("prediction", "segment_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    squared_diffs = F.zip_with(
        "shares", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return lookup(predictions, centroids, ["prediction"]).select(
        "branch_id", "n_facts", "segment_id", distance.alias("centre_distance")
    )
