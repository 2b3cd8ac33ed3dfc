"""Estimate the probability that a product is out of stock at its branch's next snapshot.

The main feature is stock cover: how many snapshots the stock lasts at the product's average
consumption rate to date. Listings are grouped into a few hundred buckets by cover and stock level,
and each bucket's probability is its stockout rate in the training data. Training is therefore a
single aggregation, with no iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import in_dates
from starload.functions.numbers import zero_if_null
from starload.operators.dedup import collect_distinct_days
from starload.operators.joins import lookup
from starload.reports.stock import get_snapshot_listings, product_history_window
from starload.scratch import materialize_with_metrics
from starload.warehouse.schema import INVENTORY_FACTS
from starload.warehouse.stored import read_stored

# Each bucket's rate is smoothed towards the overall rate, which counts as this many examples.
_PRIOR_WEIGHT = 5


def estimate_stockout_probabilities(
    facts: DataFrame, held_out_dates: int = 4
) -> DataFrame:
    """Score listings whose next snapshot is in the last ``held_out_dates`` dates, training on the rest."""
    history_window = product_history_window()
    stock_level = F.col("stock_level")
    is_training = ~in_dates(
        "next_date", collect_distinct_days(facts, "date_id")[::-1][:held_out_dates]
    )
    # Restocks mask consumption and zero stock cannot decrease, so exclude both from the consumption rate.
    consumption = F.when(
        (F.col("before") > 0) & (F.col("before") >= stock_level),
        F.col("before") - stock_level,
    )
    in_next_snapshot = F.lead("date_id").over(history_window) == F.col("next_date")
    examples = (
        get_snapshot_listings(facts)
        .withColumn("before", F.lag(stock_level).over(history_window))
        .withColumn(
            "out_next",
            F.when(in_next_snapshot, F.lead(stock_level).over(history_window) == 0),
        )
        .withColumn("pace", F.avg(consumption).over(history_window))
        .dropna(subset=["out_next"])
        .select(
            "branch_id",
            "product_id",
            "date_id",
            stock_level,
            "out_next",
            is_training.alias("training"),
            *_stock_feature_buckets(),
        )
    )
    examples, metrics = materialize_with_metrics(
        examples, share=F.avg(F.when(F.col("training"), F.col("out_next").cast("int")))
    )
    bucket_keys = ["cover_band", "level_band"]
    training_buckets = examples.filter("training").groupBy(*bucket_keys)
    bucket_counts = training_buckets.agg(
        F.count("*").alias("n"), F.count_if("out_next").alias("n_out")
    )
    prior = 0.5 if metrics["share"] is None else metrics["share"]
    probability = (zero_if_null("n_out") + _PRIOR_WEIGHT * prior) / (
        zero_if_null("n") + _PRIOR_WEIGHT
    )
    return lookup(examples.filter("NOT training"), bucket_counts, bucket_keys).select(
        "branch_id",
        "product_id",
        "date_id",
        "stock_level",
        "out_next",
        probability.alias("probability"),
    )


def predict_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stockout probabilities for the latest stored snapshots, alongside actual outcomes.

    Returns one row per listing whose product also appears in the branch's next snapshot, provided that
    snapshot falls on one of the four latest dates. Apart from the training examples, predictions use no
    data later than the listing being scored.
    """
    return estimate_stockout_probabilities(
        read_stored(spark, data_dir, INVENTORY_FACTS)
    )


def _stock_feature_buckets() -> tuple[Column, Column]:
    """Bucket cover by quarter snapshot (capped at five snapshots, -1 if undefined) and level by powers of two."""
    cover = F.try_divide("stock_level", "pace")
    cover_band = F.when(
        cover.isNotNull(), F.floor(4 * F.least(cover, F.lit(5.0)))
    ).otherwise(-1)
    return cover_band.alias("cover_band"), F.ceil(
        F.log2(F.col("stock_level") + 1.0)
    ).alias("level_band")
