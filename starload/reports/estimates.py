"""Approximate reports that use fixed-size sketches to avoid large shuffles, with a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import month_start
from starload.operators.similarity import find_similar_sets
from starload.warehouse.schema import EXPENSE_FACTS, INVENTORY_FACTS
from starload.warehouse.stored import read_stored

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_products_in_stock(facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct products in stock per branch and month, per month, and overall.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable, so the facts are scanned only once.
    """
    sketches = (
        facts.filter("stock_level > 0")
        .groupBy("branch_id", month_start("date_id"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("product_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    rollup_df = sketches.rollup("month_start", "branch_id").agg(
        F.sum("n").alias("n_facts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_products"),
    )
    return rollup_df.select("branch_id", "month_start", "n_facts", "approx_products")


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 amounts per expense type."""
    quantiles = F.percentile_approx(
        "amount_spent", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return facts.groupBy("expense_type_id").agg(
        F.count("*").alias("n_facts"),
        F.min("amount_spent").alias("smallest_amount"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("amount_spent").alias("largest_amount"),
    )


def find_similar_assortments(facts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find pairs of branches whose product sets meet the similarity ``threshold``."""
    branch_products = facts.select(
        F.col("branch_id").alias("set_id"), F.col("product_id").alias("item")
    )
    return find_similar_sets(branch_products, threshold).withColumnsRenamed(
        {"set_a": "branch_a", "set_b": "branch_b"}
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products in stock, rolled up from branch to chain level.

    A null ``branch_id`` stands for all branches, and a null ``month_start`` for all months. ``n_facts``
    is exact, and ``approx_products`` is typically within 1%.
    """
    return count_products_in_stock(read_stored(spark, data_dir, INVENTORY_FACTS))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment amounts for each expense type.

    Each percentile is an observed amount, with a rank error of at most 0.05%.
    """
    return estimate_amount_quantiles(read_stored(spark, data_dir, EXPENSE_FACTS))


def similar_branch_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches with similar assortments as candidates for stock transfers and joint orders.

    Returns one row per pair whose all-time product sets have a Jaccard similarity of at least 0.5.
    Reported metrics are exact, but the false negative rate is about 5% at a similarity of 0.5 and
    negligible at 0.6 or above.
    """
    return find_similar_assortments(read_stored(spark, data_dir, INVENTORY_FACTS))
