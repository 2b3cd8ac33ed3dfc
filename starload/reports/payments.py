"""Audit reports on cleaned expenses: spend by clerk, reporting delays and payment anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.numbers import sum_where
from starload.operators.joins import lookup
from starload.operators.ordering import lower_median, with_previous_row
from starload.plans.expenses import (
    get_expense_dedup_keys,
    kept_expenses,
    transaction_day,
    get_valid_expenses,
)
from starload.scratch import materialize
from starload.sources.tables import POSITION_COLUMNS, SOURCE_ORDER, expense_rows

_PAYMENT_KEY = ("branch_id", "expense_name", "payment")


def compute_reporting_delays(expenses: DataFrame) -> DataFrame:
    """Summarize, per branch, the days between each transaction and the first run that contains it.

    ``expenses`` may contain duplicates. An exact median is cheap because whole-day delays have low cardinality.
    """
    first_arrivals = expenses.groupBy(*get_expense_dedup_keys(expenses)).agg(
        F.min("run_date").alias("arrived")
    )
    delay = F.col("delay")
    return (
        first_arrivals.withColumn("delay", F.datediff("arrived", transaction_day()))
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("n_expenses"),
            F.count_if(delay < 0).alias("n_future"),
            F.count_if(delay.between(0, 7)).alias("n_within_week"),
            F.count_if(delay.between(8, 31)).alias("n_within_month"),
            F.count_if(delay > 31).alias("n_older"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)")
            .cast("int")
            .alias("median_delay"),
            sum_where(delay > 7, F.col("payment")).alias("late_amount"),
        )
    )


def sum_payments_by_clerk(expenses: DataFrame) -> DataFrame:
    """Aggregate payments by branch and clerk; expenses with a null clerk form their own group."""
    clerk_totals = materialize(
        expenses.groupBy("branch_id", "transacted_by").agg(
            F.count("*").alias("n_expenses"),
            F.sum("payment").alias("total_spent"),
            F.max("payment").alias("largest_payment"),
            F.count_if(F.isnull("receipt")).alias("n_without_receipt"),
        )
    )
    branch_totals = clerk_totals.groupBy("branch_id").agg(
        F.sum("total_spent").alias("branch_spent")
    )
    branch_share = (F.col("total_spent") / F.col("branch_spent")).alias("branch_share")
    return lookup(clerk_totals, branch_totals, ["branch_id"]).select(
        *clerk_totals.columns, branch_share
    )


def find_payment_outliers(
    expenses: DataFrame, factor: float = 10.0, min_payments: int = 20
) -> DataFrame:
    """Find payments above ``factor`` times their type's exact median, for types with at least ``min_payments`` rows."""
    payments = materialize(expenses.select(*POSITION_COLUMNS, *_PAYMENT_KEY))
    medians = lower_median(payments, ["expense_name"], "payment").filter(
        F.col("n_values") >= min_payments
    )
    payment = F.col("payment")
    median = F.col("median")
    return (
        lookup(payments, medians, ["expense_name"], "inner")
        .filter(payment > factor * median)
        .select(
            *payments.columns,
            median.alias("median_payment"),
            (payment / median).alias("times_median"),
        )
    )


def find_repeated_payments(expenses: DataFrame, within_days: int = 3) -> DataFrame:
    """Find expenses at most ``within_days`` calendar days after one with the same branch, type and amount."""
    order_by = ["transaction_ts", *SOURCE_ORDER]
    payment_pairs = with_previous_row(
        expenses.select(*_PAYMENT_KEY, *order_by), _PAYMENT_KEY, order_by, "earlier"
    )
    gap_days = F.datediff(
        transaction_day(), F.col("earlier.transaction_ts").cast("date")
    )
    return payment_pairs.filter(gap_days <= within_days).select(
        *POSITION_COLUMNS,
        *_PAYMENT_KEY,
        *(F.col("earlier")[name].alias(f"earlier_{name}") for name in POSITION_COLUMNS),
        gap_days.alias("gap_days"),
        (F.col("earlier.run_date") == F.col("run_date")).alias("same_run"),
    )


def sample_expenses_by_branch(
    expenses: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of each branch's expenses, deterministic for a given input and seed.

    Rows are ranked by a hash of their source position. Spark applies the limit in each task before
    the shuffle, so only a few rows are shuffled even for a large branch.
    """
    payments = materialize(expenses.select(*POSITION_COLUMNS, *_PAYMENT_KEY))
    sample_window = Window.partitionBy("branch_id").orderBy(
        F.xxhash64(*POSITION_COLUMNS, F.lit(seed)), *POSITION_COLUMNS
    )
    sampled_payments = payments.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).filter(F.col("draw_no") <= sample_size)
    population_sizes = payments.groupBy("branch_id").agg(
        F.count("*").alias("population")
    )
    sample = sampled_payments.join(population_sizes, "branch_id")
    return sample.select(
        "branch_id",
        "draw_no",
        "population",
        *POSITION_COLUMNS,
        "expense_name",
        "payment",
    )


def late_expense_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expense reporting delays per branch to help decide when a month can be closed.

    Each expense is counted once, in the first run that contains it. Delays are bucketed as future-dated
    (negative), 0-7 days, 8-31 days or older. ``late_amount`` totals the payments reported after more than 7 days.
    """
    return compute_reporting_delays(get_valid_expenses(expense_rows(spark, data_dir)))


def spend_by_clerk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each clerk's spend and number of payments without a receipt.

    Returns one row per branch and clerk; shares sum to 1 within each branch.
    """
    return sum_payments_by_clerk(kept_expenses(expense_rows(spark, data_dir)))


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually large payments that may be missing a decimal point.

    Returns one row per cleaned expense above ten times the median of its type, for types with at least
    20 payments. The lower median is used for even counts.
    """
    return find_payment_outliers(kept_expenses(expense_rows(spark, data_dir)))


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payments that remain after exact deduplication.

    Returns one row per expense dated at most three days after the previous one with the same branch, type
    and amount. If ``same_run`` is false, it may just be a stale row left in the workbook.
    """
    return find_repeated_payments(kept_expenses(expense_rows(spark, data_dir)))


def expense_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 expenses per branch for auditors to check against receipts.

    Branches with fewer expenses are included in full. ``population`` is the branch's total expense
    count, for extrapolating findings.
    """
    return sample_expenses_by_branch(kept_expenses(expense_rows(spark, data_dir)))
