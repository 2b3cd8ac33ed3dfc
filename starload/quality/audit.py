"""Audit and reconciliation of the rows, payments and stock that cleaning keeps and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import zero_if_null, sum_where
from starload.operators.dedup import keep_first
from starload.operators.rows import union_by_name
from starload.plans.expenses import get_expense_dedup_keys, validate_expenses
from starload.plans.feeds import FEEDS, Feed
from starload.plans.inventory import STOCK_COUNT_KEY, get_valid_stock_counts
from starload.sources.tables import (
    POSITION_COLUMNS,
    expense_rows,
    inventory_rows,
    read_sheet_rows,
)
from starload.warehouse.parquet import open_warehouse
from starload.warehouse.schema import Table

RUN_AUDIT = Table(
    "run_audit",
    "feed string, run_date date, n_files bigint, rows_extracted bigint, rows_valid bigint, "
    "duplicates_removed bigint, rows_kept bigint, n_members bigint, n_dates bigint",
)


def count_rows_by_stage(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per run."""
    extracted = raw.groupBy("run_date").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count("*").alias("rows_extracted"),
    )
    counts = extracted.join(
        feed.count_entries(feed.entries(raw)).drop("dates"), "run_date", "left"
    ).fillna(0)
    return counts.select(F.lit(feed.name).alias("feed"), "*")


def reconcile_payments(raw: DataFrame) -> DataFrame:
    """Break down source payments into loaded, duplicate, invalid and refund amounts, per run and branch."""
    validated = validate_expenses(raw)
    is_valid = F.col("valid")
    payment = F.col("payment")
    # Valid rows are grouped by deduplication key; a branch's invalid rows share a single null-key group.
    expenses = validated.groupBy(
        "run_date",
        "branch_id",
        F.when(is_valid, F.struct(*get_expense_dedup_keys(validated))),
    ).agg(
        F.max(F.when(is_valid, payment)).alias("loaded"),
        F.count("*").alias("n_copies"),
        sum_where(~is_valid & (payment > 0), payment).alias("invalid"),
        sum_where(payment < 0, -payment).alias("refund"),
        F.count_if(payment.isNull() & F.isnotnull("raw_cells.payment")).alias(
            "n_unreadable"
        ),
    )
    loaded_amount = zero_if_null(F.sum("loaded"))
    duplicate_amount = zero_if_null(F.sum(F.col("loaded") * (F.col("n_copies") - 1)))
    return expenses.groupBy("run_date", "branch_id").agg(
        (loaded_amount + duplicate_amount + F.sum("invalid")).alias("sheet_amount"),
        loaded_amount.alias("loaded_amount"),
        duplicate_amount.alias("duplicate_amount"),
        F.sum("invalid").alias("invalid_amount"),
        F.sum("refund").alias("refund_amount"),
        F.sum("n_unreadable").alias("n_unreadable"),
    )


def find_conflicting_counts(raw: DataFrame) -> DataFrame:
    """Return the products with conflicting stock counts within a branch and run."""
    deduplicated = keep_first(
        get_valid_stock_counts(raw),
        STOCK_COUNT_KEY,
        POSITION_COLUMNS,
        n_rows=F.count("*"),
        lowest_level=F.min("stock_level"),
        highest_level=F.max("stock_level"),
        all_units=F.sum(F.col("stock_level").cast("decimal(20,0)")),
    )
    return deduplicated.filter("lowest_level < highest_level").select(
        *STOCK_COUNT_KEY,
        "n_rows",
        F.col("stock_level").alias("kept_level"),
        "lowest_level",
        "highest_level",
        (F.col("all_units") - F.col("stock_level"))
        .try_cast("bigint")
        .alias("discarded_units"),
    )


def run_audit_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the row counts after each cleaning stage, without running a load.

    Returns one row per feed and run. A sudden drop between two stages indicates that the sheets have changed.
    """
    counts = (
        count_rows_by_stage(feed, read_sheet_rows(spark, data_dir, feed.rows_table))
        for feed in FEEDS.values()
    )
    return open_warehouse(spark, output_dir).save(RUN_AUDIT, union_by_name(counts))


def reconcile_expense_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the payment totals in the source sheets with the amounts that a load writes.

    Returns one row per run and branch. ``sheet_amount``, the total of all positive payments, is the sum
    of the loaded, duplicate and invalid amounts. Refunds and unparseable payments are never loaded and
    are reported separately.
    """
    return reconcile_payments(expense_rows(spark, data_dir))


def inventory_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products with conflicting stock counts within a branch and run.

    A load keeps the first count, so stock may be understated if the rows represent separate shelves.
    ``discarded_units`` is the sum of all counts except the first.
    """
    return find_conflicting_counts(inventory_rows(spark, data_dir))
