"""Build the star schema directly from raw rows, without a stored warehouse.

Deduplication never drops a dimension member's first valid row, so dimensions are built from the
valid rows to avoid the deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.dimensions import build_dimension, with_calendar_attributes
from starload.operators.joins import lookup
from starload.plans.expenses import transaction_day, get_valid_expenses
from starload.plans.feeds import EXPENSES, INVENTORY, Feed
from starload.plans.inventory import get_valid_stock_counts
from starload.scratch import materialize
from starload.sources.tables import SOURCE_ORDER, expense_rows, inventory_rows
from starload.warehouse.schema import EXPENSE_TYPES, PRODUCTS, Dimension


def members_of(dimension: Dimension, cleaned: DataFrame) -> DataFrame:
    """Return the distinct dimension members in ``cleaned``, with surrogate keys from 1 in source order."""
    return build_dimension(cleaned, dimension.keys, dimension.id_column, SOURCE_ORDER)


def build_calendar(raw_expenses: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Build the date dimension from the valid rows of both feeds. Gaps aren't filled."""
    expense_dates = get_valid_expenses(raw_expenses).select(transaction_day())
    inventory_dates = get_valid_stock_counts(raw_inventory).select("run_date")
    return with_calendar_attributes(expense_dates.union(inventory_dates).distinct())


def build_facts(feed: Feed, raw: DataFrame) -> DataFrame:
    """Build one fact per cleaned row, using the surrogate keys from ``members_of``. Identical facts are retained."""
    entries = materialize(feed.entries(raw).drop("n_copies"))
    facts = lookup(entries, members_of(feed.dimension, entries), feed.dimension.keys)
    return facts.select(
        *(
            name
            for name in feed.facts.schema.names
            if name not in feed.facts.added_columns
        )
    )


def dim_expense_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expense type dimension from scratch, using the valid expense rows.

    Surrogate keys are consecutive from 1, in order of first appearance by run, file and row.
    """
    return members_of(EXPENSE_TYPES, get_valid_expenses(expense_rows(spark, data_dir)))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from scratch, with one row per name and price in the valid rows of all branches.

    Surrogate keys are consecutive from 1, in order of first appearance by run, file and row.
    """
    return members_of(PRODUCTS, get_valid_stock_counts(inventory_rows(spark, data_dir)))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for both feeds from scratch.

    Returns one row per date with a valid expense or a valid stock count. Gaps between dates are not
    filled.
    """
    return build_calendar(
        expense_rows(spark, data_dir), inventory_rows(spark, data_dir)
    )


def fact_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expense fact table, which references ``dim_expense_type``.

    Returns one row per cleaned expense. Time of day, particulars and clerk are dropped, so fact rows
    may be identical.
    """
    return build_facts(EXPENSES, expense_rows(spark, data_dir))


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact table, which references ``dim_product``.

    Returns one row per run, branch and listed product, with the run date as the snapshot date.
    """
    return build_facts(INVENTORY, inventory_rows(spark, data_dir))
