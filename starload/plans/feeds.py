"""Definitions of the expense and inventory feeds. All feed-specific load configuration is declared here."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.expenses import kept_expenses, transaction_day
from starload.plans.inventory import deduplicate_stock_counts
from starload.sources.sheets import EXPENSE_SHEET, INVENTORY_SHEET, SheetLayout
from starload.sources.tables import LINEAGE_COLUMNS, LINEAGE_SCHEMA
from starload.warehouse.schema import (
    EXPENSE_FACTS,
    EXPENSE_TYPES,
    INVENTORY_FACTS,
    PRODUCTS,
    Dimension,
    Table,
)


@dataclass(frozen=True)
class Feed:
    """A workbook type and the star schema tables it populates."""

    layout: SheetLayout
    rows_table: str
    """Name of the input table of already decoded rows."""
    dimension: Dimension
    facts: Table
    measure: str
    entries: Callable[[DataFrame], DataFrame]
    """Transforms raw rows into facts with natural keys, ``LINEAGE_COLUMNS`` and ``n_copies``."""

    @property
    def name(self) -> str:
        return self.layout.feed

    @property
    def file_rows(self) -> Table:
        """The table of raw rows from loaded files, retained because branches overwrite their source files."""
        data_columns = [
            *self.layout.columns.values(),
            *(() if self.layout.closed else ["extra_cells"]),
        ]
        schema = ", ".join(
            [LINEAGE_SCHEMA, *(f"{name} string" for name in data_columns)]
        )
        return Table(f"{self.name}_file_rows", schema, day_column="run_date")

    def count_entries(self, entries: DataFrame) -> DataFrame:
        """Count valid, duplicate and kept rows and distinct members and dates per run, and collect the ``dates``."""
        return entries.groupBy("run_date").agg(
            F.sum("n_copies").alias("rows_valid"),
            F.sum(F.col("n_copies") - 1).alias("duplicates_removed"),
            F.count("*").alias("rows_kept"),
            F.count_distinct(*self.dimension.keys).alias("n_members"),
            F.count_distinct("date_id").alias("n_dates"),
            # Unlike collect_set, this reuses the count's distinct aggregation and avoids shuffling a set per member.
            F.expr("collect_list(DISTINCT date_id)").alias("dates"),
        )


def _prepare_expense_entries(raw: DataFrame) -> DataFrame:
    amount = F.col("payment").alias("amount_spent")
    return kept_expenses(raw).select(
        *LINEAGE_COLUMNS, transaction_day(), "expense_name", amount, "n_copies"
    )


def _prepare_inventory_entries(raw: DataFrame) -> DataFrame:
    # Inventory sheets have no date, so use the run date as the snapshot date.
    return deduplicate_stock_counts(raw).withColumn("date_id", F.col("run_date"))


EXPENSES = Feed(
    EXPENSE_SHEET,
    "expense_rows",
    EXPENSE_TYPES,
    EXPENSE_FACTS,
    "amount_spent",
    _prepare_expense_entries,
)
INVENTORY = Feed(
    INVENTORY_SHEET,
    "inventory_rows",
    PRODUCTS,
    INVENTORY_FACTS,
    "stock_level",
    _prepare_inventory_entries,
)
FEEDS = {feed.name: feed for feed in (EXPENSES, INVENTORY)}
