"""Merge a load's members and dates into the dimension tables.

Merges are insert-only, and surrogate keys never change once assigned. This makes them
idempotent, so a failed load can safely be retried.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dedup import count_by_day, get_first_occurrences
from starload.operators.dimensions import (
    with_calendar_attributes,
    lookup_surrogate_keys,
)
from starload.operators.joins import lookup, estimate_total_bytes
from starload.operators.ordering import number_rows
from starload.operators.rows import union_by_name
from starload.plans.expenses import transaction_day, get_valid_expenses
from starload.plans.feeds import EXPENSES, INVENTORY, Feed
from starload.plans.inventory import get_valid_stock_counts
from starload.scratch import materialize_with_metrics
from starload.sources.tables import SOURCE_ORDER, expense_rows, inventory_rows
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import open_warehouse
from starload.warehouse.schema import CALENDAR, STAGED_DATES, Dimension, Table
from starload.warehouse.stored import bootstrap_from_stored_tables

MERGE_LOG = Table(
    "merge_log",
    "logged_at timestamp, feed string, table_name string, n_staged bigint, n_inserted bigint",
)


@dataclass(frozen=True)
class MergeResult:
    """The staged rows and insert counts of a merge."""

    table: Table
    staged: DataFrame
    """The staged rows. ``is_new`` flags those that were inserted."""
    n_staged: int
    inserted: Counter[date]
    """Inserted row counts, keyed by the run date on which the rows first appeared."""

    @property
    def n_inserted(self) -> int:
        return self.inserted.total()


@dataclass(frozen=True)
class MemberMergeResult(MergeResult):
    """The result of merging into a dimension with surrogate keys. Every staged member includes its key."""

    dimension: Dimension
    staged_bytes: int
    highest_id_before: int

    def attach_ids(self, df: DataFrame) -> DataFrame:
        """Add surrogate keys to the merged rows. Joins only the staged members, not the whole dimension."""
        key_lookup = self.staged.select(
            self.dimension.id_column, *self.dimension.keys, self.dimension.member_hash()
        )
        return lookup(
            df, key_lookup, self.dimension.keys, table_bytes=self.staged_bytes
        )


def merge_members(
    warehouse: Warehouse, dimension: Dimension, df: DataFrame
) -> MemberMergeResult:
    """Stage the distinct members of cleaned rows, and insert new ones with surrogate keys above the current maximum."""
    id_column = dimension.id_column
    natural_keys = dimension.keys
    existing = warehouse.read(dimension.table)
    n_staged, max_id = warehouse.together(
        lambda: warehouse.replace(
            dimension.staging, get_first_occurrences(df, natural_keys, SOURCE_ORDER)
        ),
        lambda: existing.agg(F.max(id_column)).first()[0] or 0,
    )
    staged = lookup_surrogate_keys(
        warehouse.read(dimension.staging), existing, natural_keys, id_column
    )
    staged, metrics = materialize_with_metrics(
        staged.withColumn("is_new", F.isnull(id_column)),
        n_bytes=estimate_total_bytes(staged),
        n_new=F.count_if("is_new"),
    )
    inserted_by_run = Counter()
    if metrics["n_new"]:
        new_members = number_rows(
            staged.filter("is_new"), SOURCE_ORDER, id_column, start=max_id + 1
        )
        _, inserted_by_run = warehouse.together(
            lambda: warehouse.append_exactly(dimension.table, new_members),
            lambda: count_by_day(new_members, "run_date"),
        )
        staged = staged.filter("NOT is_new").unionByName(new_members)
    return MemberMergeResult(
        dimension.table,
        staged,
        n_staged,
        inserted_by_run,
        dimension,
        metrics["n_bytes"],
        max_id,
    )


def merge_calendar(warehouse: Warehouse, df: DataFrame) -> MergeResult:
    """Stage the ``date_id`` values of cleaned rows, and insert those missing from the date dimension."""
    dates = df.groupBy("date_id").agg(F.min("run_date").alias("run_date"))
    n_staged = warehouse.replace(STAGED_DATES, with_calendar_attributes(dates))
    existing = (
        warehouse.read(CALENDAR)
        .select("date_id", F.lit(False).alias("is_new"))
        .distinct()
    )
    # Materialize now, because the insert changes which dates are new and the other feed reuses the staging table.
    staged, metrics = materialize_with_metrics(
        warehouse.read(STAGED_DATES)
        .join(existing, "date_id", "left")
        .fillna({"is_new": True}),
        first_runs=F.collect_list(F.when(F.col("is_new"), F.col("run_date"))),
    )
    inserted_by_run = Counter(metrics["first_runs"])
    if inserted_by_run:
        warehouse.append(CALENDAR, staged.filter("is_new"))
    return MergeResult(CALENDAR, staged, n_staged, inserted_by_run)


def merge_expense_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new expense types and return the full dimension.

    Existing rows are unchanged, even those with duplicate or missing names, because facts reference them.
    Names are matched exactly, and ``is_new`` flags the rows inserted by this merge.
    """
    warehouse = bootstrap_from_stored_tables(
        open_warehouse(spark, output_dir), data_dir, EXPENSES.dimension.table
    )
    return _merge_and_read_dimension(
        warehouse, EXPENSES, get_valid_expenses(expense_rows(spark, data_dir))
    )


def merge_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new products and return the full dimension.

    A price change inserts a new product instead of updating the existing one, so earlier snapshots keep
    their valuation. ``is_new`` flags the rows inserted by this merge.
    """
    warehouse = bootstrap_from_stored_tables(
        open_warehouse(spark, output_dir), data_dir, INVENTORY.dimension.table
    )
    return _merge_and_read_dimension(
        warehouse, INVENTORY, get_valid_stock_counts(inventory_rows(spark, data_dir))
    )


def merge_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing dates from expenses and then inventory, and return the full date dimension.

    ``added_by`` is ``stored`` or the feed that inserted the date. Existing rows are unchanged.
    """
    warehouse = bootstrap_from_stored_tables(
        open_warehouse(spark, output_dir), data_dir, CALENDAR
    )
    rows_by_feed = {
        EXPENSES.name: get_valid_expenses(expense_rows(spark, data_dir)).select(
            "run_date", transaction_day()
        ),
        INVENTORY.name: get_valid_stock_counts(
            inventory_rows(spark, data_dir)
        ).withColumn("date_id", F.col("run_date")),
    }
    merges = {feed: merge_calendar(warehouse, df) for feed, df in rows_by_feed.items()}
    _log_merges(warehouse, merges)
    inserted_dates = union_by_name(
        merge.staged.filter("is_new").select("date_id", F.lit(feed).alias("added_by"))
        for feed, merge in merges.items()
    )
    return (
        warehouse.read(CALENDAR)
        .join(inserted_dates, "date_id", "left")
        .fillna({"added_by": "stored"})
    )


def _merge_and_read_dimension(
    warehouse: Warehouse, feed: Feed, df: DataFrame
) -> DataFrame:
    merge = merge_members(warehouse, feed.dimension, df)
    _log_merges(warehouse, {feed.name: merge})
    return warehouse.read(merge.table).withColumn(
        "is_new", F.col(feed.dimension.id_column) > merge.highest_id_before
    )


def _log_merges(warehouse: Warehouse, merges: dict[str, MergeResult]) -> None:
    log_rows = [
        (feed, merge.table.name, merge.n_staged, merge.n_inserted)
        for feed, merge in merges.items()
    ]
    warehouse.log(MERGE_LOG, log_rows)
