"""Incrementally maintained tables. Updates are idempotent: reapplying a load has no effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import month_start, in_dates
from starload.functions.text import fingerprint
from starload.operators.dedup import collect_distinct_days, keep_first
from starload.plans.expenses import get_expense_dedup_keys, get_valid_expenses
from starload.plans.feeds import EXPENSES, INVENTORY
from starload.plans.merging import merge_members
from starload.scratch import spooled
from starload.sources.tables import SOURCE_ORDER, expense_rows, inventory_rows
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import ParquetWarehouse, open_warehouse
from starload.warehouse.schema import EXPENSE_FACTS, INVENTORY_FACTS, PRODUCTS, Table
from starload.warehouse.stored import bootstrap_from_stored_tables, read_stored

LEDGER = Table(
    "expense_ledger",
    "fingerprint binary, file_id bigint, row_no bigint, run_date date, branch_id bigint, "
    "expense_name string, transaction_ts timestamp_ntz, payment double",
)
# Additional runs in which a ledger expense appeared.
LEDGER_DUPLICATES = Table("expense_ledger_repeats", "fingerprint binary, run_date date")
CURRENT_STOCK = Table(
    "current_stock",
    "branch_id bigint, product_id bigint, as_of_date date, stock_level bigint",
)
MONTHLY_SPEND = Table(
    "monthly_spend",
    "branch_id bigint, month_start date, n_facts bigint, total_spent double, spent_before double, change_kind string",
)


def append_to_ledger(warehouse: ParquetWarehouse, raw: DataFrame) -> int:
    """Append expenses that are not yet in the ledger, and return the number inserted.

    Branches leave old rows in their workbooks, so the fact table stores an expense once per run
    it appears in. The ledger stores it once, keyed by a fingerprint of its branch and data columns.
    """
    valid_df = get_valid_expenses(raw)
    fingerprinted = LEDGER.conform(
        valid_df.withColumn(
            "fingerprint", fingerprint(*get_expense_dedup_keys(valid_df))
        )
    )
    # collect_set records each run once, regardless of how many duplicates an expense has.
    expenses = keep_first(
        fingerprinted, ["fingerprint"], SOURCE_ORDER, runs=F.collect_set("run_date")
    )
    existing = warehouse.read(LEDGER).select(
        "fingerprint", F.col("run_date").alias("entered_on")
    )
    with spooled(expenses.join(existing, "fingerprint", "left")) as joined:
        n_new = warehouse.append(LEDGER, joined.filter(F.isnull("entered_on")))
        other_runs = F.array_remove("runs", F.coalesce("entered_on", "run_date"))
        duplicates = joined.select(
            "fingerprint", F.explode(other_runs).alias("run_date")
        )
        warehouse.append(
            LEDGER_DUPLICATES,
            duplicates.join(
                warehouse.read(LEDGER_DUPLICATES), duplicates.columns, "left_anti"
            ),
        )
    return n_new


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the first occurrence of each expense, with ``n_runs`` counting the runs it appeared in."""
    run_counts = (
        warehouse.read(LEDGER_DUPLICATES)
        .groupBy("fingerprint")
        .agg((F.count("*") + 1).alias("n_runs"))
    )
    return (
        warehouse.read(LEDGER)
        .join(run_counts, "fingerprint", "left")
        .drop("fingerprint")
        .fillna({"n_runs": 1})
    )


def upsert_stock_facts(warehouse: ParquetWarehouse, facts: DataFrame) -> None:
    """Upsert facts into the current stock table, keeping the latest date and breaking ties by highest stock level."""
    updates = CURRENT_STOCK.conform(facts.withColumnRenamed("date_id", "as_of_date"))
    latest = (
        updates.union(warehouse.read(CURRENT_STOCK))
        .groupBy("product_id", "branch_id")
        .agg(F.max(F.struct("as_of_date", "stock_level")).alias("latest"))
    )
    warehouse.replace(
        CURRENT_STOCK, latest.select("branch_id", "product_id", "latest.*")
    )


def upsert_snapshots(warehouse: ParquetWarehouse, raw: DataFrame) -> None:
    """Clean raw inventory rows, insert new products, and upsert the stock counts."""
    with spooled(INVENTORY.entries(raw)) as entries:
        product_merge = merge_members(warehouse, PRODUCTS, entries)
        upsert_stock_facts(warehouse, product_merge.attach_ids(entries))


def initialize_monthly_spend(warehouse: ParquetWarehouse, facts: DataFrame) -> None:
    """Aggregate existing facts into the baseline monthly summary that later loads update."""
    total_spent = F.sum("amount_spent")
    summary = facts.groupBy("branch_id", month_start("date_id")).agg(
        F.count("*").alias("n_facts"),
        total_spent.alias("total_spent"),
        total_spent.alias("spent_before"),
    )
    warehouse.replace(
        MONTHLY_SPEND, summary.withColumn("change_kind", F.lit("unchanged"))
    )


def add_to_monthly_spend(
    warehouse: ParquetWarehouse, facts: DataFrame, load_id: str
) -> bool:
    """Add a load's expense facts to the monthly summary, unless the load was already applied.

    Only the new facts and the summary are read. Each row also records how it differs from the baseline
    summary.
    """
    if warehouse.has_load(MONTHLY_SPEND, load_id):
        return False
    existing = warehouse.read(MONTHLY_SPEND)
    updates = facts.select(
        "branch_id",
        month_start("date_id"),
        F.lit(1).alias("n_facts"),
        F.col("amount_spent").alias("total_spent"),
    )
    in_baseline = F.count("spent_before") > 0
    has_changed = F.bool_or(~F.col("change_kind").eqNullSafe("unchanged"))
    summary = (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy("branch_id", "month_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_facts", "total_spent", "spent_before")
            ),
            F.when(~in_baseline, "inserted")
            .when(has_changed, "restated")
            .otherwise("unchanged")
            .alias("change_kind"),
        )
    )
    warehouse.replace(MONTHLY_SPEND, summary, load_id=load_id)
    return True


def add_runs_to_monthly_spend(warehouse: ParquetWarehouse, raw: DataFrame) -> None:
    """Clean raw expenses from runs not yet applied, and add them to the summary. The load ID lists the run dates."""
    applied_runs = {
        run for load_id in warehouse.load_ids(MONTHLY_SPEND) for run in load_id.split()
    }
    if pending_runs := [
        run
        for run in collect_distinct_days(raw, "run_date")
        if str(run) not in applied_runs
    ]:
        entries = EXPENSES.entries(raw.filter(in_dates("run_date", pending_runs)))
        add_to_monthly_spend(
            warehouse, entries, load_id=" ".join(map(str, pending_runs))
        )


def load_new_expenses_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or append to the deduplicated expense ledger, and return it.

    One row per distinct expense, taken from its first occurrence. ``n_runs`` is the number of runs it
    appeared in, which is how many times a regular load would have counted it.
    """
    warehouse = open_warehouse(spark, output_dir)
    append_to_ledger(warehouse, expense_rows(spark, data_dir))
    return read_ledger(warehouse)


def upsert_current_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the latest stock counts from existing facts and new snapshots.

    One row per branch and product. A product that is no longer listed keeps its last count, and an older
    snapshot never overwrites a newer one. If the merge fails, readers still see the previous table version.
    """
    warehouse = bootstrap_from_stored_tables(
        open_warehouse(spark, output_dir), data_dir, PRODUCTS.table
    )
    if not warehouse.exists(CURRENT_STOCK):
        upsert_stock_facts(warehouse, read_stored(spark, data_dir, INVENTORY_FACTS))
    upsert_snapshots(warehouse, inventory_rows(spark, data_dir))
    return warehouse.read(CURRENT_STOCK)


def refresh_monthly_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly summary of existing facts with new expenses, including late-arriving ones.

    One row per branch and transaction month. ``change_kind`` and ``spent_before`` show which
    figures, possibly already reported, have changed since the summary was initialized.
    """
    warehouse = open_warehouse(spark, output_dir)
    if not warehouse.exists(MONTHLY_SPEND):
        initialize_monthly_spend(warehouse, read_stored(spark, data_dir, EXPENSE_FACTS))
    add_runs_to_monthly_spend(warehouse, expense_rows(spark, data_dir))
    return warehouse.read(MONTHLY_SPEND)
