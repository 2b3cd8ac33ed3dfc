"""Streaming jobs for raw expense rows and expense facts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.text import fingerprint
from starload.operators.dedup import keep_first
from starload.plans.expenses import (
    get_expense_dedup_keys,
    validate_expenses,
    transaction_day,
    get_valid_expenses,
)
from starload.plans.feeds import EXPENSES
from starload.plans.loading import store_dimensions
from starload.scratch import materialize_with_metrics
from starload.sources.tables import POSITION_COLUMNS, LINEAGE_COLUMNS
from starload.streaming.batches import IncrementalAggregateTable, start_foreach_batch
from starload.warehouse.parquet import ParquetWarehouse
from starload.warehouse.schema import EXPENSE_FACTS, Table

# The fact table plus a fingerprint column for deduplicating across batches. Other readers ignore the column.
FINGERPRINTED_FACTS = replace(
    EXPENSE_FACTS, columns=f"{EXPENSE_FACTS.columns}, fingerprint binary"
)

_REJECT_REASONS_BY_METRIC = {
    "n_missing": ["missing_field"],
    "n_bad_date": ["bad_date"],
    "n_bad_payment": ["bad_payment", "not_positive"],
}
# A branch's run triggers an alert once it has at least this many rows and more than one in five is rejected.
_ALERT_MIN_ROWS = 10
_ALERT_RATE_DENOMINATOR = 5


def _aggregate_spend(rows: DataFrame) -> DataFrame:
    return rows.groupBy("branch_id", "date_id").agg(
        F.sum("n_facts").alias("n_facts"),
        F.sum("total_spent").alias("total_spent"),
        F.max("largest_amount").alias("largest_amount"),
    )


def _aggregate_rejects(rows: DataFrame) -> DataFrame:
    n_rows = F.col("n_rows")
    n_rejected = sum(map(F.col, _REJECT_REASONS_BY_METRIC))
    sums = [F.sum(name).alias(name) for name in ("n_rows", *_REJECT_REASONS_BY_METRIC)]
    counts = rows.groupBy("run_date", "branch_id").agg(*sums)
    should_alert = (n_rows >= _ALERT_MIN_ROWS) & (
        n_rejected * _ALERT_RATE_DENOMINATOR > n_rows
    )
    return counts.withColumns(
        {"reject_rate": n_rejected / n_rows, "alert": should_alert}
    )


DAILY_SPEND = IncrementalAggregateTable(
    Table(
        "daily_spend",
        "branch_id bigint, date_id date, n_facts bigint, total_spent double, largest_amount double",
    ),
    _aggregate_spend,
)
REJECT_RATES = IncrementalAggregateTable(
    Table(
        "reject_rates",
        "run_date date, branch_id bigint, n_rows bigint, n_missing bigint, n_bad_date bigint, n_bad_payment bigint, "
        "reject_rate double, alert boolean",
    ),
    _aggregate_rejects,
)


def start_expense_load(
    raw: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of raw expense rows into the star schema, deduplicating within each run."""
    return start_foreach_batch(
        raw, checkpoint, partial(load_expense_batch, warehouse), every
    )


def start_daily_spend(
    facts: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``daily_spend`` from a stream of expense facts, however late they arrive."""
    return start_foreach_batch(
        facts, checkpoint, partial(add_daily_spend, warehouse), every
    )


def start_reject_rates(
    raw: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``reject_rates``, flagging branches whose reject rate in a run exceeds the alert threshold."""
    return start_foreach_batch(raw, checkpoint, partial(add_rejects, warehouse), every)


def load_expense_batch(
    warehouse: ParquetWarehouse, raw: DataFrame, load_id: str
) -> None:
    """Insert a batch's new expense types and dates, then append the expenses not already stored for their run."""
    if warehouse.has_load(FINGERPRINTED_FACTS, load_id):
        return
    valid_df = get_valid_expenses(raw)
    fingerprint_col = fingerprint("run_date", *get_expense_dedup_keys(valid_df)).alias(
        "fingerprint"
    )
    amount = F.col("payment").alias("amount_spent")
    fingerprinted = valid_df.select(
        fingerprint_col, *LINEAGE_COLUMNS, transaction_day(), "expense_name", amount
    )
    expenses, metrics = materialize_with_metrics(
        keep_first(fingerprinted, ["fingerprint"], POSITION_COLUMNS),
        runs=F.collect_set("run_date"),
    )
    if run_dates := metrics["runs"]:
        expense_types, _ = store_dimensions(warehouse, EXPENSES, expenses)
        existing_facts = warehouse.read(FINGERPRINTED_FACTS, run_dates)
        new_facts = expense_types.attach_ids(expenses).join(
            existing_facts, "fingerprint", "left_anti"
        )
        warehouse.write_days(
            FINGERPRINTED_FACTS, new_facts, run_dates, replace=False, load_id=load_id
        )


def add_daily_spend(
    warehouse: ParquetWarehouse, facts: DataFrame, load_id: str
) -> None:
    """Add a batch's facts to each branch's daily spend totals."""
    amount = F.col("amount_spent")
    rows = facts.withColumns(
        {"n_facts": F.lit(1), "total_spent": amount, "largest_amount": amount}
    )
    DAILY_SPEND.add(warehouse, rows, load_id)


def add_rejects(warehouse: ParquetWarehouse, raw: DataFrame, load_id: str) -> None:
    """Add a batch's non-blank rows to the row and reject counts for each run and branch."""
    reason = F.coalesce("reason", F.lit("valid"))
    reject_flags = {
        name: reason.isin(reasons).cast("int")
        for name, reasons in _REJECT_REASONS_BY_METRIC.items()
    }
    rows = (
        validate_expenses(raw)
        .filter(reason != "blank")
        .withColumns({"n_rows": F.lit(1), **reject_flags})
    )
    REJECT_RATES.add(warehouse, rows, load_id)
