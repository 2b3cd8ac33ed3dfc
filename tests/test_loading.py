"""Tests for incremental warehouse loads, dimension merges and idempotent reruns, using synthetic data."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from tempfile import mkdtemp

import pytest
from starload.plans.incremental import (
    CURRENT_STOCK,
    MONTHLY_SPEND,
    add_to_monthly_spend,
    append_to_ledger,
    load_new_expenses_only,
    upsert_snapshots,
    read_ledger,
    refresh_monthly_spend,
    initialize_monthly_spend,
    upsert_current_stock,
)
from starload.plans.merging import (
    MERGE_LOG,
    merge_dates,
    merge_expense_types,
    merge_products,
)
from starload.warehouse.schema import EXPENSE_FACTS
from tests.comparing import collect_sorted
from tests.samples import RUN, RUNS, sheet, table, write_tables

FIRST_WEEK = sheet(
    [
        ("water", "2024-02-20", "1"),
        ("rent", "2024-02-26", "2"),
        ("RENT", "2024-02-26", "2"),
    ],
    9,
    RUNS[0],
)
SECOND_WEEK = sheet(
    [("rent", "2024-02-26", "3"), ("fuel", "2024-03-01", "4"), ("fuel", None, "5")],
    1,
    RUNS[1],
)


def make_expenses_df(spark, rows: list[tuple]):
    return table(spark, "expense_rows", rows)


def read_amounts(warehouse) -> list[float]:
    return [
        amount
        for (amount,) in collect_sorted(warehouse.read(EXPENSE_FACTS), "amount_spent")
    ]


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (merge_expense_types, [("expense", "dim_expense_type", 3, 2)]),
        (merge_products, [("inventory", "dim_product", 2, 1)]),
        (merge_dates, [("expense", "dim_time", 3, 2), ("inventory", "dim_time", 2, 1)]),
    ],
)
def test_merge_logs_staged_and_inserted_counts(spark, warehouse, tmp_path, job, lines):
    data_dir = write_tables(
        tmp_path,
        expense_rows=FIRST_WEEK + SECOND_WEEK,
        inventory_rows=sheet([("Soap", "10", "1"), ("Soap", "11", "1")])
        + sheet([("Soap", "11", "2")], 2, RUNS[1]),
        stored_expense_types=[(4, "Rent"), (5, "FUEL")],
        stored_products=[(1, "Soap", 10.0)],
        stored_dates=[(date(2024, 3, 1), 2024, 3, 1, "Friday")],
    )
    job(spark, data_dir, warehouse.root.path)
    assert collect_sorted(warehouse.read(MERGE_LOG).drop("logged_at")) == lines


def test_ledger_deduplicates_expenses_across_loads(spark, warehouse):
    overlapping_rows = sheet(
        [("Rent ", "2/26/2024", "2.0"), ("rent", "2024-02-26", "2", "other note")],
        2,
        RUNS[1],
    )
    insert_counts = [
        append_to_ledger(warehouse, make_expenses_df(spark, rows))
        for rows in (FIRST_WEEK, overlapping_rows, FIRST_WEEK + overlapping_rows)
    ]
    assert insert_counts == [2, 1, 0]
    assert collect_sorted(read_ledger(warehouse), "file_id", "row_no", "n_runs") == [
        (2, 3, 1),
        (9, 2, 1),
        (9, 3, 2),
    ]


def test_stale_or_duplicate_snapshot_does_not_overwrite_current_stock(spark, warehouse):
    old = sheet([("Soap", "10", "9"), ("Mop", "8", "2")])
    new = sheet([("Soap", "10", "0")], 2, RUNS[1])
    for rows in (new, old, new):
        upsert_snapshots(warehouse, table(spark, "inventory_rows", rows))
    assert collect_sorted(warehouse.read(CURRENT_STOCK)) == [
        (1, 1, RUNS[1], 0),
        (1, 2, RUN, 2),
    ]


def test_add_to_monthly_spend_is_idempotent(spark, warehouse):
    stored_facts = [(RUN, branch, 1, 9.0) for branch in (1, 2, 3)]
    initialize_monthly_spend(
        warehouse, table(spark, "stored_expense_facts", stored_facts)
    )
    loads = {
        "a": [(RUN, branch, 1, 2.0) for branch in (1, 2, 4)],
        "b": [(RUN, branch, 1, 5.0) for branch in (1, 4)],
    }
    applied = [
        add_to_monthly_spend(
            warehouse, table(spark, "stored_expense_facts", loads[load_id]), load_id
        )
        for load_id in "aba"
    ]
    assert applied == [True, True, False]
    assert collect_sorted(warehouse.read(MONTHLY_SPEND).drop("month_start")) == [
        (1, 3, 16.0, 9.0, "restated"),
        (2, 2, 11.0, 9.0, "restated"),
        (3, 1, 9.0, 9.0, "unchanged"),
        (4, 2, 7.0, None, "inserted"),
    ]


def test_monthly_spend_is_unchanged_without_new_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_expense_facts=[(RUN, 1, 1, 5.0)])
    assert collect_sorted(refresh_monthly_spend(spark, data_dir)) == [
        (1, date(2024, 2, 1), 1, 5.0, 5.0, "unchanged")
    ]
