"""Test the cleaning rules and star schema on synthetic rows that each exercise one rule."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from starload.plans.expenses import kept_expenses, get_valid_expenses
from starload.plans.feeds import EXPENSES, INVENTORY
from starload.plans.inventory import get_valid_stock_counts
from starload.plans.star import build_calendar, build_facts, members_of
from starload.quality.audit import count_rows_by_stage
from starload.quality.quarantine import (
    quarantine_expense_rows,
    quarantine_inventory_rows,
)
from starload.warehouse.schema import EXPENSE_TYPES, PRODUCTS, Table
from tests.comparing import collect_sorted
from tests.samples import RUN, RUNS, sheet, table

EXPENSE_ROWS = sheet(
    [
        (" water/power ", "2024-02-29 09:00:00", "100", " feb ", "o'neil"),
        ("WATER/POWER\t", "2/29/2024 9:00", "100.0", "feb", "O'NEIL"),
        ("water/power", "2024-02-29 15:00:00", "100", "feb", "o'neil"),
        (),
        ("fuel", "2024-02-30 09:00:00", "5"),
        ("fuel", "2024-03-01 09:00:00", "1,200"),
        ("fuel", "2024-03-01 09:00:00", "-5"),
        (None, "2024-03-01 09:00:00", "12"),
        ("rent", "2024-03-01 09:00:00", "1e3"),
        ("Rent", "2024-03-01 09:00:00", "1000"),
        ("  ", "2024-03-02 09:00:00", "0.004"),
    ]
) + sheet([("rent", "2024-03-01 09:00:00", "1000")], file_id=2, branch=2)

INVENTORY_ROWS = sheet(
    [
        ("Soap", "10", "-3"),
        (" Soap ", "10", "2.9"),
        ("Soap", "10.0", "50"),
        ("Soap", "12.5", "abc"),
        ("SOAP", "10", "-0.5"),
        ("Mop", "0", "4"),
        ("Mop", "free", "4"),
        ("Mop", "8", None),
        (),
    ]
) + sheet([("Soap", "10", "7"), ("Bleach", "3", "0")], file_id=2, branch=2)


def test_builds_expense_star_schema(spark):
    raw_df = table(spark, "expense_rows", EXPENSE_ROWS[::-1])
    assert collect_sorted(members_of(EXPENSE_TYPES, get_valid_expenses(raw_df))) == [
        (1, "Water/Power"),
        (2, "Rent"),
        (3, ""),
    ]
    assert collect_sorted(build_facts(EXPENSES, raw_df)) == [
        (date(2024, 2, 29), 1, 1, 100.0),
        (date(2024, 2, 29), 1, 1, 100.0),
        (date(2024, 3, 1), 1, 2, 1000.0),
        (date(2024, 3, 1), 2, 2, 1000.0),
        (date(2024, 3, 2), 1, 3, 0.004),
    ]
    assert collect_sorted(count_rows_by_stage(EXPENSES, raw_df)) == [
        ("expense", RUN, 2, 12, 7, 2, 5, 3, 3)
    ]


def test_builds_inventory_star_schema(spark):
    raw_df = table(spark, "inventory_rows", INVENTORY_ROWS[::-1])
    expected_products = [
        (1, "Soap", 10.0),
        (2, "Soap", 12.5),
        (3, "SOAP", 10.0),
        (4, "Bleach", 3.0),
    ]
    assert (
        collect_sorted(members_of(PRODUCTS, get_valid_stock_counts(raw_df)))
        == expected_products
    )
    expected_facts = [
        (RUN, 1, 1, 2),
        (RUN, 1, 2, 0),
        (RUN, 1, 3, 0),
        (RUN, 2, 1, 7),
        (RUN, 2, 4, 0),
    ]
    assert collect_sorted(build_facts(INVENTORY, raw_df)) == expected_facts
    assert collect_sorted(count_rows_by_stage(INVENTORY, raw_df)) == [
        ("inventory", RUN, 2, 11, 6, 1, 5, 4, 1)
    ]


def test_calendar_contains_only_referenced_dates(spark):
    calendar_df = build_calendar(
        table(spark, "expense_rows", EXPENSE_ROWS),
        table(spark, "inventory_rows", INVENTORY_ROWS),
    )
    assert collect_sorted(calendar_df) == [
        (RUN, 2024, 2, 26, "Monday"),
        (date(2024, 2, 29), 2024, 2, 29, "Thursday"),
        (date(2024, 3, 1), 2024, 3, 1, "Friday"),
        (date(2024, 3, 2), 2024, 3, 2, "Saturday"),
    ]


def test_deduplicates_across_files_but_not_across_runs(spark):
    fuel = [("fuel", "2024-03-01", "5")]
    rows = (
        sheet(fuel, file_id=9)
        + sheet([(), *fuel], file_id=3)
        + sheet(fuel, file_id=1, run=RUNS[1])
    )
    deduped_df = kept_expenses(table(spark, "expense_rows", rows))
    assert collect_sorted(deduped_df, "file_id", "row_no", "n_copies") == [
        (1, 2, 1),
        (3, 3, 2),
    ]


def test_deduplication_allows_missing_optional_columns_and_compares_extra_columns(
    spark,
):
    raw_df = table(spark, "expense_rows", sheet([("fuel", "2024-03-01", "5")] * 3))
    required_only_df = raw_df.drop("particulars", "transacted_by", "receipt")
    assert collect_sorted(kept_expenses(required_only_df), "row_no", "particulars") == [
        (2, None)
    ]
    extra_column_df = required_only_df.withColumn(
        "note", F.when(F.col("row_no") == 4, "")
    )
    assert collect_sorted(kept_expenses(extra_column_df), "row_no", "note") == [
        (2, None),
        (4, ""),
    ]


def test_every_expense_is_accepted_or_quarantined_with_raw_values(spark, warehouse):
    quarantined_df = quarantine_expense_rows(
        warehouse, table(spark, "expense_rows", EXPENSE_ROWS)
    )
    assert collect_sorted(
        quarantined_df, "row_no", "reason", "kept_row_no", "expense_type", "payment"
    ) == [
        (3, "duplicate", 2, "WATER/POWER\t", "100.0"),
        (5, "blank", None, None, None),
        (6, "bad_date", None, "fuel", "5"),
        (7, "bad_payment", None, "fuel", "1,200"),
        (8, "not_positive", None, "fuel", "-5"),
        (9, "missing_field", None, None, "12"),
        (11, "duplicate", 10, "Rent", "1000"),
    ]
    accepted_df = warehouse.read(
        Table("kept_expenses", "file_id bigint, row_no bigint")
    )
    assert collect_sorted(accepted_df) == [(1, 2), (1, 4), (1, 10), (1, 12), (2, 2)]


def test_zeroed_quantities_are_flagged_but_not_dropped(spark, warehouse):
    quarantined_df = quarantine_inventory_rows(
        warehouse, table(spark, "inventory_rows", INVENTORY_ROWS)
    )
    assert collect_sorted(
        quarantined_df, "row_no", "reason", "dropped", "qty_out_stock"
    ) == [
        (2, "negative_stock", True, "-3"),
        (4, "duplicate", True, "50"),
        (5, "quantity_zeroed", False, "abc"),
        (7, "cost_not_positive", True, "4"),
        (8, "bad_cost", True, "4"),
        (9, "missing_field", True, None),
        (10, "blank", True, None),
    ]
    accepted_df = warehouse.read(
        Table("kept_inventory", "file_id bigint, row_no bigint")
    )
    assert collect_sorted(accepted_df) == [(1, 3), (1, 5), (1, 6), (2, 2), (2, 3)]


@pytest.mark.usefixtures("as_if_large")
def test_quarantine_shuffles_full_rows_only_for_duplicates(
    spark, warehouse, bytes_shuffled
):
    # Use random hex product names so that compression doesn't mask the shuffle size.
    rows = [(Random(seed).randbytes(100).hex(), "10", "5") for seed in range(5000)]
    raw_df = table(
        spark, "inventory_rows", sheet(rows, file_id=2) + sheet(rows[:3], file_id=1)
    )
    assert (
        0
        < bytes_shuffled(lambda: quarantine_inventory_rows(warehouse, raw_df))
        < 200 * len(rows) / 4
    )
    quarantined_df = warehouse.read(
        Table(
            "quarantined_inventory", "file_id bigint, reason string, kept_row_no bigint"
        )
    )
    assert collect_sorted(quarantined_df) == [
        (2, "duplicate", row_no) for row_no in (2, 3, 4)
    ]
    accepted_df = warehouse.read(
        Table("kept_inventory", "file_id bigint, n_copies bigint")
    )
    assert collect_sorted(accepted_df.groupBy("file_id", "n_copies").count()) == [
        (1, 2, 3),
        (2, 1, 4997),
    ]
