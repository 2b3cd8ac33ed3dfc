"""Tests for late, corrected and failed files, and warehouse import and export. All workbooks are synthetic."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from starload.plans.feeds import EXPENSES
from starload.plans.resends import apply_resends, load_late_branch_file
from starload.plans.revisions import withdraw_delisted
from starload.sources.manifest import build_manifest
from starload.sources.tries import failed_file_log
from tests import brute_force
from tests.comparing import sort_rows, collect_sorted
from tests.samples import RUN, RUNS, table
from tests.workbooks import EXPENSE_HEADERS, workbook

CORRUPT_WORKBOOK = b"<html>"


def make_expense_workbook(*amounts: int) -> bytes:
    return workbook(
        [EXPENSE_HEADERS, *(["rent", "2024-02-20", amount] for amount in amounts)]
    )


def facts(warehouse) -> list[tuple]:
    return collect_sorted(warehouse.read(EXPENSES.facts), "branch_id", "amount_spent")


def manifest(spark):
    """Build a manifest with one file for branch 1 and two files for branch 2."""
    return build_manifest(spark, "expense", {"a": 1, "b": 2, "c": 2}, RUN)


def withdraw(warehouse, manifest_filter: str) -> list[tuple]:
    return collect_sorted(
        withdraw_delisted(
            warehouse, EXPENSES, manifest(warehouse.spark).filter(manifest_filter)
        ),
        "file_id",
    )


@contextmanager
def failing_to_write(warehouse, table_name: str):
    original_publish = warehouse._publish

    def publish_or_fail(target_table, *args):
        if target_table.name == table_name:
            raise OSError("disk full")
        original_publish(target_table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "_publish", publish_or_fail)
        yield


def test_out_of_order_resend_leaves_facts_unchanged(spark, warehouse):
    resends = [(1, 1, RUNS[2], 200, make_expense_workbook(2))]
    apply_resends(
        warehouse, EXPENSES, manifest(spark), table(spark, "resent_workbooks", resends)
    )
    resends += [
        (2, 1, RUNS[1], 200, make_expense_workbook(1)),
        (3, 1, RUNS[3], 200, CORRUPT_WORKBOOK),
    ]
    outcome = apply_resends(
        warehouse, EXPENSES, manifest(spark), table(spark, "resent_workbooks", resends)
    )
    assert collect_sorted(outcome.report, "resend_id", "status") == [
        (2, "ok"),
        (3, "unreadable"),
    ]
    assert facts(warehouse) == [(1, 2)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_failed_file_log_records_each_attempt_once(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        log_df = failed_file_log(spark, data_dir, str(tmp_path))
    assert collect_sorted(log_df.dropna(subset="detail").drop("detail")) == sort_rows(
        brute_force.expected_failed_attempts(data_dir)
    )
