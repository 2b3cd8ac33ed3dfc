"""Tests for recovering rows dropped during loads, using synthetic malformed cells and headers."""

from __future__ import annotations

import pytest

from starload.quality.recovery import (
    find_formatted_payments,
    recover_misheaded_rows,
    repair_headers,
)
from starload.sources.sheets import EXPENSE_SHEET, LAYOUTS, decode, extract_raw_rows
from starload.sources.tables import LINEAGE_COLUMNS
from tests import brute_force
from tests.comparing import sort_rows, collect_sorted
from tests.samples import fetched, sheet, table
from tests.workbooks import workbook


def test_only_unambiguous_amounts_are_recovered(spark):
    expected = {
        "1,200": 1200.0,
        "$1,234,567.50": 1234567.5,
        "147,75 €": 147.75,
        "5\xa0": 5.0,
        "１２０": 120.0,
    }
    not_recovered = [
        "(260)",
        "-1,200",
        "12,34,56",
        "0,125",
        "1.200,50",
        "12d",
        "$",
        "$1e999",
        "$0",
        "7",
        None,
    ]
    cells = [("fuel", "2024-03-01", payment) for payment in [*expected, *not_recovered]]
    raw_df = table(
        spark,
        "expense_rows",
        sheet([*cells, ("fuel", "soon", "$9"), (None, "2024-03-01", "$9")]),
    )
    assert (
        dict(collect_sorted(find_formatted_payments(raw_df), "payment_text", "payment"))
        == expected
    )


def test_repaired_headers_yield_same_rows_as_valid_headers(spark):
    rows = [
        ["fuel", "2024-03-01", 5, "again", "loose", "R1"],
        [],
        [None, None, 6, "only the repeat"],
    ]
    valid_workbook = workbook(
        [["Type", "TransactionDate", "Payment", "Type", None, "Receipt"], [], [], *rows]
    )
    malformed_workbook = workbook(
        [
            ["Week 9"],
            [],
            ["TYPE", " transactiondate ", "Payment", "type", None, "Receipt"],
            *rows,
        ]
    )
    sheets_df = decode(
        fetched(
            spark,
            "expense",
            valid_workbook,
            malformed_workbook,
            workbook([["Kind"], ["fuel"]]),
        )
    )
    expected = collect_sorted(
        extract_raw_rows(sheets_df, EXPENSE_SHEET)
        .filter("file_id = 0")
        .drop("file_id", "branch_id")
    )
    assert len(expected) == 2
    assert (
        collect_sorted(
            extract_raw_rows(repair_headers(sheets_df), EXPENSE_SHEET).drop(
                "file_id", "branch_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_malformed_header_recovery_equals_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    recovered_df = recover_misheaded_rows(spark, data_dir)
    for layout in LAYOUTS:
        required_headers, expected = [
            header.lower() for header in layout.key_headers
        ], []
        for file in brute_force.listed_files(data_dir):
            if file.feed != layout.feed or set(layout.key_headers) <= set(file.headers):
                continue
            key_positions = None
            for row_no, row in sorted(file.rows.items()):
                first_position_by_text = {
                    text.strip().lower(): col_no
                    for col_no, text in sorted(row.items(), reverse=True)
                }
                if key_positions and (row.keys() & key_positions or not layout.closed):
                    expected.append((*file.tags(row_no), *map(row.get, key_positions)))
                elif not key_positions and set(required_headers) <= set(
                    first_position_by_text
                ):
                    key_positions = [
                        first_position_by_text[header] for header in required_headers
                    ]
        actual = collect_sorted(
            recovered_df.filter(recovered_df.feed == layout.feed),
            *LINEAGE_COLUMNS,
            *layout.key_cells,
        )
        assert actual == sort_rows(expected)
    assert not recovered_df.isEmpty()
