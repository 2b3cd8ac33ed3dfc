"""Tests for workbook decoding and source monitoring. All workbooks, including corrupt ones, are synthetic."""

from __future__ import annotations

from itertools import groupby, pairwise

import pytest

from starload.sources.fetch import files_from_store
from starload.sources.landing import empty_run_guard, land_runs
from starload.sources.monitoring import find_misheaded_workbooks, header_drift
from starload.sources.sheets import (
    EXPENSE_SHEET,
    INVENTORY_SHEET,
    decode,
    build_file_report,
    extract_raw_rows,
    read_expense_workbooks,
    read_inventory_workbooks,
    source_report,
    workbook_cells,
)
from starload.sources.xlsx import first_sheet
from tests import brute_force
from tests.comparing import sort_rows, collect_sorted
from tests.samples import RUN, RUNS, fetched, table
from tests.workbooks import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    EXPENSE_HEADERS,
    INVENTORY_HEADERS,
    MONEY,
    WITH_UNIT,
    Cell,
    build_archive,
    make_styled_cell,
    workbook,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (" a\r\n<b> & ", " a\r\n<b> & "),
        (
            Cell(
                't="inlineStr"',
                "<is><r><t>wa</t></r><r><t>ter</t></r><rPh><t>hint</t></rPh></is>",
            ),
            "water",
        ),
        (Cell('t="str"', '<f>"x"</f><v>x</v>'), "x"),
        (Cell("", "<f>1+1</f><v>2</v>"), "2"),
        (Cell("", "<f>1+1</f>"), None),
        (Cell('t="e"', "<v>#DIV/0!</v>"), None),
        (Cell('t="d"', "<v>2024-03-01T09:30:00Z</v>"), "2024-03-01 09:30:00"),
        (Cell('t="d"', "<v>2024-03-01</v>"), "2024-03-01 00:00:00"),
        (Cell('t="d"', "<v>2024-03-01T09:30:00.600</v>"), "2024-03-01 09:30:01"),
        (Cell('t="d"', "<v>2024-02-29T23:59:59.5+02:00</v>"), "2024-03-01 00:00:00"),
        (Cell('t="d"', "<v>09:30:00.499</v>"), "1899-12-30 09:30:00"),
        (Cell('t="d"', "<v>2024-02-30</v>"), None),
        (True, "True"),
        (False, "False"),
        (make_styled_cell("1.2345E+3", MONEY), "1.2345E+3"),
        (make_styled_cell(12, WITH_UNIT), "12"),
        (make_styled_cell(45352, BUILT_IN_DATE), "2024-03-01 00:00:00"),
        (make_styled_cell(45352.39583333333, CUSTOM_DATE), "2024-03-01 09:30:00"),
        (make_styled_cell(45351.9999999, CUSTOM_DATE), "2024-03-01 00:00:00"),
        (make_styled_cell(59, BUILT_IN_DATE), "1900-02-28 00:00:00"),
        (make_styled_cell(61, BUILT_IN_DATE), "1900-03-01 00:00:00"),
        (make_styled_cell(1e12, BUILT_IN_DATE), None),
        ("N/A", None),
        ("", None),
        ("N/a", "N/a"),
        (" NA", " NA"),
    ],
)
def test_parses_cell_types(cell, text):
    assert first_sheet(workbook([[cell]])) == ({1: {1: text}} if text else {})


def test_supports_1904_date_system():
    assert first_sheet(
        workbook([[make_styled_cell(43890.5, CUSTOM_DATE)]], from_1904=True)
    ) == {1: {1: "2024-03-01 12:00:00"}}


@pytest.mark.parametrize("numbered", [True, False])
def test_preserves_cell_positions_in_sparse_sheet(numbered):
    body = workbook([[None, "b"], [], [*[None] * 27, 5]], numbered=numbered)
    assert first_sheet(body) == {1: {2: "b"}, 3: {28: "5"}}


def test_corrupt_files_yield_no_rows_and_do_not_block_valid_files(spark):
    rows = [INVENTORY_HEADERS, ["Soap", 10, 1]]
    corrupt_files = [
        None,
        b"",
        b"<html>",
        workbook(rows)[:400],
        build_archive({"note.txt": "x"}),
    ]
    corrupt_files.append(workbook(rows, sheet_tail="<row"))
    sheets = decode(fetched(spark, "inventory", workbook(rows), *corrupt_files))
    assert collect_sorted(extract_raw_rows(sheets, INVENTORY_SHEET)) == [
        (0, 2, RUN, 10, "Soap", "10", "1")
    ]
    report = [
        (row.status, row.n_rows, row.detail is None)
        for row in build_file_report(sheets).orderBy("file_id").collect()
    ]
    assert report == [("ok", 1, True)] + [("unreadable", 0, False)] * len(corrupt_files)


def test_inventory_requires_exact_header_names(spark):
    headers = ["Cost", "Note", "QtyOutStock", "Description", "Cost"]
    reordered = workbook([headers, [1, "n", None, "Mop", 2], [None, "n"]])
    misspelt = workbook([["Description", "cost"], ["Mop", 1]])
    sheets = decode(fetched(spark, "inventory", reordered, misspelt, workbook([])))
    assert collect_sorted(extract_raw_rows(sheets, INVENTORY_SHEET)) == [
        (0, 2, RUN, 10, "Mop", "1", None)
    ]
    assert collect_sorted(
        build_file_report(sheets), "file_id", "status", "n_rows", "detail"
    ) == [
        (0, "ok", 2, None),
        (1, "missing_columns", 0, "no column Cost, QtyOutStock"),
        (2, "missing_columns", 0, "no column Description, Cost, QtyOutStock"),
    ]


def test_expense_sheets_keep_unknown_columns(spark):
    wide_workbook = workbook(
        [
            ["Payment", "Type", "Type", None, "Branch_ID", "Receipt"],
            [5, "a", "b", "c", 99, "R1"],
        ]
    )
    raw_df = extract_raw_rows(
        decode(fetched(spark, "expense", wide_workbook, workbook([["Type"], ["d"]]))),
        EXPENSE_SHEET,
    )
    assert collect_sorted(raw_df) == [
        (
            0,
            2,
            RUN,
            10,
            "a",
            None,
            "5",
            None,
            None,
            [("Receipt", "R1"), ("Type.1", "b"), ("Unnamed: 3", "c")],
        ),
        (1, 2, RUN, 11, "d", None, None, None, None, []),
    ]


def test_reads_all_rows_of_sheet_larger_than_one_batch(spark):
    rows = [[f"item {n}", n, 1] for n in range(12_000)]
    raw_df = extract_raw_rows(
        decode(fetched(spark, "inventory", workbook([INVENTORY_HEADERS, *rows]))),
        INVENTORY_SHEET,
    )
    assert collect_sorted(raw_df, "row_no", "description") == [
        (n + 2, f"item {n}") for n in range(12_000)
    ]


def test_writes_partitions_only_for_runs_with_loaded_files(spark, tmp_path):
    manifest_df = table(
        spark, "branch_files", [(n, RUNS[n], "expense", 1, "share/a") for n in range(3)]
    )
    responses = [
        (0, 200, workbook([EXPENSE_HEADERS, ["fuel"]])),
        (1, 200, workbook([EXPENSE_HEADERS])),
        (2, 503, None),
    ]
    runs_df = land_runs(
        files_from_store(manifest_df, table(spark, "workbooks", responses)),
        str(tmp_path / "landing"),
    )
    assert collect_sorted(runs_df, "run_date", "rows_extracted", "written") == list(
        zip(RUNS, (1, 0, 0), (True, True, False))
    )
    assert sorted(path.name for path in tmp_path.glob("landing/feed=*/*")) == [
        f"run_date={run}" for run in RUNS[:2]
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "landing")), "headers", "texts"
    ) == [(["Type"], ["fuel"])]


def test_writes_nothing_when_every_file_fails(spark, tmp_path):
    runs_df = land_runs(fetched(spark, "expense", b"<html>"), str(tmp_path / "landing"))
    assert collect_sorted(runs_df) == [("expense", RUN, 1, 0, 0, False)]
    assert not (tmp_path / "landing").exists()


def test_cells_match_brute_force(spark, data_dir):
    expected = [
        (file_id, row_no, col_no, text)
        for file_id, status, body in brute_force.read(data_dir, "workbooks")
        if status == 200
        for row_no, row in (brute_force.parse_sheet_cells(body) or {}).items()
        for col_no, text in row.items()
    ]
    assert collect_sorted(workbook_cells(spark, data_dir)) == sort_rows(expected)


def test_raw_rows_match_brute_force(spark, data_dir):
    assert collect_sorted(read_expense_workbooks(spark, data_dir)) == sort_rows(
        brute_force.expense_rows(data_dir)
    )
    assert collect_sorted(read_inventory_workbooks(spark, data_dir)) == sort_rows(
        brute_force.inventory_rows(data_dir)
    )


def test_reports_match_brute_force(spark, data_dir):
    files = brute_force.listed_files(data_dir)
    expected = [
        (
            f.file_id,
            f.run_date,
            f.feed,
            f.branch_id,
            f.status,
            len(f.data),
            f.status == "ok",
        )
        for f in files
    ]
    report_df = source_report(spark, data_dir)
    assert collect_sorted(
        report_df.withColumn("detail", report_df.detail.isNull())
    ) == sort_rows(expected)

    stats_by_run = {(file.feed, file.run_date): [] for file in files}
    for file in files:
        stats_by_run[file.feed, file.run_date].append(
            (file.status == "ok", len(file.data))
        )
    counts = [
        (*run, len(group), *map(sum, zip(*group)))
        for run, group in stats_by_run.items()
    ]
    assert collect_sorted(empty_run_guard(spark, data_dir)) == sort_rows(
        (*row, row[3] > 0) for row in counts
    )


def test_header_drift_matches_brute_force(spark, data_dir):
    def source_key(file: brute_force.SourceFile) -> tuple:
        return file.feed, file.source_uri

    readable_files = [
        file
        for file in brute_force.listed_files(data_dir)
        if file.status in ("ok", "missing_columns")
    ]
    expected = [
        (
            new.file_id,
            old.file_id,
            new.feed,
            new.branch_id,
            new.run_date,
            sorted(new_headers - old_headers),
            sorted(old_headers - new_headers),
        )
        for _, versions in groupby(sorted(readable_files, key=source_key), source_key)
        for old, new in pairwise(versions)
        if (old_headers := set(old.headers)) != (new_headers := set(new.headers))
    ]
    assert expected and collect_sorted(header_drift(spark, data_dir)) == sort_rows(
        expected
    )


def test_malformed_header_detection_matches_brute_force(spark, data_dir):
    expected = []
    for file in brute_force.listed_files(data_dir):
        required_headers = (
            EXPENSE_HEADERS if file.feed == "expense" else INVENTORY_HEADERS
        )
        normalized_rows = {
            row_no: {text.strip().lower() for text in row.values()}
            for row_no, row in file.rows.items()
        }
        header_row_nos = [
            row_no
            for row_no, texts in normalized_rows.items()
            if texts >= set(map(str.lower, required_headers))
        ]
        if header_row_nos and not set(required_headers) <= set(file.headers):
            expected.append(
                (
                    file.file_id,
                    file.feed,
                    file.branch_id,
                    header_row_nos[0],
                    sum(n > header_row_nos[0] for n in file.rows),
                )
            )
    assert expected and collect_sorted(
        find_misheaded_workbooks(spark, data_dir)
    ) == sort_rows(expected)
