"""Test the CLI on synthetic workbooks and rows, using the shared test SparkSession."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from starload.catalog import discover_jobs
from starload.cli import main
from starload.streaming.inventory import STOCK_COUNTS
from starload.warehouse.schema import INVENTORY_FACTS
from tests.comparing import collect_sorted
from tests.samples import RUN, sheet, write_parquet, write_tables
from tests.workbooks import EXPENSE_HEADERS, INVENTORY_HEADERS, workbook


def starload(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def manifest(tmp_path) -> str:
    (tmp_path / "share").mkdir()
    expenses_path = tmp_path / "share/expenses.xlsx"
    stock_path = tmp_path / "share/stock.xlsx"
    expenses_path.write_bytes(workbook([EXPENSE_HEADERS, ["fuel", str(RUN), 7]]))
    stock_path.write_bytes(workbook([INVENTORY_HEADERS, ["Soap", 10, 3]]))
    lines = [
        "file_id,feed,branch_id,source_uri",
        f"1,expense,4,{expenses_path.as_uri()}",
        f"2,inventory,4,{stock_path.as_uri()}",
    ]
    path = tmp_path / "manifest.csv"
    path.write_text("\n".join(lines))
    return str(path)


def test_withdraw_and_reload_moves_file_to_corrected_branch(
    spark, warehouse, manifest, tmp_path
):
    options = [
        "--feeds",
        "inventory",
        "--manifest",
        manifest,
        "--run-date",
        RUN,
        "--warehouse",
        warehouse.root.path,
    ]
    assert starload("load", *options) == 0
    Path(manifest).write_text(
        Path(manifest).read_text().replace("inventory,4", "inventory,5")
    )
    assert (
        starload("withdraw", *options, "--dry-run", "--result", tmp_path / "delisted")
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "delisted")), "branch_id", "file_id"
    ) == [(4, 2)]
    assert collect_sorted(warehouse.read(INVENTORY_FACTS), "branch_id") == [(4,)]
    assert starload("withdraw", *options) == 0 and starload("load", *options) == 0
    assert collect_sorted(
        warehouse.read(INVENTORY_FACTS), "branch_id", "stock_level"
    ) == [(5, 3)]


def test_load_validates_all_input_schemas_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path, expense_rows=sheet([("fuel", str(RUN), "7")]))
    write_parquet(tmp_path / "inventory_rows.parquet", "stored_products", [])
    assert (
        starload("load", "--rows", data_dir, "--warehouse", tmp_path / "warehouse") == 1
    )
    assert not (tmp_path / "warehouse").exists()


def test_load_skips_warehouse_write_when_all_files_fail(
    spark, manifest, tmp_path, caplog
):
    (tmp_path / "empty").mkdir()
    source_args = [
        "--manifest",
        manifest,
        "--folder",
        tmp_path / "empty",
        "--file-log",
        tmp_path / "log",
    ]
    assert starload("load", *source_args, "--warehouse", tmp_path / "warehouse") == 0
    assert not (tmp_path / "warehouse").exists()
    assert "inventory: skipping 1 files (not_found)" in caplog.text
    assert (
        "expense file 1 of branch 4" in caplog.text
        and "inventory file 2 of branch 4" in caplog.text
    )
    query = "SELECT file_id, status, nothing_loaded, still_owed FROM failed_files"
    assert (
        starload(
            "sql", query, "--warehouse", tmp_path / "log", "--result", tmp_path / "owed"
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "owed"))) == [
        (n, "not_found", True, True) for n in (1, 2)
    ]


def test_reports_and_sql_read_loaded_tables(spark, manifest, tmp_path):
    root = tmp_path / "warehouse"
    assert (
        starload(
            "load",
            "--feeds",
            "inventory",
            "--manifest",
            manifest,
            "--run-date",
            RUN,
            "--warehouse",
            root,
        )
        == 0
    )
    assert (
        starload(
            "run",
            "monthly_spend_and_stock",
            "--data",
            root,
            "--result",
            tmp_path / "report",
        )
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "report")), "total_spent", "closing_value"
    ) == [(0.0, 30.0)]
    query = "SELECT product_name, stock_level FROM fact_inventory JOIN dim_product USING (product_id)"
    assert (
        starload("sql", query, "--warehouse", root, "--result", tmp_path / "answer")
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "answer"))) == [("Soap", 3)]


def test_job_writes_tables_to_output_directory(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, expense_rows=sheet([("fuel", "next week", "7")]))
    assert (
        starload(
            "run",
            "quarantine_expenses",
            "--data",
            data_dir,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert "bad_date" in capsys.readouterr().out
    assert (
        starload(
            "sql", "SELECT * FROM quarantined_expenses", "--warehouse", tmp_path / "out"
        )
        == 0
    )
    assert "next week" in capsys.readouterr().out


def test_result_does_not_overwrite_existing_files(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert (
        starload("run", "clean_expenses", "--data", data_dir, "--result", data_dir) == 1
    )
    assert (tmp_path / "expense_rows.parquet").exists()


def test_stream_processes_available_files_and_terminates(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_parquet(
        tmp_path / "inbox/1.parquet",
        "workbooks",
        [(1, 200, workbook([INVENTORY_HEADERS, ["Soap", 10, 3]]))],
    )
    write_parquet(
        tmp_path / "manifest.parquet",
        "branch_files",
        [(1, RUN, "inventory", 4, "share/stock.xlsx")],
    )
    input_args = [
        "--inbox",
        tmp_path / "inbox",
        "--manifest",
        tmp_path / "manifest.parquet",
    ]
    output_args = [
        "--warehouse",
        warehouse.root.path,
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    assert starload("stream", "inventory_workbooks", *input_args, *output_args) == 0
    assert collect_sorted(STOCK_COUNTS.read(warehouse), "branch_id", "stock_level") == [
        (4, 3)
    ]


@pytest.mark.parametrize(
    "command",
    [
        "load --warehouse w",
        "load --warehouse w --rows r --folder f",
        "load --warehouse w --rows r --database d",
        "jobs no_such_job",
        "run no_such_job --data d",
        "run stock_valuation --data d --output o",
        "stream inventory_workbooks --inbox i --warehouse w --checkpoint c",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        starload(*command.split())
