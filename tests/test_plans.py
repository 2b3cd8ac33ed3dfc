"""Tests for the query plan properties that determine how the jobs scale."""

from __future__ import annotations

import re
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starload.functions.dates import not_in_dates, in_dates
from starload.plans.expenses import clean_expenses, get_valid_expenses
from starload.plans.feeds import FEEDS
from starload.plans.inventory import clean_inventory
from starload.scratch import materialize, get_checkpoint_dir, spooled
from starload.sources.sheets import read_manifest_sheets, workbook_cells
from starload.sources.tables import inventory_rows, read_table
from tests.comparing import collect_sorted
from tests.samples import RUN, RUNS, table, write_parquet


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def list_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted physical plan, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)
def test_cleaning_stays_in_jvm_and_aggregates_before_single_shuffle(
    spark, small_dir, plan_of, feed
):
    operators = list_plan_operators(
        plan_of(feed.entries(read_table(spark, small_dir, feed.rows_table)))
    )
    assert operators.count("Exchange") == 1 and operators[
        operators.index("Exchange") - 1
    ].endswith("Aggregate")
    assert not [
        op for op in operators if "Python" in op or "Arrow" in op or "Window" in op
    ]


@pytest.mark.parametrize("job", [clean_expenses, clean_inventory])
def test_table_with_enough_splits_is_not_repartitioned(
    spark, medium_dir, plan_of, configure, job
):
    configure({"spark.sql.files.maxPartitionBytes": "256"})
    assert list_plan_operators(plan_of(job(spark, medium_dir))).count("Exchange") == 1


def test_sheet_rows_are_not_repartitioned_for_marginal_parallelism_gain(
    spark, medium_dir, plan_of, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    n_splits = read_table(spark, medium_dir, "inventory_rows").rdd.getNumPartitions()
    monkeypatch.setattr(
        "starload.sources.tables.task_count", lambda spark: n_splits + 1
    )
    assert "Exchange" not in list_plan_operators(
        plan_of(inventory_rows(spark, medium_dir))
    )
    monkeypatch.setattr(
        "starload.sources.tables.task_count", lambda spark: 3 * n_splits
    )
    assert "Exchange" in list_plan_operators(plan_of(inventory_rows(spark, medium_dir)))


def test_scan_prunes_columns_and_pushes_down_run_date_filter(spark, small_dir, plan_of):
    raw_df = read_table(spark, small_dir, "expense_rows").filter(
        in_dates("run_date", RUNS[:2])
    )
    plan = plan_of(get_valid_expenses(raw_df).select("transaction_ts"))
    assert re.search(r"PushedFilters: \[In\(run_date", plan)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "run_date",
        "expense_type",
        "transaction_date",
        "payment",
    ]


def test_workbooks_are_filtered_before_shuffle_and_decoded_in_parallel(
    spark, medium_dir, plan_of
):
    sheets_df = read_manifest_sheets(spark, medium_dir, "expense")
    plan = plan_of(sheets_df)
    operators = [
        op
        for op in list_plan_operators(plan)
        if re.search("Exchange|Join|Sort|Arrow", op)
    ]
    assert operators == [
        "Exchange",
        "BroadcastExchange",
        "BroadcastHashJoin",
        "Exchange",
        "ShuffledHashJoin",
        "MapInArrow",
    ]
    assert (
        re.search(r"BroadcastExchange\nInput \[1\]: \[file_id", plan)
        and "LeftSemi" in plan
    )
    assert sheets_df.select(F.spark_partition_id()).distinct().count() >= 8


def test_workbook_cells_avoids_shuffle_with_enough_splits(
    spark, medium_dir, plan_of, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "256"})
    assert "Exchange" not in list_plan_operators(
        plan_of(workbook_cells(spark, medium_dir))
    )


@pytest.mark.parametrize("n_weeks", [0, 1, 20])
@pytest.mark.parametrize("strays", [[], [date(1700, 1, 1)], [date.max]])
def test_not_in_dates_matches_negated_in_dates(spark, tmp_path, n_weeks, strays):
    run_dates = [
        None,
        date(1700, 1, 1),
        date(1700, 1, 2),
        date.max,
        *(RUN + timedelta(days=n) for n in range(-9, 150)),
    ]
    write_parquet(
        tmp_path / "rows.parquet",
        "inventory_rows",
        [(1, 2, run_date) for run_date in run_dates * 2],
    )
    df = spark.read.parquet(str(tmp_path / "rows.parquet")).select("run_date")
    excluded_dates = [
        *strays,
        *(RUN + timedelta(weeks=week) for week in range(n_weeks)),
    ]
    assert collect_sorted(
        df.filter(not_in_dates("run_date", excluded_dates))
    ) == collect_sorted(df.filter(~in_dates("run_date", excluded_dates)))


def test_spooled_writes_to_checkpoint_dir_and_cleans_up(spark):
    with spooled(spark.range(10)) as df:
        path = Path(urlparse(df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and df.count() == 10
        )
    assert not path.exists()


def test_materialize_keeps_size_estimates_bounded(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert collect_sorted(df) == [(0,), (1,), (2,)]
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 63
