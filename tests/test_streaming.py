"""Streaming tests on synthetic rows: late-arriving data, restarts and retried batches."""

from __future__ import annotations

from datetime import date
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from starload.sources.sheets import SOURCE_REPORT
from starload.sources.tables import stream_table
from starload.streaming.batches import start_foreach_batch
from starload.streaming.expenses import (
    DAILY_SPEND,
    REJECT_RATES,
    add_daily_spend,
    start_daily_spend,
    start_reject_rates,
)
from starload.streaming.inventory import (
    SHELF_ALERTS,
    STOCK_COUNTS,
    open_alerts,
    start_inventory_workbooks,
    start_stockout_alerts,
    update_alerts,
)
from tests.comparing import collect_sorted
from tests.samples import RUN, RUNS, sheet, table, write_parquet
from tests.workbooks import INVENTORY_HEADERS, workbook


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write files to an input directory, then run a stream, one file per batch, until all are processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(start_query, table_name: str, *files: list[tuple]) -> None:
        for rows in files:
            write_parquet(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                table_name,
                rows,
            )
        stream_df = stream_table(spark, str(input_dir), table_name, files_per_batch=1)
        start_query(
            stream_df, warehouse=warehouse, checkpoint=str(tmp_path / "checkpoint")
        ).awaitTermination()

    return write_and_process


def test_batch_that_fails_after_write_is_not_double_counted(warehouse, deliver):
    def start_failing_query(stream_df, warehouse, checkpoint):
        def write_then_fail(batch_df, load_id):
            add_daily_spend(warehouse, batch_df, load_id)
            raise RuntimeError("power cut")

        return start_foreach_batch(stream_df, checkpoint, write_then_fail)

    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            start_failing_query,
            "stored_expense_facts",
            [(RUN, 1, 1, 5.0), (RUN, 1, 1, 5.0), (RUNS[1], 1, 1, 1.0)],
        )
    deliver(
        start_daily_spend, "stored_expense_facts", [(RUN, 1, 2, 7.0), (RUN, 2, 2, 3.0)]
    )
    totals = collect_sorted(DAILY_SPEND.read(warehouse))
    assert totals == [
        (1, RUN, 3, 17.0, 7.0),
        (1, RUNS[1], 1, 1.0, 1.0),
        (2, RUN, 1, 3.0, 3.0),
    ]


def test_new_stream_is_not_treated_as_replay(spark, warehouse, tmp_path):
    for name in ("north", "south"):
        (tmp_path / name).mkdir()
        write_parquet(
            tmp_path / name / "facts.parquet",
            "stored_expense_facts",
            [(RUN, 1, 1, 5.0)],
        )
        stream_df = stream_table(spark, str(tmp_path / name), "stored_expense_facts")
        query = start_daily_spend(
            stream_df, warehouse, str(tmp_path / f"{name}-checkpoint"), every="1 second"
        )
        query.processAllAvailable()
        query.stop()
    assert collect_sorted(DAILY_SPEND.read(warehouse), "n_facts") == [(2,)]


def test_reject_rate_alert_opens_and_closes(warehouse, deliver):
    valid_row = ("fuel", "2024-02-20", "2")
    ingest = partial(deliver, start_reject_rates, "expense_rows")
    ingest(
        sheet(
            [valid_row] * 7
            + [(), ("fuel",), ("fuel", "soon", "x"), ("fuel", "2024-02-20", "0")]
        )
    )
    assert collect_sorted(REJECT_RATES.read(warehouse)) == [
        (RUN, 1, 10, 1, 1, 1, 0.3, True)
    ]
    ingest(sheet([valid_row] * 5, 2))
    assert collect_sorted(REJECT_RATES.read(warehouse)) == [
        (RUN, 1, 15, 1, 1, 1, 0.2, False)
    ]


def test_late_file_with_lower_file_id_replaces_counts(spark, warehouse, deliver):
    manifest_df = table(
        spark,
        "branch_files",
        [(n, RUN, "inventory", 1, f"share/{n}") for n in (1, 2, 3)],
    )
    ingest = partial(
        deliver, partial(start_inventory_workbooks, manifest=manifest_df), "workbooks"
    )
    ingest(
        [
            (2, 200, workbook([INVENTORY_HEADERS, ["Soap", 10, 9], ["Mop", 8, 1]])),
            (3, 200, b"<html>"),
        ]
    )
    not_in_manifest = [(7, 200, workbook([INVENTORY_HEADERS, ["Wax", 1, 1]]))]
    ingest([(1, 200, workbook([INVENTORY_HEADERS, ["Soap", 10, 4]]))], not_in_manifest)
    assert collect_sorted(STOCK_COUNTS.read(warehouse)) == [
        (RUN, 1, "Mop", 8.0, 1, 2, 3),
        (RUN, 1, "Soap", 10.0, 4, 1, 2),
    ]
    assert collect_sorted(warehouse.read(SOURCE_REPORT), "file_id", "status") == [
        (1, "ok"),
        (2, "ok"),
        (3, "unreadable"),
    ]


def test_alerts_use_run_date_not_arrival_order(warehouse, deliver):
    def ingest_and_get_alerts(rows: list[tuple]) -> list[tuple]:
        deliver(start_stockout_alerts, "inventory_rows", rows)
        return collect_sorted(open_alerts(warehouse).drop("branch_id", "unit_price"))

    mop_alert = ("Mop", RUNS[2], None, RUNS[2])
    assert ingest_and_get_alerts(
        sheet([("Soap", "10", "0"), ("Mop", "8", "?")], 5, RUNS[2])
    ) == [mop_alert, ("Soap", *mop_alert[1:])]
    late_rows = sheet([("Soap", "10", "6")], 1, RUNS[0]) + sheet(
        [("Soap", "10", "0")], 2, RUNS[1]
    )
    assert ingest_and_get_alerts(late_rows) == [
        mop_alert,
        ("Soap", RUNS[2], RUNS[0], RUNS[1]),
    ]
    assert ingest_and_get_alerts(sheet([("Soap", "10", "3")], 4, RUNS[2])) == [
        mop_alert
    ]


def test_alerts_recover_after_failure_between_table_writes(
    spark, warehouse, monkeypatch
):
    def fail_append(*args):
        raise OSError("disk full")

    batch_df = table(spark, "inventory_rows", sheet([("Soap", "10", "0")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append", fail_append)
        update_alerts(warehouse, batch_df, "batch")
    assert warehouse.exists(STOCK_COUNTS.table) and not warehouse.exists(
        SHELF_ALERTS.table
    )
    update_alerts(warehouse, batch_df, "batch")
    assert STOCK_COUNTS.read(warehouse).count() == open_alerts(warehouse).count() == 1


def test_batches_append_partial_aggregates_until_compaction(spark, warehouse):
    def add_batch(branches: range, load_id: str) -> list[int]:
        facts = [(run, branch, 1, 1.0) for run in RUNS for branch in branches]
        add_daily_spend(warehouse, table(spark, "stored_expense_facts", facts), load_id)
        return warehouse.write_sizes(DAILY_SPEND.table)

    add_batch(range(50), "history")
    assert add_batch(range(1), "one branch") == [6, 300]
    assert add_batch(range(50), "all branches") == [300, 6, 300]
    assert add_batch(range(1), "folded") == [300]
    assert collect_sorted(DAILY_SPEND.read(warehouse).groupBy("n_facts").count()) == [
        (2, 294),
        (4, 6),
    ]


def test_alerts_prune_irrelevant_history_partitions(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(*counts: tuple) -> list[tuple]:
        rows = [
            row
            for file_id, run, level in counts
            for row in sheet([("Soap", "10", level)], file_id, RUNS[run])
        ]
        update_alerts(warehouse, table(spark, "inventory_rows", rows), str(counts))
        return collect_sorted(
            open_alerts(warehouse), "last_counted_on", "last_in_stock_on", "out_since"
        )

    ingest_and_get_alerts((1, 0, "0"), (2, 1, "5"), (9, 2, "5"))
    assert ingest_and_get_alerts((8, 2, "0")) == [(RUNS[2], RUNS[1], RUNS[2])]
    # Corrupt the oldest run's partition so that any scan of it fails the batch.
    for path in tmp_path.glob(f"warehouse/stock_counts/*/run_date={RUNS[0]}/*.parquet"):
        path.write_bytes(b"not Parquet")
    assert ingest_and_get_alerts((10, 5, "0")) == [(RUNS[5], RUNS[1], RUNS[2])]
    assert ingest_and_get_alerts((11, 3, "7")) == [(RUNS[5], RUNS[3], RUNS[5])]


@pytest.mark.usefixtures("as_if_large")
def test_late_batch_does_not_shuffle_history(spark, warehouse, bytes_shuffled):
    # Use random hex names so that compression doesn't hide the shuffle size.
    names = [Random(seed).randbytes(100).hex() for seed in range(3000)]

    def make_run_rows(
        day: int, level: str, products: list[str], file_id: int
    ) -> list[tuple]:
        return sheet(
            [(name, "10", level) for name in products], file_id, date(2024, 1, day)
        )

    history = [
        row
        for day in range(2, 22)
        for row in make_run_rows(day, "5" if day == 2 else "0", names, day)
    ]
    update_alerts(warehouse, table(spark, "inventory_rows", history), "history")
    late_df = table(
        spark,
        "inventory_rows",
        make_run_rows(1, "5", names, 0) + make_run_rows(9, "5", names[:10], 1),
    )
    assert (
        0
        < bytes_shuffled(lambda: update_alerts(warehouse, late_df, "late"))
        < 200 * len(history) / 2
    )
    alerts = collect_sorted(open_alerts(warehouse).groupBy("out_since").count())
    assert alerts == [(date(2024, 1, 3), 2990), (date(2024, 1, 10), 10)]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_alerts_are_correct_after_each_batch_of_out_of_order_conflicting_counts(
    spark, warehouse, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = Random(7)
    rows = [
        (n, 2, rng.choice(RUNS), rng.randrange(400), "Soap", "10", rng.choice("005"))
        for n in range(4000)
    ]
    rng.shuffle(rows)
    for end in range(1000, 4001, 1000):
        update_alerts(
            warehouse, table(spark, "inventory_rows", rows[end - 1000 : end]), str(end)
        )
        levels, expected = {}, []
        for _, _, run, branch, _, _, level in sorted(rows[:end]):
            levels.setdefault(branch, {}).setdefault(run, level)
        for branch, levels_by_run in sorted(levels.items()):
            last_in_stock = max(
                (run for run, level in levels_by_run.items() if level != "0"),
                default=None,
            )
            out_since = min(
                (
                    run
                    for run in levels_by_run
                    if not last_in_stock or run > last_in_stock
                ),
                default=None,
            )
            expected.append(
                (branch, "Soap", 10.0, max(levels_by_run), last_in_stock, out_since)
            )
        assert collect_sorted(SHELF_ALERTS.read(warehouse).drop("batch_no")) == expected
