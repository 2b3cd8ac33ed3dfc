"""Streaming jobs for inventory workbooks and raw inventory rows.

A product's stock count for a run is its first valid row in source order, not arrival order. A late-arriving
file that is listed earlier in the manifest therefore supersedes counts that are already stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.dedup import keep_first
from starload.operators.joins import selective_semi_join, lookup, pin_and_weigh
from starload.operators.rows import union_by_name
from starload.plans.inventory import STOCK_COUNT_KEY, get_valid_stock_counts
from starload.scratch import materialize_with_metrics, spooled
from starload.sources.fetch import files_from_store
from starload.sources.sheets import (
    INVENTORY_SHEET,
    SOURCE_REPORT,
    decode,
    build_file_report,
    extract_raw_rows,
)
from starload.sources.tables import POSITION_COLUMNS
from starload.streaming.batches import IncrementalAggregateTable, start_foreach_batch
from starload.warehouse.parquet import ParquetWarehouse
from starload.warehouse.schema import Table

# A shelf is one product in one branch.
_SHELF_KEY = ["branch_id", "product_name", "unit_price"]
_SHELF_COLUMNS = "branch_id bigint, product_name string, unit_price double"
_STATE_COLUMNS = ["batch_no", "last_counted_on", "last_in_stock_on", "out_since"]


def _get_latest_states(states: DataFrame) -> DataFrame:
    return states.groupBy(*_SHELF_KEY).agg(
        *(F.max_by(name, "batch_no").alias(name) for name in _STATE_COLUMNS)
    )


STOCK_COUNTS = IncrementalAggregateTable(
    Table(
        "stock_counts",
        f"run_date date, {_SHELF_COLUMNS}, stock_level bigint, file_id bigint, row_no bigint",
        day_column="run_date",
    ),
    partial(keep_first, keys=STOCK_COUNT_KEY, order=POSITION_COLUMNS),
)
# A shelf's alert is open while out_since is not null.
SHELF_ALERTS = IncrementalAggregateTable(
    Table(
        "shelf_alerts",
        f"{_SHELF_COLUMNS}, last_counted_on date, last_in_stock_on date, out_since date, batch_no bigint",
    ),
    _get_latest_states,
)


def start_inventory_workbooks(
    answers: DataFrame,
    manifest: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``stock_counts`` from a stream of fetched workbooks, and report the status of those in the manifest."""
    return start_foreach_batch(
        answers, checkpoint, partial(add_workbooks, warehouse, manifest), every
    )


def start_stockout_alerts(
    raw: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Open an alert in ``shelf_alerts`` when a product goes out of stock in a branch, and close it on restock."""
    return start_foreach_batch(
        raw, checkpoint, partial(update_alerts, warehouse), every
    )


def add_workbooks(
    warehouse: ParquetWarehouse, manifest: DataFrame, answers: DataFrame, load_id: str
) -> None:
    """Merge a workbook batch's stock counts. Files not in the manifest are ignored; invalid ones are only reported."""
    inventory_manifest = manifest.filter(F.col("feed") == INVENTORY_SHEET.feed).drop(
        "source_uri"
    )
    batch_manifest = lookup(
        inventory_manifest,
        answers.select("file_id").distinct(),
        ["file_id"],
        "left_semi",
    )
    with spooled(decode(files_from_store(batch_manifest, answers))) as sheets:
        counts = get_valid_stock_counts(extract_raw_rows(sheets, INVENTORY_SHEET))
        warehouse.together(
            lambda: _append_file_report(warehouse, sheets, load_id),
            lambda: STOCK_COUNTS.add_by_day(
                warehouse, counts, STOCK_COUNT_KEY, load_id
            ),
        )


def update_alerts(warehouse: ParquetWarehouse, raw: DataFrame, load_id: str) -> None:
    """Store a batch's stock counts, then write the new state of the affected shelves.

    A shelf's state summarizes its history, so most counts, even late ones, can be applied incrementally. A shelf is
    recomputed only when a count conflicts with its state, using the stored counts of the runs that can affect it.
    """
    if warehouse.has_load(SHELF_ALERTS.table, load_id):
        return
    counts = STOCK_COUNTS.add_by_day(
        warehouse, get_valid_stock_counts(raw), STOCK_COUNT_KEY, load_id
    )
    shelves, metrics = materialize_with_metrics(
        _compute_batch_shelf_states(warehouse, counts), since=F.min("recount_since")
    )
    states = [shelves.filter(F.isnull("recount_since")).drop("recount_since")]
    if metrics["since"]:
        run_dates = [
            run_date
            for run_date in warehouse.days(STOCK_COUNTS.table)
            if run_date >= metrics["since"]
        ]
        shelves_to_recompute = shelves.filter(F.isnotnull("recount_since"))
        history = selective_semi_join(
            warehouse.read(STOCK_COUNTS.table, run_dates),
            shelves_to_recompute,
            _SHELF_KEY,
        )
        states.append(compute_shelf_states(STOCK_COUNTS.combine(history)))
    batch_no = F.lit(len(warehouse.load_ids(SHELF_ALERTS.table)))
    SHELF_ALERTS.add(
        warehouse, union_by_name(states).withColumn("batch_no", batch_no), load_id
    )


def open_alerts(warehouse: ParquetWarehouse) -> DataFrame:
    """Return the products whose latest stock count in a branch is zero."""
    return (
        SHELF_ALERTS.read(warehouse).filter(F.isnotnull("out_since")).drop("batch_no")
    )


def compute_shelf_states(counts: DataFrame) -> DataFrame:
    """Compute each shelf's last count date, last in-stock date and the start date of its current stockout."""
    run_date = F.col("run_date")
    in_stock_on = F.col("last_in_stock_on")
    last_in_stock = F.max(F.when(F.col("stock_level") > 0, run_date)).over(
        Window.partitionBy(*_SHELF_KEY)
    )
    out_since = F.min(F.when(in_stock_on.isNull() | (run_date > in_stock_on), run_date))
    return (
        counts.withColumn("last_in_stock_on", last_in_stock)
        .groupBy(*_SHELF_KEY, "last_in_stock_on")
        .agg(F.max(run_date).alias("last_counted_on"), out_since.alias("out_since"))
    )


def _compute_batch_shelf_states(
    warehouse: ParquetWarehouse, counts: DataFrame
) -> DataFrame:
    """Compute the new state of each shelf in the batch. A state is valid only if ``recount_since`` is null.

    A state must be recomputed if the batch has a zero count for the last in-stock run, or if its latest positive count
    falls within the known stockout. History before a shelf's last positive count matters only if that count may be
    superseded.
    """
    run_date = F.col("run_date")
    stock_level = F.col("stock_level")
    in_stock_on = F.col("last_in_stock_on")
    shelves, n_bytes = pin_and_weigh(
        counts.groupBy(*_SHELF_KEY).agg(
            F.min(run_date).alias("first"),
            F.max(F.when(stock_level > 0, run_date)).alias("stocked_on"),
            F.collect_set(F.when(stock_level == 0, run_date)).alias("empty_on"),
        )
    )
    stored_states = lookup(
        warehouse.read(SHELF_ALERTS.table),
        shelves.select(_SHELF_KEY),
        _SHELF_KEY,
        "left_semi",
        n_bytes,
    )
    last_in_stock = F.greatest(in_stock_on, "stocked_on")
    stockout_dates = F.array_append("empty_on", F.col("out_since"))
    out_since = F.array_min(
        F.filter(
            stockout_dates, lambda day: last_in_stock.isNull() | (day > last_in_stock)
        )
    )
    needs_recompute = F.array_contains("empty_on", last_in_stock) | F.col(
        "stocked_on"
    ).between(F.col("out_since"), F.col("last_counted_on"))
    recompute_since = (
        F.when(in_stock_on.isNull(), F.least("out_since", "first"))
        .when(
            F.array_contains("empty_on", in_stock_on),
            F.lit(min(warehouse.days(STOCK_COUNTS.table), default=None)),
        )
        .otherwise(in_stock_on)
    )
    return shelves.join(_get_latest_states(stored_states), _SHELF_KEY, "left").select(
        *_SHELF_KEY,
        F.greatest("last_counted_on", "stocked_on", F.array_max("empty_on")).alias(
            "last_counted_on"
        ),
        last_in_stock.alias("last_in_stock_on"),
        out_since.alias("out_since"),
        F.when(needs_recompute, recompute_since).alias("recount_since"),
    )


def _append_file_report(
    warehouse: ParquetWarehouse, sheets: DataFrame, load_id: str
) -> None:
    if not warehouse.has_load(SOURCE_REPORT, load_id):
        warehouse.append(SOURCE_REPORT, build_file_report(sheets), load_id)
