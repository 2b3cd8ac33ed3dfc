"""Quarantine dropped rows with a rejection reason, so that branches can correct them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dedup import keep_first, flag_possible_duplicates
from starload.operators.joins import lookup
from starload.plans.expenses import get_expense_dedup_keys, validate_expenses
from starload.plans.inventory import (
    CLEANED_COLUMNS,
    STOCK_COUNT_KEY,
    validate_inventory,
)
from starload.scratch import materialize
from starload.sources.tables import (
    POSITION_COLUMNS,
    LINEAGE_COLUMNS,
    expense_rows,
    inventory_rows,
)
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import open_warehouse
from starload.warehouse.schema import Table


def quarantine_expense_rows(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write every raw row to either ``kept_expenses`` or ``quarantined_expenses``, and return the latter.

    Quarantined rows have their cells as typed. A duplicate names the row kept in its place.
    """
    validated = validate_expenses(raw)
    dedup_keys = ["run_date", *get_expense_dedup_keys(validated)]
    classified = _deduplicate_and_save(
        warehouse,
        "kept_expenses",
        validated,
        [*POSITION_COLUMNS, *dedup_keys],
        dedup_keys,
        ~F.col("valid"),
    )
    return _write_quarantine(warehouse, "quarantined_expenses", classified)


def quarantine_inventory_rows(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write ``kept_inventory`` and ``quarantined_inventory``, and return the latter.

    A kept row whose unparseable quantity defaulted to 0 is also listed, with ``dropped`` set to false.
    It would otherwise be indistinguishable from an out-of-stock product.
    """
    has_error = ~(F.col("valid") & F.col("qty_is_number"))
    classified = _deduplicate_and_save(
        warehouse,
        "kept_inventory",
        validate_inventory(raw),
        CLEANED_COLUMNS,
        STOCK_COUNT_KEY,
        has_error,
    )
    zeroed_reason = F.when(~F.col("qty_is_number"), "quantity_zeroed")
    flagged = classified.withColumns(
        {
            "dropped": F.isnotnull("reason"),
            "reason": F.coalesce("reason", zeroed_reason),
        }
    )
    return _write_quarantine(warehouse, "quarantined_inventory", flagged, "dropped")


def quarantine_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every expense row that a load drops, with the reason.

    ``reason`` is the first match among ``blank``, ``missing_field``, ``bad_date``, ``bad_payment``,
    ``not_positive`` and ``duplicate``. The written table also includes the raw cells for branches to correct.
    """
    raw = expense_rows(spark, data_dir)
    quarantined = quarantine_expense_rows(open_warehouse(spark, output_dir), raw)
    return quarantined.select(
        *POSITION_COLUMNS, "branch_id", "reason", "kept_file_id", "kept_row_no"
    )


def quarantine_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every inventory row that a load drops or defaults to a quantity of 0, with the reason.

    ``reason`` is the first match among ``blank``, ``missing_field``, ``bad_cost``,
    ``cost_not_positive``, ``negative_stock``, ``duplicate`` and ``quantity_zeroed``. ``dropped`` is false
    only for ``quantity_zeroed``.
    """
    raw = inventory_rows(spark, data_dir)
    quarantined = quarantine_inventory_rows(open_warehouse(spark, output_dir), raw)
    return quarantined.select(*POSITION_COLUMNS, "branch_id", "reason", "dropped")


def _deduplicate_and_save(
    warehouse: Warehouse,
    table_name: str,
    validated: DataFrame,
    columns: Sequence[str],
    dedup_keys: Sequence[str],
    has_error: Column,
) -> DataFrame:
    """Save the first valid row per ``dedup_keys``, and return the rows that match ``has_error`` or may be duplicates.

    Confirmed duplicates get the reason ``duplicate``. Most rows have a unique key and are saved without a shuffle.
    """
    flagged = flag_possible_duplicates(validated, dedup_keys)
    quarantine_candidates = materialize(flagged.filter(F.col("may_repeat") | has_error))
    unique_rows = flagged.filter("valid AND NOT may_repeat").select(
        *columns, F.lit(1).cast("bigint").alias("n_copies")
    )
    possible_duplicates = quarantine_candidates.filter("valid AND may_repeat").select(
        *columns
    )
    deduplicated = unique_rows.unionByName(
        keep_first(
            possible_duplicates, dedup_keys, POSITION_COLUMNS, n_copies=F.count("*")
        )
    )
    deduplicated = warehouse.save(
        Table.shaped_like(table_name, deduplicated), deduplicated
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*dedup_keys).alias("_group")
    duplicate_groups = deduplicated.filter("n_copies > 1").select(
        join_key, F.struct(*POSITION_COLUMNS).alias("_kept")
    )
    matched = lookup(
        quarantine_candidates.withColumn("_group", F.when(F.col("valid"), join_key)),
        duplicate_groups,
        ["_group"],
    )
    is_duplicate = F.col("_kept") != F.struct(*POSITION_COLUMNS)
    return matched.withColumns(
        {
            "reason": F.when(is_duplicate, "duplicate").otherwise(F.col("reason")),
            **{
                f"kept_{column}": F.when(is_duplicate, F.col("_kept")[column])
                for column in POSITION_COLUMNS
            },
        }
    )


def _write_quarantine(
    warehouse: Warehouse, table_name: str, classified: DataFrame, *flag_columns: str
) -> DataFrame:
    quarantined = classified.dropna(subset=["reason"])
    quarantined = quarantined.select(
        *LINEAGE_COLUMNS,
        "reason",
        *flag_columns,
        "kept_file_id",
        "kept_row_no",
        "raw_cells.*",
    )
    return warehouse.save(Table.shaped_like(table_name, quarantined), quarantined)
