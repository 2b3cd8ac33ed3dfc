"""Clean raw inventory rows. A product's natural key is its exact name and unit price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import zero_if_null, to_number, to_whole_number
from starload.functions.text import strip
from starload.operators.dedup import keep_first
from starload.operators.rows import (
    all_null,
    any_null,
    first_matching_label,
    with_columns_no_pushdown,
)
from starload.sources.tables import POSITION_COLUMNS, LINEAGE_COLUMNS, inventory_rows

INPUT_COLUMNS = ("description", "unit_cost", "qty_out_stock")
# A branch counts each product once per run.
STOCK_COUNT_KEY = ("run_date", "branch_id", "product_name", "unit_price")
CLEANED_COLUMNS = (*LINEAGE_COLUMNS, "product_name", "unit_price", "stock_level")


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``stock_level`` (0 if unparseable), with flags for whether parsing succeeded."""
    parsed = with_columns_no_pushdown(
        raw,
        {
            "unit_price": to_number(F.col("unit_cost")),
            "stock_level": to_whole_number(F.col("qty_out_stock")),
        },
    )
    return parsed.withColumns(
        {
            "cost_is_number": F.isnotnull("unit_price"),
            "qty_is_number": F.isnotnull("stock_level"),
            "unit_price": zero_if_null("unit_price"),
            "stock_level": zero_if_null("stock_level"),
        }
    )


def validate_inventory(raw: DataFrame) -> DataFrame:
    """Clean and validate every row without dropping any.

    Adds a ``valid`` flag, the rejection ``reason``, and the original values as ``raw_cells``. A missing
    quantity makes a row invalid, whereas an unparseable one defaults to 0; see ``qty_is_number``.
    """
    rejection_reason = first_matching_label(
        blank=all_null(INPUT_COLUMNS),
        missing_field=any_null(INPUT_COLUMNS),
        bad_cost=~F.col("cost_is_number"),
        cost_not_positive=F.col("unit_price") <= 0,
        negative_stock=F.col("stock_level") < 0,
    )
    validation_columns = {
        "valid": rejection_reason.isNull(),
        "reason": rejection_reason,
        "raw_cells": F.struct(*INPUT_COLUMNS),
    }
    cleaned = coerce_numbers(raw).withColumns(
        {"product_name": strip(F.col("description")), **validation_columns}
    )
    return cleaned.select(*CLEANED_COLUMNS, "qty_is_number", *validation_columns)


def get_valid_stock_counts(raw: DataFrame) -> DataFrame:
    """Return complete rows with a positive price and non-negative stock, including duplicates."""
    return validate_inventory(raw).filter("valid").select(*CLEANED_COLUMNS)


def deduplicate_stock_counts(raw: DataFrame) -> DataFrame:
    """Keep the first valid stock count per run, branch and product, counting occurrences in ``n_copies``.

    Later stock counts are dropped, not summed.
    """
    return keep_first(
        get_valid_stock_counts(raw),
        STOCK_COUNT_KEY,
        POSITION_COLUMNS,
        n_copies=F.count("*"),
    )


def coerce_inventory_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed price and quantity for each raw row.

    Unparseable values default to 0, and the two flags distinguish them from an actual 0. Quantities are
    truncated toward zero.
    """
    parsed = coerce_numbers(inventory_rows(spark, data_dir))
    return parsed.select(
        *POSITION_COLUMNS,
        "unit_price",
        "stock_level",
        "cost_is_number",
        "qty_is_number",
    )


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated and deduplicated stock counts to load.

    One row per run, branch, name and price: the first valid one by file and row. Names are trimmed but
    case-sensitive, so ``Soap`` and ``SOAP`` are different products.
    """
    return deduplicate_stock_counts(inventory_rows(spark, data_dir)).drop("n_copies")
