"""Integrity and database compatibility checks for the star schema, which is stored without constraints."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import zero_if_null
from starload.operators.joins import lookup
from starload.operators.rows import create_small_dataframe, row_counts, union_by_name
from starload.plans.inventory import get_valid_stock_counts
from starload.sources.tables import inventory_rows
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import open_warehouse
from starload.warehouse.schema import (
    CALENDAR,
    EXPENSE_FACTS,
    EXPENSE_TYPES,
    INVENTORY_FACTS,
    PRODUCTS,
    SNAPSHOT_KEY,
    Table,
)
from starload.warehouse.stored import STORED_TABLES, read_stored

# Failing rows come from tables with different schemas, so they are serialized as JSON.
INTEGRITY_FAILURES = Table(
    "integrity_failures", "check_name string, table_name string, failing_row string"
)


def find_orphaned_facts(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the facts whose foreign key ``key`` has no match in ``dimension``."""
    return lookup(facts, dimension.select(key).distinct(), [key], "left_anti")


def repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate non-null ``keys``, including the first occurrence."""
    return lookup(
        df,
        df.groupBy(*keys).count().filter("count > 1").drop("count"),
        keys,
        "left_semi",
    )


def check_star_integrity(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Check the five star schema tables, write failing rows to ``integrity_failures`` and return counts per check."""
    expense_types = tables[EXPENSE_TYPES.table]
    products = tables[PRODUCTS.table]
    calendar = tables[CALENDAR]
    checks = [
        _IntegrityCheck(
            "expense_type_missing",
            EXPENSE_FACTS,
            lambda df: find_orphaned_facts(df, expense_types, "expense_type_id"),
        ),
        _IntegrityCheck(
            "expense_date_missing",
            EXPENSE_FACTS,
            lambda df: find_orphaned_facts(df, calendar, "date_id"),
        ),
        _IntegrityCheck(
            "product_missing",
            INVENTORY_FACTS,
            lambda df: find_orphaned_facts(df, products, "product_id"),
        ),
        _IntegrityCheck(
            "inventory_date_missing",
            INVENTORY_FACTS,
            lambda df: find_orphaned_facts(df, calendar, "date_id"),
        ),
        _IntegrityCheck(
            "snapshot_repeated", INVENTORY_FACTS, lambda df: repeats(df, SNAPSHOT_KEY)
        ),
        _IntegrityCheck(
            "type_id_repeated",
            EXPENSE_TYPES.table,
            lambda df: repeats(df, ["expense_type_id"]),
        ),
        _IntegrityCheck(
            "type_repeated",
            EXPENSE_TYPES.table,
            lambda df: repeats(df, EXPENSE_TYPES.keys),
        ),
        _IntegrityCheck(
            "type_name_null",
            EXPENSE_TYPES.table,
            lambda df: df.filter("expense_name IS NULL"),
        ),
        _IntegrityCheck(
            "product_id_repeated",
            PRODUCTS.table,
            lambda df: repeats(df, ["product_id"]),
        ),
        _IntegrityCheck(
            "product_repeated", PRODUCTS.table, lambda df: repeats(df, PRODUCTS.keys)
        ),
        _IntegrityCheck(
            "product_name_null",
            PRODUCTS.table,
            lambda df: df.filter("product_name IS NULL"),
        ),
    ]
    failures = warehouse.together(
        *(partial(check.failures, tables[check.table]) for check in checks)
    )
    failure_counts = (
        warehouse.save(INTEGRITY_FAILURES, union_by_name(failures))
        .groupBy("check_name")
        .count()
    )
    table_counts = row_counts(tables)
    report_rows = [(check.name, table_counts[check.table]) for check in checks]
    report = create_small_dataframe(
        warehouse.spark, report_rows, "check_name string, n_checked bigint"
    )
    return report.join(failure_counts, "check_name", "left").select(
        *report.columns, zero_if_null("count").alias("n_failed")
    )


def find_incompatible_products(
    products: DataFrame, name_length: int = 255, price_decimals: int = 2
) -> DataFrame:
    """Return the products that a typical manually defined database table would truncate, round or treat as equal.

    Such a table limits name length, rounds prices, and uses a case- and accent-insensitive collation.
    Returns one row per product as the database would store it; ``n_products`` counts the products that
    collide on that key. ``products`` may contain duplicates.
    """
    stored_name = F.collate(
        F.substring("product_name", 1, name_length), "UNICODE_CI_AI"
    )
    stored_price = F.round("unit_price", price_decimals)
    return (
        products.select(*PRODUCTS.keys)
        .distinct()
        .groupBy(stored_name.alias("stored_name"), stored_price.alias("stored_price"))
        .agg(
            F.min("product_name").alias("product_name"),
            F.count("*").alias("n_products"),
            F.bool_or(F.length("product_name") > name_length).alias("name_too_long"),
            F.bool_or(F.col("unit_price") != stored_price).alias("price_rounded"),
        )
        .filter("n_products > 1 OR name_too_long OR price_rounded")
        .select(
            "product_name",
            "stored_price",
            "n_products",
            "name_too_long",
            "price_rounded",
        )
    )


def database_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, before loading, the products that a database would truncate, round or treat as duplicates.

    Assumes 255-character names and prices with two decimal places; call ``find_incompatible_products``
    for other limits.
    """
    return find_incompatible_products(
        get_valid_stock_counts(inventory_rows(spark, data_dir))
    )


def star_integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the stored star schema for orphaned facts, null names and duplicate ids, members or snapshots.

    Any of these causes a plain join to drop or duplicate facts. Returns one row per check, with the
    number of rows checked and failed. Failing rows are written to ``integrity_failures``.
    """
    tables = {table: read_stored(spark, data_dir, table) for table in STORED_TABLES}
    return check_star_integrity(open_warehouse(spark, output_dir), tables)


@dataclass(frozen=True)
class _IntegrityCheck:
    name: str
    table: Table
    find: Callable[[DataFrame], DataFrame]

    def failures(self, df: DataFrame) -> DataFrame:
        return self.find(df).select(
            F.lit(self.name).alias("check_name"),
            F.lit(self.table.name).alias("table_name"),
            F.to_json(F.struct(*df.columns)).alias("failing_row"),
        )
