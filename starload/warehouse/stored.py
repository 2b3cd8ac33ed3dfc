"""Read previously loaded star schema tables for reporting and for bootstrapping new loads."""

from __future__ import annotations

from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from starload.sources.tables import read_table, table_path
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import ParquetWarehouse
from starload.warehouse.schema import (
    CALENDAR,
    EXPENSE_FACTS,
    EXPENSE_TYPES,
    INVENTORY_FACTS,
    PRODUCTS,
    Table,
)

AnyWarehouse = TypeVar("AnyWarehouse", bound=Warehouse)

# Maps each star schema table to its name in a data directory.
STORED_TABLES = {
    EXPENSE_TYPES.table: "stored_expense_types",
    PRODUCTS.table: "stored_products",
    CALENDAR: "stored_dates",
    EXPENSE_FACTS: "stored_expense_facts",
    INVENTORY_FACTS: "stored_inventory_facts",
}


def read_stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a star schema table. ``data_dir`` is a Parquet warehouse or a directory of ``stored_*`` tables."""
    warehouse = ParquetWarehouse(spark, data_dir)
    if warehouse.exists(CALENDAR) or warehouse.exists(table):
        return warehouse.read(table).drop(*table.added_columns)
    return read_table(spark, data_dir, STORED_TABLES[table])


def bootstrap_from_stored_tables(
    warehouse: AnyWarehouse, data_dir: str, *tables: Table
) -> AnyWarehouse:
    """Initialize any of ``tables`` missing from the warehouse using the ``stored_*`` tables in ``data_dir``.

    All their schemas are validated first. The source files are never modified.
    """
    missing = {
        table: STORED_TABLES[table] for table in tables if not warehouse.exists(table)
    }
    warehouse.together(
        *(
            partial(read_table, warehouse.spark, data_dir, name)
            for name in missing.values()
        )
    )
    warehouse.together(
        *(
            partial(warehouse.adopt, table, table_path(data_dir, name))
            for table, name in missing.items()
        )
    )
    return warehouse
