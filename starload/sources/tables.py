"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.operators.rows import require_columns, with_optional_columns
from starload.session import task_count

# A sheet row's position within its run and across runs. Spark does not preserve row order, so these
# columns determine which duplicate is kept and how ids are assigned to dimension members.
POSITION_COLUMNS = ("file_id", "row_no")
SOURCE_ORDER = ("run_date", *POSITION_COLUMNS)
LINEAGE_COLUMNS = (*POSITION_COLUMNS, "run_date", "branch_id")

LINEAGE_SCHEMA = "file_id bigint, row_no bigint, run_date date, branch_id bigint"
SCHEMAS = {
    "branch_files": "file_id bigint, run_date date, feed string, branch_id bigint, source_uri string",
    "workbooks": "file_id bigint, http_status int, file_bytes binary",
    "resent_workbooks": "resend_id bigint, file_id bigint, fetched_on date, http_status int, file_bytes binary",
    "expense_rows": f"{LINEAGE_SCHEMA}, expense_type string, transaction_date string, payment string, "
    "particulars string, transacted_by string, receipt string",
    "inventory_rows": f"{LINEAGE_SCHEMA}, description string, unit_cost string, qty_out_stock string",
    "stored_expense_types": "expense_type_id bigint, expense_name string",
    "stored_products": "product_id bigint, product_name string, unit_price double",
    "stored_dates": "date_id date, cal_year int, cal_month int, cal_day int, weekday_name string",
    "stored_expense_facts": "date_id date, branch_id bigint, expense_type_id bigint, amount_spent double",
    "stored_inventory_facts": "date_id date, branch_id bigint, product_id bigint, stock_level bigint",
}
_OPTIONAL_COLUMNS = {"expense_rows": ("particulars", "transacted_by", "receipt")}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, failing fast if a required column is missing."""
    path = table_path(data_dir, name)
    df = with_optional_columns(
        spark.read.parquet(path), _OPTIONAL_COLUMNS.get(name, ())
    )
    require_columns(df, StructType.fromDDL(SCHEMAS[name]).names, path)
    return df


def read_sheet_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw cell values for cleaning.

    Parsing costs several times more than reading, so the table is repartitioned first if its input
    partitions would leave most cores idle. A large table is never shuffled here, though Spark may
    pack its files into somewhat fewer partitions than there are cores.
    """
    return ensure_parallelism(
        read_table(spark, data_dir, name), *POSITION_COLUMNS, enough=0.5
    )


def ensure_parallelism(df: DataFrame, *keys: str, enough: float = 1.0) -> DataFrame:
    """Repartition ``df`` by ``keys`` if it has fewer than ``enough`` partitions per core."""
    n_tasks = task_count(df.sparkSession)
    return (
        df.repartition(n_tasks, *keys)
        if df.rdd.getNumPartitions() < enough * n_tasks
        else df
    )


def expense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheet_rows(spark, data_dir, "expense_rows")


def inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheet_rows(spark, data_dir, "inventory_rows")


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new Parquet files from ``path`` using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
