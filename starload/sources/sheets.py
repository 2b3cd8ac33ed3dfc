"""Decode fetched files into raw rows and report each file's load status.

``decode`` is the only Python stage of a load. Its result, *sheets*, has one row per non-empty
sheet row, with the row's cells in the parallel arrays ``col_nos``, ``headers`` and ``texts``.
Every file has a row 1, which represents the file in reports. As a result, neither matching
cells to headers nor reporting needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starload.operators.rows import first_matching_label, with_optional_columns
from starload.scratch import materialize
from starload.sources import xlsx
from starload.sources.fetch import fetch_failure_reason, read_manifest_files
from starload.sources.tables import LINEAGE_COLUMNS, ensure_parallelism, read_table
from starload.warehouse.parquet import open_warehouse
from starload.warehouse.schema import Table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True, eq=False)
class SheetLayout:
    """The expected column layout of a feed's sheets."""

    feed: str
    columns: Mapping[str, str]
    """Maps each known header to its raw column name."""
    key_headers: tuple[str, ...]
    """The headers required for any row to be usable."""
    closed: bool
    """A closed layout rejects a file that lacks a key header, and ignores unknown columns."""

    @property
    def key_cells(self) -> list[str]:
        """The raw column names of the key headers."""
        return [self.columns[header] for header in self.key_headers]


EXPENSE_SHEET = SheetLayout(
    feed="expense",
    columns={
        "Type": "expense_type",
        "TransactionDate": "transaction_date",
        "Payment": "payment",
        "Particulars": "particulars",
        "TransactedBy": "transacted_by",
    },
    key_headers=("Type", "TransactionDate", "Payment"),
    closed=False,
)
INVENTORY_SHEET = SheetLayout(
    feed="inventory",
    columns={
        "Description": "description",
        "Cost": "unit_cost",
        "QtyOutStock": "qty_out_stock",
    },
    key_headers=("Description", "Cost", "QtyOutStock"),
    closed=True,
)
LAYOUTS = (EXPENSE_SHEET, INVENTORY_SHEET)

# The manifest is the source of truth for the branch ID, so this sheet column is discarded.
_BRANCH_ID_HEADER = "Branch_ID"

# A file's status is the first of these that applies, otherwise "ok".
FAILURE_STATUSES = ("not_found", "fetch_error", "unreadable", "missing_columns")
_REPORT_COLUMNS = "file_id bigint, run_date date, feed string, branch_id bigint, status string, n_rows bigint, detail string"
# Loads append their file statuses to the first table; the second holds the latest validation-only run.
SOURCE_REPORT = Table("source_report", _REPORT_COLUMNS)
SOURCE_CHECK = Table("source_check", _REPORT_COLUMNS)


def decode(files: DataFrame) -> DataFrame:
    """Decode files into sheet rows, passing through their other columns and adding ``status`` and ``detail``.

    A file loads completely or not at all. A workbook can't be split across tasks, but the format
    limits a sheet to about a million rows, and the task emits them in small batches.
    """
    inputs = with_optional_columns(files, ["fetch_problem"]).withColumns(
        {
            "file_bytes": F.when(fetch_failure_reason().isNull(), F.col("file_bytes")),
            "required_headers": key_headers_by_feed(
                *(layout for layout in LAYOUTS if layout.closed)
            ),
        }
    )
    passthrough_schema = inputs.drop("file_bytes", "required_headers").schema
    rows = inputs.mapInArrow(
        xlsx.decode_batches,
        StructType([*passthrough_schema, *from_arrow_schema(xlsx.ROW_FIELDS)]),
    )
    decode_failure = first_matching_label(
        unreadable=F.col("error").isNotNull(),
        missing_columns=F.size("missing_headers") > 0,
    )
    status = F.col("status")
    fetch_detail = F.coalesce(
        F.concat(F.lit("answered with status "), "http_status"),
        "fetch_problem",
        F.lit("no answer"),
    )
    detail = (
        F.when(status == "not_found", "no such file")
        .when(status == "fetch_error", fetch_detail)
        .when(status == "unreadable", F.col("error"))
        .when(
            status == "missing_columns",
            F.concat(F.lit("no column "), F.array_join("missing_headers", ", ")),
        )
    )
    return (
        rows.withColumn(
            "status", F.coalesce(fetch_failure_reason(), decode_failure, F.lit("ok"))
        )
        .withColumn("detail", detail)
        .drop("found", "http_status", "fetch_problem", "error", "missing_headers")
    )


def key_headers_by_feed(*layouts: SheetLayout) -> Column:
    """Return the key headers for a row's ``feed``, or null if no layout matches."""
    return F.coalesce(
        *(
            F.when(F.col("feed") == layout.feed, F.lit(list(layout.key_headers)))
            for layout in layouts
        )
    )


def build_file_report(sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file with its load status, failure detail and row count."""
    n_rows = (
        F.when(F.col("status") == "ok", F.col("rows_below"))
        .otherwise(0)
        .alias("n_rows")
    )
    files = sheets.where("row_no = 1")
    return files.select(
        "file_id",
        "run_date",
        "feed",
        "branch_id",
        "status",
        n_rows,
        "detail",
        *extra_columns,
    )


def get_data_rows(sheets: DataFrame) -> DataFrame:
    """Return the non-header rows of files with status ``ok``."""
    return sheets.where("status = 'ok' AND row_no > 1")


def extract_raw_rows(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Map a feed's cells to raw columns by header, regardless of each sheet's columns or their order."""
    rows = get_data_rows(sheets).where(F.col("feed") == layout.feed)
    cells = [
        F.get("texts", (F.array_position("headers", header) - 1).cast("int"))
        for header in layout.columns
    ]
    raw_columns = [
        cell.alias(name) for cell, name in zip(cells, layout.columns.values())
    ]
    if layout.closed:
        return rows.select(*LINEAGE_COLUMNS, *raw_columns).dropna(
            "all", subset=list(layout.columns.values())
        )
    pairs = F.arrays_zip("headers", "texts").cast(
        "array<struct<header:string,cell:string>>"
    )
    extra_cells = F.filter(
        pairs, lambda pair: ~pair["header"].isin(*layout.columns, _BRANCH_ID_HEADER)
    )
    return rows.select(
        *LINEAGE_COLUMNS, *raw_columns, F.sort_array(extra_cells).alias("extra_cells")
    )


def read_manifest_sheets(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Decode the files listed in the manifest in ``data_dir``, dropping ``source_uri`` so it isn't repeated per row."""
    return decode(read_manifest_files(spark, data_dir, feed).drop("source_uri"))


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first sheet of every readable workbook into text cells, whether or not it is in the manifest.

    Returns one row per non-empty cell. Numbers keep their stored digits, formulas use their cached result, and
    dates are formatted like ``2024-03-01 09:30:00``. Errors and strings such as ``N/A`` are treated as empty.
    """
    responses = read_table(spark, data_dir, "workbooks")
    files = responses.withColumns(
        {"found": F.lit(True), "feed": F.lit(None).cast("string")}
    )
    sheets = decode(
        ensure_parallelism(files.where(fetch_failure_reason().isNull()), "file_id")
    )
    return sheets.select(
        "file_id",
        "row_no",
        F.inline(F.arrays_zip("col_nos", "texts")).alias("col_no", "cell_text"),
    )


def read_expense_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the expense workbooks into one table of raw rows.

    Branch and run come from the manifest. Columns beyond the five known ones go into ``extra_cells``,
    because a receipt number may be the only field that distinguishes two expenses.
    """
    return extract_raw_rows(
        read_manifest_sheets(spark, data_dir, EXPENSE_SHEET.feed), EXPENSE_SHEET
    )


def read_inventory_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the inventory workbooks into one table of raw rows.

    Branch and run come from the manifest. A file missing any of the three required headers produces no rows,
    and is recorded in ``source_report`` with the other failed files.
    """
    sheets = materialize(read_manifest_sheets(spark, data_dir, INVENTORY_SHEET.feed))
    open_warehouse(spark, output_dir).append(
        SOURCE_REPORT, build_file_report(sheets).where("status <> 'ok'")
    )
    return extract_raw_rows(sheets, INVENTORY_SHEET)


def source_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every file in the manifest without loading it, and write the results to ``source_check``.

    Returns one row per manifest entry. ``status`` is either ``ok``, with the row count, or one of
    ``FAILURE_STATUSES``, with a ``detail`` message to forward to the branch.
    """
    return open_warehouse(spark, output_dir).save(
        SOURCE_CHECK, build_file_report(read_manifest_sheets(spark, data_dir))
    )
