"""Recover data lost to branch-specific formatting: day-first dates, formatted amounts and misplaced headers.

Loads never apply these heuristics. The jobs only propose repairs, for someone who knows the branch to review and load.
"""

from __future__ import annotations

from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import to_timestamp
from starload.functions.numbers import to_number
from starload.functions.text import ascii_lower, strip
from starload.operators.joins import lookup
from starload.operators.rows import union_by_name, with_columns_no_pushdown
from starload.plans.expenses import validate_expenses
from starload.scratch import materialize
from starload.sources.monitoring import find_misplaced_headers
from starload.sources.sheets import LAYOUTS, read_manifest_sheets, extract_raw_rows
from starload.sources.tables import POSITION_COLUMNS, LINEAGE_COLUMNS, expense_rows

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_CURRENCY_SIGN = r"\A\p{Sc} ?| ?\p{Sc}\z"
_GROUPED_THOUSANDS = r"\A[1-9]\d{0,2}(?:,\d{3})++(?:\.\d++)?\z"
_DECIMAL_COMMA = r"\A\d++,\d\d?\z"


def find_day_first_repairs(raw: DataFrame) -> DataFrame:
    """Return the dates that month-first parsing rejects or misparses, for branches that use day-first dates.

    A branch is considered day-first when more of its dates parse only as day-first than only as month-first.
    """
    raw_date = F.col("transaction_date")
    date_columns = {
        "plain_date": to_timestamp(raw_date).cast("date"),
        "repaired_date": to_timestamp(raw_date, day_first=True).cast("date"),
    }
    parsed = with_columns_no_pushdown(raw.filter(raw_date.contains("/")), date_columns)
    # Dates that parse in both formats add to both counts and cancel out.
    day_first_scores = parsed.groupBy("branch_id").agg(
        (F.count("repaired_date") - F.count("plain_date")).alias("lead")
    )
    mismatched = parsed.filter(
        F.isnotnull("repaired_date") & ~F.equal_null("plain_date", "repaired_date")
    )
    repairs = lookup(
        mismatched, day_first_scores.filter("lead > 0"), ["branch_id"], "left_semi"
    )
    return repairs.select(*POSITION_COLUMNS, "branch_id", *date_columns)


def find_formatted_payments(raw: DataFrame) -> DataFrame:
    """Return the rows rejected only because of a formatted payment, such as ``$1,200`` or ``147,75``.

    Amounts have at most two decimal places, so a comma before three digits is a thousands separator.
    Amounts in parentheses are refunds and are excluded.
    """
    unparsed = (
        validate_expenses(raw)
        .filter("reason = 'bad_payment'")
        .withColumn("typed", F.col("raw_cells.payment"))
    )
    amount_text = F.col("bare")
    normalized_amount = (
        F.when(amount_text.rlike(_GROUPED_THOUSANDS), F.translate(amount_text, ",", ""))
        .when(amount_text.rlike(_DECIMAL_COMMA), F.translate(amount_text, ",", "."))
        .otherwise(amount_text)
    )
    ascii_digit_text = F.translate(strip(F.col("typed")), _FULL_WIDTH_DIGITS, digits)
    unparsed = unparsed.withColumn(
        "bare", F.regexp_replace(ascii_digit_text, _CURRENCY_SIGN, "")
    )
    recovered = with_columns_no_pushdown(
        unparsed, {"payment": to_number(normalized_amount)}
    ).filter("payment > 0")
    return recovered.select(
        *LINEAGE_COLUMNS,
        "expense_name",
        F.col("typed").alias("payment_text"),
        "payment",
    )


def repair_headers(sheets: DataFrame) -> DataFrame:
    """Return the data rows of files with misplaced headers, relabeled with the detected and normalized headers.

    The result has the input schema, ready for ``extract_raw_rows``. ``sheets`` is read twice, so materialize it first.
    """
    header_rows = find_misplaced_headers(sheets).withColumn(
        "texts", F.transform("texts", _normalize_header)
    )
    header_map = F.map_from_arrays(
        "col_nos", _number_duplicate_headers(F.col("texts"))
    ).alias("names")

    def get_header(col_no: Column) -> Column:
        return F.coalesce(
            F.col("names")[col_no], F.concat(F.lit("Unnamed: "), col_no - 1)
        )

    return (
        lookup(
            sheets,
            header_rows.select("file_id", "header_row_no", header_map),
            ["file_id"],
            "inner",
        )
        .filter("row_no > header_row_no")
        .withColumns(
            {"headers": F.transform("col_nos", get_header), "status": F.lit("ok")}
        )
        .select(*sheets.columns)
    )


def repair_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expense dates from day-first branches that a load misparses, with the corrected date.

    ``plain_date`` is the date as parsed by a load, or null if parsing fails and the row is dropped.
    """
    return find_day_first_repairs(expense_rows(spark, data_dir))


def recover_formatted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expenses rejected only because of a currency symbol or comma, with the recovered amount.

    Returns one row per raw row, including duplicates, with the raw ``payment_text`` and the parsed ``payment``.
    """
    return find_formatted_payments(expense_rows(spark, data_dir))


def recover_misheaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the raw rows of both feeds that are skipped only because of a title row or a malformed header.

    The other feed's columns are null. To append a feed's rows to their runs, pass them to ``load_rows``
    with ``Rerun.APPEND``.
    """
    sheets = repair_headers(materialize(read_manifest_sheets(spark, data_dir)))
    return union_by_name(
        extract_raw_rows(sheets, layout).select(F.lit(layout.feed).alias("feed"), "*")
        for layout in LAYOUTS
    )


def _normalize_header(text: Column) -> Column:
    known_headers = [header for layout in LAYOUTS for header in layout.columns]
    canonical_headers = F.map_from_arrays(
        F.lit([header.lower() for header in known_headers]), F.lit(known_headers)
    )
    return F.coalesce(canonical_headers[ascii_lower(strip(text))], text)


def _number_duplicate_headers(headers: Column) -> Column:
    def add_suffix(header: Column, index: Column) -> Column:
        n_previous = F.size(
            F.filter(F.slice(headers, 1, index), lambda other: other == header)
        )
        return F.when(n_previous > 0, F.concat_ws(".", header, n_previous)).otherwise(
            header
        )

    return F.transform(headers, add_suffix)
