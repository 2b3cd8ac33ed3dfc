"""Clean raw expense rows.

Raw rows consist of the ``LINEAGE_COLUMNS`` and string columns. Extra columns, such as
``receipt``, are passed through unchanged and become part of the deduplication key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import to_timestamp
from starload.functions.numbers import to_number
from starload.functions.text import strip, title_case
from starload.operators.dedup import keep_first
from starload.operators.rows import (
    all_null,
    any_null,
    first_matching_label,
    with_columns_no_pushdown,
    with_optional_columns,
)
from starload.sources.tables import POSITION_COLUMNS, LINEAGE_COLUMNS, expense_rows

REQUIRED_COLUMNS = ("expense_type", "transaction_date", "payment")
OPTIONAL_COLUMNS = ("particulars", "transacted_by")


def normalize_text(raw: DataFrame) -> DataFrame:
    """Normalize surrounding whitespace and case so that variants of an expense type or clerk name compare equal.

    Adds ``expense_name`` and cleans the optional text columns, which may be missing from the input.
    """
    column_mapping = {
        "expense_name": "expense_type",
        "particulars": "particulars",
        "transacted_by": "transacted_by",
    }
    return (
        with_optional_columns(raw, OPTIONAL_COLUMNS)
        .withColumns(
            {target: strip(F.col(source)) for target, source in column_mapping.items()}
        )
        .withColumns(
            {
                name: title_case(F.col(name))
                for name in ("expense_name", "transacted_by")
            }
        )
    )


def validate_expenses(raw: DataFrame) -> DataFrame:
    """Clean and validate every row without dropping any.

    Adds a ``valid`` flag, the rejection ``reason``, and the original values as ``raw_cells``.
    """
    data_columns = [name for name in raw.columns if name not in LINEAGE_COLUMNS]
    extra_columns = [
        name for name in data_columns if name not in REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    ]
    parsed = with_columns_no_pushdown(
        raw,
        {
            "transaction_ts": to_timestamp(F.col("transaction_date")),
            "_amount": to_number(F.col("payment")),
        },
    )
    rejection_reason = first_matching_label(
        missing_field=any_null(REQUIRED_COLUMNS),
        bad_date=F.col("transaction_ts").isNull(),
        bad_payment=F.col("_amount").isNull(),
        not_positive=F.col("_amount") <= 0,
    )
    validation_columns = {
        "valid": rejection_reason.isNull(),
        "reason": F.when(all_null(data_columns), "blank").otherwise(rejection_reason),
        "raw_cells": F.struct(*data_columns),
    }
    cleaned_columns = [
        "expense_name",
        "transaction_ts",
        F.col("_amount").alias("payment"),
        *OPTIONAL_COLUMNS,
        *extra_columns,
    ]
    return normalize_text(parsed.withColumns(validation_columns)).select(
        *LINEAGE_COLUMNS, *cleaned_columns, *validation_columns
    )


def get_valid_expenses(raw: DataFrame) -> DataFrame:
    """Return cleaned rows with an expense type, a parseable date and a positive payment, including duplicates."""
    return validate_expenses(raw).filter("valid").drop("valid", "reason", "raw_cells")


def get_expense_dedup_keys(cleaned: DataFrame) -> list[str]:
    """Return the deduplication key for expenses: the branch and all data columns."""
    metadata_columns = (
        *POSITION_COLUMNS,
        "run_date",
        "n_copies",
        "valid",
        "reason",
        "raw_cells",
    )
    return [name for name in cleaned.columns if name not in metadata_columns]


def kept_expenses(raw: DataFrame) -> DataFrame:
    """Deduplicate valid expenses within each run, keeping the first row and counting occurrences in ``n_copies``."""
    valid_df = get_valid_expenses(raw)
    return keep_first(
        valid_df,
        ["run_date", *get_expense_dedup_keys(valid_df)],
        POSITION_COLUMNS,
        n_copies=F.count("*"),
    )


def transaction_day() -> Column:
    return F.col("transaction_ts").cast("date").alias("date_id")


def normalize_expense_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's trimmed particulars and its trimmed, title-cased expense type and clerk name.

    Nulls are preserved, and whitespace-only values become ``''``. Accents and internal spaces are
    unchanged.
    """
    return normalize_text(expense_rows(spark, data_dir)).select(
        *POSITION_COLUMNS, "expense_name", *OPTIONAL_COLUMNS
    )


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed transaction timestamp and date for each raw row.

    Both are null if the value can't be parsed, so a malformed date never fails a load; see
    ``to_timestamp``.
    """
    parsed = expense_rows(spark, data_dir).withColumn(
        "transaction_ts", to_timestamp(F.col("transaction_date"))
    )
    return parsed.select(*POSITION_COLUMNS, "transaction_ts", transaction_day())


def clean_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated, normalized and deduplicated expenses to load.

    Rows are duplicates if their run, branch and all cleaned values match, even across files. The
    first by file and row is kept. An expense that appears in two runs is kept in both.
    """
    return kept_expenses(expense_rows(spark, data_dir)).drop("n_copies")
