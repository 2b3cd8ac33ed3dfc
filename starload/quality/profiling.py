"""Profiling of raw cells before cleaning, including frequent invalid values that cause rows to be dropped."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import to_timestamp
from starload.functions.numbers import (
    zero_if_null,
    sum_where,
    to_number,
    to_whole_number,
)
from starload.functions.text import strip
from starload.operators.rows import create_small_dataframe, union_by_name
from starload.plans.feeds import FEEDS
from starload.sources.tables import (
    LINEAGE_COLUMNS,
    expense_rows,
    inventory_rows,
    read_sheet_rows,
)

# The sketch's count error is at most 3.5 / 4096 of a column's invalid cells. A 0.75% threshold therefore
# reports every value with a share of at least 1% and none below 0.5%, and the top 200 covers all candidates.
_SKETCH_SIZE = 4096
_SKETCH_TOP_K = 200
_MIN_REPORTED_SHARE = 0.0075

_EXPENSE_PARSERS = {"transaction_date": to_timestamp, "payment": to_number}
_INVENTORY_PARSERS = {"unit_cost": to_number, "qty_out_stock": to_whole_number}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null, blank, padded and distinct counts, maximum length and mode of each string column.

    All columns are profiled in a single pass, and each distinct value is evaluated once.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add zero-count placeholders so that every column gets an output row, even if the input is empty.
    placeholders = [(name, None, 0) for name in columns]
    value_counts = value_counts.union(
        create_small_dataframe(
            df.sparkSession,
            placeholders,
            "column_name string, value string, count bigint",
        )
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("n_rows"),
        sum_where(value.isNull(), count).alias("n_null"),
        sum_where(strip(value) == "", count).alias("n_blank"),
        sum_where((strip(value) != "") & (strip(value) != value), count).alias(
            "n_padded"
        ),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zero_if_null(-most_frequent["rank"]).alias("top_count"),
    )


def find_frequent_invalid_values(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return the values that account for about 1% or more of each column's parse failures.

    Tasks shuffle one small sketch per column, regardless of the cardinality of the invalid values.
    """
    invalid_values = [
        F.when(parse(F.col(name)).isNull(), F.col(name))
        for name, parse in parsers.items()
    ]
    invalid_by_column = F.map_from_arrays(
        F.lit(list(parsers)), F.array(*invalid_values)
    )
    return (
        df.select(F.explode(invalid_by_column).alias("column_name", "value"))
        .dropna()
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k(value, {_SKETCH_TOP_K}, {_SKETCH_SIZE})").alias(
                "top"
            ),
            F.count("*").alias("n_bad"),
        )
        .select(
            "column_name", F.inline("top").alias("cell_text", "approx_count"), "n_bad"
        )
        .filter(F.col("approx_count") >= _MIN_REPORTED_SHARE * F.col("n_bad"))
    )


def profile_raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sheet column of both feeds to assess data quality before cleaning.

    Returns one row per feed and column. A blank cell contains only whitespace; a padded cell has leading
    or trailing whitespace. All counts are exact.
    """
    profiles = []
    for feed in FEEDS.values():
        raw = read_sheet_rows(spark, data_dir, feed.rows_table)
        profile = profile_columns(
            raw, [name for name in raw.columns if name not in LINEAGE_COLUMNS]
        )
        profiles.append(profile.select(F.lit(feed.name).alias("feed"), "*"))
    return union_by_name(profiles)


def approx_frequent_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unparseable dates, payments, costs and quantities.

    Returns one row per column and raw value. Every value with at least 1% of the column's ``n_bad`` cells
    is listed, and none below 0.5%. Use the result to raise common data entry errors with the branches.
    """
    expenses = find_frequent_invalid_values(
        expense_rows(spark, data_dir), _EXPENSE_PARSERS
    )
    return expenses.union(
        find_frequent_invalid_values(
            inventory_rows(spark, data_dir), _INVENTORY_PARSERS
        )
    )
