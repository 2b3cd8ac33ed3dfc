"""Deterministic deduplication."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import flag_join_candidates


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row of each group by ``order``.

    Null keys compare equal. ``totals`` are extra aggregates over the whole group, such as its size.
    Partial aggregation lets each task reduce its part of a skewed group to one row before
    the shuffle. ``dropDuplicates`` would keep an arbitrary row instead.
    """
    value_columns = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    # Spark uses sort-based aggregation for structs; a leading hash resolves most comparisons in eight bytes.
    aggregated = rows.groupBy(F.xxhash64(*keys), *keys).agg(
        F.min(F.struct(*value_columns)).alias("_first"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"_first.{name}" for name in rows.columns), *totals
    )


def flag_possible_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``may_repeat`` flag that is false only for rows guaranteed to be unique on ``keys``.

    Only hashes are shuffled, so when duplicates are rare, few full rows need to go through ``keep_first``.
    The input is scanned once here and again when the result is evaluated.
    """
    duplicate_hashes = (
        rows.groupBy(F.xxhash64(*keys)).count().filter("count > 1").drop("count")
    )
    return flag_join_candidates(rows, keys, duplicate_hashes, "may_repeat")


def get_first_occurrences(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the distinct values of ``keys``, each with the ``order`` columns of its first row."""
    return keep_first(rows.select(*keys, *order), keys, order)


def count_by_day(rows: DataFrame, date_column: str) -> Counter[date]:
    """Count rows per day. The collected result is bounded by the number of dates, not the data volume."""
    return Counter(dict(rows.groupBy(date_column).count().collect()))


def collect_distinct_days(rows: DataFrame, date_column: str) -> list[date]:
    """Return the distinct non-null dates in ``date_column``, in ascending order."""
    return sorted(day for day in count_by_day(rows, date_column) if day is not None)
