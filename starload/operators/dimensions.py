"""Build dimension tables and resolve natural keys to surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import calendar_attributes
from starload.operators.dedup import get_first_occurrences
from starload.operators.ordering import number_rows


def build_dimension(
    df: DataFrame, keys: Sequence[str], id_column: str, order: Sequence[str]
) -> DataFrame:
    """Return the distinct ``keys`` with surrogate keys numbered from 1 by first occurrence in ``order``."""
    return number_rows(get_first_occurrences(df, keys, order), order, id_column).select(
        id_column, *keys
    )


def with_calendar_attributes(df: DataFrame) -> DataFrame:
    """Add year, month, day and weekday columns derived from ``date_id``."""
    return df.withColumns(calendar_attributes(F.col("date_id")))


def lookup_surrogate_keys(
    members: DataFrame, dimension: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add each member's surrogate key from ``dimension``, or null if there is no match.

    ``members`` must be distinct. A member stored under several ids gets the smallest, so both
    sides of the join have one row per key, avoiding fan-out and skew.
    """
    return members.join(
        dimension.groupBy(*keys).agg(F.min(id_column).alias(id_column)),
        list(keys),
        "left",
    )
