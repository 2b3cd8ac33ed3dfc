"""Numeric parsing for text cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with an optional exponent. A cast alone would also accept '12d', '0x1p3' and 'NaN'.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def to_number(cell: Column) -> Column:
    """Parse the cell as a finite double, or return null. Thousands separators and currency symbols are unsupported."""
    return _null_if_in(_parse_double(cell), math.inf, -math.inf)


def to_whole_number(cell: Column) -> Column:
    """Parse the cell and truncate toward zero. Return null if it is not numeric or its magnitude is 2^63 or more."""
    # The cast accepts exactly 2^63 and -2^63, mapping them to the bounds of the bigint range.
    return _null_if_in(_parse_double(cell).try_cast("bigint"), 2**63 - 1, -(2**63))


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, amount)))


def _parse_double(cell: Column) -> Column:
    return F.when(cell.rlike(_NUMBER_PATTERN), cell).try_cast("double")


def _null_if_in(column: Column, *values: float) -> Column:
    # Unlike a range check, nullif evaluates its argument only once.
    for value in values:
        column = F.nullif(column, F.lit(value))
    return column
