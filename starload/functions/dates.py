"""Date parsing for text cells, calendar attributes and date predicates."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Years 1678 to 2261, the range that fits the nanosecond timestamps used by downstream tools.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_ISO_DATE_PATTERN = (
    rf"\A\s*+{_YEAR_PATTERN}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d++)?)?)?\s*+\z"
)
_SLASH_DATE_PATTERN = (
    rf"\A\s*+\d\d?/\d\d?/{_YEAR_PATTERN}(?: \d\d?:\d\d(?::\d\d)?)?\s*+\z"
)
# Maximum lookback for the IN list in ``not_in_dates``, so that one outlier date can't make the list huge.
_MAX_IN_LIST_DAYS = 10 * 366


def to_timestamp(cell: Column, day_first: bool = False) -> Column:
    """Parse ``2024-03-01[ 9:30[:00[.5]]]`` or ``3/1/2024[ 9:30[:00]]`` as a timestamp without time zone.

    Anything else returns null, including invalid dates, bare numbers and timestamps with a time zone.
    The result does not depend on other rows or on the session time zone.
    """
    reordered = F.regexp_replace(
        cell, r"(\d+)/(\d+)/(\d+)", "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    iso = F.when(cell.rlike(_ISO_DATE_PATTERN), cell).when(
        cell.rlike(_SLASH_DATE_PATTERN), reordered
    )
    return iso.try_cast("timestamp_ntz")


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the attribute columns of the calendar dimension."""
    return {
        "cal_year": F.year(date_col),
        "cal_month": F.month(date_col),
        "cal_day": F.dayofmonth(date_col),
        "weekday_name": weekday_name(date_col),
    }


def weekday_name(date_col: Column) -> Column:
    """Return the full English weekday name, regardless of locale and time zone."""
    return F.lit(list(WEEKDAYS))[F.weekday(date_col)]


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month").alias("month_start")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number, for window frames and month differences."""
    return F.year(date_col) * 12 + F.month(date_col)


def date_array(dates: Iterable[date]) -> Column:
    """Build a sorted array literal of dates as a single Spark expression."""
    return F.expr(f"array({_format_date_literals(dates)})").cast("array<date>")


def in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate over ``dates`` that is pushed down to the scan."""
    literals = _format_date_literals(dates)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def not_in_dates(column: str, dates: Collection[date]) -> Column:
    """Negate ``in_dates`` in a form that lets the scan skip row groups containing only the excluded dates.

    Spark does not push a long ``NOT IN`` down to the Parquet reader, so the predicate also explicitly
    matches the remaining dates: those before, between and after ``dates``.
    """
    not_excluded = ~in_dates(column, dates)
    if not dates:
        return not_excluded
    end = max(dates)
    start = date.fromordinal(
        max(min(dates).toordinal(), end.toordinal() - _MAX_IN_LIST_DAYS)
    )
    gap_dates = set(
        map(date.fromordinal, range(start.toordinal(), end.toordinal()))
    ) - set(dates)
    return not_excluded & (
        ~F.col(column).between(start, end) | in_dates(column, gap_dates)
    )


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
