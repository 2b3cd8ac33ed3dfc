"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. In a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1), preserving order."""
    return F.shiftright(hash_value, 11) / float(1 << 53) + 0.5
