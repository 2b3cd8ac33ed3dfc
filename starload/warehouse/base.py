"""The storage interface that loads use to read and write the star schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import in_dates
from starload.operators.joins import lookup
from starload.operators.rows import create_small_dataframe
from starload.scratch import materialize_with_metrics
from starload.warehouse.schema import BRANCH_RUN_KEY, Table


class LoadError(RuntimeError):
    """Raised when a load finds the warehouse, or the data it wrote there, in an invalid state."""


class Warehouse(ABC):
    """A store of named tables that supports one writer at a time.

    A table is created on its first write. Writes return the number of rows written,
    and a failed write raises without adding any rows.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been written."""

    @abstractmethod
    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``days``. Return an empty DataFrame if it doesn't exist."""

    @abstractmethod
    def count(self, table: Table) -> int:
        """Return the table's row count without loading the rows into Spark."""

    @abstractmethod
    def days(self, table: Table) -> set[date]:
        """Return the partition dates written with ``write_days``."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to the table."""

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the entire table with ``df``."""

    @abstractmethod
    def write_days(
        self, table: Table, df: DataFrame, days: Collection[date], replace: bool
    ) -> int:
        """Append ``df`` to the partitions for ``days``, or overwrite them if ``replace`` is true.

        An overwritten partition with no rows in ``df`` ends up empty. Other partitions are unchanged.
        """

    @abstractmethod
    def adopt(self, table: Table, path: str) -> None:
        """Initialize a table that doesn't exist yet from the Parquet files at ``path``."""

    def append_exactly(self, table: Table, df: DataFrame) -> int:
        """Append ``df``, or fail with the table unchanged if any value would be truncated, padded or rounded."""
        return self.append(table, df)

    def replace_branches(
        self,
        table: Table,
        df: DataFrame,
        run_dates: Collection[date],
        branches: DataFrame,
    ) -> int:
        """Atomically replace the rows matching the ``run_date`` and ``branch_id`` pairs in ``branches`` with ``df``.

        Files are immutable, so by default the other branches' rows for ``run_dates`` are rewritten too.
        """
        new_df, metrics = materialize_with_metrics(
            table.conform(df), n_rows=F.count("*")
        )
        unchanged_df = lookup(
            self.read(table, run_dates), branches, BRANCH_RUN_KEY, "left_anti"
        )
        self.write_days(
            table, unchanged_df.unionByName(new_df), run_dates, replace=True
        )
        return metrics["n_rows"]

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and read it back."""
        self.replace(table, df)
        return self.read(table)

    def log(self, table: Table, rows: Iterable[Sequence]) -> None:
        """Append a few log rows to a table, with the current UTC timestamp as the first column."""
        now = datetime.now(timezone.utc)
        self.append(
            table,
            create_small_dataframe(
                self.spark, [(now, *row) for row in rows], table.columns
            ).coalesce(1),
        )

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run steps that use different tables, concurrently if the backend supports it."""
        return [step() for step in steps]

    @staticmethod
    def _counts(table: Table, days: Collection[date] | None) -> dict[str, Column]:
        """Return the row count metrics to observe during a write, for validation by ``_accepted``."""
        in_target_days = (
            F.lit(True) if days is None else in_dates(table.day_column, days)
        )
        return {"n_rows": F.count("*"), "n_belonging": F.count_if(in_target_days)}

    @staticmethod
    def _accepted(table: Table, counts: Mapping[str, int]) -> int:
        """Return the written row count. Raise on rows outside the target partitions, as a replay would miss them."""
        if n_out_of_range := counts["n_rows"] - counts["n_belonging"]:
            raise LoadError(
                f"{n_out_of_range} rows for {table.name} lie outside the days being written"
            )
        return counts["n_rows"]

    def _require_absent(self, table: Table) -> None:
        if self.exists(table):
            raise LoadError(f"{table.name} already exists")

    def _no_rows(self, table: Table) -> DataFrame:
        return create_small_dataframe(self.spark, [], table.columns)
