"""A warehouse backed by plain Parquet directories.

Spark's built-in append and overwrite modes expose partial writes to readers, and lose the old rows
if the write fails. Here every write goes to a new directory, and becomes visible only once its
commit record (a ``Receipt``) exists::

    <root>/<table>/load-000002-5f1c9a2e/part-*.parquet
    <root>/<table>/_receipts/000002.json

Files are never modified or deleted, so an existing DataFrame stays valid while the table
is written, and a crash at any point leaves the last committed state intact.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, replace
from datetime import date
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starload.filesystem import Folder
from starload.functions.dates import in_dates
from starload.operators.rows import union_by_name
from starload.scratch import observe_metrics, new_scratch_path
from starload.session import run_concurrently
from starload.warehouse.base import LoadError, Warehouse
from starload.warehouse.schema import Table


@dataclass(frozen=True)
class Receipt:
    """The commit record of a completed write."""

    folder: str
    """The data path, relative to the table directory, or absolute for files registered by ``adopt``."""
    columns: str
    day_column: str | None
    replaces: bool = False
    """Whether the commit overwrites earlier data: its ``days`` if set, otherwise the whole table."""
    days: list[str] | None = None
    load_id: str | None = None
    adopted: bool = False
    partitioned: bool = False
    n_rows: int | None = None


class ParquetWarehouse(Warehouse):
    """Parquet tables stored under one root directory.

    A write may include a ``load_id``, which is committed atomically with its rows. A retried
    job can then call ``has_load`` to skip work that is already done.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = Folder(spark, root)
        self._known: dict[str, list[Receipt]] = defaultdict(list)
        self._lock = Lock()

    def exists(self, table: Table) -> bool:
        return bool(self._receipts(table.name))

    def load_ids(self, table: Table) -> set[str]:
        return {
            commit.load_id for commit in self._receipts(table.name) if commit.load_id
        }

    def has_load(self, table: Table, load_id: str) -> bool:
        return load_id in self.load_ids(table)

    def count(self, table: Table) -> int:
        return sum(self.write_sizes(table))

    def write_sizes(self, table: Table) -> list[int]:
        """Return each active commit's row count, newest first, reusing stored counts unless partly overwritten."""
        row_counts = []
        for commit, days in self._live(table):
            if commit.n_rows is not None and len(days or ()) == len(commit.days or ()):
                row_counts.append(commit.n_rows)
            else:
                df = self._scan(table, self._path(table, commit))
                row_counts.append(
                    (
                        df.filter(in_dates(table.day_column, days)) if days else df
                    ).count()
                )
        return row_counts

    def days(self, table: Table) -> set[date]:
        return {day for _, days in self._live(table) for day in days or ()}

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        full_scan_paths, scans = [], []
        for commit, active_days in self._live(table):
            if days is not None:
                active_days = (active_days or set()) & set(days)
                if not active_days:
                    continue
            path = self._path(table, commit)
            if active_days is not None and len(active_days) < len(commit.days):
                scans.append(
                    self._scan(table, path).filter(
                        in_dates(table.day_column, active_days)
                    )
                )
            elif commit.partitioned or commit.adopted:
                scans.append(self._scan(table, path))
            else:
                full_scan_paths.append(path)
        if full_scan_paths:
            scans.append(self._scan(table, *full_scan_paths))
        return union_by_name(scans) if scans else self._no_rows(table)

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> int:
        return self._write(table, df, replaces=False, load_id=load_id)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None = None,
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite the table. ``check`` validates the written rows and can raise to abort the commit."""
        return self._write(
            table,
            df,
            replaces=True,
            load_id=load_id,
            partition_by=partition_by,
            check=check,
        )

    def write_days(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[date],
        replace: bool,
        load_id: str | None = None,
    ) -> int:
        """Write the given days. Multi-day writes are partitioned by day to allow partition pruning."""
        days = set(days)
        if len(days) == 1:
            return self._write(table, df, replace, load_id, days)
        rebalanced_df = table.conform(df).hint("rebalance", table.day_column)
        return self._write(
            table, rebalanced_df, replace, load_id, days, partition_by=table.day_column
        )

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        return run_concurrently(self.spark, *steps)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a new table without rewriting them.

        This is a shallow clone: the source files must stay in place and are never modified.
        """
        self._require_absent(table)
        path, n_rows = Folder(self.spark, path).path, self._scan(table, path).count()
        self._publish(
            table,
            1,
            Receipt(path, table.columns, table.day_column, adopted=True, n_rows=n_rows),
        )

    def tables(self) -> list[Table]:
        """List the existing tables, each with the schema of its latest commit."""
        commit_logs = {name: self._receipts(name) for name in self.root.names(".")}
        return [
            Table(name, log[-1].columns, log[-1].day_column)
            for name, log in commit_logs.items()
            if log
        ]

    def create_views(self) -> None:
        """Register the current snapshot of each table as a Spark SQL temporary view."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def unused_folders(self, table: Table) -> list[str]:
        """List directories of overwritten or uncommitted writes, which a retention job may remove between loads."""
        used = {commit.folder for commit, _ in self._live(table)}
        unused = [
            name
            for name in self.root.names(table.name)
            if name.startswith("load-") and name not in used
        ]
        return [self.root.child(f"{table.name}/{name}") for name in unused]

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replaces: bool,
        load_id: str | None,
        days: set[date] | None = None,
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        version = len(self._receipts(table.name)) + 1
        commit = Receipt(
            folder=f"load-{version:06d}-{uuid4().hex[:8]}",
            columns=table.columns,
            day_column=table.day_column,
            replaces=replaces,
            days=None if days is None else sorted(day.isoformat() for day in days),
            load_id=load_id,
            partitioned=partition_by is not None,
        )
        path = self._path(table, commit)
        observed_df, metrics = observe_metrics(
            table.conform(df), **self._counts(table, days)
        )
        observed_df.write.parquet(path, partitionBy=partition_by)
        n_rows = self._accepted(table, metrics.get)
        if check:
            check(self._scan(table, path))
        self._publish(table, version, replace(commit, n_rows=n_rows))
        return n_rows

    def _publish(self, table: Table, version: int, commit: Receipt) -> None:
        try:
            self.root.create_text(
                _commit_record_path(table.name, version), json.dumps(asdict(commit))
            )
        except FileExistsError as exc:
            raise LoadError(f"another job wrote {table.name} in the meantime") from exc

    def _receipts(self, table_name: str) -> list[Receipt]:
        """Return all commit records in version order. They are immutable, so only uncached ones are read."""
        with self._lock:
            cached = self._known[table_name]
            while self.root.exists(
                path := _commit_record_path(table_name, len(cached) + 1)
            ):
                cached.append(Receipt(**json.loads(self.root.read_text(path))))
            return list(cached)

    def _live(self, table: Table) -> Iterator[tuple[Receipt, set[date] | None]]:
        """Yield active commits, newest first, each with its days that no later commit has overwritten."""
        overwritten_days: set[date] = set()
        for commit in reversed(self._receipts(table.name)):
            if commit.days is None:
                yield commit, None
                if commit.replaces:
                    return
            elif days := set(map(date.fromisoformat, commit.days)) - overwritten_days:
                yield commit, days
                if commit.replaces:
                    overwritten_days |= days

    def _path(self, table: Table, commit: Receipt) -> str:
        return (
            commit.folder
            if commit.adopted
            else self.root.child(f"{table.name}/{commit.folder}")
        )

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(*paths)
            .select(*table.schema.names)
        )


def open_warehouse(spark: SparkSession, root: str | None = None) -> ParquetWarehouse:
    """Open the warehouse at ``root``, defaulting to a new, empty one in the session's shared scratch directory."""
    return ParquetWarehouse(spark, root or new_scratch_path(spark, "warehouse"))


def _commit_record_path(table_name: str, version: int) -> str:
    return f"{table_name}/_receipts/{version:06d}.json"
