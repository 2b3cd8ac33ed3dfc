"""Exactly-once micro-batch writes from a stream to the warehouse.

Branches send rows weeks late and none may be dropped, so no watermark applies and a state store
would grow without bound. The output tables hold the state instead: each batch appends only its own
partial result, its id is committed atomically with it, and the partial results are merged on read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.dedup import flag_possible_duplicates
from starload.scratch import materialize, materialize_with_metrics
from starload.warehouse.parquet import ParquetWarehouse
from starload.warehouse.schema import Table


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, load_id)`` for each micro-batch; a retried batch keeps its load id.

    If ``every`` sets a trigger interval, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. Both modes resume from ``checkpoint``.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so a new stream's load ids never collide with an old one's.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}/{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table of partial aggregates, which ``combine`` reduces to one row per key.

    ``combine`` must accept its own output and be commutative and associative: the result must not depend on
    how its input rows are ordered or batched.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self, warehouse: ParquetWarehouse) -> DataFrame:
        return self._folded(warehouse.read(self.table))

    def add(self, warehouse: ParquetWarehouse, df: DataFrame, load_id: str) -> None:
        """Append a batch's aggregates, unless ``load_id`` is already committed.

        Once the appended data outgrows the last compacted write, the table is compacted instead. That keeps reads
        fast, at an amortized cost of at most twice what the batches themselves write.
        """
        if warehouse.has_load(self.table, load_id):
            return
        *append_sizes, compacted_size = warehouse.write_sizes(self.table) or [0]
        if sum(append_sizes) > compacted_size:
            df = self._folded(df).union(warehouse.read(self.table))
            warehouse.replace(self.table, self.combine(df), load_id)
        else:
            warehouse.append(self.table, self.combine(df), load_id)

    def add_by_day(
        self,
        warehouse: ParquetWarehouse,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str,
    ) -> DataFrame:
        """Like ``add``, but without compaction, for aggregates that rarely overlap and are read by day partition.

        Rows that are unique on ``keys`` need no aggregation, so only possible duplicates are shuffled.
        Returns the batch's aggregates.
        """
        df, metrics = materialize_with_metrics(
            self.table.conform(df), days=F.collect_set(self.table.day_column)
        )
        flagged = flag_possible_duplicates(df, keys)
        aggregated = materialize(
            self._folded(flagged.filter("may_repeat").drop("may_repeat"))
        )
        changes = (
            flagged.filter("NOT may_repeat").drop("may_repeat").unionByName(aggregated)
        )
        if metrics["days"] and not warehouse.has_load(self.table, load_id):
            warehouse.write_days(
                self.table, changes, metrics["days"], replace=False, load_id=load_id
            )
        return changes

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.table.conform(self.combine(df))
