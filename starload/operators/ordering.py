"""Order-dependent operations on tables or groups too large for a single task.

A window sends a whole group, or the whole table if unpartitioned, to one task. These operators
instead split the rows into range partitions of similar size, process each one, and exchange one
summary row per partition. The partitions are materialized because their bounds are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.scratch import materialize, materialize_with_metrics

_PARTITION_ID_COLUMN = "_slice"
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, sorted by ``order``, which must have no ties."""
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROWS_PER_PARTITION - 1)
    numbered = (
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn(output_column, local_index)
    )
    partitioned, metrics = materialize_with_metrics(
        numbered, several=F.max(_PARTITION_ID_COLUMN) > 0
    )
    offset = (
        _partition_prefix_sum(partitioned, F.lit(1))[0]
        if metrics["several"]
        else F.lit(0)
    )
    return partitioned.withColumn(
        output_column, F.col(output_column) + offset.cast("bigint") + start
    ).drop(_PARTITION_ID_COLUMN)


def running_totals(
    df: DataFrame, order: Sequence[Column | str], **weights: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add the exact running sum of each integer weight and return the result with the grand totals."""
    partitioned = materialize(_range_partition(df, order))
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums, totals = {}, {}
    for name, weight in weights.items():
        decimal_weight = weight.cast(_INTEGER_DECIMAL_TYPE)
        offset, totals[name] = _partition_prefix_sum(partitioned, decimal_weight)
        running_sums[name] = offset + F.sum(decimal_weight).over(running_window)
    return partitioned.withColumns(running_sums).drop(_PARTITION_ID_COLUMN), totals


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a struct of the ``order`` columns from the previous row in the group, or null for the first row.

    Equivalent to ``lag``, but scales to groups of any size. ``order`` must have no ties within a group.
    """
    partitioned, metrics = materialize_with_metrics(
        _range_partition(df, [*keys, *order]),
        filled=F.collect_set(_PARTITION_ID_COLUMN),
    )
    # Copy each partition's last row to the next non-empty partition so lag works across boundaries.
    non_empty_ids = _constant_array(sorted(metrics["filled"])).cast("array<int>")
    next_partition_id = F.get(
        non_empty_ids,
        F.array_position(non_empty_ids, F.col(_PARTITION_ID_COLUMN)).cast("int"),
    )
    last_rows = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        F.max(F.struct(*keys, *order)).alias("last")
    )
    boundary_rows = last_rows.select(
        "last.*", next_partition_id.alias(_PARTITION_ID_COLUMN)
    )
    partition_window = Window.partitionBy(_PARTITION_ID_COLUMN, *keys).orderBy(*order)
    return (
        partitioned.withColumn("_own", F.lit(True))
        .unionByName(
            boundary_rows.dropna(subset=[_PARTITION_ID_COLUMN]),
            allowMissingColumns=True,
        )
        .withColumn(output_column, F.lag(F.struct(*order)).over(partition_window))
        .filter("_own")
        .drop(_PARTITION_ID_COLUMN, "_own")
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return each group's size ``n_values`` and exact ``median``, taking the lower of two middle values.

    Per-partition counts locate the partition containing each group's median, and only that one is searched.
    ``keys`` and ``value_column`` must not contain nulls. ``weight`` names an optional frequency column.
    """
    value_counts = df.groupBy(*keys, value_column).agg(
        (F.sum(weight) if weight else F.count("*")).alias("_n")
    )
    partitioned = materialize(_range_partition(value_counts, [*keys, value_column]))
    group_window = Window.partitionBy(*keys)
    median_rank = F.shiftright(F.col("n_values") + 1, 1)
    median_partitions = (
        partitioned.groupBy(*keys, _PARTITION_ID_COLUMN)
        .agg(F.sum("_n").alias("_size"))
        .withColumn("n_values", F.sum("_size").over(group_window))
        .withColumn(
            "_wanted",
            median_rank
            - F.sum("_size").over(group_window.orderBy(_PARTITION_ID_COLUMN))
            + F.col("_size"),
        )
        .filter(F.col("_wanted").between(1, F.col("_size")))
    )
    cumulative_count = F.sum("_n").over(
        Window.partitionBy(*keys, _PARTITION_ID_COLUMN).orderBy(value_column)
    )
    return (
        partitioned.join(median_partitions, [*keys, _PARTITION_ID_COLUMN])
        .withColumn("_seen", cumulative_count)
        .filter(
            F.col("_wanted").between(F.col("_seen") - F.col("_n") + 1, F.col("_seen"))
        )
        .select(*keys, "n_values", F.col(value_column).alias("median"))
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(
        _PARTITION_ID_COLUMN, F.spark_partition_id()
    )


def _partition_prefix_sum(partitioned: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return a column summing ``weight`` over all preceding partitions, and the grand total."""
    sums = dict(partitioned.groupBy(_PARTITION_ID_COLUMN).agg(F.sum(weight)).collect())
    ordered_sums = (
        int(sums.get(partition_id) or 0)
        for partition_id in range(max(sums, default=0) + 1)
    )
    prefix_sums = list(accumulate(ordered_sums, initial=0))
    return _constant_array(prefix_sums)[F.col(_PARTITION_ID_COLUMN)], prefix_sums[-1]


def _constant_array(values: Sequence[int]) -> Column:
    """Build an array literal. Unlike ``lit``, this sends a long list to Spark in a single call."""
    return F.expr(f"array({', '.join(map(str, values))})")
