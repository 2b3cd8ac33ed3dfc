"""Forecast each branch's monthly spend as its baseline level times a chain-wide seasonal index.

Stored amounts contain data entry errors and duplicate loads. To limit their effect, seasonal
indices use fact counts pooled across all branches, and each branch's level is a median.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import month_index, month_start
from starload.functions.numbers import zero_if_null
from starload.scratch import materialize_with_metrics
from starload.warehouse.schema import EXPENSE_FACTS
from starload.warehouse.stored import read_stored

# Lookback window, in months, for estimating a branch's baseline level.
_LEVEL_MONTHS = 12
# A branch with no facts in this many months is treated as closed.
_INACTIVE_MONTHS = 2


def forecast_spend(
    facts: DataFrame, horizon: int = 3, hold_out: bool = True
) -> DataFrame:
    """Forecast ``horizon`` months of spend for every branch with prior history.

    With ``hold_out``, forecast the last months in the table and use their facts only to populate
    ``actual_spent``. Otherwise, forecast the months after the end of the data.
    """
    monthly_spend = facts.groupBy("branch_id", month_start("date_id")).agg(
        F.sum("amount_spent").alias("spent"), F.count("*").alias("n")
    )
    monthly_spend, metrics = materialize_with_metrics(
        monthly_spend, last=F.max("month_start")
    )
    first_month = F.add_months(
        F.lit(metrics["last"] or date.today()), 1 - horizon if hold_out else 1
    )
    # The step is the offset from the first forecast month, so it is negative for training months.
    monthly_spend = monthly_spend.withColumn(
        "step", month_index("month_start") - month_index(first_month)
    )
    step = F.col("step")
    seasonal_index = F.lit(_compute_seasonal_indices(monthly_spend.filter(step < 0)))[
        F.month("month_start") - 1
    ]
    branch_stats = monthly_spend.groupBy("branch_id").agg(
        F.max(F.when(step < 0, step)).alias("last_seen"),
        F.median(
            F.when(step.between(-_LEVEL_MONTHS, -1), F.col("spent") / seasonal_index)
        ).alias("level"),
        F.map_from_entries(
            F.collect_list(F.when(step >= -12, F.struct(step, "spent")))
        ).alias("recent"),
    )
    level = F.when(F.col("last_seen") >= -_INACTIVE_MONTHS, F.col("level"))
    return (
        branch_stats.dropna(subset=["last_seen"])
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .withColumn("month_start", F.add_months(first_month, step))
        .select(
            "branch_id",
            "month_start",
            zero_if_null(F.col("recent")[step]).alias("actual_spent"),
            zero_if_null(F.col("recent")[step - 12]).alias("year_before_spent"),
            zero_if_null(level * seasonal_index).alias("forecast_spent"),
        )
    )


def forecast_branch_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last three stored months, alongside actual and prior-year spend.

    Returns one row per branch and month. Use it to assess the accuracy of ``forecast_spend`` before
    relying on it for budgeting.
    """
    return forecast_spend(read_stored(spark, data_dir, EXPENSE_FACTS))


def _compute_seasonal_indices(monthly_spend: DataFrame) -> list[float]:
    """Return indices for January to December: active branches' fact counts relative to their own averages."""
    branch_avg_count = F.avg("n").over(Window.partitionBy("branch_id"))
    indices = (
        monthly_spend.withColumn("usual", branch_avg_count)
        .groupBy(F.month("month_start"))
        .agg(F.sum("n") / F.sum("usual"))
    )
    index_by_month = dict(indices.collect())
    return [index_by_month.get(month, 1.0) for month in range(1, 13)]
