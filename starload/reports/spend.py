"""Spend reports. Facts are aggregated before joining to type names and are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import WEEKDAYS, month_index, month_start
from starload.functions.numbers import zero_if_null, sum_where
from starload.operators.joins import lookup
from starload.plans.feeds import EXPENSES
from starload.sources.tables import expense_rows
from starload.warehouse.schema import CALENDAR, EXPENSE_FACTS, EXPENSE_TYPES
from starload.warehouse.stored import read_stored


def spend_by_month_and_type(entries: DataFrame) -> DataFrame:
    """Aggregate expenses by branch, calendar month and expense type name.

    Ids and names map one-to-one within a load, so the cleaned entries can be grouped directly
    without joining to the dimensions.
    """
    return entries.groupBy("branch_id", *_year_and_month(), "expense_name").agg(
        F.count("*").alias("n_expenses"), F.sum("amount_spent").alias("total_spent")
    )


def roll_up_spend(facts: DataFrame, expense_types: DataFrame) -> DataFrame:
    """Roll up chain-wide spend by year, month and expense type, with subtotals and a grand total."""
    totals = facts.groupBy(*_year_and_month(), "expense_type_id").agg(
        F.count("*").alias("n"), F.sum("amount_spent").alias("spent")
    )
    named_totals = totals.join(
        _deduplicate_type_names(expense_types), "expense_type_id", "left"
    ).fillna({"expense_name": "(unknown)"})
    grain = F.lit(["type", "month", "year", "all"])[F.bit_count(F.grouping_id())]
    rollup_df = named_totals.rollup("cal_year", "cal_month", "expense_name").agg(
        grain.alias("grain"),
        F.sum("n").alias("n_facts"),
        F.sum("spent").alias("total_spent"),
    )
    return rollup_df.select(
        "grain", "cal_year", "cal_month", "expense_name", "n_facts", "total_spent"
    )


def spend_by_weekday(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pivot branch spend by weekday; ``unmatched`` covers dates with no valid weekday in the calendar."""
    weekday_lookup = calendar.filter(F.col("weekday_name").isin(*WEEKDAYS)).select(
        "date_id", "weekday_name"
    )
    weekday = F.col("weekday_name")
    amount = F.col("amount_spent")
    return (
        lookup(facts, weekday_lookup, ["date_id"])
        .groupBy("branch_id")
        .agg(
            *(
                sum_where(weekday == name, amount).alias(name.lower())
                for name in WEEKDAYS
            ),
            sum_where(weekday.isNull(), amount).alias("unmatched"),
        )
    )


def get_top_expense_types(
    facts: DataFrame, expense_types: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top expense types per branch and year by spend rounded to cents, breaking ties by smallest id."""
    totals = facts.groupBy(
        "branch_id", F.year("date_id").alias("cal_year"), "expense_type_id"
    ).agg(F.sum("amount_spent").alias("total_spent"))
    # Each window partition has one row per expense type, regardless of branch size.
    year_window = Window.partitionBy("branch_id", "cal_year")
    ranked = totals.withColumns(
        {
            "spend_rank": F.row_number().over(
                year_window.orderBy(F.round("total_spent", 2).desc(), "expense_type_id")
            ),
            "spend_share": F.try_divide(
                "total_spent", F.sum("total_spent").over(year_window)
            ),
        }
    )
    return lookup(
        ranked.filter(F.col("spend_rank") <= top_n),
        _deduplicate_type_names(expense_types),
        ["expense_type_id"],
    ).select(
        "branch_id",
        "cal_year",
        "spend_rank",
        "expense_type_id",
        "expense_name",
        "total_spent",
        "spend_share",
    )


def compute_monthly_totals(facts: DataFrame) -> DataFrame:
    """Compute ``total_spent`` for each branch and month that has facts."""
    return facts.groupBy("branch_id", month_start("date_id")).agg(
        F.sum("amount_spent").alias("total_spent")
    )


def compare_months(facts: DataFrame) -> DataFrame:
    """Return monthly spend with month-over-month and year-over-year comparisons and a year-to-date total.

    Window frames range over calendar months, so a month without facts counts as 0 instead of being skipped.
    """
    month_window = Window.partitionBy("branch_id").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("branch_id", F.year("month_start")).orderBy(
        "month_start"
    )

    def get_lagged_spend(n_months: int) -> Column:
        return zero_if_null(
            F.sum("total_spent").over(month_window.rangeBetween(-n_months, -n_months))
        )

    return (
        compute_monthly_totals(facts)
        .withColumns(
            {
                "previous_month_spent": get_lagged_spend(1),
                "previous_year_spent": get_lagged_spend(12),
            }
        )
        .withColumn("month_ratio", F.try_divide("total_spent", "previous_month_spent"))
        .withColumn("year_to_date", F.sum("total_spent").over(ytd_window))
    )


def monthly_branch_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend per branch, expense type and month directly from the raw rows.

    Months are based on the transaction date. As in the fact table, an expense that appears in two runs
    is counted twice.
    """
    return spend_by_month_and_type(EXPENSES.entries(expense_rows(spark, data_dir)))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the chain's stored spend at four grains, each of which sums to the same total.

    ``grain`` is ``type``, ``month``, ``year`` or ``all``. Facts with no expense type name are grouped
    under ``(unknown)``.
    """
    return roll_up_spend(
        read_stored(spark, data_dir, EXPENSE_FACTS),
        read_stored(spark, data_dir, EXPENSE_TYPES.table),
    )


def weekday_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's spend by day of the week.

    Returns one row per branch, with eight amount columns that sum to its total stored spend.
    """
    return spend_by_weekday(
        read_stored(spark, data_dir, EXPENSE_FACTS),
        read_stored(spark, data_dir, CALENDAR),
    )


def top_branch_expense_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three expense types by spend for each branch and year.

    ``spend_share`` is relative to the branch's total spend for that year. Unknown ids are also ranked,
    with a null name.
    """
    return get_top_expense_types(
        read_stored(spark, data_dir, EXPENSE_FACTS),
        read_stored(spark, data_dir, EXPENSE_TYPES.table),
    )


def monthly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's stored spend month over month and year over year.

    Returns one row per branch and month with facts. ``month_ratio`` is null if the previous month has no facts.
    """
    return compare_months(read_stored(spark, data_dir, EXPENSE_FACTS))


def _year_and_month() -> tuple[Column, Column]:
    return F.year("date_id").alias("cal_year"), F.month("date_id").alias("cal_month")


def _deduplicate_type_names(expense_types: DataFrame) -> DataFrame:
    """Keep one name per expense type id so that duplicate ids don't cause join fan-out."""
    return expense_types.groupBy("expense_type_id").agg(
        F.min("expense_name").alias("expense_name")
    )
