"""Inventory snapshot reports: valuation, movements, stockouts and days of cover.

Every report starts from ``get_stock_levels``, which deduplicates snapshots that were loaded twice.
After that, a window partition over one branch's product, or over one branch's dates, holds one row
per snapshot and stays small regardless of the branch's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.dates import month_start
from starload.functions.numbers import zero_if_null
from starload.operators.joins import lookup
from starload.operators.ordering import running_totals
from starload.operators.rows import first_matching_label, union_by_name
from starload.reports.spend import compute_monthly_totals
from starload.warehouse.schema import EXPENSE_FACTS, INVENTORY_FACTS, PRODUCTS
from starload.warehouse.stored import read_stored

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def get_stock_levels(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by date, branch and product, keeping the highest stock level."""
    return facts.groupBy("date_id", "branch_id", "product_id").agg(
        F.max("stock_level").alias("stock_level")
    )


def get_snapshot_listings(facts: DataFrame) -> DataFrame:
    """Return stock levels with the ``snapshot_no``, ``previous_date`` and ``next_date`` of the branch's snapshot."""
    branch_window = Window.partitionBy("branch_id").orderBy("date_id")
    sequence_columns = {
        "snapshot_no": F.row_number().over(branch_window),
        "previous_date": F.lag("date_id").over(branch_window),
        "next_date": F.lead("date_id").over(branch_window),
    }
    snapshots = (
        facts.select("branch_id", "date_id").distinct().withColumns(sequence_columns)
    )
    return lookup(get_stock_levels(facts), snapshots, ["branch_id", "date_id"])


def product_history_window() -> WindowSpec:
    """Return a window partitioned by branch and product, ordered by ascending date."""
    return Window.partitionBy("branch_id", "product_id").orderBy("date_id")


def compute_snapshot_values(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each snapshot's counts and value at cost. Unpriced products are excluded from the value."""
    level = F.col("stock_level")
    return (
        lookup(get_stock_levels(facts), _get_lowest_prices(products), ["product_id"])
        .groupBy("date_id", "branch_id")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(level == 0).alias("n_out_of_stock"),
            F.count_if(F.isnull("unit_price")).alias("n_unpriced"),
            F.try_sum(level).alias("total_units"),
            zero_if_null(F.sum(level * F.col("unit_price"))).alias("stock_value"),
        )
    )


def compute_level_changes(facts: DataFrame) -> DataFrame:
    """Compute the changes between each branch's consecutive snapshots. Level 0 still counts as listed."""
    level = F.col("stock_level")
    previous_level = F.col("previous_level")
    history_window = product_history_window()
    in_previous_snapshot = F.lag("date_id").over(history_window) == F.col(
        "previous_date"
    )
    listings = get_snapshot_listings(facts).withColumns(
        {
            "previous_level": F.when(
                in_previous_snapshot, F.lag(level).over(history_window)
            ),
            "leaves": ~F.lead("date_id")
            .over(history_window)
            .eqNullSafe(F.col("next_date")),
        }
    )
    # Each row yields a candidate change for its own snapshot, plus a removal if the next one omits the product.
    current_change = F.struct("date_id", "previous_date", previous_level, level)
    removal = F.struct(
        F.col("next_date").alias("date_id"),
        F.when(F.col("leaves"), F.col("date_id")).alias("previous_date"),
        level.alias("previous_level"),
        F.lit(None).cast("bigint").alias("stock_level"),
    )
    movement = first_matching_label(
        added=previous_level.isNull(),
        removed=level.isNull(),
        up=level > previous_level,
        down=level < previous_level,
    )
    return (
        listings.select(
            "branch_id", "product_id", F.inline(F.array(current_change, removal))
        )
        .withColumn("movement", movement)
        .dropna(subset=["previous_date", "movement"])
    )


def find_stockout_periods(facts: DataFrame) -> DataFrame:
    """Find periods of consecutive snapshots in which a branch lists a product at level 0."""
    history_window = product_history_window()
    is_restocked = (F.lead("date_id").over(history_window) == F.col("next_date")) & (
        F.lead("stock_level").over(history_window) > 0
    )
    return (
        get_snapshot_listings(facts)
        .withColumn("refilled_on", F.when(is_restocked, F.col("next_date")))
        .filter("stock_level = 0")
        # Gaps and islands: snapshot number minus row number is constant within a period, so it identifies the period.
        .withColumn("spell", F.col("snapshot_no") - F.row_number().over(history_window))
        .groupBy("branch_id", "product_id", "spell")
        .agg(
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            F.count("*").alias("n_snapshots"),
            F.max("refilled_on").alias("restocked_on"),
        )
        .drop("spell")
    )


def assign_abc_classes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Classify products by cumulative share of the branches' latest stock value: A up to 80%, B up to 95%, then C.

    Values are whole cents, so class boundaries don't depend on summation order. The arithmetic uses
    decimals: a product whose units or value overflow 64 bits keeps its rank and class, with a null in that
    column. Only a value of 30 or more digits raises an error, which identifies the product.
    """
    latest_levels = get_stock_levels(
        lookup(
            facts,
            _get_latest_snapshot_dates(facts),
            ["branch_id", "date_id"],
            "left_semi",
        )
    )
    unit_totals = latest_levels.groupBy("product_id").agg(
        F.sum(F.col("stock_level").cast(_EXACT_DECIMAL_TYPE)).alias("total_units")
    )
    value = F.col("value_cents")
    price_cents = F.round(F.col("unit_price") * 100)
    overflow_error = F.raise_error(
        F.format_string(
            "the stock of product %d is worth too much to add up", "product_id"
        )
    )
    exact_value = F.when(
        F.col("total_units") * price_cents < 1e29,
        F.col("total_units") * price_cents.cast(_EXACT_DECIMAL_TYPE),
    ).otherwise(overflow_error)
    product_values = (
        unit_totals.join(_get_lowest_prices(products), "product_id")
        .withColumn("value_cents", F.when(F.col("total_units") > 0, exact_value))
        .filter(value > 0)
    )
    ranked, totals = running_totals(
        product_values, [value.desc(), F.col("product_id")], rank=F.lit(1), so_far=value
    )
    total_value = F.lit(str(totals["so_far"])).cast(_EXACT_DECIMAL_TYPE)

    def is_prior_share_below(percent: int) -> Column:
        return (F.col("so_far") - value) * 100 < total_value * percent

    return ranked.select(
        "product_id",
        F.col("total_units").try_cast("bigint"),
        value.try_cast("bigint"),
        F.col("rank").cast("bigint").alias("value_rank"),
        F.try_divide(F.col("so_far").cast("double"), total_value.cast("double")).alias(
            "cumulative_share"
        ),
        first_matching_label(
            A=is_prior_share_below(80), B=is_prior_share_below(95), C=F.lit(True)
        ).alias("abc_class"),
    )


def days_of_cover(facts: DataFrame) -> DataFrame:
    """Estimate days of cover for each product in a branch's latest snapshot from its historical usage rate."""
    used = F.col("used")
    usage = (
        get_stock_levels(facts)
        .withColumn(
            "used",
            F.greatest(
                F.lag("stock_level").over(product_history_window())
                - F.col("stock_level"),
                F.lit(0),
            ),
        )
        .groupBy("branch_id", "product_id")
        .agg(
            F.max("date_id").alias("date_id"),
            F.max_by("stock_level", "date_id").alias("stock_level"),
            F.try_sum(used).alias("units_used"),
            F.datediff(F.max("date_id"), F.min("date_id")).alias("days_observed"),
            F.max(F.when(used > 0, F.col("date_id"))).alias("last_decrease_on"),
        )
    )
    cover_days = F.try_divide(
        F.col("stock_level").cast("double") * F.col("days_observed"),
        F.col("units_used"),
    )
    return lookup(
        usage, _get_latest_snapshot_dates(facts), ["branch_id", "date_id"], "left_semi"
    ).select(
        "branch_id",
        "product_id",
        "stock_level",
        "units_used",
        "days_observed",
        cover_days.alias("days_of_cover"),
        "last_decrease_on",
    )


def compare_spend_to_stock(
    expenses: DataFrame, stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each branch's monthly spend and closing stock value.

    Stock is not additive over time: the closing value comes from the latest snapshot as of month end, however old.
    """
    snapshot = F.struct(
        F.col("date_id").alias("snapshot_date"),
        F.col("stock_value").alias("closing_value"),
    )
    snapshots = compute_snapshot_values(stock, products).select(
        "branch_id", month_start("date_id"), snapshot.alias("snapshot")
    )
    return (
        union_by_name([compute_monthly_totals(expenses), snapshots])
        .groupBy("branch_id", "month_start")
        .agg(
            zero_if_null(F.sum("total_spent")).alias("total_spent"),
            F.max("snapshot").alias("snapshot"),
        )
        .withColumn(
            "closing",
            F.max("snapshot").over(
                Window.partitionBy("branch_id").orderBy("month_start")
            ),
        )
        .select("branch_id", "month_start", "total_spent", "closing.*")
        .withColumn("spend_to_stock", F.try_divide("total_spent", "closing_value"))
    )


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stock value of each stored snapshot, at cost.

    Returns one row per date and branch. A product ID with several stored prices uses the lowest, and
    ``n_unpriced`` counts the products excluded from the value.
    """
    return compute_snapshot_values(
        read_stored(spark, data_dir, INVENTORY_FACTS),
        read_stored(spark, data_dir, PRODUCTS.table),
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored snapshots to a change log, for systems that consume incremental updates.

    Returns one row per product that was ``added``, ``removed``, or went ``up`` or ``down`` since the branch's
    previous snapshot. Replaying these changes on a branch's first snapshot reproduces each later one.
    """
    return compute_level_changes(read_stored(spark, data_dir, INVENTORY_FACTS))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long products were out of stock.

    Returns one row per branch, product and period of consecutive snapshots at level 0. ``restocked_on`` is
    null if the stockout is ongoing, or ended because the product was no longer listed.
    """
    return find_stockout_periods(read_stored(spark, data_dir, INVENTORY_FACTS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes by current stock value, to prioritize products for monitoring.

    Returns one row per priced product that is in stock in any branch's latest snapshot. A product's class
    depends on the cumulative share of value ranked before it; ties are broken by ascending product ID.
    """
    return assign_abc_classes(
        read_stored(spark, data_dir, INVENTORY_FACTS),
        read_stored(spark, data_dir, PRODUCTS.table),
    )


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days of cover, to identify non-moving stock and products that need reordering soon.

    Returns one row per product in a branch's latest snapshot. ``units_used`` sums the decreases between the
    snapshots that list it, and ``days_of_cover`` is null if there were none.
    """
    return days_of_cover(read_stored(spark, data_dir, INVENTORY_FACTS))


def monthly_spend_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's monthly spend with its month-end stock value.

    Returns one row per branch and month with expense or inventory facts. Stock is valued as in
    ``stock_valuation``, and is null before the branch's first snapshot.
    """
    tables = (EXPENSE_FACTS, INVENTORY_FACTS, PRODUCTS.table)
    return compare_spend_to_stock(
        *(read_stored(spark, data_dir, table) for table in tables)
    )


def _get_lowest_prices(products: DataFrame) -> DataFrame:
    """Return the lowest price per product ID, so that duplicate IDs don't double-count stock in joins."""
    return products.groupBy("product_id").agg(F.min("unit_price").alias("unit_price"))


def _get_latest_snapshot_dates(facts: DataFrame) -> DataFrame:
    return facts.groupBy("branch_id").agg(F.max("date_id").alias("date_id"))
