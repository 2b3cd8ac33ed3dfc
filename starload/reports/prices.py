"""Price history and cross-branch price comparisons by product name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.dedup import keep_first
from starload.operators.joins import lookup, pin_and_weigh
from starload.operators.ordering import lower_median
from starload.plans.inventory import get_valid_stock_counts
from starload.scratch import materialize
from starload.sources.tables import POSITION_COLUMNS, inventory_rows
from starload.warehouse.parquet import open_warehouse
from starload.warehouse.schema import Table

PRICE_HISTORY = Table(
    "product_price_history",
    "branch_id bigint, product_name string, valid_from date, valid_to date, "
    "unit_price double, previous_price double, n_snapshots bigint",
)


def build_price_periods(stock_counts: DataFrame) -> DataFrame:
    """Build price validity periods per branch and product name; ``valid_to`` is exclusive.

    Prices come from the first row per branch, name and run, so ``stock_counts`` may contain duplicates.
    """
    keys = ["branch_id", "product_name"]
    history_window = Window.partitionBy(*keys).orderBy("run_date")
    run_prices = keep_first(
        stock_counts.select(*keys, "run_date", *POSITION_COLUMNS, "unit_price"),
        [*keys, "run_date"],
        POSITION_COLUMNS,
    )
    period_starts = run_prices.withColumns(
        {
            "previous_price": F.lag("unit_price").over(history_window),
            "listings_left": F.count("*").over(Window.partitionBy(*keys))
            - F.row_number().over(history_window)
            + 1,
        }
    ).filter(~F.equal_null("unit_price", "previous_price"))
    return period_starts.select(
        *keys,
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(history_window).alias("valid_to"),
        "unit_price",
        "previous_price",
        (
            F.col("listings_left")
            - F.lead("listings_left", default=0).over(history_window)
        ).alias("n_snapshots"),
    )


def compute_price_spreads(stock_counts: DataFrame) -> DataFrame:
    """Summarize product names priced differently across branches in a run, using each branch's lowest price."""
    group_keys = ["run_date", "product_name"]
    price = F.col("price")
    prices = materialize(
        stock_counts.groupBy(*group_keys, "branch_id")
        .agg(F.min("unit_price").alias("price"))
        .groupBy(*group_keys, "price")
        .agg(F.count("*").alias("n_branches"), F.min("branch_id").alias("branch_id"))
    )
    price_ranges = prices.groupBy(*group_keys).agg(
        F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"),
        F.min_by("branch_id", price).alias("cheapest_branch_id"),
        F.max_by("branch_id", price).alias("dearest_branch_id"),
    )
    spreads, n_bytes = pin_and_weigh(
        price_ranges.filter("lowest_price < highest_price")
    )
    # Most product names have a single price, so filter them out before computing medians.
    differing_prices = lookup(prices, spreads, group_keys, "left_semi", n_bytes)
    return spreads.join(
        lower_median(differing_prices, group_keys, "price", weight="n_branches"),
        group_keys,
    ).select(
        *group_keys,
        F.col("n_values").alias("n_branches"),
        "lowest_price",
        F.col("median").alias("median_price"),
        "highest_price",
        "cheapest_branch_id",
        "dearest_branch_id",
    )


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each branch's price history, an SCD Type 2 view of the product dimension.

    Returns one row per branch, product name and period of constant price. A run that omits the product
    does not close the period, and the current period has a null ``valid_to``.
    """
    periods = build_price_periods(
        get_valid_stock_counts(inventory_rows(spark, data_dir))
    )
    return open_warehouse(spark, output_dir).save(PRICE_HISTORY, periods)


def branch_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products for which branches pay different prices or have missed a price change.

    Returns one row per run and product name with at least two prices. The median is the lower median,
    with each branch counted once. Ties for lowest and highest price are broken by the smallest branch id.
    """
    return compute_price_spreads(
        get_valid_stock_counts(inventory_rows(spark, data_dir))
    )
