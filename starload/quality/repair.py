"""Repair stored facts affected by reruns and duplicate dimension members.

Each repair writes to separate tables and leaves its input unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import month_start
from starload.functions.numbers import zero_if_null
from starload.operators.dedup import keep_first
from starload.operators.joins import lookup, pin_and_weigh
from starload.scratch import materialize
from starload.sources.tables import SCHEMAS
from starload.warehouse.base import LoadError, Warehouse
from starload.warehouse.parquet import ParquetWarehouse, open_warehouse
from starload.warehouse.schema import (
    EXPENSE_FACTS,
    INVENTORY_FACTS,
    PRODUCTS,
    SNAPSHOT_KEY,
    Table,
)
from starload.warehouse.stored import read_stored

_STOCK_FACT_COLUMNS = SCHEMAS["stored_inventory_facts"]
REPAIRED_SNAPSHOTS = Table(
    "fact_inventory_repaired",
    f"{_STOCK_FACT_COLUMNS}, n_copies bigint, levels_differ boolean",
)
REMOVED_SNAPSHOTS = Table(
    "fact_inventory_removed", f"{_STOCK_FACT_COLUMNS}, n_removed bigint"
)
CONSOLIDATED_STOCK = Table("fact_inventory_consolidated", _STOCK_FACT_COLUMNS)
CONSOLIDATED_PRODUCTS = Table("dim_product_consolidated", PRODUCTS.table.columns)
EXPENSES_BY_MONTH = Table(
    "fact_expense_by_month", f"{SCHEMAS['stored_expense_facts']}, month_start date"
)

# Euclid's algorithm needs at most this many steps for two bigints.
_MAX_GCD_STEPS = 92


def deduplicate_snapshots(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Keep one stock fact per date, branch and product, and return the repaired table.

    Load order is not recorded, so the highest stock level is kept. Removed duplicates are written
    to an audit table, with identical rows grouped and counted.
    """
    deduplicated = facts.groupBy(*SNAPSHOT_KEY).agg(
        F.max("stock_level").alias("stock_level"),
        F.count("*").alias("n_copies"),
        (F.min("stock_level") < F.max("stock_level")).alias("levels_differ"),
    )
    repaired = warehouse.save(REPAIRED_SNAPSHOTS, deduplicated)
    fact_columns = [*SNAPSHOT_KEY, "stock_level"]
    survivors = repaired.filter("n_copies > 1").select(*fact_columns)
    duplicates = lookup(facts, survivors, SNAPSHOT_KEY, "left_semi")
    signed_counts = duplicates.select(*fact_columns, F.lit(1).alias("n")).unionByName(
        survivors.withColumn("n", F.lit(-1))
    )
    removed = (
        signed_counts.groupBy(*fact_columns)
        .agg(F.sum("n").alias("n_removed"))
        .filter("n_removed > 0")
    )
    warehouse.replace(REMOVED_SNAPSHOTS, removed)
    return repaired


def find_reloaded_days(facts: DataFrame) -> DataFrame:
    """Find branch days where the occurrence counts of all expense facts share a divisor greater than 1.

    Identical facts can be legitimate, so nothing is removed. A day with any non-duplicated fact is not flagged.
    """
    n_copies = F.col("count")
    times_loaded = F.col("times_loaded")
    daily_stats = (
        facts.groupBy("branch_id", "date_id", "expense_type_id", "amount_spent")
        .count()
        .groupBy("branch_id", "date_id")
        .agg(
            # The collected set stays small: a day with N facts has fewer than sqrt(2N) distinct counts.
            F.collect_set(n_copies).alias("counts"),
            F.sum(n_copies).alias("n_facts"),
            F.count("*").alias("n_distinct_facts"),
            F.sum(n_copies * F.col("amount_spent")).alias("total_spent"),
        )
        .withColumn(
            "times_loaded",
            F.when(F.array_min("counts") > 1, _array_gcd(F.col("counts"))),
        )
    )
    excess_spent = (F.col("total_spent") * (times_loaded - 1) / times_loaded).alias(
        "excess_spent"
    )
    reloaded_days = daily_stats.filter(times_loaded > 1)
    return reloaded_days.select(
        "branch_id",
        "date_id",
        times_loaded,
        "n_facts",
        "n_distinct_facts",
        "total_spent",
        excess_spent,
    )


def merge_case_variants(
    warehouse: Warehouse, products: DataFrame, facts: DataFrame
) -> DataFrame:
    """Merge products with the same price and case-insensitive name, and return the merged duplicates.

    The smallest id is kept. Ids shared by several products and products with null names are
    skipped, since their facts cannot be attributed reliably.
    """
    eligible_products = materialize(
        keep_first(
            products.distinct(), ["product_id"], PRODUCTS.keys, n_members=F.count("*")
        )
        .filter("n_members = 1 AND product_name IS NOT NULL")
        .select("product_id", *PRODUCTS.keys, F.lower("product_name").alias("folded"))
    )
    match_keys = ["folded", "unit_price"]
    survivors = (
        keep_first(
            eligible_products, match_keys, ["product_id"], n_members=F.count("*")
        )
        .filter("n_members > 1")
        .select(
            *match_keys,
            F.col("product_id").alias("survivor_id"),
            F.col("product_name").alias("survivor_name"),
        )
    )
    variants = lookup(eligible_products, survivors, match_keys, "inner")
    duplicates, n_bytes = pin_and_weigh(variants.filter("product_id <> survivor_id"))
    id_mapping = duplicates.select("product_id", "survivor_id")
    rekeyed_facts = lookup(facts, id_mapping, ["product_id"], "left", n_bytes)
    rekeyed_facts = rekeyed_facts.withColumn(
        "product_id", F.coalesce("survivor_id", "product_id")
    )
    remaining_products = lookup(
        products, id_mapping, ["product_id"], "left_anti", n_bytes
    ).distinct()
    warehouse.together(
        lambda: warehouse.replace(CONSOLIDATED_STOCK, rekeyed_facts),
        lambda: warehouse.replace(CONSOLIDATED_PRODUCTS, remaining_products),
    )
    return duplicates.join(
        facts.groupBy("product_id").count(), "product_id", "left"
    ).select(
        "product_id",
        *PRODUCTS.keys,
        "survivor_id",
        "survivor_name",
        zero_if_null("count").alias("facts_moved"),
    )


def partition_by_month(warehouse: ParquetWarehouse, facts: DataFrame) -> DataFrame:
    """Rewrite expense facts partitioned by month, and return the written table's control totals.

    The table is published only if its control totals, including a checksum of all rows, match
    the input's. Large months are split across tasks.
    """
    facts_with_month = facts.select("*", month_start("date_id"))
    validated_totals = []

    def validate_totals(written_df: DataFrame) -> None:
        actual_totals, expected_totals = warehouse.together(
            lambda: materialize(_compute_control_totals(written_df)),
            lambda: materialize(_compute_control_totals(facts_with_month)),
        )
        # Floating-point sums depend on summation order, so rely on the checksum to compare amounts exactly.
        combined_totals = actual_totals.union(expected_totals).drop("total_spent")
        if (
            mismatch := combined_totals.groupBy(*combined_totals.columns)
            .count()
            .filter("count <> 2")
            .first()
        ):
            raise LoadError(
                f"the facts of {mismatch.month_start:%Y-%m} changed while they were rewritten"
            )
        validated_totals.append(actual_totals)

    rebalanced = facts_with_month.hint("rebalance", "month_start")
    warehouse.replace(
        EXPENSES_BY_MONTH, rebalanced, partition_by="month_start", check=validate_totals
    )
    return validated_totals[0].drop("checksum")


def repair_doubled_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stock facts written multiple times by reruns.

    Returns one row per date, branch and product, with the original row count (``n_copies``) and
    whether the stock levels differed. Facts with a null product or date are retained.
    """
    return deduplicate_snapshots(
        open_warehouse(spark, output_dir), read_stored(spark, data_dir, INVENTORY_FACTS)
    )


def doubled_expense_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch days that were probably loaded more than once, and by how much they are overstated.

    ``times_loaded`` is the greatest common divisor of the occurrence counts of the day's facts, and
    ``excess_spent`` is the amount added by the duplicate loads.
    """
    return find_reloaded_days(read_stored(spark, data_dir, EXPENSE_FACTS))


def consolidate_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored products case-insensitively and remap their facts to the surviving ids.

    Returns one row per merged duplicate, with its survivor and ``facts_moved`` count. The consolidated
    dimension and fact tables are written alongside the originals.
    """
    products, facts = (
        read_stored(spark, data_dir, table)
        for table in (PRODUCTS.table, INVENTORY_FACTS)
    )
    return merge_case_variants(open_warehouse(spark, output_dir), products, facts)


def partition_expense_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the stored expense facts by month to enable partition pruning.

    Returns one row of control totals per month, computed from the written table.
    """
    return partition_by_month(
        open_warehouse(spark, output_dir), read_stored(spark, data_dir, EXPENSE_FACTS)
    )


def _compute_control_totals(facts: DataFrame) -> DataFrame:
    row_hash = F.xxhash64("date_id", "branch_id", "expense_type_id", "amount_spent")
    return facts.groupBy("month_start").agg(
        F.count("*").alias("n_facts"),
        F.count_distinct("branch_id").alias("n_branches"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.sum("amount_spent").alias("total_spent"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    )


def _array_gcd(numbers: Column) -> Column:
    """Return the greatest common divisor of an array of positive bigints."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    def gcd(a: Column, b: Column) -> Column:
        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_GCD_STEPS), F.array(a, b), euclid_step
        )[0]

    return F.aggregate(numbers, F.lit(0).cast("bigint"), gcd)
