"""Resolve surrogate keys in facts from legacy loads that reassigned dimension ids on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.dedup import keep_first
from starload.operators.joins import lookup
from starload.operators.ordering import number_rows
from starload.operators.rows import first_matching_label, union_by_name
from starload.plans.inventory import deduplicate_stock_counts
from starload.plans.merging import merge_members
from starload.reports.stock import get_snapshot_listings
from starload.scratch import materialize
from starload.sources.tables import (
    POSITION_COLUMNS,
    SCHEMAS,
    SOURCE_ORDER,
    inventory_rows,
)
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import ParquetWarehouse, open_warehouse
from starload.warehouse.schema import (
    EXPENSE_FACTS,
    EXPENSE_TYPES,
    INVENTORY_FACTS,
    PRODUCTS,
    Dimension,
    Table,
)
from starload.warehouse.stored import bootstrap_from_stored_tables, read_stored

CROSSWALK = Table(
    "product_id_crosswalk",
    "run_date date, run_product_id bigint, product_name string, unit_price double, "
    "product_id bigint, n_facts bigint, verdict string",
)
_REKEY_COLUMNS = "stored_id bigint, resolution string"
REKEYED_EXPENSES = Table(
    "fact_expense_rekeyed", f"{SCHEMAS['stored_expense_facts']}, {_REKEY_COLUMNS}"
)
REKEYED_STOCK = Table(
    "fact_inventory_rekeyed", f"{SCHEMAS['stored_inventory_facts']}, {_REKEY_COLUMNS}"
)


def build_crosswalk(warehouse: ParquetWarehouse, raw_df: DataFrame) -> DataFrame:
    """Map per-run product ids to stable surrogate keys, inserting new products into the dimension.

    ``verdict`` indicates whether the per-run id referenced the ``right`` product, a ``wrong`` one,
    or an ``unknown`` one in the dimension before the merge.
    """
    run_product_keys = ["run_date", *PRODUCTS.keys]
    stock_counts = deduplicate_stock_counts(raw_df).select(
        *run_product_keys, *POSITION_COLUMNS
    )
    run_products = materialize(
        keep_first(
            stock_counts, run_product_keys, POSITION_COLUMNS, n_facts=F.count("*")
        )
    )
    stored_products = warehouse.read(PRODUCTS.table).withColumnRenamed(
        "product_id", "run_product_id"
    )
    # Runs are contiguous in source order, so per-run ids can be derived from one global row number.
    numbered, merge_result = warehouse.together(
        lambda: number_rows(run_products, SOURCE_ORDER, "place"),
        lambda: merge_members(warehouse, PRODUCTS, run_products),
    )
    run_offsets = numbered.groupBy("run_date").agg(F.min("place").alias("start"))
    # Safe to broadcast: there is only one row per run date.
    products = merge_result.attach_ids(numbered).join(
        F.broadcast(run_offsets), "run_date"
    )
    products = products.withColumn(
        "run_product_id", F.col("place") - F.col("start") + 1
    )
    for flag, join_keys in {
        "right": ["run_product_id", *PRODUCTS.keys],
        "wrong": ["run_product_id"],
    }.items():
        products = products.join(
            stored_products.select(*join_keys, F.lit(True).alias(flag)).distinct(),
            join_keys,
            "left",
        )
    verdict = first_matching_label(
        right=F.col("right"), wrong=F.col("wrong"), unknown=F.lit(True)
    )
    return warehouse.save(CROSSWALK, products.withColumn("verdict", verdict))


def resolve_ids(
    facts: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Remap each fact to the smallest id of its dimension member, keeping the original as ``stored_id``.

    ``resolution`` is ``merged`` if the member also has a smaller id. Ids that are ``ambiguous``,
    ``nameless`` or ``unknown`` are left unchanged. The rest are ``unverified``: the id matches one
    member, but the run that wrote the fact may have assigned ids differently.
    """
    id_column = dimension.id_column
    natural_keys = dimension.keys
    members_by_id = materialize(
        keep_first(
            members.distinct(), [id_column], natural_keys, n_members=F.count("*")
        )
    )
    canonical_ids = (
        members_by_id.filter("n_members = 1")
        .groupBy(*natural_keys)
        .agg(F.min(id_column).alias("clear_id"))
    )
    resolution = first_matching_label(
        ambiguous=F.col("n_members") > 1,
        nameless=F.isnull("clear_id"),
        merged=F.col("clear_id") < F.col(id_column),
        unverified=F.lit(True),
    )
    id_mapping = lookup(members_by_id, canonical_ids, natural_keys).select(
        id_column, "clear_id", resolution.alias("resolution")
    )
    return (
        lookup(facts, id_mapping, [id_column])
        .withColumn("stored_id", F.col(id_column))
        .withColumn(
            id_column,
            F.when(F.col("resolution") == "merged", F.col("clear_id")).otherwise(
                F.col(id_column)
            ),
        )
        .fillna({"resolution": "unknown"})
        .drop("clear_id")
    )


def infer_products(stock_facts: DataFrame) -> DataFrame:
    """Infer unknown product ids in resolved stock facts from gaps between adjacent snapshots.

    Assumes a branch's assortment changes slowly. If a snapshot has exactly one unknown id and is
    missing exactly one product present in both adjacent snapshots, the id is mapped to that product
    and marked ``inferred``, unless either of them also contains the id. All other cases stay ``unknown``.
    """
    snapshot_keys = ["branch_id", "date_id"]
    stock_facts = materialize(stock_facts)
    is_unknown = F.col("resolution") == "unknown"
    product_window = Window.partitionBy("branch_id", "product_id").orderBy("date_id")
    unknown_ids = (
        stock_facts.filter(is_unknown)
        .select("product_id", F.lit(True).alias("strange"))
        .distinct()
    )
    in_previous_snapshot = F.lag("date_id").over(product_window) == F.col(
        "previous_date"
    )
    in_next_snapshot = F.lead("date_id").over(product_window) == F.col("next_date")
    skips_one_snapshot = F.lead("previous_date").over(product_window) == F.col(
        "next_date"
    )
    listings = lookup(get_snapshot_listings(stock_facts), unknown_ids, ["product_id"])
    listings = listings.withColumns(
        {
            "skips_one": skips_one_snapshot,
            "recurs": in_previous_snapshot | in_next_snapshot,
        }
    )
    listings = materialize(listings.filter("strange OR skips_one"))
    missing_products = listings.filter("strange IS NULL").selectExpr(
        "branch_id", "next_date AS date_id", "product_id AS absent"
    )
    unknown_products = listings.filter("strange").select(
        *snapshot_keys, F.col("product_id").alias("stranger"), "recurs"
    )
    is_one_to_one = (F.min("absent") == F.max("absent")) & (
        F.min("stranger") == F.max("stranger")
    )
    inferred_ids = (
        union_by_name([missing_products, unknown_products])
        .groupBy(*snapshot_keys)
        .agg(
            F.min("absent").alias("inferred_id"),
            (is_one_to_one & (F.count_if("recurs") == 0)).alias("certain"),
        )
        .filter("certain")
    )
    is_inferred = is_unknown & F.col("certain")
    return (
        lookup(stock_facts, inferred_ids, snapshot_keys)
        .withColumn(
            "product_id",
            F.when(is_inferred, F.col("inferred_id")).otherwise(F.col("product_id")),
        )
        .withColumn(
            "resolution", F.when(is_inferred, "inferred").otherwise(F.col("resolution"))
        )
        .select(*stock_facts.columns)
    )


def rekey_facts(
    warehouse: Warehouse,
    expense_facts: DataFrame,
    expense_types: DataFrame,
    stock_facts: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Write both fact tables with resolved ids and return the id mapping.

    No facts are dropped, and unresolved ids are left unchanged. Returns one row per feed, stored id,
    resolved id and resolution.
    """
    warehouse.together(
        lambda: warehouse.replace(
            REKEYED_EXPENSES, resolve_ids(expense_facts, expense_types, EXPENSE_TYPES)
        ),
        lambda: warehouse.replace(
            REKEYED_STOCK, infer_products(resolve_ids(stock_facts, products, PRODUCTS))
        ),
    )
    rekeyed_tables = (
        ("expense", REKEYED_EXPENSES, EXPENSE_TYPES),
        ("inventory", REKEYED_STOCK, PRODUCTS),
    )
    facts = union_by_name(
        warehouse.read(table).withColumns(
            {"feed": F.lit(feed), "resolved_id": F.col(dimension.id_column)}
        )
        for feed, table, dimension in rekeyed_tables
    )
    return facts.groupBy("feed", "stored_id", "resolved_id", "resolution").agg(
        F.count("*").alias("n_facts")
    )


def run_id_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map per-run product ids to stable ids and flag those that reference the wrong stored product.

    Returns one row per run and product. Use this crosswalk to rekey facts from a loader that restarts
    product ids at 1 on every run.
    """
    warehouse = bootstrap_from_stored_tables(
        open_warehouse(spark, output_dir), data_dir, PRODUCTS.table
    )
    return build_crosswalk(warehouse, inventory_rows(spark, data_dir))


def rekey_legacy_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rekey legacy facts wherever their dimension members can be resolved from the stored tables.

    Both fact tables are rewritten under new names. Returns the resolved ids per feed, stored id and
    ``resolution``; see ``resolve_ids`` and ``infer_products``.
    """
    tables = (EXPENSE_FACTS, EXPENSE_TYPES.table, INVENTORY_FACTS, PRODUCTS.table)
    return rekey_facts(
        open_warehouse(spark, output_dir),
        *(read_stored(spark, data_dir, table) for table in tables),
    )
