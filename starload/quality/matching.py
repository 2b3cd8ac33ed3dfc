"""Fuzzy matching and clustering of related names, products and files that exact comparison misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import fingerprint
from starload.operators.components import with_connected_component
from starload.operators.dedup import keep_first
from starload.operators.joins import lookup, tiled_join
from starload.operators.spelling import (
    find_fuzzy_links,
    find_fuzzy_matches,
    find_fuzzy_pairs,
)
from starload.plans.expenses import (
    get_expense_dedup_keys,
    kept_expenses,
    get_valid_expenses,
)
from starload.plans.inventory import get_valid_stock_counts
from starload.plans.star import dim_product
from starload.scratch import materialize
from starload.sources.tables import expense_rows, inventory_rows
from starload.warehouse.schema import EXPENSE_TYPES, PRODUCTS
from starload.warehouse.stored import read_stored


def suggest_expense_types(cleaned: DataFrame, stored_types: DataFrame) -> DataFrame:
    """Match each new expense name to the nearest stored type within edit distance 2, ignoring case."""
    name_counts = cleaned.groupBy("expense_name").agg(F.count("*").alias("n_rows"))
    new_names = materialize(
        name_counts.join(stored_types, "expense_name", "left_anti").withColumn(
            "text", F.lower("expense_name")
        )
    )
    known_types = stored_types.filter("expense_name <> ''").select(
        F.lower("expense_name").alias("match"),
        F.col("expense_type_id").alias("suggested_id"),
        F.col("expense_name").alias("suggested_name"),
    )
    tiebreakers = ["suggested_id", "suggested_name"]
    matches = find_fuzzy_matches(
        new_names, known_types.select(F.col("match").alias("text"))
    )
    candidates = lookup(
        matches, keep_first(known_types, ["match"], tiebreakers), ["match"]
    )
    best_matches = keep_first(candidates, ["text"], ["edit_distance", *tiebreakers])
    return new_names.join(best_matches, "text", "left").select(
        "expense_name", "n_rows", *tiebreakers, "edit_distance"
    )


def find_similar_products(products: DataFrame) -> DataFrame:
    """Return all pairs of product names with the same price and an edit distance of at most 2, ignoring case."""
    normalized = materialize(
        products.select(*PRODUCTS.keys)
        .distinct()
        .withColumn("text", F.lower("product_name"))
    )
    # Add a self-match for each lowercased name with several case variants, so the joins below pair them.
    case_only_matches = (
        normalized.groupBy("unit_price", "text")
        .count()
        .filter("count > 1")
        .select(
            "unit_price",
            "text",
            F.col("text").alias("match"),
            F.lit(0).alias("edit_distance"),
        )
    )
    pairs = materialize(
        find_fuzzy_pairs(normalized, ["unit_price"]).unionByName(case_only_matches)
    )
    for join_key, name_column in (("text", "one"), ("match", "other")):
        original_names = normalized.select(
            "unit_price",
            F.col("text").alias(join_key),
            F.col("product_name").alias(name_column),
        )
        pairs = tiled_join(pairs, original_names, ["unit_price", join_key])
    name_a = F.least("one", "other").alias("name_a")
    name_b = F.greatest("one", "other").alias("name_b")
    return pairs.filter("edit_distance > 0 OR one < other").select(
        "unit_price", name_a, name_b, "edit_distance"
    )


def cluster_products(products: DataFrame) -> DataFrame:
    """Cluster products into families: connected components of exact and fuzzy name matches.

    Matching is case-insensitive. A fuzzy match requires the same price and an edit distance of at
    most 2. Each family takes the id and name of its member with the lowest ``product_id``.
    """
    normalized = products.withColumn("text", F.lower("product_name"))
    # Products with the same name share a single node, regardless of price.
    nodes = normalized.groupBy("text").agg(F.min("product_id").alias("node"))
    members = materialize(lookup(normalized, nodes, ["text"]))
    edges = find_fuzzy_links(members, ["unit_price"]).select("text", "match")
    for join_key in ("text", "match"):
        edges = lookup(
            edges,
            members.filter("product_id = node").select(
                F.col("text").alias(join_key), "node"
            ),
            [join_key],
        )
        edges = edges.drop(join_key).withColumnRenamed("node", f"{join_key}_node")
    members = materialize(with_connected_component(members, "node", edges, "family_id"))
    families = members.groupBy("family_id").agg(
        F.min_by("product_name", "product_id").alias("family_name"),
        F.count("*").alias("family_size"),
    )
    return lookup(members, families, ["family_id"]).select(
        *products.columns, "family_id", "family_name", "family_size"
    )


def cluster_files_by_shared_expenses(raw: DataFrame) -> DataFrame:
    """Cluster the files that share a valid expense, directly or transitively."""
    valid_expenses = get_valid_expenses(raw)
    expense_files = materialize(
        valid_expenses.select(
            fingerprint(*get_expense_dedup_keys(valid_expenses)).alias("expense"),
            "file_id",
        )
    )
    # An edge from each file to the expense's first file connects them all without generating every pair.
    shared_expenses = (
        expense_files.groupBy("expense")
        .agg(F.min("file_id").alias("first_file"), F.max("file_id").alias("last_file"))
        .filter("first_file < last_file")
    )
    edges = lookup(expense_files, shared_expenses, ["expense"], "inner").select(
        "file_id", "first_file"
    )
    files = materialize(
        with_connected_component(
            raw.select("file_id").distinct(), "file_id", edges, "chain_id"
        )
    )
    cluster_sizes = files.groupBy("chain_id").agg(F.count("*").alias("n_files"))
    return lookup(files, cluster_sizes, ["chain_id"]).select(
        "file_id", "chain_id", "n_files"
    )


def match_new_expense_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect misspelled expense types before a load permanently adds them to the dimension.

    Returns one row per new cleaned name, with the nearest stored type within edit distance 2, or nulls.
    Ties are broken by the smallest id.
    """
    cleaned = kept_expenses(expense_rows(spark, data_dir))
    return suggest_expense_types(
        cleaned, read_stored(spark, data_dir, EXPENSE_TYPES.table)
    )


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product names with the same price and an edit distance of at most 2.

    Case is ignored, so a distance of 0 means that only case differs. Each pair appears once, with
    ``name_a`` sorting first.
    """
    return find_similar_products(
        get_valid_stock_counts(inventory_rows(spark, data_dir))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the product variants caused by price changes, case and typos into one family per item.

    Returns one row per member of ``dim_product``. Group stock by ``family_id`` to track an item across
    its variants.
    """
    return cluster_products(dim_product(spark, data_dir))


def overlapping_file_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the expense files that must be corrected or reloaded together.

    Returns one row per file. ``chain_id`` is the smallest file id in the connected component of files
    that share expenses; a file that shares none forms its own component.
    """
    return cluster_files_by_shared_expenses(expense_rows(spark, data_dir))
