"""Tests for the tables written by data quality checks and repairs, using synthetic facts."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from starload.operators.rows import create_small_dataframe
from starload.quality.integrity import (
    INTEGRITY_FAILURES,
    check_star_integrity,
    find_incompatible_products,
)
from starload.quality.rekeying import REKEYED_STOCK, rekey_facts, rekey_legacy_facts
from starload.quality.repair import (
    CONSOLIDATED_PRODUCTS,
    CONSOLIDATED_STOCK,
    EXPENSES_BY_MONTH,
    REMOVED_SNAPSHOTS,
    deduplicate_snapshots,
    partition_by_month,
    merge_case_variants,
    find_reloaded_days,
)
from starload.sources.tables import read_table
from starload.warehouse.base import LoadError
from starload.warehouse.schema import Table
from starload.warehouse.stored import STORED_TABLES, read_stored
from tests import brute_force
from tests.comparing import collect_sorted
from tests.samples import RUN, RUNS, table, write_tables


def test_integrity_failures_are_written_with_check_name(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_dates=[(RUN, 2024, 2, 26, "Monday")],
        stored_expense_types=[(1, None)],
        stored_expense_facts=[(RUN, 1, 1, 5.0), (RUN, 1, 2, 6.0)],
    )
    report_df = check_star_integrity(
        warehouse,
        {
            stored_table: read_stored(spark, data_dir, stored_table)
            for stored_table in STORED_TABLES
        },
    )
    assert report_df.count() == 11
    assert collect_sorted(report_df.filter("n_failed > 0")) == [
        ("expense_type_missing", 2, 1),
        ("type_name_null", 1, 1),
    ]
    failures = {
        check: json.loads(row)
        for check, _, row in warehouse.read(INTEGRITY_FAILURES).collect()
    }
    assert failures["expense_type_missing"]["amount_spent"] == 6.0
    assert failures["type_name_null"] == {"expense_type_id": 1}


def test_reports_products_affected_by_collation_rounding_or_truncation(spark):
    compatible = [
        ("Soap", 10.0),
        ("Soap", 10.0),
        ("Soap", 10.01),
        ("Soup", 10.0),
        ("x" * 8, 1.0),
        ("", 0.1),
    ]
    incompatible = [
        ("Rosé Oil", 3.0),
        ("ROSE OIL", 3.0),
        ("Mop", 8.0),
        ("Mop", 8.004),
        ("Wax", 0.125),
        ("y" * 9, 1.0),
    ]
    products_df = create_small_dataframe(
        spark, compatible + incompatible, "product_name string, unit_price double"
    )
    assert collect_sorted(find_incompatible_products(products_df, name_length=8)) == [
        ("Mop", 8.0, 2, False, True),
        ("ROSE OIL", 3.0, 2, False, False),
        ("Wax", 0.13, 1, False, True),
        ("y" * 9, 1.0, 1, True, False),
    ]


def test_names_that_collide_after_truncation_are_reported_together(spark):
    rows = [(name, 1.0) for name in ("abcdefgh", "abcdefghX", "abcdefghY")]
    products_df = create_small_dataframe(
        spark, rows, "product_name string, unit_price double"
    )
    assert collect_sorted(find_incompatible_products(products_df, name_length=8)) == [
        ("abcdefgh", 1.0, 3, True, False)
    ]


def test_deduplicated_and_removed_snapshots_reconcile_with_input(spark, warehouse):
    facts = [(RUN, 1, 1, level) for level in (5, 5, 5, 2)] + [(RUN, 1, 2, 0)]
    deduplicated_df = deduplicate_snapshots(
        warehouse, table(spark, "stored_inventory_facts", facts)
    )
    assert collect_sorted(deduplicated_df) == [
        (RUN, 1, 1, 5, 4, True),
        (RUN, 1, 2, 0, 1, False),
    ]
    assert collect_sorted(warehouse.read(REMOVED_SNAPSHOTS)) == [
        (RUN, 1, 1, 2, 1),
        (RUN, 1, 1, 5, 2),
    ]
    assert collect_sorted(
        deduplicate_snapshots(warehouse, deduplicated_df), "stock_level", "n_copies"
    ) == [(0, 1), (5, 1)]
    assert warehouse.read(REMOVED_SNAPSHOTS).isEmpty()


def test_day_is_flagged_as_reloaded_only_if_duplicate_counts_share_a_factor(spark):
    counts = {1: (4, 6), 2: (6, 10, 15), 3: (2, 1), 4: (1974, 3194)}
    facts = [
        (RUN, branch, type_id, 1.0)
        for branch in counts
        for type_id, n in enumerate(counts[branch])
        for _ in range(n)
    ]
    reloaded_days_df = find_reloaded_days(table(spark, "stored_expense_facts", facts))
    assert collect_sorted(
        reloaded_days_df, "branch_id", "times_loaded", "excess_spent"
    ) == [(1, 2, 5.0), (4, 2, 2584.0)]


def test_merge_case_variants_remaps_facts_to_canonical_product(spark, warehouse):
    retained_products = [
        (1, "Soap", 10.0),
        (3, "SOAP", 11.0),
        (4, "Mop", 10.0),
        (4, "soap", 10.0),
        (5, None, 1.0),
        (6, None, 1.0),
    ]
    facts_df = table(
        spark,
        "stored_inventory_facts",
        [(RUN, 1, product_id, product_id) for product_id in (1, 2, 2, 4, 9)],
    )
    merged_df = merge_case_variants(
        warehouse,
        table(spark, "stored_products", retained_products + [(2, "SOAP", 10.0)] * 2),
        facts_df,
    )
    assert collect_sorted(merged_df) == [(2, "SOAP", 10.0, 1, "Soap", 2)]
    assert collect_sorted(warehouse.read(CONSOLIDATED_PRODUCTS)) == retained_products
    remapped_facts = collect_sorted(
        warehouse.read(CONSOLIDATED_STOCK), "product_id", "stock_level"
    )
    assert remapped_facts == [(1, 1), (1, 2), (1, 2), (4, 4), (9, 9)]


def test_month_partitions_can_be_read_independently(spark, warehouse, tmp_path):
    rows = [(date(1970, 1, 1), 1, 1, 5.0), (RUN, 1, 99, 2.0), (RUN, 1, 99, 2.0)]
    partition_by_month(warehouse, table(spark, "stored_expense_facts", rows))
    (february_path,) = tmp_path.glob("warehouse/*/*/month_start=2024-02-01")
    assert collect_sorted(spark.read.parquet(str(february_path))) == rows[1:]
    partition_by_month(warehouse, table(spark, "stored_expense_facts", rows))
    assert collect_sorted(warehouse.read(EXPENSES_BY_MONTH).drop("month_start")) == rows


def test_partitioned_table_is_not_published_if_facts_change(
    spark, warehouse, monkeypatch
):
    wrong_type_id = F.lit(2).cast("bigint")
    monkeypatch.setattr(
        Table,
        "conform",
        lambda self, df: df.withColumn("expense_type_id", wrong_type_id),
    )
    with pytest.raises(LoadError, match="2024-02 changed"):
        partition_by_month(
            warehouse, table(spark, "stored_expense_facts", [(RUN, 1, 1, 5.0)])
        )
    assert not warehouse.exists(EXPENSES_BY_MONTH)


def test_rekeying_remaps_only_unambiguous_ids(spark, warehouse):
    expense_types = [
        (1, "Rent"),
        (2, "Fuel"),
        (2, "Post"),
        (3, "Rent"),
        (4, None),
        (5, "Fuel"),
    ]
    expense_facts = [(RUN, 1, type_id, 1.0) for type_id in (1, 2, 3, 3, 4, 5, 6)]
    snapshots = {
        1: [(1, 2), (1, 90), (1, 2)],
        2: [(1, 2, 3), (1, 91), (1, 2, 3)],
        3: [(1, 2), (1, 92, 93), (1, 2)],
    }
    # An id that co-occurs with a product in the previous or next snapshot cannot map to that product.
    snapshots |= {
        4: [(1, 2, 94), (1, 94), (1, 2, 94)],
        5: [(1, 2), (1, 95), (1, 2, 95)],
    }
    inventory_facts = [
        (run, branch, product_id, 1)
        for branch in snapshots
        for run, product_ids in zip(RUNS, snapshots[branch])
        for product_id in product_ids
    ]
    inputs = {
        "stored_expense_facts": expense_facts,
        "stored_expense_types": expense_types,
        "stored_inventory_facts": inventory_facts,
        "stored_products": [(1, "Soap", 1.0), (2, "Mop", 1.0), (3, "Wax", 1.0)],
    }
    mapping_df = rekey_facts(
        warehouse, *(table(spark, name, rows) for name, rows in inputs.items())
    )
    assert collect_sorted(mapping_df.filter("resolution <> 'unverified'")) == [
        ("expense", 2, 2, "ambiguous", 1),
        ("expense", 3, 1, "merged", 2),
        ("expense", 4, 4, "nameless", 1),
        ("expense", 6, 6, "unknown", 1),
        ("inventory", 90, 2, "inferred", 1),
        *(
            ("inventory", product_id, product_id, "unknown", 1)
            for product_id in (91, 92, 93)
        ),
        ("inventory", 94, 94, "unknown", 3),
        ("inventory", 95, 95, "unknown", 2),
    ]


def test_rekeying_recovers_corrupted_product_ids(spark, warehouse, medium_dir):
    table_names = (
        "stored_expense_facts",
        "stored_expense_types",
        "stored_inventory_facts",
        "stored_products",
    )
    expenses_df, types_df, inventory_df, products_df = (
        read_table(spark, medium_dir, name) for name in table_names
    )
    offset = 10**12
    is_corrupted = (
        F.pmod(F.xxhash64("date_id", "branch_id", "product_id"), F.lit(60)) == 0
    )
    inventory_df = inventory_df.withColumn(
        "product_id", F.col("product_id") + F.when(is_corrupted, offset).otherwise(0)
    )
    unique_products_df = (
        products_df.select("product_id")
        .distinct()
        .selectExpr("*", "string(product_id)", "1d")
    )
    rekey_facts(
        warehouse,
        expenses_df,
        types_df,
        inventory_df,
        unique_products_df.toDF(*products_df.columns),
    )
    corrupted_rows = (
        warehouse.read(REKEYED_STOCK).filter(F.col("stored_id") > offset).collect()
    )
    inference_matches = [
        row.product_id == row.stored_id - offset
        for row in corrupted_rows
        if row.resolution == "inferred"
    ]
    assert len(inference_matches) > len(corrupted_rows) / 3 and sum(
        inference_matches
    ) > 0.95 * len(inference_matches)


def test_rekeying_preserves_fact_counts(spark, awkward_dir):
    totals = collect_sorted(
        rekey_legacy_facts(spark, awkward_dir).groupBy("feed").sum("n_facts")
    )
    assert totals == [
        (feed, len(brute_force.read(awkward_dir, f"stored_{feed}_facts")))
        for feed, _ in totals
    ]
    assert len(totals) == 2
