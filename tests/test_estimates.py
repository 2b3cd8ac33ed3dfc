"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload.functions.numbers import to_number
from starload.quality.profiling import (
    approx_frequent_bad_cells,
    find_frequent_invalid_values,
)
from starload.reports.estimates import (
    approx_distinct_products,
    approx_payment_quantiles,
    count_products_in_stock,
    similar_branch_assortments,
)
from starload.statements import statement
from tests import brute_force
from tests.comparing import collect_sorted, run_sql, to_sorted_tuples
from tests.samples import RUN


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_products(spark, data_dir):
    groups = defaultdict(list)
    for day, branch_id, product_id, stock_level in brute_force.read(
        data_dir, "stored_inventory_facts"
    ):
        for key in (
            [(branch_id, day.replace(day=1)), (None, day.replace(day=1)), (None, None)]
            if stock_level
            else []
        ):
            groups[key].append(product_id)
    estimates = approx_distinct_products(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for branch_id, month, n_facts, estimate in estimates:
        assert n_facts == len(groups[branch_id, month])
        assert estimate == pytest.approx(
            len(set(groups[branch_id, month])), rel=0.05, abs=2
        )


def test_distinct_products_when_cardinality_exceeds_sketch_exact_range(spark):
    id_cols = {"branch_id": F.col("id") % 3, "product_id": F.floor(F.col("id") / 2)}
    facts_df = spark.range(300_000).withColumns(
        {"date_id": F.lit(RUN), **id_cols, "stock_level": F.lit(1)}
    )
    estimates = [
        estimate
        for _, estimate in collect_sorted(
            count_products_in_stock(facts_df), "branch_id", "approx_products"
        )
    ]
    assert estimates == pytest.approx([150_000] * 2 + [100_000] * 3, rel=0.05)


def test_payment_quantiles(spark, data_dir):
    amounts_by_type = defaultdict(list)
    for _, _, type_id, amount in sorted(
        brute_force.read(data_dir, "stored_expense_facts"), key=lambda fact: fact[3]
    ):
        amounts_by_type[type_id].append(amount)
    rows = approx_payment_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_type)
    for row in rows:
        amounts = amounts_by_type[row.expense_type_id]
        assert (row.n_facts, row.smallest_amount, row.largest_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.005 * len(amounts) + 1
            )


def test_frequent_invalid_values(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(run_sql(statement("bad_cell_counts"), data_dir))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(approx_frequent_bad_cells(spark, data_dir))
    }
    assert {
        key for key, (count, n_bad) in exact.items() if count >= 0.01 * n_bad
    } <= set(estimates)
    for key, (estimate, n_bad) in estimates.items():
        count = exact[key][0]
        assert (
            n_bad == exact[key][1]
            and count >= 0.005 * n_bad
            and abs(estimate - count) <= 0.005 * n_bad
        )


def test_frequent_invalid_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    cell = (
        F.when(bucket < 10, "one percent")
        .when(bucket < 14, "rare")
        .otherwise(F.concat(F.lit("x"), "id"))
    )
    (row,) = find_frequent_invalid_values(
        spark.range(200_000).select(cell.alias("cell")), {"cell": to_number}
    ).collect()
    assert (
        row.cell_text == "one percent"
        and abs(row.approx_count - 2000) <= 1000
        and row.n_bad == 200_000
    )


def test_similar_assortments(spark, data_dir):
    exact = to_sorted_tuples(run_sql(statement("assortment_overlaps"), data_dir))
    actual = collect_sorted(similar_branch_assortments(spark, data_dir))
    assert actual and len(actual) == len(set(actual))
    assert (
        {pair for pair in exact if pair[3] >= 0.6}
        <= set(actual)
        <= {pair for pair in exact if pair[3] >= 0.5}
    )
