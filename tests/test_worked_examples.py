"""Tests for reports and checks on small synthetic inputs with hand-computed results: ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from starload.quality import audit, matching, profiling, recovery, rekeying
from starload.reports import payments, prices, spend, stock
from starload.sources import monitoring
from tests.comparing import assert_same_rows, collect_sorted
from tests.samples import RUN, RUNS, sheet, write_tables

FIRST, SECOND, THIRD, FOURTH, FIFTH = RUNS[:5]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its sorted output rows."""
    return lambda job, **tables: collect_sorted(
        job(spark, write_tables(tmp_path, **tables))
    )


def make_stock_facts(branch: int, **levels_by_product: tuple) -> list[tuple]:
    """Build stock facts from each product's level per run, e.g. ``p1=(5, None, 0)``. None omits that run's fact."""
    facts = (
        (run, branch, int(name[1:]), level)
        for name, levels in levels_by_product.items()
        for run, level in zip(RUNS, levels)
    )
    return [fact for fact in facts if fact[3] is not None]


def test_monthly_branch_spend(result):
    rent = ("rent", "2024-01-31 23:59", "2")
    rows = sheet(
        [
            rent,
            (" RENT", *rent[1:]),
            ("rent", "2024-02-01", "3"),
            (" ", "2024-02-01", "4"),
            (None, *rent[1:]),
        ]
    )
    assert result(
        spend.monthly_branch_spend, expense_rows=rows + sheet([rent], 2, SECOND)
    ) == [
        (1, 2024, 1, "Rent", 2, 4.0),
        (1, 2024, 2, "", 1, 4.0),
        (1, 2024, 2, "Rent", 1, 3.0),
    ]


def test_spend_rollup(result):
    types = [(1, "rent"), (1, "Rent"), (1, None), (2, "Rent"), (3, None)]
    facts = [
        (FIRST, 1, 1, 1.0),
        (FIRST, 1, 1, 1.0),
        (FIRST, 2, 2, 4.0),
        (SECOND, 1, 3, 8.0),
        (SECOND, 1, 9, 16.0),
    ]
    assert result(
        spend.spend_rollup, stored_expense_facts=facts, stored_expense_types=types
    ) == [
        ("all", None, None, None, 5, 30.0),
        ("month", 2024, 2, None, 3, 6.0),
        ("month", 2024, 3, None, 2, 24.0),
        ("type", 2024, 2, "Rent", 3, 6.0),
        ("type", 2024, 3, "(unknown)", 2, 24.0),
        ("year", 2024, None, None, 5, 30.0),
    ]


def test_weekday_spend_uses_weekday_from_date_dimension(result):
    date_dim = [(FIRST, 2024, 2, 26, "Sunday"), (SECOND, 2024, 3, 4, "monday")]
    facts = [
        (FIRST, 1, 1, 1.0),
        (FIRST, 1, 1, 1.0),
        (SECOND, 1, 1, 4.0),
        (THIRD, 1, 1, 8.0),
    ]
    assert result(
        spend.weekday_spend, stored_expense_facts=facts, stored_dates=date_dim
    ) == [(1, *[0] * 6, 2, 12)]


def test_top_expense_types_tie_at_cent_precision(result):
    facts = [
        (FIRST, 1, type_id, amount)
        for type_id, amount in {1: 19.999, 2: 20.0, 3: 20.001, 4: 40.0}.items()
    ]
    types = [(4, "b"), (4, "C")]
    actual = result(
        spend.top_branch_expense_types,
        stored_expense_facts=facts,
        stored_expense_types=types,
    )
    rankings = [
        (1, 4, "C", 40.0, 0.4),
        (2, 1, None, 19.999, 0.19999),
        (3, 2, None, 20.0, 0.2),
    ]
    expected = [(1, 2024, *ranking) for ranking in rankings]
    assert_same_rows(actual, expected)


def test_monthly_change_treats_missing_months_as_zero(result):
    spend_by_month = {
        date(2023, 1, 1): 1.0,
        date(2023, 12, 1): 2.0,
        date(2024, 1, 1): 8.0,
        date(2024, 3, 1): 16.0,
    }
    facts = [
        (month + timedelta(days=30), 1, 1, amount)
        for month, amount in spend_by_month.items()
    ]
    assert [
        row[2:]
        for row in result(spend.monthly_spend_change, stored_expense_facts=facts)
    ] == [
        (1, 0, 0, None, 1),
        (2, 0, 0, None, 3),
        (8, 2, 1, 4, 8),
        (16, 0, 0, None, 24),
    ]


def test_price_periods_span_gaps_and_restart_when_price_reverts(result):
    costs = {FIRST: ["2", "9"], THIRD: ["2.0"], FOURTH: ["free", "3"], FIFTH: ["2"]}
    rows = [
        row
        for n, run in enumerate(costs)
        for row in sheet([("Soap", cost, "1") for cost in costs[run]], n, run)
    ]
    assert result(prices.product_price_history, inventory_rows=rows) == [
        (1, "Soap", FIRST, FOURTH, 2.0, None, 2),
        (1, "Soap", FOURTH, FIFTH, 3.0, 2.0, 1),
        (1, "Soap", FIFTH, None, 2.0, 3.0, 1),
    ]


def test_price_spread_uses_lower_median_and_breaks_ties_by_branch_id(result):
    costs = {1: ["9", "5"], 2: ["2"], 3: ["5"], 4: ["2"]}
    sheets = (
        sheet(
            [("Mop", "1", "1"), *(("Soap", cost, "1") for cost in costs[n])],
            n,
            branch=n,
        )
        for n in costs
    )
    assert result(prices.branch_price_spread, inventory_rows=sum(sheets, [])) == [
        (RUN, "Soap", 4, 2.0, 2.0, 5.0, 2, 1)
    ]


def test_new_types_match_by_edit_distance_then_lowest_id(result):
    names = ["rent", "fuel", "fuel", "ren", "fuelled", "x"]
    rows = sheet([(name, "2024-02-20", str(n)) for n, name in enumerate(names, 1)])
    types = [(5, "Rent"), (4, "Wren"), (1, "Fuels"), (2, "FUEL"), (7, ""), (8, None)]
    assert result(
        matching.match_new_expense_types, expense_rows=rows, stored_expense_types=types
    ) == [
        ("Fuel", 2, 2, "FUEL", 0),
        ("Fuelled", 1, None, None, None),
        ("Ren", 1, 4, "Wren", 1),
        ("X", 1, None, None, None),
    ]


SPELLINGS = sheet(
    [(name, "1", "1") for name in ("Soap", "SOAP", "Soapxy", "Soapxyz", " ", "Qq")]
    + [("soap", "2", "1"), ("Soup", "3", "1")]
)


def test_near_duplicates_require_same_price_and_at_most_two_edits(result):
    assert result(matching.near_duplicate_products, inventory_rows=SPELLINGS) == [
        (1.0, "", "Qq", 2),
        (1.0, "SOAP", "Soap", 0),
        (1.0, "SOAP", "Soapxy", 2),
        (1.0, "Soap", "Soapxy", 2),
        (1.0, "Soapxy", "Soapxyz", 1),
    ]


def test_families_group_transitive_matches_and_equal_names_across_prices(result):
    families = [
        row[3:] for row in result(matching.product_families, inventory_rows=SPELLINGS)
    ]
    assert families == [
        *[(1, "Soap", 5)] * 4,
        *[(5, "", 2)] * 2,
        (1, "Soap", 5),
        (8, "Soup", 1),
    ]


def test_file_chains_require_shared_valid_row_in_same_branch(result):
    row_a = ("rent", "2024-02-20", "1")
    row_b = ("rent", "2024-02-20", "2")
    invalid_row = ("rent", "never", "1")
    rows = (
        sheet([row_a], 7)
        + sheet([("RENT", "2/20/2024", "1.0"), row_b], 8, SECOND)
        + sheet([row_b, invalid_row], 3)
    )
    rows += (
        sheet([row_a, row_a], 1, branch=2)
        + sheet([invalid_row], 2)
        + sheet([(*row_a, "")], 4)
    )
    expected = [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 4, 1), (7, 3, 3), (8, 3, 3)]
    assert result(matching.overlapping_file_chains, expense_rows=rows) == expected


def test_late_expense_delay_bucket_boundaries(result):
    cells = [
        ("rent", str(RUN - timedelta(days=delay)), str(delay + 2))
        for delay in (-1, 0, 7, 8, 31, 32)
    ]
    rows = sheet(cells) + sheet(cells, 2, FIFTH)
    assert result(payments.late_expense_report, expense_rows=rows) == [
        (1, 6, 1, 2, 2, 1, 7, 77.0)
    ]


def test_null_and_blank_clerks_are_grouped_separately(result):
    payment_rows = [
        ("1", None, " ann lee", "R1"),
        ("3", None, "ANN LEE"),
        ("4", None, None, ""),
        ("8", None, " "),
    ]
    assert result(
        payments.spend_by_clerk,
        expense_rows=sheet(
            [("rent", "2024-02-20", *fields) for fields in payment_rows]
        ),
    ) == [
        (1, None, 1, 4.0, 4.0, 0, 0.25),
        (1, "", 1, 8.0, 8.0, 1, 0.5),
        (1, "Ann Lee", 2, 4.0, 3.0, 1, 0.25),
    ]


def test_outliers_require_twenty_payments_and_exceed_ten_times_median(result):
    amounts = [21, 20, *[3] * 8, *[2] * 10]
    cells = [
        (expense_type, "2024-02-20", str(amount), str(n))
        for expense_type in ("rent", "fuel")
        for n, amount in enumerate(amounts)
    ]
    cells[20] = ("fuel", "2024-02-20", "900")
    assert result(payments.payment_outliers, expense_rows=sheet(cells[:-1])) == [
        (1, 2, 1, "Rent", 21.0, 2.0, 10.5)
    ]


def test_double_payment_window_uses_calendar_days(result):
    times = ["2024-02-01 00:01", "2024-02-04 23:59", "2024-02-08 00:00"]
    rows = sheet(
        [*(("rent", time, "5") for time in times), ("rent", times[0], "5.01")], 9
    )
    rows += sheet([("rent", times[2], "5")], 1, SECOND) + sheet(
        [("rent", times[2], "5")], 2, branch=2
    )
    assert result(payments.suspected_double_payments, expense_rows=rows) == [
        (1, 2, 1, "Rent", 5.0, 9, 4, 0, False),
        (9, 3, 1, "Rent", 5.0, 9, 2, 3, True),
    ]


def test_audit_sample_is_full_size_numbered_deterministic_and_uniform(result):
    sizes = {1: 1, 2: 24, 3: 25, 4: 26} | dict.fromkeys(range(5, 45), 200)
    cells = [("rent", "2024-02-20", str(n + 1)) for n in range(200)]
    sheets = (
        sheet(cells[:size] * 2, branch, branch=branch) for branch, size in sizes.items()
    )
    rows = sum(sheets, [])
    sample = result(payments.expense_audit_sample, expense_rows=rows)
    assert sample == result(payments.expense_audit_sample, expense_rows=rows[::-1])
    assert [row[:3] for row in sample] == [
        (b, n + 1, size) for b, size in sizes.items() for n in range(min(size, 25))
    ]
    assert len({row[3:5] for row in sample}) == len(sample) and all(
        row[6] == row[4] - 1 for row in sample
    )
    quantiles = [
        (payment - 0.5) / population for _, _, population, *_, payment in sample
    ]
    assert abs(sum(quantiles) / len(sample) - 0.5) < 1.5 / len(sample) ** 0.5
    quartiles = [int(4 * quantile) for quantile in quantiles]
    assert all(
        0.2 < quartiles.count(quartile) / len(sample) < 0.3 for quartile in range(4)
    )


def test_valuation_deduplicates_facts_and_uses_lowest_price(result):
    facts = make_stock_facts(1, p1=(2,), p2=(0,), p3=(7, 7)) + make_stock_facts(
        1, p1=(5,)
    )
    products = [(1, "Soap", 3.0), (1, None, 2.0), (2, "Mop", 9.0)]
    actual = result(
        stock.stock_valuation, stored_inventory_facts=facts, stored_products=products
    )
    assert actual == [(FIRST, 1, 3, 1, 1, 12, 10.0), (SECOND, 1, 1, 0, 1, 7, 0.0)]


def test_movements_compare_with_previous_branch_snapshot(result):
    facts = make_stock_facts(
        1,
        p1=(5, None, 0),
        p2=(0,),
        p3=(None, None, 0),
        p4=(4, None, 4),
        p5=(1, None, 1),
    )
    assert result(
        stock.stock_movements,
        stored_inventory_facts=facts + make_stock_facts(1, p5=(None, None, 2)),
    ) == [
        (1, 1, THIRD, FIRST, 5, 0, "down"),
        (1, 2, THIRD, FIRST, 0, None, "removed"),
        (1, 3, THIRD, FIRST, None, 0, "added"),
        (1, 5, THIRD, FIRST, 1, 2, "up"),
    ]


def test_stockout_spans_missing_snapshot_but_ends_when_product_is_absent(result):
    facts = make_stock_facts(
        1, p1=(0, None, 0, 3, 0), p2=(0, None, None, 5), p3=(0,)
    ) + make_stock_facts(1, p3=(1,))
    assert result(stock.stockout_spells, stored_inventory_facts=facts) == [
        (1, 1, FIRST, THIRD, 2, FOURTH),
        (1, 1, FIFTH, FIFTH, 1, None),
        (1, 2, FIRST, FIRST, 1, None),
    ]


def test_abc_class_boundaries_at_80_and_95_percent(result):
    facts = make_stock_facts(
        1, p1=(999, 30), p2=(1, 40), p3=(1, 15), p4=(1, 5), p5=(1, 0), p6=(1, 9)
    ) + make_stock_facts(2, p1=(10,))
    products = [(product_id, "Soap", 0.005) for product_id in range(1, 6)] + [
        (1, "Mop", 7.0)
    ]
    assert result(
        stock.product_abc_classes,
        stored_inventory_facts=facts,
        stored_products=products,
    ) == [
        (1, 40, 40, 1, 0.4, "A"),
        (2, 40, 40, 2, 0.8, "A"),
        (3, 15, 15, 3, 0.95, "B"),
        (4, 5, 5, 4, 1.0, "C"),
    ]


def test_int64_value_overflow_keeps_abc_class_or_raises_with_product_id(result):
    facts = make_stock_facts(1, p1=(10**17,), p2=(1,))
    products = [(1, "Soap", 10.0), (2, "Mop", 1.0)]
    actual = result(
        stock.product_abc_classes,
        stored_inventory_facts=facts,
        stored_products=products,
    )
    assert actual == [(1, 10**17, None, 1, 1.0, "A"), (2, 1, 100, 2, 1.0, "C")]
    with pytest.raises(Exception, match="product 2 is worth too much"):
        result(
            stock.product_abc_classes,
            stored_inventory_facts=facts,
            stored_products=[(2, "", 1e300)],
        )


def test_days_of_cover_counts_only_stock_decreases(result):
    facts = make_stock_facts(
        1, p1=(10, 4, 9, 8), p2=(1, None, None, 2), p3=(None, None, None, 5), p4=(9, 1)
    )
    assert result(stock.stock_days_of_cover, stored_inventory_facts=facts) == [
        (1, 1, 8, 7, 21, 24.0, FOURTH),
        (1, 2, 2, 0, 21, None, None),
        (1, 3, 5, 0, 0, None, None),
    ]


def test_crosswalk_validates_ids_per_run(result):
    rows = sheet([(name, "1", "1") for name in ("Soap", "Mop", "Wax")], 5) + sheet(
        [("Soap", "1", "2")], 6, branch=2
    )
    rows += sheet([("Mop", "1", "1")], 1, SECOND)
    products = [(1, "Soap", 1.0), (1, "Tea", 1.0), (2, None, 1.0), (7, "Mop", 1.0)]
    assert result(
        rekeying.run_id_crosswalk, inventory_rows=rows, stored_products=products
    ) == [
        (FIRST, 1, "Soap", 1.0, 1, 2, "right"),
        (FIRST, 2, "Mop", 1.0, 7, 1, "wrong"),
        (FIRST, 3, "Wax", 1.0, 8, 1, "unknown"),
        (SECOND, 1, "Mop", 1.0, 7, 1, "wrong"),
    ]


def test_date_repair_requires_day_first_majority_in_branch(result):
    rows = sheet(
        [
            (None, day)
            for day in ("13/2/2024", "1/2/2024", "2/2/2024", "2024-01-02", None)
        ]
    )
    rows += sheet(
        [(None, day) for day in ("13/2/2024", "2/13/2024", "1/2/2024")], 2, branch=2
    )
    expected = [
        (1, 2, 1, None, date(2024, 2, 13)),
        (1, 3, 1, date(2024, 1, 2), date(2024, 2, 1)),
    ]
    assert result(recovery.repair_day_first_dates, expense_rows=rows) == expected


def test_reconciliation_accounts_for_every_payment(result):
    cells = [
        ("rent", "2024-02-20", amount)
        for amount in ("1", "1.0", "2", "-16", "0", "$5", " ", None)
    ]
    rows = sheet([*cells, (None, "2024-02-20", "4"), ("rent", "soon", "8")]) + sheet(
        [()], 2, branch=2
    )
    expected = [(RUN, 1, 16, 3, 1, 12, 16, 2), (RUN, 2, *[0] * 6)]
    assert result(audit.reconcile_expense_load, expense_rows=rows) == expected


def test_conflicts_require_two_distinct_valid_stock_levels(result):
    rows = sheet(
        [
            ("Soap", "1", "-3"),
            ("Soap", "1", "5"),
            ("Soap", "1", "?"),
            ("Mop", "1", "2"),
            ("Mop", "1", "2.9"),
        ]
    )
    rows += sheet([("Soap", "1.0", "9"), ("Soap", "1", "5"), ("Mop", "1", None)], 2)
    assert result(audit.inventory_duplicate_conflicts, inventory_rows=rows) == [
        (RUN, 1, "Soap", 1.0, 4, 5, 0, 9, 14)
    ]


def test_profile_distinguishes_null_blank_and_padded_values(result):
    cells = [
        (text,)
        for text in (None, "", " \t", " a", "b", "b", "B", "B", "\U0001f600" * 3)
    ]
    profile = {
        row[:2]: row[2:]
        for row in result(profiling.profile_raw_cells, expense_rows=sheet(cells))
    }
    assert (
        profile["expense", "expense_type"] == (9, 1, 2, 1, 6, 3, "B", 2)
        and len(profile) == 9
    )
    assert profile["expense", "payment"] == (9, 9, 0, 0, 0, None, None, 0)
    assert profile["inventory", "unit_cost"] == (0, 0, 0, 0, 0, None, None, 0)


def test_unchanged_files_compare_with_previous_successful_fetch(result):
    manifest = [(n, run, "expense", 1, "a") for n, run in enumerate(RUNS)] + [
        (9, SECOND, "expense", 1, "b")
    ]
    responses = [
        *((file_id, 200, b"x") for file_id in (0, 2, 3, 5, 9)),
        (1, 404, b"y"),
        (4, 200, b"y"),
    ]
    expected = [(2, "expense", 1, THIRD, 0, 8), (3, "expense", 1, FOURTH, 0, 21)]
    assert (
        result(monitoring.unchanged_files, branch_files=manifest, workbooks=responses)
        == expected
    )


def test_missed_snapshots_start_after_first_delivery(result):
    runs_by_branch = {1: RUNS, 2: [FIRST, FOURTH], 3: RUNS[4:]}
    rows = [
        (10 * branch + n, 2, run, branch)
        for branch, runs in runs_by_branch.items()
        for n, run in enumerate(runs)
    ]
    expected = [(2, SECOND, THIRD, 2, FOURTH), (2, FIFTH, RUNS[5], 2, None)]
    assert result(monitoring.missed_snapshots, inventory_rows=rows) == expected
