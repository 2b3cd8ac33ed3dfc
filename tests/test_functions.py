"""Tests for column expressions, using synthetic malformed values."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from starload.functions.dates import calendar_attributes, in_dates, to_timestamp
from starload.functions.numbers import to_number, to_whole_number
from starload.functions.text import ascii_lower, fingerprint, strip, title_case
from starload.operators.rows import create_small_dataframe
from tests.comparing import collect_sorted


def apply_to_cells(spark, function, cells) -> dict:
    df = create_small_dataframe(spark, [(cell,) for cell in cells], "cell string")
    return dict(df.select("cell", function(F.col("cell"))).collect())


def test_strip_matches_python_strip(spark):
    cells = [f"{chr(code)} a{chr(code)}b{chr(code)}" for code in range(0x3100)] + [
        "",
        " \t",
        "\ufeffa",
        "\U0001f600 ",
    ]
    assert apply_to_cells(spark, strip, [*cells, None]) == {
        **{cell: cell.strip() for cell in cells},
        None: None,
    }


def test_title_case_matches_python_on_unicode_3_2_characters(spark):
    letters = [
        chr(code)
        for code in [*range(0x10A0), *range(0x1E00, 0x2500), *range(0xFB00, 0xFB18)]
    ]
    cells = [
        f"{c}a{c}B {c}" for c in letters if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    # These two letters gained uppercase forms in Unicode 16, which Spark supports but Python may not.
    overrides = {
        f"{c}a{c}B {c}": f"{upper}a{c}b {upper}"
        for c, upper in (("ƛ", chr(0xA7DC)), ("ɤ", chr(0xA7CB)))
    }
    assert (
        apply_to_cells(spark, title_case, cells)
        == {cell: cell.title() for cell in cells} | overrides
    )


def test_title_case_matches_python_on_mixed_text(spark):
    rng = Random(1)
    alphabet = "abAB  '.-/2$\\\tßﬁǆİΣσαЯé杂\u0301\u200b\U00010428"
    cells = ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(5000)]
    assert apply_to_cells(spark, title_case, cells) == {
        cell: cell.title() for cell in cells
    }


def test_long_cells_are_not_truncated(spark):
    cells = ["Ab " * 40_000, "Ab " * 40_000 + "cD", "a" + " " * 100_000 + "b "]
    assert apply_to_cells(spark, lambda cell: title_case(strip(cell)), cells) == {
        c: c.strip().title() for c in cells
    }
    assert apply_to_cells(spark, to_number, ["1" * 100_000 + "x"]) == {
        "1" * 100_000 + "x": None
    }


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert apply_to_cells(spark, ascii_lower, ["CoÉK\u212a"]) == {
        "CoÉK\u212a": "coÉk\u212a"
    }


def test_to_number_parses_valid_values_and_nulls_invalid_ones(spark):
    valid = {"75.": 75.0, ".5": 0.5, "+1e3": 1000.0, "1.2E+01": 12.0, "\t-05 \n": -5.0}
    valid |= {"0.004": 0.004, "1e-999": 0.0}
    invalid = ["1,200", "$5", "12d", "5f", "0x1p3", "inf", "NaN", "1e999", "-1e999"]
    invalid += ["", ".", "1e", "\u0663", "\xa05", None]
    assert apply_to_cells(spark, to_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_to_whole_number_truncates_toward_zero(spark):
    expected = {
        "2.9": 2,
        "-0.5": 0,
        "-1.2": -1,
        "9e18": 9 * 10**18,
        str(2**63): None,
        str(-(2**63)): None,
        "x": None,
    }
    assert apply_to_cells(spark, to_whole_number, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_to_timestamp_parses_valid_values_and_nulls_invalid_ones(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    valid = {
        "2024-2-29": datetime(2024, 2, 29),
        " 2024-03-10T2:30\t": datetime(2024, 3, 10, 2, 30),
        "2024-03-01 23:59:59.9999999": datetime(2024, 3, 1, 23, 59, 59, 999999),
        "3/1/2024 7:05:09": datetime(2024, 3, 1, 7, 5, 9),
        "1678-01-01": datetime(1678, 1, 1),
        "12/31/2261": datetime(2261, 12, 31),
    }
    invalid = [
        *(
            "2023-02-29",
            "13/1/2024",
            "1677-12-31",
            "2262-01-01",
            "3/1/24",
            "2024-03",
            "45352",
            "1 Mar 2024",
            "",
            None,
        ),
        *(
            "2024-03-01 24:00",
            "2024-03-01 9:60",
            "2024-03-01 9:00:60",
            "2024-03-01 9:5",
            "2024-03-01  9:00",
        ),
        *(
            "2024-03-01T09:00:00+02:00",
            "2024-03-01 paid",
            "3/1/2024T9:00",
            "3/1/2024 9:00:00.5",
            "\xa02024-03-01",
        ),
    ]
    assert apply_to_cells(spark, to_timestamp, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_to_timestamp_accepts_exactly_the_supported_year_range(spark):
    parsed = apply_to_cells(
        spark, to_timestamp, [f"{year:04d}-06-15" for year in range(10_000)]
    )
    assert sorted(ts.year for ts in parsed.values() if ts) == list(range(1678, 2262))


def test_day_first_affects_only_slash_separated_dates(spark):
    expected = {
        "13/1/2024": datetime(2024, 1, 13),
        "1/13/2024": None,
        "2024-01-02": datetime(2024, 1, 2),
    }
    assert (
        apply_to_cells(spark, partial(to_timestamp, day_first=True), expected)
        == expected
    )


def test_calendar_attributes_and_date_filter(spark):
    dates_df = create_small_dataframe(
        spark, [(date(2024, 2, 29),), (date(1969, 12, 28),)], "day date"
    )
    calendar_df = dates_df.select(*calendar_attributes(F.col("day")).values())
    assert collect_sorted(calendar_df) == [
        (1969, 12, 28, "Sunday"),
        (2024, 2, 29, "Thursday"),
    ]
    assert dates_df.filter(in_dates("day", [date(2024, 2, 29)])).count() == 1
    assert dates_df.filter(in_dates("day", [])).count() == 0


def test_fingerprint_differs_for_distinct_rows(spark):
    noon = datetime(2024, 3, 1, 12)
    rows = [("a", "b", noon), ("ab", "", noon), ("ab", None, noon), (None, "ab", noon)]
    rows.append(("a", "b", noon.replace(microsecond=1)))
    df = create_small_dataframe(spark, rows * 2, "x string, y string, t timestamp_ntz")
    assert df.select(fingerprint("x", "y", "t")).distinct().count() == len(rows)


def test_fingerprint_ignores_column_order_and_null_columns(spark):
    df = create_small_dataframe(
        spark, [("a", "b", None)], "x string, y string, z string"
    )
    assert (
        len(
            set(
                map(
                    bytes,
                    df.select(
                        fingerprint("x", "y"), fingerprint("z", "y", "x")
                    ).first(),
                )
            )
        )
        == 1
    )
