"""Input tables for the tests. All names, amounts and typos are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.functions.dates import WEEKDAYS
from starload.operators.rows import create_small_dataframe
from starload.sources.fetch import files_from_store
from starload.sources.tables import SCHEMAS, table_path
from tests.workbooks import EXPENSE_HEADERS, INVENTORY_HEADERS, workbook

RUNS = [
    date(2024, 2, 26),
    date(2024, 3, 4),
    date(2024, 3, 5),
    date(2024, 3, 18),
    date(2024, 4, 1),
    date(2024, 5, 6),
]
RUN = RUNS[0]

TYPES = [
    "fuel",
    " FUEL\t",
    "Fuel",
    "fuell",
    "rent",
    "water/power",
    "owner's draw",
    "straße",
    "аренда",
    "  ",
    "",
    None,
]
DATES = [
    *(
        "2024-02-29 09:00:00",
        "2024-02-29T9:00",
        "2024-3-1",
        "3/1/2024",
        "3/2/2024 7:05",
        "2024-03-04 23:59:59.9999999",
    ),
    *(
        "13/2/2024",
        "25/12/2023",
        "2024-02-30",
        "1678-01-01",
        "2262-01-01",
        "45352",
        "soon",
        None,
    ),
]
AMOUNTS = [
    "100",
    "100.0",
    "1e2",
    " 75. ",
    ".5",
    "0.004",
    "25000",
    "12",
    "40",
    "0",
    "-5",
    "1,200",
    "12d",
    "1e999",
    None,
]
PRODUCTS = [
    "Soap",
    " Soap\xa0",
    "SOAP",
    "Soup",
    "Sop",
    "Mop",
    "Rosé Oil",
    "Rose Oil",
    "x" * 500,
    "x" * 499,
    " ",
    None,
]
COSTS = ["10", "10.0", "1e1", "10", "12.5", "0.004", "3", "0", "free", "inf", None]
QUANTITIES = [
    "0",
    "0",
    "7",
    "50",
    "2.9",
    "-0.5",
    "-1.2",
    "12 pcs",
    "1e19",
    "999999999999",
    " ",
    None,
]


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, padding short rows with nulls."""
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def sheet(
    rows: list[tuple], file_id: int = 1, run: date = RUN, branch: int = 1
) -> list[tuple]:
    """Build the raw rows for one file, with row numbers starting at 2."""
    return [(file_id, row_no, run, branch, *row) for row_no, row in enumerate(rows, 2)]


def fetched(spark: SparkSession, feed: str, *bodies: bytes | None) -> DataFrame:
    """Create a DataFrame of fetched files for one run, with file IDs starting at 0 and branch IDs at 10."""
    manifest_df = table(
        spark,
        "branch_files",
        [(n, RUN, feed, 10 + n, f"share/{n}") for n in range(len(bodies))],
    )
    return files_from_store(
        manifest_df,
        table(spark, "workbooks", [(n, 200, body) for n, body in enumerate(bodies)]),
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def write_parquet(path: str | Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with nulls, ties, duplicates and skew (a third of the rows are copies of one record)."""
    rng = Random(7)
    choice = rng.choice

    def make_expense_row() -> tuple:
        optional_fields = (
            choice([None, "", " diesel ", "diesel"]),
            choice([None, "o'neil", "O'NEIL "]),
            choice([None, None, "R1"]),
        )
        return (
            (choice(TYPES), choice(DATES), choice(AMOUNTS), *optional_fields)
            if rng.random() < 0.97
            else (None,) * 6
        )

    def make_inventory_row() -> tuple:
        return (
            (choice(PRODUCTS), choice(COSTS), choice(QUANTITIES))
            if rng.random() < 0.97
            else (None,) * 3
        )

    # Later runs get lower file IDs so that source order differs from ID order.
    run_branch_pairs = [
        (run, branch)
        for run in RUNS
        for branch in (1, 1, 2, 3, 4, 5)
        if rng.random() < 0.8
    ]
    files = [
        (100 - index, run, branch)
        for index, (run, branch) in enumerate(run_branch_pairs)
    ]
    recurring = [make_expense_row() for _ in range(25)]
    expenses = []
    for file in files:
        expenses += sheet(
            [*(make_expense_row() for _ in range(20)), *rng.choices(recurring, k=5)],
            *file,
        )
    expenses += sheet(
        [("rent", day, "9") for day in ("13/3/2024", "2/3/2024", "3/3/2024")],
        101,
        RUNS[1],
        6,
    )
    expenses += sheet(
        [("fuel", "2024-03-01", "12")] * (len(expenses) // 2), 102, RUNS[1]
    )
    expenses += sheet([("fuel", "never", "12")], 103, date(2024, 4, 8))
    inventory = [
        row
        for file in files
        for row in sheet([make_inventory_row() for _ in range(25)], *file)
    ]
    inventory += sheet([("Soap", "10", "4")] * (len(inventory) // 2), 102, RUNS[1])

    days = [
        date(1970, 1, 1),
        *(date(2022, 1, 31) + timedelta(days=19 * step) for step in range(30)),
    ]
    expense_facts = [
        (
            choice(days),
            rng.randint(1, 6),
            rng.randint(1, 9),
            choice([0.25, 5.0, 5.0, 80.5]),
        )
        for _ in range(300)
    ]
    expense_facts += [fact for fact in expense_facts if fact[0] == days[3]] * 2
    snapshots = [
        (day, branch)
        for day in days[20:]
        for branch in range(2, 8)
        if rng.random() < 0.8
    ]
    inventory_facts = [
        (*snapshot, rng.randint(1, 12), choice([0, 0, 3, 8, 40]))
        for snapshot in snapshots
        for _ in range(14)
    ]

    manifest, responses = [], []
    bodies = {}
    for feed, headers, make_row in (
        ("expense", EXPENSE_HEADERS, make_expense_row),
        ("inventory", INVENTORY_HEADERS, make_inventory_row),
    ):
        for run in RUNS[:4]:
            for source in range(4):
                file_id = 500 - len(manifest)
                manifest.append(
                    (file_id, run, feed, 1 + source // 2, f"share/{feed}-{source}.xlsx")
                )
                extra_headers = choice(
                    [
                        [],
                        ["Particulars", "TransactedBy", "Receipt"],
                        [None, "Branch_ID", headers[0]],
                    ]
                )
                header_rows = choice(
                    [[headers + extra_headers]] * 6
                    + [[["Week 9"], [], headers], [[h.upper() for h in headers]]]
                )
                new_body = workbook(
                    [*header_rows, *rng.choices([make_row() for _ in range(20)], k=25)]
                )
                bodies[feed, source] = choice(
                    [new_body] * 6
                    + [bodies.get((feed, source))] * 2
                    + [new_body[:300], b""]
                )
                if rng.random() < 0.95:
                    responses.append(
                        (
                            file_id,
                            choice([200] * 10 + [404, None]),
                            bodies[feed, source],
                        )
                    )

    tables = {
        "branch_files": manifest,
        "workbooks": [*responses, (1, 200, workbook([["unlisted"]]))],
        "expense_rows": expenses,
        "inventory_rows": inventory,
        "stored_expense_types": [
            *((1, "Fuel"), (1, "Rent"), (1, "Rent")),
            *((2, None), (3, "Fuel"), (4, ""), (7, "WATER/POWER")),
        ],
        "stored_products": [
            *(
                (1, "Soap", 10.0),
                (1, "Soap", 10.0),
                (2, "SOAP", 10.0),
                (3, "Mop", 10.0),
                (3, "Sop", 10.0),
            ),
            *(
                (4, None, 2.5),
                (5, "Soap", 10.0),
                (6, "", 0.004),
                (7, "ROSÉ OIL", 3.0),
                (9, "Rosé Oil", 3.0),
            ),
        ],
        "stored_dates": [
            (
                day,
                day.year,
                day.month,
                day.day,
                WEEKDAYS[day.weekday()] if day != days[5] else "Mon",
            )
            for day in (*days[2:-1], date(2024, 3, 1))
        ],
        "stored_expense_facts": expense_facts
        + [(days[7], 1, 1, 5.0)] * (len(expense_facts) // 2),
        "stored_inventory_facts": inventory_facts
        + [inventory_facts[0]] * (len(inventory_facts) // 2),
    }
    for rows in tables.values():
        rng.shuffle(rows)

    def make_resent_workbook(resend_id: int) -> tuple:
        file_id, run, feed, *_ = choice(manifest)
        late_row = (
            f"late {choice('abcdef')}",
            *((choice(DATES[:4]), "3") if feed == "expense" else ("3", "1")),
        )
        headers, make_row = (
            (EXPENSE_HEADERS, make_expense_row)
            if feed == "expense"
            else (INVENTORY_HEADERS, make_inventory_row)
        )
        body = choice(
            [workbook([headers, *(make_row() for _ in range(10)), late_row])] * 5
            + [workbook([headers]), b"<html>"]
        )
        return (
            resend_id,
            file_id,
            run + timedelta(days=choice([0, 3, 3, 30])),
            choice([200] * 8 + [503]),
            body,
        )

    tables["resent_workbooks"] = [
        *map(make_resent_workbook, range(40)),
        (40, 1, RUN, 200, workbook([["unlisted"]])),
    ]
    return tables
