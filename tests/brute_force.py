"""Row-by-row reference implementations of the workbook jobs, sharing no code with the library."""

from __future__ import annotations

import io
import math
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cache
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from tests.workbooks import EXPENSE_HEADERS, INVENTORY_HEADERS

KNOWN_EXPENSE_HEADERS = [*EXPENSE_HEADERS, "Particulars", "TransactedBy"]


@dataclass
class SourceFile:
    file_id: int
    run_date: date
    feed: str
    branch_id: int
    source_uri: str
    status: str
    rows: dict[int, dict[int, str]]

    @property
    def headers(self) -> list[str]:
        return list(self.rows.get(1, {}).values())

    @property
    def data(self) -> dict[int, dict[str, str]]:
        """Cell values keyed by row number and header. Empty unless the file's status is ``ok``."""
        header_row = self.rows.get(1, {})

        def col_name(col_no: int) -> str:
            if col_no not in header_row:
                return f"Unnamed: {col_no - 1}"
            n_duplicates = sum(
                text == header_row[col_no]
                for other, text in header_row.items()
                if other < col_no
            )
            return header_row[col_no] + (f".{n_duplicates}" if n_duplicates else "")

        rows = self.rows.items() if self.status == "ok" else ()
        return {
            row_no: {col_name(col_no): text for col_no, text in row.items()}
            for row_no, row in rows
            if row_no > 1
        }

    def tags(self, row_no: int) -> tuple:
        return self.file_id, row_no, self.run_date, self.branch_id


def read(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def parse_sheet_cells(body: bytes | None) -> dict[int, dict[int, str]] | None:
    try:
        archive = ZipFile(io.BytesIO(body or b""))
        workbook = parseString(archive.read("xl/workbook.xml"))
    except (BadZipFile, KeyError):
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    first_sheet_id = workbook.getElementsByTagName("sheet")[0].getAttribute("r:id")
    target = next(
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    custom_formats = find_elements("xl/styles.xml", "numFmt")
    date_formats = {"14", "22"} | {
        f.getAttribute("numFmtId")
        for f in custom_formats
        if "yy" in f.getAttribute("formatCode")
    }
    formats = [
        style.getAttribute("numFmtId")
        for style in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook.toxml()
        else datetime(1899, 12, 30)
    )
    rows = {}
    for cell in find_elements(
        target[1:] if target.startswith("/") else f"xl/{target}", "c"
    ):
        cell_type = cell.getAttribute("t")
        text = get_text(cell, "v") or get_text(cell, "t")
        if cell_type == "s":
            text = shared_strings[int(text)]
        elif cell_type == "b":
            text = str(text == "1")
        elif (
            text
            and not cell_type
            and formats[int(cell.getAttribute("s") or 0)] in date_formats
        ):
            text = str(epoch + timedelta(seconds=round(float(text) * 86400)))
        if cell_type != "e" and text not in STR_NA_VALUES:
            cell_ref = cell.getAttribute("r")
            rows.setdefault(int(cell_ref[1:]), {})[ord(cell_ref[0]) - 64] = text
    return rows


def answered(entry: tuple, response: tuple | None) -> SourceFile:
    http_status, body = response or (None, None)
    rows = parse_sheet_cells(body) if http_status == 200 else None
    file = SourceFile(*entry, "ok", rows or {})
    if response is None:
        file.status = "not_found"
    elif http_status != 200:
        file.status = "fetch_error"
    elif rows is None:
        file.status = "unreadable"
    elif file.feed == "inventory" and not set(INVENTORY_HEADERS) <= set(file.headers):
        file.status = "missing_columns"
    return file


@cache
def listed_files(data_dir: str) -> list[SourceFile]:
    """Return the manifest's files in source order."""
    responses = {
        file_id: (status, body) for file_id, status, body in read(data_dir, "workbooks")
    }
    entries = sorted(
        read(data_dir, "branch_files"), key=lambda entry: (entry[1], entry[0])
    )
    return [answered(entry, responses.get(entry[0])) for entry in entries]


@cache
def resent_files(data_dir: str) -> list[tuple[date, SourceFile]]:
    """Return (arrival date, file) for each resend of a manifest file, in arrival order."""
    entries = {entry[0]: entry for entry in read(data_dir, "branch_files")}
    resends = sorted(
        read(data_dir, "resent_workbooks"), key=lambda resend: (resend[2], resend[0])
    )
    return [
        (day, answered(entries[file_id], response))
        for _, file_id, day, *response in resends
        if file_id in entries
    ]


def expense_rows(data_dir: str) -> list[tuple]:
    return [
        row
        for file in listed_files(data_dir)
        if file.feed == "expense"
        for row in extract_raw_rows(file)
    ]


def inventory_rows(data_dir: str) -> list[tuple]:
    return [
        row
        for file in listed_files(data_dir)
        if file.feed == "inventory"
        for row in extract_raw_rows(file)
    ]


def extract_raw_rows(file: SourceFile) -> list[tuple]:
    if file.feed == "inventory":
        rows = (
            (row_no, cells)
            for row_no, cells in file.data.items()
            if cells.keys() & INVENTORY_HEADERS
        )
        return [
            (*file.tags(row_no), *map(cells.get, INVENTORY_HEADERS))
            for row_no, cells in rows
        ]
    return [
        (
            *file.tags(row_no),
            *map(cells.get, KNOWN_EXPENSE_HEADERS),
            sorted(
                pair
                for pair in cells.items()
                if pair[0] not in [*KNOWN_EXPENSE_HEADERS, "Branch_ID"]
            ),
        )
        for row_no, cells in file.data.items()
    ]


def number(cell: str | None) -> float | None:
    try:
        value = (
            float(cell)
            if set(cell or "x") <= set("0123456789+-.eE \t\n\r\x0b\x0c")
            else math.nan
        )
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_timestamp(cell: str | None) -> datetime | None:
    text = re.sub(r"(\.\d{6})\d+$", r"\1", (cell or "").strip(" \t\n\r\x0b\x0c"))
    time_formats = ["%H:%M", "%H:%M:%S", "%H:%M:%S.%f"]
    iso_formats = [
        "%Y-%m-%d",
        *(f"%Y-%m-%d{sep}{time_fmt}" for sep in " T" for time_fmt in time_formats),
    ]
    for fmt in [
        *iso_formats,
        "%m/%d/%Y",
        *(f"%m/%d/%Y {time_fmt}" for time_fmt in time_formats[:2]),
    ]:
        try:
            timestamp = datetime.strptime(text, fmt)
        except ValueError:
            continue
        return timestamp if 1678 <= timestamp.year <= 2261 else None
    return None


def clean_expenses(rows: list[tuple]) -> list[tuple]:
    """Validate and deduplicate source-ordered raw rows into (run date, date, branch, type, amount)."""
    deduped = {}
    for (
        _,
        _,
        run,
        branch,
        expense_type,
        day,
        payment,
        particulars,
        transacted_by,
        extra,
    ) in rows:
        ts, amount = parse_timestamp(day), number(payment)
        if expense_type is not None and ts and (amount or 0) > 0:
            name = expense_type.strip().title()
            notes = (
                particulars and particulars.strip(),
                transacted_by and transacted_by.strip().title(),
                repr(extra),
            )
            deduped.setdefault(
                (run, branch, name, ts, amount, notes),
                (run, ts.date(), branch, name, amount),
            )
    return list(deduped.values())


def clean_inventory(rows: list[tuple]) -> list[tuple]:
    """Validate and deduplicate source-ordered raw rows into (run date, branch, name, price, level, file, row)."""
    deduped = {}
    for file_id, row_no, run, branch, name, cost, quantity in rows:
        level = int(number(quantity) or 0)
        level = level if abs(level) < 2**63 else 0
        if None not in (name, quantity) and (number(cost) or 0) > 0 and level >= 0:
            deduped.setdefault(
                (run, branch, name.strip(), number(cost)), (level, file_id, row_no)
            )
    return [(*key, *rest) for key, rest in deduped.items()]


def sort_by_source_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[2], row[0], row[1]))


def assign_member_ids(
    existing_rows: list[tuple], members: list[tuple]
) -> dict[tuple, int]:
    """Map existing members to their lowest surrogate key, and assign new members sequential keys in input order."""
    ids = {
        tuple(key): member_id
        for member_id, *key in sorted(existing_rows, key=lambda row: -row[0])
    }
    max_id = max((row[0] for row in existing_rows), default=0)
    for member in members:
        if member not in ids:
            max_id += 1
            ids[member] = max_id
    return ids


def expected_stock_facts(data_dir: str, stored_products: list[tuple]) -> list[tuple]:
    """Return the facts, with product attributes, that the inventory workbooks add to a warehouse."""
    cleaned = clean_inventory(inventory_rows(data_dir))
    ids = assign_member_ids(stored_products, [row[2:4] for row in cleaned])
    return [
        (run, branch, ids[name, price], name, price, level)
        for run, branch, name, price, level, *_ in cleaned
    ]


def expected_facts_after_resends(data_dir: str) -> list[tuple]:
    """Return the facts of both feeds after applying the resends in order."""

    def clean_feed(feed: str, files) -> list[tuple]:
        raw_rows = [
            row for file in files if file.feed == feed for row in extract_raw_rows(file)
        ]
        if feed == "expense":
            rows = clean_expenses(raw_rows)
            return [
                ((run, branch, day), (name,), (amount, None, None))
                for run, day, branch, name, amount in rows
            ]
        rows = clean_inventory(raw_rows)
        return [
            ((run, branch, run), (name, cost), (None, cost, level))
            for run, branch, name, cost, level, *_ in rows
        ]

    originals = listed_files(data_dir)
    resends = [file for _, file in resent_files(data_dir) if file.status == "ok"]
    latest = {file.file_id: file for file in originals + resends}.values()
    facts = []
    for feed, dim_table in {
        "expense": "stored_expense_types",
        "inventory": "stored_products",
    }.items():
        members = [
            member
            for files in (originals, *zip(resends))
            for _, member, _ in clean_feed(feed, files)
        ]
        ids = assign_member_ids(read(data_dir, dim_table), members)
        facts += [
            (feed, *key, ids[member], member[0], *values)
            for key, member, values in clean_feed(feed, latest)
        ]
    return facts


def expected_failed_attempts(data_dir: str) -> list[tuple]:
    """Return the expected rows of the failed-file log, excluding the error detail."""
    attempts = [
        (file.run_date, file) for file in listed_files(data_dir)
    ] + resent_files(data_dir)
    successful_batches = {
        (file.feed, file.run_date, day) for day, file in attempts if file.status == "ok"
    }
    rows = []
    for entry in listed_files(data_dir):
        file_attempts = [
            (day, file.status)
            for day, file in attempts
            if file.file_id == entry.file_id
        ]
        outstanding = all(status != "ok" for _, status in file_attempts)
        for attempt_no, (day, status) in enumerate(file_attempts, 1):
            resolved_on = next(
                (
                    retry_day
                    for retry_day, result in file_attempts[attempt_no:]
                    if result == "ok"
                ),
                None,
            )
            metadata = (entry.feed, entry.run_date, entry.branch_id, entry.source_uri)
            if status != "ok":
                outage = (entry.feed, entry.run_date, day) not in successful_batches
                rows.append(
                    (
                        entry.file_id,
                        attempt_no,
                        *metadata,
                        day,
                        status,
                        outage,
                        resolved_on,
                        outstanding,
                    )
                )
    return rows
