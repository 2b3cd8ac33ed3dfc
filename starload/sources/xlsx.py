"""Executor-side XLSX parsing: unzip a workbook's first sheet and extract its cell values.

Part names and codes follow ECMA-376 (Office Open XML). The module imports nothing else
from this package.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa

# Strings that spreadsheet and data tools write for a missing value.
NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}
# Ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

ROW_FIELDS = pa.schema(
    {
        "error": pa.string(),
        "missing_headers": pa.list_(pa.string()),
        "row_no": pa.int64(),
        "rows_below": pa.int64(),
        "col_nos": pa.list_(pa.int32()),
        "headers": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
    }
)
_ROWS_PER_BATCH = 5000
# Parts above this size are parsed incrementally, which is slower but avoids holding the whole tree in memory.
_STREAMING_THRESHOLD_BYTES = 1 << 20

Sheet = dict[int, dict[int, str]]


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one record per sheet row, replacing ``file_bytes`` and ``required_headers`` with ``ROW_FIELDS``."""
    for batch in batches:
        metadata = batch.drop_columns(["file_bytes", "required_headers"])
        records = (
            (index, *record)
            for index, (file_bytes, required) in enumerate(
                zip(batch["file_bytes"], batch["required_headers"])
            )
            for record in _iter_records(file_bytes.as_py(), required.as_py() or [])
        )
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            indexes, *columns = zip(*chunk)
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, ROW_FIELDS)
            ]
            yield pa.record_batch(
                [*metadata.take(list(indexes)).columns, *arrays],
                metadata.schema.names + ROW_FIELDS.names,
            )


def first_sheet(file_bytes: bytes) -> Sheet:
    """Return the first sheet's non-null cells as strings, keyed by row and column number."""
    with ZipFile(io.BytesIO(file_bytes)) as archive:
        return _Workbook(archive).first_sheet()


class _Workbook:
    """An open XLSX archive, with the shared strings and date styles that its cells reference."""

    def __init__(self, archive: ZipFile) -> None:
        self._archive = archive
        workbook_path = self._links("")["officeDocument"]
        workbook = self._tree(workbook_path)
        parts = self._links(workbook_path)
        self._ns = ns = workbook.tag.removesuffix("workbook")
        sheet_element = workbook.find(f"{ns}sheets")[0]
        self._sheet_path = next(
            parts[value]
            for name, value in sheet_element.items()
            if name.endswith("}id")
        )
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iter(f"{ns}workbookPr")
        )
        self._shared = [
            self._joined_text(item)
            for item in self._elements(parts.get("sharedStrings"), "si")
        ]
        self._date_styles = (
            _date_styles(self._tree(parts["styles"]), ns)
            if "styles" in parts
            else set()
        )

    def first_sheet(self) -> Sheet:
        sheet: Sheet = {}
        row_no = 0
        for row in self._elements(self._sheet_path, "row"):
            row_no, col_no = int(row.get("r", row_no + 1)), 0
            for cell in row.findall(f"{self._ns}c"):
                col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
                if not (0 < row_no < 2**31 and 0 < col_no < 2**31):
                    raise ValueError("a cell lies outside the sheet")
                if (text := self._cell_text(cell)) not in NULL_MARKERS:
                    sheet.setdefault(row_no, {})[col_no] = text
        return sheet

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._joined_text, cell.findall(f"{self._ns}is")))
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self._shared[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return _format_iso_date(value)
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return _format_serial_date(value, self._from_1904)
        return value

    def _joined_text(self, element: Element) -> str:
        """Concatenate an element's plain text and rich text runs, excluding phonetic hints."""
        text = element.findtext(f"{self._ns}t", "")
        for text_run in element.findall(f"{self._ns}r"):
            text += text_run.findtext(f"{self._ns}t", "")
        return text

    def _links(self, part: str) -> dict[str, str]:
        """Return the target paths of the relationships of ``part``, keyed by both relationship id and type."""
        directory, name = posixpath.split(part)
        paths = {}
        for relationship in self._tree(
            posixpath.join(directory, "_rels", f"{name}.rels")
        ):
            path = posixpath.normpath(
                posixpath.join(directory, relationship.get("Target"))
            ).lstrip("/")
            paths[relationship.get("Id")] = paths[
                posixpath.basename(relationship.get("Type"))
            ] = path
        return paths

    def _elements(self, path: str | None, name: str) -> Iterator[Element]:
        if path is None:
            return
        tag = f"{self._ns}{name}"
        if self._archive.getinfo(path).file_size <= _STREAMING_THRESHOLD_BYTES:
            yield from self._tree(path).iter(tag)
            return
        with self._archive.open(path) as stream:
            for _, element in iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _tree(self, path: str) -> Element:
        return fromstring(self._archive.read(path))


def _iter_records(file_bytes: bytes | None, required: list[str]) -> Iterator[tuple]:
    """Yield one record per sheet row. Row 1 is always emitted so that empty or corrupt files are reported."""
    try:
        sheet, error = first_sheet(file_bytes or b""), None
    except MemoryError:
        # This is an executor failure, not a bad file: the task must fail and be retried.
        raise
    except Exception as exc:
        # A corrupt archive can raise at any parsing layer and must not block the other files.
        sheet, error = {}, f"{type(exc).__name__}: {exc}"
    column_names, header_counts = {}, Counter()
    for col_no, header in sorted(sheet.setdefault(1, {}).items()):
        column_names[col_no] = (
            f"{header}.{header_counts[header]}" if header_counts[header] else header
        )
        header_counts[header] += 1
    missing_headers = [header for header in required if not header_counts[header]]
    for n_seen, row_no in enumerate(sorted(sheet), 1):
        cells = sheet[row_no]
        headers = [
            column_names.get(col_no) or f"Unnamed: {col_no - 1}" for col_no in cells
        ]
        yield error, missing_headers, row_no, len(sheet) - n_seen, list(
            cells
        ), headers, list(cells.values())


def _date_styles(styles: Element, ns: str) -> set[str]:
    format_codes = {
        item.get("numFmtId"): item.get("formatCode", "")
        for item in styles.iterfind(f"{ns}numFmts/*")
    }

    def is_date_format(format_id: str) -> bool:
        if format_id not in format_codes:
            return int(format_id) in _DATE_FORMAT_IDS
        return (
            re.search(
                "[dmyhs]",
                _FORMAT_LITERALS.sub("", format_codes[format_id]).split(";")[0].lower(),
            )
            is not None
        )

    cell_formats = styles.iterfind(f"{ns}cellXfs/*")
    return {
        str(index)
        for index, style in enumerate(cell_formats)
        if is_date_format(style.get("numFmtId", "0"))
    }


def _format_serial_date(value: str, from_1904: bool) -> str:
    try:
        serial = float(value)
        # The 1900 date system includes a nonexistent 29 February 1900, so earlier dates use an epoch one day later.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if 1 <= serial < 60 else 30)
        )
        return (epoch + timedelta(seconds=math.floor(serial * 86400 + 0.5))).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return ""


def _format_iso_date(value: str) -> str:
    """Format an ISO date like a serial date: local time, to the nearest second. Time-only values use serial day 0."""
    text = value.strip().removesuffix("Z")
    try:
        timestamp = datetime.fromisoformat(
            f"1899-12-30T{text.lstrip('T')}" if re.match(r"T?\d\d:", text) else text
        )
        return (timestamp.replace(tzinfo=None) + timedelta(seconds=0.5)).isoformat(
            " ", "seconds"
        )
    except (OverflowError, ValueError):
        return ""


def _parse_column_number(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no
