"""Helpers for building small .xlsx workbooks in tests."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile, ZipInfo

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Number formats by style index: built-in format IDs or custom format codes.
STYLES = [0, 14, r"yyyy\-mm\-dd\ hh:mm", r"#,##0.00;[Red]\-#,##0.00", r'0\ "days"']
BUILT_IN_DATE = 1
CUSTOM_DATE = 2
MONEY = 3
WITH_UNIT = 4

EXPENSE_HEADERS = ["Type", "TransactionDate", "Payment"]
INVENTORY_HEADERS = ["Description", "Cost", "QtyOutStock"]


@dataclass(frozen=True)
class Cell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def make_styled_cell(value: float | str, style_index: int) -> Cell:
    return Cell(f's="{style_index}"', f"<v>{value}</v>")


def workbook(
    rows: Sequence[Sequence],
    from_1904: bool = False,
    numbered: bool = True,
    sheet_tail: str = "",
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet. The second sheet is stored first to simulate reordered tabs."""
    shared_strings: list[str] = []

    def build_cell_xml(value, cell_ref: str) -> str:
        if isinstance(value, str):
            shared_strings.append(value)
            value = Cell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif isinstance(value, bool):
            value = Cell('t="b"', f"<v>{int(value)}</v>")
        elif not isinstance(value, Cell):
            value = Cell("", "" if value is None else f"<v>{value}</v>")
        return f"<c {build_ref_attr(cell_ref)} {value.attributes}>{value.content}</c>"

    def build_ref_attr(ref: str | int) -> str:
        return f'r="{ref}"' if numbered else ""

    rows_xml = "".join(
        f"<row {build_ref_attr(row_no)}>"
        + "".join(
            build_cell_xml(v, f"{_column_letters(n)}{row_no}")
            for n, v in enumerate(row, 1)
            if v is not None or not numbered
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
        if row or not numbered
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text, {chr(13): "&#13;"})}</t></si>'
        for text in shared_strings
    )
    custom_formats = {
        164 + n: code for n, code in enumerate(STYLES) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in custom_formats.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{164 + n if 164 + n in custom_formats else style}"/>'
        for n, style in enumerate(STYLES)
    )
    return build_archive(
        {
            "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet sheetId="2" r:id="rId1"/><sheet sheetId="1" r:id="rId0"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": _links(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": _build_sheet_xml(
                '<row r="1"><c r="A1"><v>999</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml + sheet_tail),
            "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{strings_xml}</sst>',
            "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}"><numFmts>{formats_xml}</numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        }
    )


def build_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(ZipInfo(name), text)
    return buffer.getvalue()


def _build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _links(*relationships: tuple[str, str]) -> str:
    elements = (
        f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _column_letters(col_no: int) -> str:
    return (
        _column_letters((col_no - 1) // 26) + chr(65 + (col_no - 1) % 26)
        if col_no
        else ""
    )
