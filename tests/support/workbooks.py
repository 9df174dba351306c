"""Build xlsx files and landed sheet rows for tests."""

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

from codemill.layouts import QUARTERLY

Cells = Sequence[str | None]

ARRIVAL_TIME = datetime(2020, 7, 3, 8, 30)
QUARTERLY_HEADER = [QUARTERLY.label(field) for field in QUARTERLY.cell_fields]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_quarterly_cells(**fields: str | None) -> list[str | None]:
    return [fields.get(field) for field in QUARTERLY.cell_fields]


def make_landed_rows(
    path: str,
    sheet: str,
    rows: Mapping[int, Cells],
    sheet_no: int = 0,
    at: datetime = ARRIVAL_TIME,
) -> list[dict]:
    """Build the landed rows for one sheet from a mapping of row number to cells."""
    return [
        {
            "path": path,
            "sheet": sheet,
            "sheet_no": sheet_no,
            "row_no": row_no,
            "cells": list(cells),
            "received_at": at,
        }
        for row_no, cells in rows.items()
    ]


def normalize_cells(cells: Cells) -> list[str | None]:
    """Convert empty strings to null and drop trailing nulls, matching a workbook round trip."""
    normalized = [cell or None for cell in cells]
    while normalized and normalized[-1] is None:
        normalized.pop()
    return normalized


def xlsx(sheets: Sequence[tuple[str, Mapping[int, Cells]]], seed: int = 0) -> bytes:
    """Build a workbook, randomly encoding each cell as a number or an inline or shared string (plain or rich text)."""
    rng, shared_strings = random.Random(seed), []

    def build_cell_xml(cell_ref: str, text: str) -> str:
        if text.isascii() and text.isdigit() and rng.random() < 0.5:
            return f'<c r="{cell_ref}"><v>{text}</v></c>'
        split_at = rng.randint(0, len(text))
        string_xml = rng.choice(
            [
                _build_text_xml(text),
                f"<r><rPr><b/></rPr>{_build_text_xml(text[:split_at])}</r><r>{_build_text_xml(text[split_at:])}</r>",
            ]
        )
        if rng.random() < 0.5:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{string_xml}</is></c>'
        shared_strings.append(string_xml)
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_number: int, cells: Cells) -> str:
        cell_elements = (
            build_cell_xml(f"{_to_column_letters(index)}{row_number}", text)
            for index, text in enumerate(cells)
            if text is not None
        )
        return f'<row r="{row_number}">{"".join(cell_elements)}</row>'

    rendered_sheets = [
        (
            name,
            "".join(build_row_xml(row_no + 1, rows[row_no]) for row_no in sorted(rows)),
        )
        for name, rows in sheets
    ]
    return xlsx_from_markup(rendered_sheets, shared_strings)


def xlsx_from_markup(
    sheets: Sequence[tuple[str, str]], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build a workbook from (sheet name, row XML) pairs. Worksheet parts are numbered in reverse sheet order."""
    parts = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{index}"/>'
        for index, (name, _) in enumerate(sheets)
    )
    files = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [
                *(("worksheet", part) for part in parts),
                ("sharedStrings", "/xl/sharedStrings.xml"),
            ]
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    for part, (_, rows_xml) in zip(parts, sheets, strict=True):
        files[f"xl/{part}"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    return make_zip(files)


def make_zip(files: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="id{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'
    )


def _build_text_xml(text: str) -> str:
    return '<t xml:space="preserve">' + escape(text, {"\r": "&#13;"}) + "</t>"


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
