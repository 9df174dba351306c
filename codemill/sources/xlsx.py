"""Per-file parser for the workbook reader: decodes xlsx bytes into sheet rows.

This module is pickled by value and runs on executors, so it must not import anything else from the package.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_BATCH = 10_000
MAX_BUFFERED_ROWS = 20_000

# One record per sheet row, then one outcome record per file, which sets ``size_bytes`` and later fields instead.
RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("received_at", pa.timestamp("us")),
        ("sheet", pa.string()),
        ("sheet_no", pa.int32()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("size_bytes", pa.int64()),
        ("sheet_count", pa.int32()),
        ("row_count", pa.int64()),
        ("reason", pa.string()),
    ]
)

_CHUNK_BYTES = 65_536
_LAST_COLUMN = 16_383
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def decode_files(
    files: Iterator[pa.RecordBatch], with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Decode files one at a time. A file that fails at any point yields no rows, only a failure ``reason``.

    Rows are buffered until the whole file has parsed. Files that exceed the buffer are decoded a second time.
    """
    for batch in files:
        for index in range(batch.num_rows):
            [file] = batch.slice(index, 1).to_pylist()
            content = file.pop("content") or b""
            buffer, row_count, reason = [], 0, None
            try:
                sheet_count, row_batches = _decode(content, file)
                for row_batch in row_batches:
                    row_count += len(row_batch)
                    if row_count <= MAX_BUFFERED_ROWS:
                        buffer.append(row_batch)
            except Exception as error:
                buffer, sheet_count, row_count, reason = (
                    [],
                    0,
                    0,
                    _describe_failure(content, error),
                )
            if with_rows:
                yield from (
                    buffer
                    if row_count <= MAX_BUFFERED_ROWS
                    else _decode(content, file)[1]
                )
            outcome = {
                "size_bytes": len(content),
                "sheet_count": sheet_count,
                "row_count": row_count,
                "reason": reason,
            }
            yield pa.RecordBatch.from_pylist([{**file, **outcome}], RECORD_SCHEMA)


def _describe_failure(content: bytes, error: Exception) -> str:
    if not content:
        return "empty file"
    if isinstance(error, MemoryError):
        return "too large for the memory of a task"
    if isinstance(error, zipfile.BadZipFile):
        return (
            "archive cut off or damaged"
            if content.startswith(b"PK")
            else "not an xlsx archive"
        )
    return f"workbook parts missing or malformed: {error!r}"


def _decode(content: bytes, file: dict) -> tuple[int, Iterator[pa.RecordBatch]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    [workbook] = [
        target
        for rel_type, target in _read_relationships(archive, "").values()
        if rel_type == "officeDocument"
    ]
    relationships = _read_relationships(archive, workbook)
    shared_strings = [
        _extract_text(item)
        for rel_type, target in relationships.values()
        if rel_type == "sharedStrings"
        for item in _iter_children(archive, target, "{*}sst")
    ]
    sheets = ElementTree.fromstring(archive.read(workbook)).find("{*}sheets")
    if sheets is None:
        raise ValueError("the main part lists no sheets")
    rows = (
        {
            **file,
            "sheet": sheet.attrib["name"],
            "sheet_no": sheet_no,
            "row_no": row_no,
            "cells": cells,
        }
        for sheet_no, sheet in enumerate(sheets)
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
        for row_no, cells in _sheet_rows(
            archive, relationships[rel_id][1], shared_strings
        )
    )
    return len(sheets), (
        pa.RecordBatch.from_pylist(list(chunk), RECORD_SCHEMA)
        for chunk in batched(rows, ROWS_PER_BATCH)
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each of the part's relationship IDs to its type and its target path in the archive."""
    folder, name = posixpath.split(part)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/"),
        )
        for rel in _iter_children(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "{*}Relationships"
        )
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``parent_path``, keeping only one chunk's elements in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for element in document.findall(parent_path):
                yield from element[:-1]
                del element[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the sheet's non-empty rows. A row or cell without an ``r`` reference follows the previous one."""
    row_no, column_indexes = -1, {}
    for row in _iter_children(archive, part, "*/{*}sheetData"):
        row_no = int(row.get("r", row_no + 2)) - 1
        namespace = row.tag.removesuffix("row")
        column_index, values = -1, {}
        for cell in row.findall(namespace + "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in column_indexes:
                column_indexes[letters] = (
                    reduce(
                        lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0
                    )
                    - 1
                )
            column_index = column_indexes.get(letters, column_index + 1)
            if not 0 <= column_index <= _LAST_COLUMN:
                raise ValueError(f"no column {letters}")
            if value := _parse_cell_value(cell, namespace, shared_strings):
                values[column_index] = value
        if values:
            yield row_no, [values.get(index) for index in range(max(values) + 1)]


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(namespace + "is")))
    raw_value = cell.findtext(namespace + "v")
    return (
        shared_strings[int(raw_value)] if cell_type == "s" and raw_value else raw_value
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's unescaped text, concatenating rich text runs and skipping phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
