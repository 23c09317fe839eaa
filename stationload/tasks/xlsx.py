"""Parse raw cells from XLSX files. Selection, casting and validation are left to Spark."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

# Cell types.
NUMBER, TEXT, BOOLEAN, ERROR = "n", "s", "b", "e"

_ROWS_PER_BLOCK = 500
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_PARSE_ERRORS = (ElementTree.ParseError, expat.ExpatError, LookupError, ValueError)


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    return "".join(
        t.text or "" for t in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rows(
    stream: io.IOBase, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Yield each non-empty row's number and its (type, text) cells keyed by column number."""
    row = 0
    for _, element in ElementTree.iterparse(stream):
        if not element.tag.endswith("row"):
            continue
        value_tag, inline_tag = (
            element.tag.removesuffix("row") + name for name in ("v", "is")
        )
        row = int(element.get("r", row + 1))
        column = 0
        cells = {}
        for cell in element:
            address = cell.get("r")
            cell_type = cell.get("t", NUMBER)
            value = cell.findtext(value_tag)
            column = _parse_column_number(address) if address else column + 1
            if cell_type in (NUMBER, BOOLEAN, ERROR):
                if value:
                    cells[column] = cell_type, value
            elif (inline := cell.find(inline_tag)) is not None:
                cells[column] = TEXT, _extract_text(inline)
            elif value is not None:
                cells[column] = TEXT, (
                    shared_strings[int(value)] if cell_type == TEXT else value
                )
        element.clear()
        if cells:
            yield row, cells


def read_sheets(
    content: bytes, wanted: tuple[str, ...] | None
) -> list[tuple[int, str, dict]]:
    """Return each requested sheet's tab position, name and rows. Raise if any sheet is corrupt."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths, shared_strings, sheets = {}, [], []
        for relationship in ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        ):
            path = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            part_paths[relationship.get("Id")] = path
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(item)
                    for item in ElementTree.fromstring(archive.read(path))
                ]
        tabs = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )
        for position, tab in enumerate(tabs, 1):
            attributes = {key.rpartition("}")[2]: value for key, value in tab.items()}
            with archive.open(part_paths[attributes["id"]]) as stream:
                if wanted is None or attributes["name"] in wanted:
                    sheets.append(
                        (
                            position,
                            attributes["name"],
                            dict(_rows(stream, shared_strings)),
                        )
                    )
                else:
                    expat.ParserCreate().ParseFile(stream)
        return sheets


def _blocks(
    content: bytes, wanted: tuple | None, header_row: int, with_rows: bool
) -> Iterator:
    """Yield one record per block of rows in each sheet, and at least one record per file."""
    try:
        sheets = read_sheets(content, wanted)
    except _ARCHIVE_ERRORS + _PARSE_ERRORS as error:
        yield {"damage": f"{type(error).__name__}: {error}", "block": 0}
        return
    workbook_record = {"sheets_found": [name for _, name, _ in sheets], "block": 0}
    if not sheets:
        yield workbook_record
    for position, name, rows in sheets:
        header = {
            c: text
            for c, (cell_type, text) in rows.get(header_row, {}).items()
            if cell_type == TEXT
        }
        columns, body_rows = sorted(header), [row for row in rows if row > header_row]
        sheet_record = workbook_record | {
            "sheet_pos": position,
            "sheet_name": name,
            "n_rows": len(rows),
            "n_body_rows": len(body_rows),
            "n_columns": max(map(max, rows.values()), default=0),
            "header": [header[column] for column in columns],
            "header_columns": columns,
            "header_cells": [
                (c, *cell) for c, cell in rows.get(header_row, {}).items()
            ],
        }
        body_rows = body_rows if with_rows else []
        for block, start in enumerate(range(0, len(body_rows) or 1, _ROWS_PER_BLOCK)):
            block_rows = body_rows[start : start + _ROWS_PER_BLOCK]
            aligned_rows = [
                (row, [rows[row].get(column) for column in columns])
                for row in block_rows
            ]
            yield sheet_record | {"block": block, "rows": aligned_rows}


def decode(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, **options
) -> Iterator[pa.RecordBatch]:
    """Parse each file's `file_bytes` into blocks of sheet rows, preserving its other columns."""
    buffer, n_rows = [], 0
    for batch in batches:
        for metadata, content in zip(
            batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
        ):
            for block in _blocks(content.as_py() or b"", **options):
                buffer.append(metadata | block)
                n_rows += 1 + len(block.get("rows", ()))
                if n_rows >= _ROWS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_rows = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
