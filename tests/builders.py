"""Test data builders for small input tables and workbooks."""

import io
import uuid
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationload.domain import SLOT_COLUMNS, SLOT_LABELS
from stationload.sources.schemas import INPUT_SCHEMAS, SUBTOTALS, to_ddl
from stationload.sources.workbooks import ENTRY_HEADERS

MONDAY = datetime(2025, 5, 5, 8, 20)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({c: _ARROW_TYPES[t] for c, t in INPUT_SCHEMAS[table_name].items()}),
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the input table's declared schema."""
    return spark.createDataFrame(
        table(table_name, rows), to_ddl(INPUT_SCHEMAS[table_name])
    )


def append_input_file(input_dir: Path | str, table_name: str, rows: list[dict]) -> Path:
    """Append rows to an input table as a new Parquet file."""
    path = Path(input_dir) / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(table_name, rows), path)
    return path


def write_tables(input_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table_name in INPUT_SCHEMAS:
        append_input_file(input_dir, table_name, rows.get(table_name, []))
    return str(input_dir)


def sheet_row(
    row_id: int, nlc: int | None, slots: list | float | None = 1.0, **fields
) -> dict:
    """Build a row for network 1's 2024 TWT sheet, with `fields` overriding the defaults."""
    values = slots if isinstance(slots, list) else [slots] * 96
    return {
        "row_id": row_id,
        "network_id": 1,
        "survey_year": 2024,
        "day_type": "TWT",
        "nlc": nlc,
        "asc_code": f"S{nlc}u",
        "station_name": f"Stop {nlc}",
        "fare_zone": "1",
        "total": sum(value or 0 for value in values),
        **dict.fromkeys(SUBTOTALS, 0.0),
        **dict(zip(SLOT_COLUMNS, values)),
        **fields,
    }


def make_revision(
    revision_id: int, day: int, nlc: int | None, slots=2.0, **fields
) -> dict:
    """Build a revision published on the given day of January 2025."""
    revision_fields = {
        "revision_id": revision_id,
        "published_at": datetime(2025, 1, day),
    }
    return sheet_row(0, nlc, slots, **revision_fields, **fields)


def make_request(
    request_id: int, station: str | None, route: str = "query", **fields
) -> dict:
    """Build a request log record. Timestamps default to `MONDAY` unless overridden in `fields`."""
    requested_at = fields.get("requested_at", MONDAY)
    request_fields = {"request_id": request_id, "route": route, "station_text": station}
    return {
        **request_fields,
        "requested_at": requested_at,
        "logged_at": requested_at,
        **fields,
    }


def make_batch_request(
    body_id: int, body_text: str | None, requested_at: datetime = MONDAY
) -> dict:
    """Build a batch request log record."""
    return {
        "body_id": body_id,
        "requested_at": requested_at,
        "logged_at": requested_at,
        "body_text": body_text,
    }


def make_landing_file(path: str, content: bytes) -> dict:
    """Build a landing file record with a decades-old modification time."""
    return {
        "file_path": path,
        "modified_at": datetime(2001, 1, 1),
        "file_bytes": content,
    }


class RawCell(str):
    """Raw XML inserted between a cell's address attribute and its closing tag."""


def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )


def make_workbook(
    sheets: dict[str, list[list]], overrides: dict[str, str | None] | None = None
) -> bytes:
    """Build an XLSX file with sheet files numbered in reverse tab order. None is an empty cell.

    `overrides` maps part paths to replacement content, or to None to omit the part.
    """
    shared_strings = []
    parts = {}
    tabs = []
    relationships = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f' t="s"><v>{len(shared_strings) - 1}</v>'
        return (
            f' t="b"><v>{int(value)}</v>'
            if isinstance(value, bool)
            else f"><v>{value}</v>"
        )

    for tab, (name, rows) in enumerate(sheets.items()):
        path = f"worksheets/sheet{len(sheets) - tab}.xml"
        row_elements = []
        for row_number, row in enumerate(rows, 1):
            nonempty = (
                (_column_letters(index), v)
                for index, v in enumerate(row)
                if v is not None
            )
            if cells := "".join(
                f'<c r="{c}{row_number}"{render_cell(value)}</c>'
                for c, value in nonempty
            ):
                row_elements.append(f'<row r="{row_number}">{cells}</row>')
        sheet_data = f"<sheetData>{''.join(row_elements)}</sheetData>"
        parts[f"xl/{path}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}>{sheet_data}</worksheet>"
        )
        tabs.append(f'<sheet name="{name}" sheetId="{tab + 1}" r:id="r{tab}"/>')
        target = f"/xl/{path}" if tab % 2 else path
        relationships.append(
            f'<Relationship Id="r{tab}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
        )
    relationships.append(
        f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    )
    sheets_xml = f"<sheets>{''.join(tabs)}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{sheets_xml}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    parts["xl/strings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in (parts | (overrides or {})).items():
            if text is not None:
                archive.writestr(path, text)
    return buffer.getvalue()


def make_entries_sheet(
    rows: list[dict], labels: tuple[str, ...] = SLOT_LABELS
) -> list[list]:
    """Build an entries sheet with two banner rows, a header and the given `sheet_row` records."""
    cells = [[row[name] for name in (*ENTRY_HEADERS, *SLOT_COLUMNS)] for row in rows]
    return [["Station Entries"], [], [*ENTRY_HEADERS.values(), *labels], *cells]
