"""Builders for test payloads and snapshots. All symbols, prices and malformed inputs here are synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.domain import to_utc
from marketlake.sources.snapshot import TABLES

SPOT_HEADER = "id,timestamp,price,volume,side"
CONTRACT_HEADER = "time,symbol,side,size,price,tick,id,gross,home,foreign"

_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def at(text: str) -> datetime:
    return to_utc(text)


def epoch_millis(text: str) -> int:
    return round(at(text).timestamp() * 1000)


def _arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from rows. Converting via Arrow avoids starting Python workers on every scan."""
    return SparkSession.active().createDataFrame(_arrow_table(rows, ddl))


def write_snapshot(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every snapshot table, leaving unspecified ones empty. Short rows are padded with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLES.items():
        pq.write_table(
            _arrow_table(tables.pop(name, ()), ddl), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def listing(
    symbol,
    instrument_type,
    since="2021-01-01T00:00:00.000Z",
    until="2024-03-15T00:00:00.000Z",
) -> dict:
    return {
        "id": symbol,
        "type": instrument_type,
        "availableSince": since,
        "availableTo": until,
    }


def catalog(market: str, *entries) -> str:
    groups = [
        listing(f"GROUP{i}USDT", "perpetual")
        for i in range(1 if market == "spot" else 2)
    ]
    return json.dumps({"datasets": {"symbols": [*groups, *entries]}})


def record(start: str, close: float = 11) -> list[str]:
    return [str(epoch_millis(start)), "10", "12", "9", str(close), "5", "52"]


def page_payload(*records) -> str:
    return json.dumps({"retCode": 0, "result": {"list": list(records)}})


def export_reply(url: str = "https://files.example/rates.xlsx") -> str:
    return json.dumps({"ret_code": 0, "ret_msg": "OK", "result": {"downloadUrl": url}})


def contract_trade(time, symbol, price, size=1.0, side="Buy", trade_id="t") -> tuple:
    """Build a stored contract trade row. ``time`` is an ISO string or a raw timestamp."""
    seconds = at(time).timestamp() if isinstance(time, str) else time
    notional = None if price is None or size is None else price * size
    return (
        seconds,
        symbol,
        side,
        size,
        price,
        "PlusTick",
        trade_id,
        notional and notional * 1e8,
        size,
        notional,
    )


def bar(
    start: datetime | str, close, symbol="BTCUSDT", freq="1d", market="contract"
) -> tuple:
    """Build a stored bar row whose high and low are 1% above and below its close."""
    return (
        market,
        freq,
        symbol,
        to_utc(start),
        close,
        close * 1.01,
        close * 0.99,
        close,
        10.0,
        10.0 * close,
    )


def workbook(*rows: Sequence, use_shared_strings: bool = True) -> bytes:
    """Build an XLSX file with a header and ``rows``. The first sheet is stored as ``sheet2.xml``; None is a blank cell."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        if not use_shared_strings:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_data = "".join(
        f'<row r="{row_num}">{"".join(render_cell(f"{column}{row_num}", value) for column, value in zip("ABCD", row))}</row>'
        for row_num, row in enumerate([("Time", "Contract", "Rate"), *rows], 1)
    )
    return workbook_from_xml(sheet_data, "".join(shared_strings))


def workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX file from the XML of its first sheet's rows and its shared strings."""
    relationships = {
        "rId1": ("worksheet", "worksheets/sheet1.xml"),
        "rId2": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    parts = {
        "xl/workbook.xml": f'<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="Rates" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/worksheets/sheet1.xml": f'<worksheet {_SHEET_NAMESPACE}><sheetData><row r="2"><c r="A2"><v>1</v></c></row>'
        "</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SHEET_NAMESPACE}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    if shared_strings:
        relationships["rId3"] = ("sharedStrings", "sharedStrings.xml")
        parts["xl/sharedStrings.xml"] = (
            f"<sst {_SHEET_NAMESPACE}>{shared_strings}</sst>"
        )
    rel_elements = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(rel_elements)}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()
