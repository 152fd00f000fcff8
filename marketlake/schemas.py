"""Explicit table schemas and key columns. The library never infers a schema from data."""

# Trade archive fields, in CSV column order.
TRADE_FIELDS = {
    "spot": {
        "id": "bigint",
        "timestamp": "bigint",
        "price": "double",
        "volume": "double",
        "side": "string",
    },
    "contract": {
        "timestamp": "double",
        "symbol": "string",
        "side": "string",
        "size": "double",
        "price": "double",
        "tickdirection": "string",
        "trdmatchid": "string",
        "grossvalue": "double",
        "homenotional": "double",
        "foreignnotional": "double",
    },
}
SIZE_COLUMN = {"spot": "volume", "contract": "size"}
ID_COLUMN = {"spot": "id", "contract": "trdmatchid"}

# OHLCV and turnover columns, in the order they appear after the start time in a kline page record.
MEASURE_COLUMNS = ("open", "high", "low", "close", "volume", "turnover")

INSTRUMENT_KEY = ["asset_type", "symbol"]
SYMBOL_DAY_KEY = [*INSTRUMENT_KEY, "date"]
SERIES_KEY = ["asset_type", "freq", "symbol"]
KLINE_UNIT_KEY = [*INSTRUMENT_KEY, "freq", "period_start"]
FETCH_KEY = [*KLINE_UNIT_KEY, "as_of"]
PAGE_KEY = [*FETCH_KEY, "page_no"]
LEDGER_UNIT_KEY = ["asset_type", "data_type", "symbol", "freq", "period_start"]


def to_ddl(fields: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


CATALOG_DOCS = "doc_id bigint, asset_type string, payload string"
LOAD_REQUESTS = (
    "request_id bigint, asset_type string, data_type string, freq string, quote_currency string, "
    "symbols array<string>, job_start string, job_end string, call_start string, call_end string"
)
TRADE_ARCHIVES = (
    "archive_id bigint, asset_type string, file_name string, landed_at timestamp, "
    "http_status int, body string"
)
KLINE_PAGES = (
    "asset_type string, symbol string, freq string, period_start date, as_of timestamp, "
    "page_no int, payload string"
)
FUNDING_EXPORTS = (
    "export_id bigint, symbol string, as_of timestamp, reply string, workbook binary"
)
INGEST_LEDGER = (
    "asset_type string, data_type string, symbol string, freq string, period_start date, "
    "status string, n_rows bigint, as_of timestamp, error string"
)
TRADES = {
    "spot": f"{to_ddl(TRADE_FIELDS['spot'])}, symbol string",
    "contract": to_ddl(TRADE_FIELDS["contract"]),
}
KLINES = (
    "asset_type string, freq string, symbol string, timestamp timestamp, "
    + to_ddl(dict.fromkeys(MEASURE_COLUMNS, "double"))
)
FUNDING_RATES = (
    "timestamp timestamp, symbol string, fundingrate double, as_of timestamp"
)
