"""Explicit schemas for every table the library reads or writes. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Maximum string lengths, in characters, that the stored tables accept.
MAX_LENGTHS = {"ticker": 16, "short_name": 64}


@dataclass(frozen=True)
class TableSpec:
    """Name and schema of a table.

    Files are sorted by ``keys``, and a table with a ``date_column`` is partitioned. ``by_fund`` indicates
    that the table is updated a whole fund at a time. ``marks`` are metadata columns hidden from readers:
    they record which delivery last wrote each row, so that an older delivery cannot overwrite it.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    date_column: str | None = None
    by_fund: bool = False
    marks: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


@dataclass(frozen=True)
class Feed:
    """An exchange feed: its landing table and the positional fields of its response rows."""

    name: str
    landing: TableSpec
    cells: tuple[str, ...]
    dates: tuple[str, ...]
    numbers: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.cells)

    def places(self, field_names: Iterable[str]) -> list[int]:
        return [self.cells.index(name) for name in field_names]


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


PRICE_TYPE = "decimal(12,3)"
AMOUNT_PER_UNIT_TYPE = "decimal(16,6)"
RATE_TYPE = "decimal(16,8)"

BAR_KEY = ("ticker", "trade_date")
DIVIDEND_KEY = ("ticker", "ex_date")
RECORD_ORDER = ("batch_id", "pos")

AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}

BAR_VALUE_COLUMNS = {
    "volume": "bigint",
    "amount": "bigint",
    "open": PRICE_TYPE,
    "high": PRICE_TYPE,
    "low": PRICE_TYPE,
    "close": PRICE_TYPE,
    "trades": "int",
}

DIVIDEND_VALUE_COLUMNS = ("short_name", "record_date", "payable_date", "cash_dividend")

METRIC_COLUMNS = {
    "adjusted_close": AMOUNT_PER_UNIT_TYPE,
    "daily_return": RATE_TYPE,
    "daily_return_tri": RATE_TYPE,
    "tri_total_return": RATE_TYPE,
    "total_return": RATE_TYPE,
    "vol_252": RATE_TYPE,
    "sharpe_252d": RATE_TYPE,
    "drawdown": RATE_TYPE,
    "mdd": RATE_TYPE,
    "dividend_12m": AMOUNT_PER_UNIT_TYPE,
    "dividend_yield_12m": RATE_TYPE,
}

SERVING_METRICS = tuple(
    name for name in METRIC_COLUMNS if name not in ("daily_return_tri", "total_return")
)

_BAR_KEY_COLUMNS = {"ticker": "string", "trade_date": "date"}
_RECORD_COLUMNS = {"batch_id": "bigint", "pos": "int"}
_RESPONSE_COLUMNS = {"ok": "boolean", "body": "string", "fetched_at": "timestamp_ntz"}
_DIVIDEND_COLUMNS = {
    "ticker": "string",
    "short_name": "string",
    "ex_date": "date",
    "record_date": "date",
    "payable_date": "date",
    "cash_dividend": "decimal(12,4)",
}

# Store tables

PRICES = TableSpec(
    "prices",
    {
        **_BAR_KEY_COLUMNS,
        "volume": "bigint",
        "amount": "bigint",
        "open": PRICE_TYPE,
        "high": PRICE_TYPE,
        "low": PRICE_TYPE,
        "close": PRICE_TYPE,
        "adjusted_close": AMOUNT_PER_UNIT_TYPE,
        "trades": "int",
        **AUDIT_COLUMNS,
    },
    BAR_KEY,
    "trade_date",
    marks={"response_seq": "bigint", "record_seq": "struct<batch_id:bigint,pos:int>"},
)

DIVIDENDS = TableSpec(
    "dividends",
    {**_DIVIDEND_COLUMNS, **AUDIT_COLUMNS},
    DIVIDEND_KEY,
    "ex_date",
    by_fund=True,
    marks={"response_seq": "bigint"},
)

METRICS = TableSpec(
    "metrics",
    {**_BAR_KEY_COLUMNS, **METRIC_COLUMNS, **AUDIT_COLUMNS},
    BAR_KEY,
    "trade_date",
    by_fund=True,
)

STORE_TABLES = (PRICES, DIVIDENDS, METRICS)

# Input tables

FUNDS = TableSpec("funds", {"ticker": "string", "name": "string", "category": "string"})

FUND_UNITS = TableSpec(
    "fund_units", {"ticker": "string", "report_date": "date", "units": "bigint"}
)

DASHBOARD_FILTERS = TableSpec(
    "dashboard_filters",
    {
        "filter_id": "bigint",
        "tickers": "array<string>",
        "start_date": "date",
        "end_date": "date",
    },
)

WAREHOUSE_DIVIDENDS = TableSpec("warehouse_dividends", DIVIDENDS.columns)

PRICE_BATCHES = TableSpec(
    "price_batches",
    {
        **_RECORD_COLUMNS,
        **_BAR_KEY_COLUMNS,
        "volume": "bigint",
        "amount": "bigint",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "trades": "bigint",
        "loaded_at": "timestamp_ntz",
    },
)

DIVIDEND_BATCHES = TableSpec(
    "dividend_batches",
    {
        **_RECORD_COLUMNS,
        **_DIVIDEND_COLUMNS,
        "carried": "array<string>",
        "loaded_at": "timestamp_ntz",
    },
)

PRICE_LANDING = TableSpec(
    "price_landing",
    {"batch_seq": "bigint", "ticker": "string", "month": "date", **_RESPONSE_COLUMNS},
)
QUOTE_LANDING = TableSpec(
    "quote_landing", {"batch_seq": "bigint", "ticker": "string", **_RESPONSE_COLUMNS}
)
DIVIDEND_LANDING = TableSpec("dividend_landing", QUOTE_LANDING.columns)

INPUT_TABLES = (
    FUNDS,
    FUND_UNITS,
    PRICES,
    DIVIDENDS,
    WAREHOUSE_DIVIDENDS,
    PRICE_LANDING,
    QUOTE_LANDING,
    DIVIDEND_LANDING,
    PRICE_BATCHES,
    DIVIDEND_BATCHES,
    DASHBOARD_FILTERS,
)

# Fields of a response row, in the order the exchange sends them.
BAR_FIELDS = (
    "trade_date",
    "volume",
    "amount",
    "open",
    "high",
    "low",
    "close",
    "change",
    "trades",
)
DIVIDEND_FIELDS = (
    "listed_ticker",
    "short_name",
    "ex_date",
    "record_date",
    "payable_date",
    "cash",
)

PRICE_FEED = Feed(
    "price", PRICE_LANDING, BAR_FIELDS, ("trade_date",), tuple(BAR_VALUE_COLUMNS)
)
QUOTE_FEED = Feed(
    "quote", QUOTE_LANDING, BAR_FIELDS, ("trade_date",), tuple(BAR_VALUE_COLUMNS)
)
DIVIDEND_FEED = Feed(
    "dividend",
    DIVIDEND_LANDING,
    DIVIDEND_FIELDS,
    ("ex_date", "record_date", "payable_date"),
    ("cash",),
)

FEEDS = (PRICE_FEED, QUOTE_FEED, DIVIDEND_FEED)

# Derived tables written by batch and streaming jobs

LATEST_METRICS = TableSpec("metrics_latest", METRICS.columns, BAR_KEY)

FUND_UNIVERSE = TableSpec("fund_universe", FUNDS.columns, ("ticker",))

REJECTED_FEED_ROWS = TableSpec(
    "rejected_feed_rows",
    {
        "feed": "string",
        "batch_seq": "bigint",
        "pos": "int",
        "ticker": "string",
        "reason": "string",
        "element_text": "string",
    },
    ("batch_seq", "feed", "pos"),
)

ACCEPTED_PRICE_RECORDS = TableSpec(
    "accepted_price_records",
    {
        **_RECORD_COLUMNS,
        **_BAR_KEY_COLUMNS,
        **BAR_VALUE_COLUMNS,
        "loaded_at": "timestamp_ntz",
    },
    RECORD_ORDER,
)

REJECTED_PRICE_RECORDS = TableSpec(
    "rejected_price_records",
    {**_RECORD_COLUMNS, "reason": "string", **_BAR_KEY_COLUMNS},
    (*RECORD_ORDER, "reason"),
)

PRICE_REVISIONS = TableSpec(
    "price_revisions",
    {
        **_BAR_KEY_COLUMNS,
        "version": "int",
        **BAR_VALUE_COLUMNS,
        "from_batch": "bigint",
        "to_batch": "bigint",
        "deliveries": "bigint",
    },
    (*BAR_KEY, "version"),
    "trade_date",
)

PRICE_SERIES = TableSpec(
    "price_series", {**_BAR_KEY_COLUMNS, "day_no": "int", **BAR_VALUE_COLUMNS}, BAR_KEY
)

QUOTE_BOARD = TableSpec(
    "quote_board",
    {
        **_BAR_KEY_COLUMNS,
        "close": PRICE_TYPE,
        "volume": "bigint",
        "batch_seq": "bigint",
        "previous_date": "date",
        "previous_close": PRICE_TYPE,
        "previous_seq": "bigint",
        "change_rate": "double",
    },
    ("ticker",),
)

FEED_HEALTH = TableSpec(
    "feed_health",
    {
        "feed": "string",
        "hour_start": "timestamp_ntz",
        "responses": "bigint",
        "failed": "bigint",
        "undecodable": "bigint",
        "empty": "bigint",
        "elements": "bigint",
        "error_share": "double",
    },
    ("hour_start", "feed"),
)

SEEN_CLOSES = TableSpec(
    "seen_closes",
    {**_BAR_KEY_COLUMNS, "close": PRICE_TYPE, "updated_at": "timestamp_ntz"},
    BAR_KEY,
    "trade_date",
)

SPLIT_ALERTS = TableSpec(
    "split_alerts",
    {
        **_BAR_KEY_COLUMNS,
        "previous_date": "date",
        "previous_close": PRICE_TYPE,
        "close": PRICE_TYPE,
        "ratio": "double",
        "kind": "string",
    },
    BAR_KEY,
    "trade_date",
    by_fund=True,
)
