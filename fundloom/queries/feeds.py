"""Reports on landed responses: raw payloads, parsed values and coverage gaps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size

from fundloom.functions import dates
from fundloom.functions.numbers import cast_number
from fundloom.operators import coverage, deliveries, feed_audit, feeds, keyed
from fundloom.plans import ingest
from fundloom.queries.common import FIXED_RUN_TIME
from fundloom.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DIVIDEND_FEED,
    PRICE_FEED,
    QUOTE_FEED,
    REJECTED_FEED_ROWS,
    Feed,
)
from fundloom.sources.inputs import Inputs, Tables
from fundloom.sources.lake import Lake


def payload_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Classify every response from the three feeds as failed, undecodable, empty or containing data."""
    return feed_audit.audit_responses(Inputs.of(spark, tables).landings()).drop(
        "fetched_at"
    )


def price_payload_scan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the complete rows of the price responses as raw strings."""
    return feed_audit.full_rows(
        Inputs.of(spark, tables).landing(PRICE_FEED), PRICE_FEED
    )


def dividend_payload_scan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the complete rows of the dividend responses as raw strings."""
    return feed_audit.full_rows(
        Inputs.of(spark, tables).landing(DIVIDEND_FEED), DIVIDEND_FEED
    )


def normalize_feed_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each distinct date string in the feeds with the price, dividend and quote parsers."""
    return feed_audit.profile_date_formats(Inputs.of(spark, tables).landings())


def normalize_feed_numbers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each distinct numeric string in the feeds as both a decimal and an integer count."""
    return feed_audit.profile_number_formats(Inputs.of(spark, tables).landings())


def normalize_price_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the date of every price row, flagging unparseable values."""
    return _normalize_feed_cells(
        spark, tables, PRICE_FEED, PRICE_FEED.dates, dates.price_date
    )


def normalize_dividend_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the three dates of every dividend row, flagging unparseable values."""
    return _normalize_feed_cells(
        spark, tables, DIVIDEND_FEED, DIVIDEND_FEED.dates, dates.dividend_date
    )


def normalize_quote_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the date of every quote row with the strict parser, flagging unparseable values."""
    return _normalize_feed_cells(
        spark, tables, QUOTE_FEED, QUOTE_FEED.dates, dates.quote_date
    )


def normalize_decimals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the OHLC prices of every price row to 6 decimal places, flagging unparseable values."""
    price_columns = ("open", "high", "low", "close")
    return feed_audit.normalize_numbers(
        _read_feed_cells(spark, tables, PRICE_FEED, price_columns),
        price_columns,
        "decimal(38,6)",
    )


def normalize_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the volume, amount and trades of every price row as integers, flagging unparseable values."""
    count_columns = ("volume", "amount", "trades")
    return feed_audit.normalize_numbers(
        _read_feed_cells(spark, tables, PRICE_FEED, count_columns),
        count_columns,
        "bigint",
    )


def locate_cash_amount(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract each dividend row's cash amount from whichever cell holds it, alongside the raw cash cell."""
    rows_df = feeds.elements(Inputs.of(spark, tables).landing(DIVIDEND_FEED))
    return rows_df.filter(size("cells") >= DIVIDEND_FEED.width).select(
        *feeds.DELIVERY_ORDER,
        "ticker",
        get("cells", DIVIDEND_FEED.cells.index("cash")).alias("cash_cell"),
        cast_number(feeds.extract_cash_text(col("cells")), "decimal(38,6)").alias(
            "cash"
        ),
    )


def clean_prices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the typed daily bars from all price responses, without deduplication."""
    bars_df = feeds.filter_valid_rows(
        feeds.parse_prices(Inputs.of(spark, tables).landing(PRICE_FEED))
    )
    return bars_df.select(
        *feeds.DELIVERY_ORDER, "ticker", "month", "trade_date", *BAR_VALUE_COLUMNS
    )


def clean_dividends(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the typed payments from all dividend responses, without deduplication."""
    payments_df = feeds.filter_valid_rows(
        feeds.parse_dividends(Inputs.of(spark, tables).landing(DIVIDEND_FEED))
    )
    return payments_df.select(
        *feeds.DELIVERY_ORDER, "ticker", "short_name", *DIVIDEND_FEED.dates, "cash"
    )


def merge_same_day_dividends(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum the dividend payments that share an ex-date within each response."""
    return deliveries.merge_same_day_dividends(clean_dividends(spark, tables))


def latest_quote_scan(
    spark: SparkSession, tables: Tables, strict: bool = False
) -> DataFrame:
    """Return the closing quote of each quote response. With ``strict``, an invalid last row raises an error."""
    quotes_df = feeds.filter_valid_rows(
        feeds.parse_quotes(Inputs.of(spark, tables).landing(QUOTE_FEED)), strict
    )
    return quotes_df.select("batch_seq", *BAR_KEY, *BAR_VALUE_COLUMNS)


def union_batches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Union all bars from the price history and quote feeds, without deduplication."""
    bars_by_feed = {
        "price": clean_prices(spark, tables),
        "quote": latest_quote_scan(spark, tables),
    }
    return keyed.union_batches(
        bars_df.select(
            lit(feed).alias("feed"), "batch_seq", *BAR_KEY, *BAR_VALUE_COLUMNS
        )
        for feed, bars_df in bars_by_feed.items()
    )


def quote_mismatches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return closing quotes that differ from the monthly price history or are missing from it."""
    inputs = Inputs.of(spark, tables)
    quotes_df = feeds.parse_quotes(inputs.landing(QUOTE_FEED))
    history_df = feeds.parse_prices(inputs.landing(PRICE_FEED))
    return deliveries.find_quote_mismatches(quotes_df, history_df)


def rejected_feed_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the quarantine table: every feed row rejected during cleaning, with its rejection reason."""
    store = Lake.scratch(spark).store
    ingest.quarantine_rejected_rows(store, Inputs.of(spark, tables).landings())
    return store.read(REJECTED_FEED_ROWS)


def month_grid(
    spark: SparkSession,
    tables: Tables,
    start: date = ingest.HISTORY_START,
    end: date = ingest.HISTORY_END,
    as_of: date = FIXED_RUN_TIME.date(),
) -> DataFrame:
    """Compare each tracked fund's expected months with the landed data to identify months to refetch."""
    inputs = Inputs.of(spark, tables)
    return coverage.build_coverage_grid(
        inputs.funds, _get_monthly_counts(inputs), start, end, as_of
    )


def empty_month_cutoff(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each ticker's cutoff after two consecutive empty months, and the number of rows it excludes."""
    return coverage.empty_month_cutoff(_get_monthly_counts(Inputs.of(spark, tables)))


def _get_monthly_counts(inputs: Inputs) -> DataFrame:
    return coverage.count_by_month(feeds.parse_prices(inputs.landing(PRICE_FEED)))


def _read_feed_cells(
    spark: SparkSession, tables: Tables, feed: Feed, cells: Sequence[str]
) -> DataFrame:
    return feed_audit.full_rows(Inputs.of(spark, tables).landing(feed), feed).select(
        *feeds.DELIVERY_ORDER, *cells
    )


def _normalize_feed_cells(
    spark: SparkSession,
    tables: Tables,
    feed: Feed,
    cells: Sequence[str],
    parse_fn: Callable[[Column], Column],
) -> DataFrame:
    return feed_audit.normalize_columns(
        _read_feed_cells(spark, tables, feed, cells), cells, parse_fn
    )
