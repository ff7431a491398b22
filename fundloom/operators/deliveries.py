"""Counting and deduplication of parsed feed rows, which may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fundloom.functions.finance import relative_change
from fundloom.operators.feeds import (
    DELIVERY_ORDER,
    NO_DATA_STATUSES,
    REJECTION_REASONS,
    filter_valid_rows,
)
from fundloom.operators.keyed import get_latest_per_key
from fundloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, DIVIDEND_KEY, DIVIDENDS


def count_aggregates() -> list[Column]:
    """Return aggregate expressions that count no-data responses by status, rejected rows and valid rows."""
    reason = col("reason")
    return [
        *(count_if(reason == status).alias(status) for status in NO_DATA_STATUSES),
        count_if(reason.isin(*REJECTION_REASONS)).alias("rejected_rows"),
        count_if(reason.isNull()).alias("valid_rows"),
    ]


def sum_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the counts produced by :func:`count_aggregates`."""
    return [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*NO_DATA_STATUSES, "rejected_rows", "valid_rows")
    ]


def aggregate_bars(parsed_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute :func:`count_aggregates` and the latest valid ``bar`` (null if none) per ticker and date.

    Partial aggregation collapses duplicate deliveries before the shuffle, so hot tickers cause no downstream skew.
    """
    delivery_order = when(col("reason").isNull(), struct(*DELIVERY_ORDER))
    latest_bar = max_by(struct(*DELIVERY_ORDER, *BAR_VALUE_COLUMNS), delivery_order)
    return parsed_df.groupBy(*BAR_KEY, *extra_group_cols).agg(
        latest_bar.alias("bar"), *count_aggregates()
    )


def get_latest_bars(aggregated_df: DataFrame) -> DataFrame:
    """Extract the valid bars and their delivery metadata from the output of :func:`aggregate_bars`."""
    return aggregated_df.filter("valid_rows > 0").select(*BAR_KEY, "bar.*")


def merge_same_day_dividends(payments_df: DataFrame) -> DataFrame:
    """Merge payments that share an ex-date within a single response.

    Cash is summed before rounding, and the name and other dates come from the first row. Rows whose
    total overflows the column type are dropped.
    """
    total_cash = F.sum("cash").try_cast(DIVIDENDS.columns["cash_dividend"])
    first_row = min_by(struct("short_name", "record_date", "payable_date"), "pos")
    return (
        payments_df.groupBy("batch_seq", *DIVIDEND_KEY)
        .agg(first_row.alias("first"), total_cash.alias("cash_dividend"))
        .filter(col("cash_dividend").isNotNull())
        .select("batch_seq", *DIVIDEND_KEY, "first.*", "cash_dividend")
    )


def get_latest_dividends(parsed_df: DataFrame) -> DataFrame:
    """Return the latest dividend per ticker and ex-date. Cash is never summed across deliveries."""
    return get_latest_per_key(
        merge_same_day_dividends(filter_valid_rows(parsed_df)),
        DIVIDEND_KEY,
        ["batch_seq"],
    )


def find_quote_mismatches(
    parsed_quotes_df: DataFrame, parsed_prices_df: DataFrame
) -> DataFrame:
    """Return the latest closing quotes that do not match the latest price history.

    Both feeds load into the price table, so when the status is ``different`` the job that ran last
    determines the stored close. A quote is ``unconfirmed`` if the history has no bar for its date.
    """
    quotes_df, history_df = (
        get_latest_bars(aggregate_bars(parsed_df)).select(
            *BAR_KEY, col("close").alias(name)
        )
        for name, parsed_df in (
            ("quote_close", parsed_quotes_df),
            ("history_close", parsed_prices_df),
        )
    )
    quote_close = col("quote_close")
    history_close = col("history_close")
    status = when(history_close.isNull(), "unconfirmed").otherwise("different")
    return (
        quotes_df.join(history_df, list(BAR_KEY), "left")
        .filter(~quote_close.eqNullSafe(history_close))
        .withColumns(
            {
                "status": status,
                "difference": relative_change(quote_close, history_close),
            }
        )
    )
