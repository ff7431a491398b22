"""Data quality checks on the stored tables, for diagnosing inaccurate fund metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from fundloom.functions.finance import fund_date_window
from fundloom.operators.dividends import filter_traded_days, asof_join_bars
from fundloom.schemas import BAR_KEY, DIVIDEND_KEY

_INVALID_BAR_CONDITION = """
    close IS NULL OR close <= 0 OR high < low
    OR greatest(open, close) > high OR least(open, close) < low
    OR least(volume, amount, trades) < 0
"""


def build_trading_calendar(prices_df: DataFrame) -> DataFrame:
    """Return the distinct trade dates, each with its number of later trading days in ``days_after``.

    There is at most one row per calendar day, so the result is safe to collect and broadcast.
    """
    sorted_dates_df = (
        prices_df.select("trade_date")
        .distinct()
        .agg(sort_array(collect_list("trade_date"), asc=False).alias("dates"))
    )
    return sorted_dates_df.select(posexplode("dates").alias("days_after", "trade_date"))


def check_store_health(funds_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Report the freshness, completeness and validity of each ticker's bars. Gaps are measured in trading days."""
    bars_df = prices_df.select(
        *BAR_KEY, expr(_INVALID_BAR_CONDITION).alias("is_bad")
    ).join(broadcast(build_trading_calendar(prices_df)), "trade_date")
    gap_days = coalesce(
        lag("days_after").over(fund_date_window()) - col("days_after") - 1, lit(0)
    )
    ticker_stats_df = (
        bars_df.withColumn("gap", gap_days)
        .groupBy("ticker")
        .agg(
            count("*").alias("price_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.min("days_after").alias("days_behind"),
            F.sum("gap").cast("int").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            count_if("is_bad").alias("bad_bars"),
        )
    )
    return (
        funds_df.select("ticker", lit(True).alias("tracked"))
        .join(ticker_stats_df, "ticker", "full")
        .fillna({"tracked": False, "price_rows": 0, "bad_bars": 0})
    )


def unmatched_dividends(prices_df: DataFrame, dividends_df: DataFrame) -> DataFrame:
    """Return dividends with no close on their ex-date, which are therefore excluded from the total return.

    ``lost_return`` is the cash dividend divided by the last close before the ex-date.
    """
    previous_date = col("before.trade_date")
    next_date = col("onward.trade_date")
    reason = (
        when(previous_date.isNull() & next_date.isNull(), "no_prices")
        .when(previous_date.isNull(), "before_history")
        .when(next_date.isNull(), "after_history")
        .otherwise("gap")
    )
    lost_return = try_divide(col("cash_dividend").cast("double"), col("before.close"))
    return (
        asof_join_bars(
            dividends_df.select(*DIVIDEND_KEY, "cash_dividend"),
            filter_traded_days(prices_df),
        )
        .filter(~next_date.eqNullSafe(col("ex_date")))
        .select(
            *DIVIDEND_KEY,
            "cash_dividend",
            previous_date.alias("previous_date"),
            next_date.alias("next_date"),
            reason.alias("reason"),
            lost_return.alias("lost_return"),
        )
    )
