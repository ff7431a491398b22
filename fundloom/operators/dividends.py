"""Aligning dividends with trading days.

Both join directions union the two tables into one timeline per fund and apply window functions.
This needs a single shuffle by ticker, which later windows reuse, instead of an equi-join, a range
join and two as-of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from fundloom.functions.finance import CALENDAR_DAYS_PER_YEAR, fund_date_window
from fundloom.schemas import BAR_KEY, DIVIDEND_KEY


def filter_traded_days(prices_df: DataFrame) -> DataFrame:
    """Return the key and close of each bar with a non-null close."""
    return prices_df.filter(col("close").isNotNull()).select(*BAR_KEY, "close")


def payments(dividends_df: DataFrame) -> DataFrame:
    """Return the dividends with a positive cash amount."""
    return dividends_df.filter(col("cash_dividend") > 0)


def sum_daily_dividends(dividends_df: DataFrame) -> DataFrame:
    """Count payments and sum cash per ticker and ex-date, for tables that may have duplicate keys."""
    return dividends_df.groupBy(*DIVIDEND_KEY).agg(
        count("*").alias("payments"), F.sum("cash_dividend").alias("cash_dividend")
    )


def join_closes_with_dividends(
    prices_df: DataFrame,
    dividends_df: DataFrame,
    trailing_days: int = CALENDAR_DAYS_PER_YEAR,
) -> DataFrame:
    """Return each bar with a non-null close, enriched with dividend columns.

    * ``is_div``: whether the date is an ex-date, regardless of the cash amount.
    * ``cash``: the cash dividend on that date, or 0 if there is none.
    * ``dividend_12m``: total cash for all ex-dates from ``trailing_days`` ago through the current
      date, including non-trading days; null if there is none. It is a running sum that adds each
      payment on its ex-date and subtracts it when it leaves the window, which avoids rescanning a
      year of rows per day. Double-typed cash uses a sliding window sum instead, because a large
      payment would leave floating-point error in the running sum.
    """
    has_close = col("close").isNotNull()
    timeline_df = prices_df.filter(has_close).unionByName(
        _build_balance_deltas(dividends_df, trailing_days), allowMissingColumns=True
    )

    same_day_window = fund_date_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    cumulative_window = fund_date_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cash_paid = F.sum(when(col("goes_ex"), col("cash_step")))
    if dict(dividends_df.dtypes)["cash_dividend"] == "double":
        trailing_cash = cash_paid.over(
            fund_date_window()
            .orderBy(unix_date("trade_date"))
            .rangeBetween(-trailing_days, 0)
        )
    else:
        trailing_cash = when(
            F.sum("count_step").over(cumulative_window) > 0,
            F.sum("cash_step").over(cumulative_window),
        )
    dividend_cols = {
        "is_div": F.max("goes_ex").over(same_day_window).eqNullSafe(True),
        "cash": coalesce(cash_paid.over(same_day_window), lit(0)),
        "dividend_12m": trailing_cash,
    }
    return (
        timeline_df.withColumns(dividend_cols)
        .filter(has_close)
        .drop("goes_ex", "cash_step", "count_step")
    )


def asof_join_bars(
    events_df: DataFrame, bars_df: DataFrame, on: str = "ex_date"
) -> DataFrame:
    """As-of join each event to its fund's bars, with no limit on the time gap.

    Adds the structs ``before`` (the latest bar before the event's date) and ``onward`` (the earliest
    on or after it), each null if there is none.
    """
    bar = struct(*(name for name in bars_df.columns if name != "ticker"))
    timeline_df = bars_df.select(
        "ticker", col("trade_date").alias(on), bar.alias("bar")
    ).unionByName(events_df, allowMissingColumns=True)
    timeline_df = timeline_df.withColumn("is_bar", col("bar").isNotNull())
    fund_window = Window.partitionBy("ticker").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest_bar = last("bar", ignorenulls=True)
    joined_df = timeline_df.withColumns(
        {
            "before": nearest_bar.over(fund_window.orderBy(on, "is_bar")),
            "onward": nearest_bar.over(fund_window.orderBy(desc(on), desc("is_bar"))),
        }
    )
    return joined_df.filter(~col("is_bar")).select(
        *events_df.columns, "before", "onward"
    )


def _build_balance_deltas(dividends_df: DataFrame, trailing_days: int) -> DataFrame:
    """Emit two deltas per dividend: one adds it on its ex-date, and one subtracts it when it leaves the window."""
    return dividends_df.withColumn("sign", explode(lit([1, -1]))).selectExpr(
        "ticker",
        f"if(sign > 0, ex_date, ex_date + {trailing_days + 1}) AS trade_date",
        "sign > 0 AS goes_ex",
        "if(sign > 0, cash_dividend, -cash_dividend) AS cash_step",
        "if(cash_dividend IS NULL, 0, sign) AS count_step",
    )
