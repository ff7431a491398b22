"""Individual daily series, for charts and exports that need only one metric.

Spark prunes every window that the selected column does not depend on, so each query executes only its
own part of the metrics plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.queries import metrics
from fundloom.schemas import BAR_KEY
from fundloom.sources.inputs import Tables


def ex_dividend_flag(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag whether each trading day is an ex-dividend date, regardless of the cash amount."""
    return metrics.split_adjusted_prices(spark, tables).select(*BAR_KEY, "is_div")


def same_day_cash(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the cash dividend going ex on each trading day, or 0 if there is none."""
    return metrics.daily_returns(spark, tables).select(*BAR_KEY, "cash")


def trailing_dividends(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return total cash dividends for the current day and the preceding 365 days, or null if there are none."""
    return metrics.trailing_dividend_yield(spark, tables).select(
        *BAR_KEY, "dividend_12m"
    )


def dividend_yield_12m(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return trailing 12-month cash dividends divided by the adjusted close."""
    return metrics.trailing_dividend_yield(spark, tables).select(
        *BAR_KEY, "dividend_yield_12m"
    )


def detect_splits(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ratio of each close to the previous close, and whether it is classified as a split."""
    return metrics.split_adjusted_prices(spark, tables).select(
        *BAR_KEY, "ratio", "is_split"
    )


def adjusted_close(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the close adjusted for all splits up to that day."""
    return metrics.split_adjusted_prices(spark, tables).select(
        *BAR_KEY, "adjusted_close"
    )


def daily_return_px(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the daily price return, excluding dividends."""
    return metrics.daily_returns(spark, tables).select(*BAR_KEY, "daily_return")


def daily_return_tri(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the daily total return, with the day's cash dividend added to the price."""
    return metrics.daily_returns(spark, tables).select(*BAR_KEY, "daily_return_tri")


def total_return_px(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the cumulative price return since the fund's first trading day."""
    return metrics.daily_returns(spark, tables).select(*BAR_KEY, "total_return")


def tri_total_return(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the cumulative return since the fund's first trading day, with dividends reinvested."""
    return metrics.daily_returns(spark, tables).select(*BAR_KEY, "tri_total_return")


def rolling_return_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the count, mean and standard deviation of the last 252 daily price returns."""
    return metrics.rolling_risk(spark, tables).select(
        *BAR_KEY, "frame_rows", "mean_return", "sd_return"
    )


def vol_252(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the annualized volatility over the last 252 trading days."""
    return metrics.rolling_risk(spark, tables).select(*BAR_KEY, "vol_252")


def sharpe_252d(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the annualized Sharpe ratio over the last 252 trading days."""
    return metrics.rolling_risk(spark, tables).select(*BAR_KEY, "sharpe_252d")


def drawdown(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the drawdown from the running maximum of the adjusted close."""
    return metrics.drawdowns(spark, tables).select(*BAR_KEY, "drawdown")


def max_drawdown(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the maximum drawdown over the fund's full history, repeated on each of its rows."""
    return metrics.drawdowns(spark, tables).select(*BAR_KEY, "mdd")
