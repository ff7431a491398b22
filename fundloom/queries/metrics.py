"""Daily series computed from stored prices and dividends, and data quality checks on both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundloom.operators import dividends, metrics, quality, splits
from fundloom.queries.common import (
    get_adjusted_prices,
    get_fund_metrics,
    get_detected_splits,
    get_returns,
)
from fundloom.schemas import BAR_KEY, DIVIDENDS
from fundloom.sources.inputs import Inputs, Tables

_CASH_TYPE = DIVIDENDS.columns["cash_dividend"]


def fund_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute all return, risk and yield metrics per fund and day, without rounding."""
    return get_fund_metrics(Inputs.of(spark, tables))


def metrics_latest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each fund's total return, volatility, Sharpe ratio, drawdowns and yield on its latest trade date."""
    return metrics.get_latest_rows(fund_metrics(spark, tables))


def split_adjusted_prices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each close with its split detection result, cumulative adjustment factor and adjusted price."""
    adjusted_df = get_adjusted_prices(Inputs.of(spark, tables))
    return adjusted_df.select(
        *BAR_KEY, "close", "is_div", "ratio", "is_split", "factor", "adjusted_close"
    )


def daily_returns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute daily and cumulative returns, both price-only and with cash dividends reinvested."""
    return get_returns(Inputs.of(spark, tables)).select(
        *BAR_KEY,
        "adjusted_close",
        col("cash").cast(_CASH_TYPE),
        *("daily_return", "daily_return_tri", "total_return", "tri_total_return"),
    )


def rolling_risk(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each fund's volatility and Sharpe ratio over a rolling window of 252 trading days."""
    risk_df = metrics.with_rolling_risk(get_returns(Inputs.of(spark, tables)))
    return risk_df.select(
        *BAR_KEY, "frame_rows", "mean_return", "sd_return", "vol_252", "sharpe_252d"
    )


def drawdowns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each fund's daily drawdown from its running peak and its all-time maximum drawdown."""
    drawdowns_df = metrics.with_drawdowns(get_adjusted_prices(Inputs.of(spark, tables)))
    return drawdowns_df.select(*BAR_KEY, "peak", "drawdown", "mdd")


def trailing_dividend_yield(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute trailing 12-month cash dividends and their yield on each day's price."""
    yield_df = metrics.with_dividend_yield(
        get_adjusted_prices(Inputs.of(spark, tables))
    )
    return yield_df.select(*BAR_KEY, "dividend_12m", "dividend_yield_12m")


def split_scaled_returns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute total return and yield with split-adjusted dividends, and the difference from the default."""
    inputs = Inputs.of(spark, tables)
    return metrics.compare_dividend_scaling(inputs.prices, inputs.dividends)


def split_review(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return large price jumps with the reason each was or was not classified as a split."""
    return splits.review_price_jumps(get_detected_splits(Inputs.of(spark, tables)))


def unmatched_dividends(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find dividends that are excluded from the total return because their ex-date has no close."""
    inputs = Inputs.of(spark, tables)
    return quality.unmatched_dividends(inputs.prices, inputs.dividends)


def store_health_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check the freshness, completeness and plausibility of each fund's stored prices."""
    inputs = Inputs.of(spark, tables)
    return quality.check_store_health(inputs.funds, inputs.prices)


def distinct_tickers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distinct tickers in the price table."""
    return Inputs.of(spark, tables).prices.select("ticker").distinct()


def last_trade_date(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each fund's latest date with a close, which is the date of its snapshot row."""
    traded_df = dividends.filter_traded_days(Inputs.of(spark, tables).prices)
    return traded_df.groupBy("ticker").agg(F.max("trade_date").alias("last_date"))


def daily_dividend_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum cash dividends by ticker and ex-date."""
    return dividends.sum_daily_dividends(Inputs.of(spark, tables).dividends)


def seed_adjusted_close(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the stored adjusted closes, falling back to the raw close where none has been written yet."""
    prices_df = splits.seed_adjusted_close(Inputs.of(spark, tables).prices)
    return prices_df.select(*BAR_KEY, "close", "adjusted_close")
