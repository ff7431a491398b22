"""Daily return, risk and yield series for each fund.

Each ``with_`` step adds columns to the split-adjusted daily bars. All windows are partitioned by
ticker, so the whole chain needs only one shuffle. ``tri`` stands for total return index: the return
with cash dividends reinvested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last_day,
    lead,
    least,
    lit,
    product,
    rank,
    struct,
    try_divide,
    when,
)

from fundloom.functions import finance
from fundloom.functions.finance import (
    TRADING_DAYS_PER_YEAR,
    fund_date_window,
    expanding_window,
    full_history_window,
)
from fundloom.operators import splits
from fundloom.operators.rolling import with_rolling_moments
from fundloom.operators.splits import SPLIT_THRESHOLD, adjust_for_splits
from fundloom.schemas import BAR_KEY, METRIC_COLUMNS

# A daily return this large indicates an undetected split or a bad close rather than real performance.
MAX_PLAUSIBLE_RETURN = 0.25


def fund_metrics(
    prices: DataFrame,
    dividends: DataFrame,
    threshold: float = SPLIT_THRESHOLD,
    scale_dividends: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return all metrics as unrounded doubles for each day with a close, plus the price columns in ``keep``.

    By default dividends are not split-adjusted, so after a 4-for-1 split they count for a quarter of
    their value relative to adjusted prices. ``scale_dividends`` adjusts them the same way as prices.
    """
    if scale_dividends:
        dividends = splits.scale_dividends(
            dividends, adjust_for_splits(prices, dividends, threshold)
        )
    # Cash sums are high-precision decimals. Cast them so later windows need not deserialize and reserialize them.
    cash_casts = {name: col(name).cast("double") for name in ("cash", "dividend_12m")}
    metrics_df = with_drawdowns(
        with_returns(
            adjust_for_splits(prices, dividends, threshold).withColumns(cash_casts)
        )
    )
    metrics_df = with_dividend_yield(with_rolling_risk(metrics_df))
    return metrics_df.selectExpr(
        *BAR_KEY, *(f"CAST({name} AS double)" for name in METRIC_COLUMNS), *keep
    )


def with_returns(adjusted_df: DataFrame) -> DataFrame:
    """Add daily and cumulative returns, both price-only and with dividends reinvested.

    The daily return is 0 on a fund's first day and null after a zero price.
    """
    price = col("adjusted_close")

    def compute_daily_return(end_value: Column) -> Column:
        return when(col("day_no") == 1, 0.0).otherwise(
            finance.relative_change(end_value, col("previous_price"))
        )

    def compound_returns(name: str) -> Column:
        return product(finance.growth_factor(col(name))).over(expanding_window()) - 1

    return (
        adjusted_df.withColumn("previous_price", lag(price).over(fund_date_window()))
        .withColumns(
            {
                "daily_return": compute_daily_return(price),
                "daily_return_tri": compute_daily_return(price + col("cash")),
            }
        )
        .withColumns(
            {
                "total_return": compound_returns("daily_return"),
                "tri_total_return": compound_returns("daily_return_tri"),
            }
        )
    )


def with_drawdowns(adjusted_df: DataFrame) -> DataFrame:
    """Add the running ``peak``, the ``drawdown`` from it and the fund's maximum drawdown, ``mdd``.

    ``mdd`` is computed over the full history, so a deeper drawdown also changes it on every earlier row.
    """
    drawdown = finance.relative_change(col("adjusted_close"), col("peak"))
    return adjusted_df.withColumn(
        "peak", F.max("adjusted_close").over(expanding_window())
    ).withColumns(
        {"drawdown": drawdown, "mdd": F.min(drawdown).over(full_history_window())}
    )


def with_rolling_risk(
    returns_df: DataFrame, rows: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Add rolling statistics of the price return over the last ``rows`` trading days.

    Annualized volatility and the Sharpe ratio are null until the window is full.
    """
    is_window_full = col("day_no") >= rows
    mean = col("mean_return")
    stddev = col("sd_return")
    return with_rolling_moments(
        returns_df, "daily_return", rows, "mean_return", "sd_return"
    ).withColumns(
        {
            "frame_rows": least("day_no", lit(rows)),
            "vol_252": when(is_window_full, finance.annualize(stddev)),
            "sharpe_252d": when(is_window_full, finance.sharpe_ratio(mean, stddev)),
        }
    )


def with_dividend_yield(adjusted_df: DataFrame) -> DataFrame:
    """Add the trailing 12-month dividend yield, which is null without dividends or at a zero price."""
    return adjusted_df.withColumn(
        "dividend_yield_12m", try_divide("dividend_12m", "adjusted_close")
    )


def filter_valid_returns(returns_df: DataFrame) -> DataFrame:
    """Return daily total returns for use in statistics, excluding first days, nulls and outliers."""
    # The tolerance also excludes returns that round to the limit at 8 decimal places.
    is_plausible = F.abs("daily_return_tri") < MAX_PLAUSIBLE_RETURN - 5e-9
    return returns_df.filter((col("day_no") > 1) & is_plausible).select(
        *BAR_KEY, "daily_return_tri"
    )


def is_month_end() -> Column:
    """Return whether a row is the fund's last row in its calendar month."""
    next_date = lead("trade_date").over(fund_date_window())
    return coalesce(next_date > last_day("trade_date"), lit(True))


def get_latest_rows(days: DataFrame) -> DataFrame:
    """Return all rows on each ticker's latest trade date, including duplicates."""
    recency_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    return (
        days.withColumn("recency", rank().over(recency_window))
        .filter("recency = 1")
        .drop("recency")
    )


def compare_dividend_scaling(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Compute total return and yield with split-adjusted dividends.

    ``tri_gap`` is that total return minus the default one, which uses unadjusted dividends.
    """
    scaled_dividends_df = splits.scale_dividends(
        dividends, adjust_for_splits(prices, dividends)
    )
    scaled_metrics_df = with_dividend_yield(
        with_returns(adjust_for_splits(prices, scaled_dividends_df))
    )
    # A dividend with its ex-date on a trading day was scaled by that day's factor, so dividing restores the original.
    unscaled_df = scaled_metrics_df.withColumns(
        {
            "scaled": struct("daily_return_tri", "tri_total_return"),
            "cash": try_divide("cash", "factor"),
        }
    )
    tri_gap = col("scaled.tri_total_return") - col("tri_total_return")
    return with_returns(unscaled_df).select(
        *BAR_KEY, "scaled.*", "dividend_yield_12m", tri_gap.alias("tri_gap")
    )
