"""Research queries outside the dashboard: categories, fact sheets, technical indicators and fund similarity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import (
    backtests,
    categories,
    factsheet,
    indicators,
    similarity,
    splits,
    units,
)
from fundloom.operators.metrics import with_drawdowns
from fundloom.plans import universe
from fundloom.queries.common import (
    get_adjusted_prices,
    get_fund_metrics,
    get_detected_splits,
    get_returns,
    get_usable_returns,
)
from fundloom.schemas import FUND_UNITS
from fundloom.sources.inputs import Inputs, Tables
from fundloom.sources.lake import Lake


def category_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute a daily equal-weight total return index for each category."""
    inputs = Inputs.of(spark, tables)
    return categories.compute_category_index(get_usable_returns(inputs), inputs.funds)


def category_beta(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each fund's beta, alpha, correlation and tracking error against each category index."""
    inputs = Inputs.of(spark, tables)
    return categories.compute_category_beta(get_usable_returns(inputs), inputs.funds)


def category_leaderboard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top five funds per category at each month end, by Sharpe ratio and by yield."""
    inputs = Inputs.of(spark, tables)
    return categories.build_leaderboard(get_fund_metrics(inputs), inputs.funds)


def holding_period_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute how often holding a fund for a month, quarter or year was profitable, by category."""
    inputs = Inputs.of(spark, tables)
    return categories.compute_holding_period_stats(get_returns(inputs), inputs.funds)


def approx_return_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute approximate tail quantiles and the median of daily total returns per category and year."""
    inputs = Inputs.of(spark, tables)
    return categories.compute_return_quantiles(get_returns(inputs), inputs.funds)


def trailing_returns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each fund's trailing 1, 3, 6, 12 and 36-month returns."""
    return factsheet.trailing_returns(get_returns(Inputs.of(spark, tables)))


def calendar_year_returns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each fund's returns, dividends and dividend growth by calendar year."""
    inputs = Inputs.of(spark, tables)
    return factsheet.compute_calendar_year_returns(
        get_returns(inputs), inputs.dividends
    )


def drawdown_episodes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each fund's drawdown episodes, with their peak, trough, depth and recovery."""
    return factsheet.drawdown_episodes(
        with_drawdowns(get_adjusted_prices(Inputs.of(spark, tables)))
    )


def dividend_recovery_days(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute how long the price takes to recover to its level before each ex-date."""
    inputs = Inputs.of(spark, tables)
    return factsheet.compute_dividend_recovery(
        get_adjusted_prices(inputs), inputs.dividends
    )


def holder_irr(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each fund's buy-and-hold internal rate of return, with dividends taken as cash."""
    inputs = Inputs.of(spark, tables)
    return factsheet.compute_buy_and_hold_irr(
        get_adjusted_prices(inputs), inputs.dividends
    )


def monthly_price_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate daily bars into monthly bars, with turnover and the average traded price."""
    return indicators.aggregate_monthly_bars(Inputs.of(spark, tables).prices)


def moving_average_bands(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute moving averages, Bollinger Bands and crossovers per fund and day."""
    return indicators.moving_average_bands(
        get_adjusted_prices(Inputs.of(spark, tables))
    )


def momentum_indicators(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute MACD and the relative strength index (RSI) per fund and day."""
    return indicators.compute_momentum_indicators(
        get_adjusted_prices(Inputs.of(spark, tables))
    )


def trend_strategy_backtest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Backtest nine moving-average strategies on each fund, net of costs, against buy-and-hold."""
    return backtests.trend_strategies(get_returns(Inputs.of(spark, tables)))


def correlated_peers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each fund's five most correlated peers by daily returns over the last year."""
    return similarity.correlated_peers(_get_return_vectors(spark, tables))


def lookalike_fund_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group funds that appear to track the same index."""
    return similarity.lookalike_groups(_get_return_vectors(spark, tables))


def approx_lookalike_pairs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find fund pairs with near-identical returns using locality-sensitive hashing. A few pairs may be missed."""
    return similarity.approx_lookalike_pairs(_get_return_vectors(spark, tables))


def select_fund_universe(
    spark: SparkSession, tables: Tables, as_of: date = date(2025, 10, 8)
) -> DataFrame:
    """Select the five largest funds per category, excluding those that track the same index as a larger fund."""
    return universe.refresh_fund_universe(
        Inputs.of(spark, tables), Lake.scratch(spark).analytics, as_of
    )


def split_verification(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check large price jumps against units outstanding to find missed splits and crashes misclassified as splits."""
    inputs = Inputs.of(spark, tables)
    return units.verify_jumps(
        splits.review_price_jumps(get_detected_splits(inputs)), inputs.read(FUND_UNITS)
    )


def _get_return_vectors(spark: SparkSession, tables: Tables) -> DataFrame:
    return similarity.build_return_vectors(get_returns(Inputs.of(spark, tables)))
