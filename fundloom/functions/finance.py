"""Return and risk formulas, and the per-fund window specs they use.

A fund has at most one bar and one dividend per day, so a window partitioned by ticker is bounded by
the calendar (about 252 rows a year) regardless of table size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, stddev_pop, try_divide, when

TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365


def fund_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def expanding_window() -> WindowSpec:
    """Return a window from each fund's first row through the current row."""
    return fund_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return a window over each fund's full history, ordered so it can share a pass with the other windows."""
    return fund_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def relative_change(new: Column, old: Column) -> Column:
    """Compute the relative change from ``old`` to ``new`` as a double; null if ``old`` is 0."""
    return try_divide(new.cast("double"), old.cast("double")) - 1


def return_between(
    start_cumulative_return: Column, end_cumulative_return: Column
) -> Column:
    """Compute the period return between two cumulative return values."""
    return relative_change(1 + end_cumulative_return, 1 + start_cumulative_return)


def growth_factor(daily_return: Column) -> Column:
    """Return ``1 + daily_return``. A null return or total loss indicates a bad close price and yields 1."""
    return when(daily_return > -1, 1 + daily_return).otherwise(1.0)


def annualized_return(
    total_return: Column, first_date: Column, last_date: Column
) -> Column:
    """Compute the compound annual growth rate (CAGR): 0 for a single day, null if it overflows a double."""
    days = datediff(last_date, first_date)
    growth = F.pow(1 + total_return, try_divide(lit(CALENDAR_DAYS_PER_YEAR), days))
    return when(days == 0, 0.0).when(growth < math.inf, growth - 1)


def has_distinct_values(value: Column) -> Column:
    """Aggregate: check whether any values differ. Unlike a variance check, this has no floating-point error."""
    return F.min(value) < F.max(value)


def population_stddev(value: Column) -> Column:
    """Aggregate: compute the population standard deviation, exactly 0 if all values are equal."""
    return stddev_pop(value) * has_distinct_values(value).cast("int")


def annualize(daily_value: Column) -> Column:
    """Annualize a daily standard deviation or Sharpe ratio."""
    return daily_value * math.sqrt(TRADING_DAYS_PER_YEAR)


def sharpe_ratio(mean_return: Column, daily_stddev: Column) -> Column:
    """Compute the annualized Sharpe ratio at a risk-free rate of 0; null if volatility is 0."""
    return annualize(try_divide(mean_return, daily_stddev))
