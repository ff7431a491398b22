"""Forecasting each fund's volatility over its next month of trading days.

Because of volatility clustering, trailing weekly, monthly and quarterly volatility each help predict
next month's level relative to the trailing year (Corsi, 2009). A single regression on those log
ratios is fitted across all funds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    row_number,
    sqrt,
)

from fundloom.functions.finance import (
    TRADING_DAYS_PER_YEAR,
    annualize,
    fund_date_window,
)
from fundloom.models.regression import DEFAULT_CUTOFF, clamp, fit_ridge
from fundloom.operators.metrics import is_month_end
from fundloom.operators.rolling import with_rolling_moments
from fundloom.session import checkpoint

_WEEK, _MONTH = 5, 21
# Added to every volatility before taking logs, since a fund can have zero volatility for a full year.
_VOLATILITY_SMOOTHING = 0.01
_MAX_LOG_RATIO = 3.0
_FEATURES = ("week", "month", "quarter")


def forecast_volatility(
    usable_returns_df: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast next month's volatility at each month end on or after ``cutoff``.

    Each row also has the trailing year's volatility as ``baseline`` and the realized value as ``actual``.
    The model is trained only on months that ended before ``cutoff``. If there are none, the forecast
    equals the baseline.
    """
    features_df = checkpoint(_build_month_end_features(usable_returns_df))
    train_df = features_df.filter(col("known_on") < str(cutoff)).withColumn(
        "label", _log_ratio(col("actual"))
    )
    multiplier = exp(clamp(fit_ridge(train_df, _FEATURES, "label"), _MAX_LOG_RATIO))
    forecast = greatest(
        coalesce(
            (col("baseline") + _VOLATILITY_SMOOTHING) * multiplier
            - _VOLATILITY_SMOOTHING,
            "baseline",
        ),
        lit(0.0),
    )
    return features_df.filter(col("origin_date") >= str(cutoff)).select(
        "ticker", "origin_date", "baseline", "actual", forecast.alias("forecast")
    )


def forecast_errors(forecasts_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the forecast and the baseline over completed months."""
    errors = (
        avg(F.abs(col(name) - col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    )
    return forecasts_df.agg(count("actual").alias("tested"), *errors).first().asDict()


def _log_ratio(volatility: Column) -> Column:
    return log(
        (volatility + _VOLATILITY_SMOOTHING) / (col("baseline") + _VOLATILITY_SMOOTHING)
    )


def _build_month_end_features(usable_returns_df: DataFrame) -> DataFrame:
    daily_df = usable_returns_df.withColumn(
        "day_no", row_number().over(fund_date_window())
    )
    daily_df = with_rolling_moments(
        daily_df, "daily_return_tri", TRADING_DAYS_PER_YEAR, "year_mean", "year_sd"
    )
    daily_df = with_rolling_moments(
        daily_df, "daily_return_tri", _MONTH, "month_mean", "month_sd"
    )
    quarter_sd = sqrt(
        sum(
            lag("month_sd", months_ago * _MONTH).over(fund_date_window()) ** 2
            for months_ago in range(3)
        )
        / 3
    )
    week_sd = sqrt(
        avg(col("daily_return_tri") ** 2).over(
            fund_date_window().rowsBetween(1 - _WEEK, 0)
        )
    )
    month_ends_df = daily_df.select(
        "ticker",
        col("trade_date").alias("origin_date"),
        (is_month_end() & (col("day_no") >= TRADING_DAYS_PER_YEAR)).alias("is_origin"),
        lead("trade_date", _MONTH).over(fund_date_window()).alias("known_on"),
        annualize(lead("month_sd", _MONTH).over(fund_date_window())).alias("actual"),
        annualize(col("year_sd")).alias("baseline"),
        annualize(week_sd).alias("week"),
        annualize(col("month_sd")).alias("month"),
        annualize(quarter_sd).alias("quarter"),
    ).filter("is_origin")
    return month_ends_df.withColumns(
        {name: _log_ratio(col(name)) for name in _FEATURES}
    )
