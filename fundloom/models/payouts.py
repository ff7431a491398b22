"""Forecasting the size of each fund's next cash dividend before it is announced.

Funds target a yield and adjust their payouts slowly. A single regression across all funds predicts
the log change from the last payment, using the price change since then and the gap between the last
yield and earlier yields.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    exp,
    lit,
    log,
    row_number,
    sort_array,
    sqrt,
)

from fundloom.functions.finance import fund_date_window
from fundloom.models.regression import DEFAULT_CUTOFF, clamp, fit_ridge
from fundloom.operators.dividends import filter_traded_days, payments, asof_join_bars
from fundloom.schemas import DIVIDEND_KEY
from fundloom.session import checkpoint

# A dividend is announced about two weeks before its ex-date; later prices already reflect it.
NOTICE_DAYS = 14
MIN_PRIOR_PAYMENTS = 3

# Clamp limits: a 20x change between payments is a data error, and yield gaps beyond 2x add no signal.
_MAX_LOG_CHANGE = 3.0
_MAX_LOG_GAP = 0.7
_FEATURES = ("price_move", "second_last_gap", "third_last_gap", "usual_gap")


def forecast_next_dividend(
    prices_df: DataFrame, dividends_df: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a ``forecast`` for each payment on or after ``cutoff``, with the previous payment as ``baseline``.

    The model is trained only on payments before ``cutoff``. If there are none, the forecast equals the baseline.
    """
    features_df = checkpoint(_build_payment_features(prices_df, dividends_df))
    log_change = clamp(log("actual") - log("baseline"), _MAX_LOG_CHANGE)
    train_df = features_df.filter(col("ex_date") < str(cutoff)).withColumn(
        "label", log_change
    )
    multiplier = exp(clamp(fit_ridge(train_df, _FEATURES, "label"), _MAX_LOG_CHANGE))
    return features_df.filter(col("ex_date") >= str(cutoff)).select(
        *DIVIDEND_KEY,
        "baseline",
        "actual",
        (col("baseline") * coalesce(multiplier, lit(1.0))).alias("forecast"),
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> dict[str, float | None]:
    """Return the root mean squared log error of the forecast and the baseline."""
    errors = (
        sqrt(avg((log(name) - log("actual")) ** 2)).alias(name)
        for name in ("forecast", "baseline")
    )
    return forecasts_df.agg(count("*").alias("tested"), *errors).first().asDict()


def _smooth_closes(prices_df: DataFrame) -> DataFrame:
    """Smooth each fund's positive closes with a three-row rolling median to suppress isolated typos."""
    recent_closes = array(
        *(
            coalesce(F.lag("close", offset).over(fund_date_window()), "close")
            for offset in range(3)
        )
    )
    return (
        filter_traded_days(prices_df)
        .filter(col("close") > 0)
        .withColumn("close", sort_array(recent_closes)[1])
    )


def _build_payment_features(prices_df: DataFrame, dividends_df: DataFrame) -> DataFrame:
    payments_df = payments(dividends_df).select(
        *DIVIDEND_KEY,
        col("cash_dividend").alias("actual"),
        date_sub("ex_date", NOTICE_DAYS - 1).alias("notice"),
    )
    joined_df = asof_join_bars(payments_df, _smooth_closes(prices_df), on="notice")

    payment_window = Window.partitionBy("ticker").orderBy("ex_date")
    log_price = log("before.close")
    log_yield = log("actual") - log_price

    def lag(value: Column, offset: int = 1) -> Column:
        return F.lag(value, offset).over(payment_window)

    prior_mean_log_yield = avg(log_yield).over(
        payment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    features = (
        clamp(log_price - lag(log_price), _MAX_LOG_CHANGE),
        clamp(lag(log_yield, 2) - lag(log_yield), _MAX_LOG_GAP),
        clamp(lag(log_yield, 3) - lag(log_yield), _MAX_LOG_GAP),
        clamp(prior_mean_log_yield - lag(log_yield), _MAX_LOG_GAP),
    )
    features_df = joined_df.select(
        *DIVIDEND_KEY,
        "actual",
        lag(col("actual")).alias("baseline"),
        row_number().over(payment_window).alias("payment_no"),
        *(feature.alias(name) for name, feature in zip(_FEATURES, features)),
    )
    return features_df.filter(col("payment_no") > MIN_PRIOR_PAYMENTS).fillna(
        0.0, _FEATURES
    )
