"""Detect splits from jumps in the close, and adjust prices and dividends for them.

The feeds do not report splits, so they are inferred. Prices are forward-adjusted: earlier prices are
unchanged and later ones are rescaled. The factor is the observed jump, so a split day has zero return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    product,
    row_number,
    try_divide,
    when,
)

from fundloom.functions.finance import fund_date_window, expanding_window
from fundloom.operators.dividends import join_closes_with_dividends, asof_join_bars
from fundloom.schemas import BAR_KEY

# A price move of at least the threshold is a split if its ratio lies within the band.
SPLIT_THRESHOLD = 0.25
SPLIT_BAND = (0.1, 5.0)
REVIEW_THRESHOLD = 0.20

_JUMP_COLUMNS = (*BAR_KEY, "previous_date", "previous_close", "close", "ratio")


def detect_splits(
    prices: DataFrame, dividends: DataFrame, threshold: float = SPLIT_THRESHOLD
) -> DataFrame:
    """Return each close with its dividends, ``day_no``, previous close, ``ratio`` to that close and ``is_split``.

    The ratio is 1 on a fund's first day and after a zero close. An ex-date is never a split.
    """
    previous_close = lag("close").over(fund_date_window())
    daily_closes = join_closes_with_dividends(prices, dividends).withColumns(
        {
            "day_no": row_number().over(fund_date_window()),
            "previous_date": lag("trade_date").over(fund_date_window()),
            "previous_close": previous_close,
        }
    )
    ratio = coalesce(
        try_divide(col("close").cast("double"), col("previous_close").cast("double")),
        lit(1.0),
    )
    is_split = ~col("is_div") & _is_jump(ratio, threshold) & ratio.between(*SPLIT_BAND)
    return daily_closes.withColumns({"ratio": ratio, "is_split": is_split})


def adjust_for_splits(
    prices: DataFrame, dividends: DataFrame, threshold: float = SPLIT_THRESHOLD
) -> DataFrame:
    """Run :func:`detect_splits` and add the cumulative ``factor`` and ``adjusted_close`` (6 decimal places)."""
    close = col("close").cast("double")
    daily_factor = when(
        col("is_split"), col("previous_close").cast("double") / close
    ).otherwise(1.0)
    return (
        detect_splits(prices, dividends, threshold)
        .withColumn("factor", product(daily_factor).over(expanding_window()))
        .withColumn("adjusted_close", F.round(close * col("factor"), 6))
    )


def seed_adjusted_close(prices: DataFrame) -> DataFrame:
    """Fill a missing ``adjusted_close`` with the raw close, for reading bars loaded since the last run."""
    return prices.withColumn("adjusted_close", coalesce("adjusted_close", "close"))


def scale_dividends(dividends: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Scale ``cash_dividend`` by the split adjustment factor in effect on its ex-date.

    The factor changes only on split days, so the as-of join uses only those few rows.
    """
    splits = adjusted.filter("is_split").select(*BAR_KEY, "factor")
    factor = coalesce(
        when(col("onward.trade_date") == col("ex_date"), col("onward.factor")),
        col("before.factor"),
        lit(1.0),
    )
    return (
        asof_join_bars(dividends, splits)
        .withColumn("cash_dividend", col("cash_dividend").cast("double") * factor)
        .drop("before", "onward")
    )


def get_split_events(detected: DataFrame) -> DataFrame:
    """Return the days classified as splits, each with its ``kind``: split or reverse_split."""
    kind = when(col("ratio") < 1, "split").otherwise("reverse_split")
    return detected.filter("is_split").select(*_JUMP_COLUMNS, kind.alias("kind"))


def review_price_jumps(
    detected: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return every jump of at least ``threshold``, with the reason it was or was not classified as a split."""
    verdict = (
        when(col("is_split"), "split")
        .when(col("is_div"), "ex_date")
        .when(~col("ratio").between(*SPLIT_BAND), "out_of_band")
        .otherwise("below_threshold")
    )
    return detected.filter(_is_jump(col("ratio"), threshold)).select(
        *_JUMP_COLUMNS, verdict.alias("verdict")
    )


def _is_jump(ratio: Column, threshold: float) -> Column:
    return F.abs(ratio - 1) >= threshold
