"""Daily anomaly scoring against each fund's own return and volume distributions.

Split detection flags a jump as a split only by whether it falls within a band, so it misses some
splits, adjusts away real crashes and misclassifies typos. These scores identify such cases.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    hypot,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    try_divide,
    when,
)

from fundloom.functions.finance import fund_date_window, full_history_window
from fundloom.schemas import BAR_KEY

ANOMALY_SCORE_THRESHOLD = 8.0

_LOG_JUMP_THRESHOLD = math.log(1.2)
# Non-integer split ratios: 5-for-4, 4-for-3, 3-for-2 and 5-for-2.
_FRACTIONAL_SPLIT_RATIOS = (5 / 4, 4 / 3, 3 / 2, 5 / 2)
# Log return used for a zero close: roughly a drop from a typical price to the smallest storable one.
_TOTAL_LOSS_LOG_RETURN = -10.0
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_HISTORY_DAYS = 20


def score_daily_anomalies(
    detected_df: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Assign each day a ``score`` in robust standard deviations and a ``finding`` label.

    * typo: a non-positive close, or a jump reversed the next day (which is labeled typo_rebound).
    * unconfirmed_jump: a jump on a fund's latest day; ruling out a typo requires the next close.
    * split: flagged as a split and close to a common split ratio. Only the residual is scored.
    * erased_move: flagged as a split but far from any common ratio, which suggests a crash.
    * missed_split: close to a common ratio, but too small, on an ex-date or outside the band.
    * unusual_move, unusual_volume: at least ``threshold`` deviations from the fund's median.

    A crash that happens to match a ratio is labeled a split. Distinguishing the two would require
    data on units outstanding.
    """
    close_with_dividend = (col("close") + col("cash")).cast("double")
    log_return = when(col("close") <= 0, _TOTAL_LOSS_LOG_RETURN).otherwise(
        log(try_divide(close_with_dividend, col("previous_close")))
    )
    daily_df = detected_df.withColumns(
        {"move": log_return, "log_volume": log("volume")}
    )
    daily_df = _with_robust_stats(
        daily_df, "move", least_spread=0.003, spread_if_new=0.015
    )
    daily_df = _with_robust_stats(
        daily_df, "log_volume", least_spread=0.1, spread_if_new=1.0
    )

    abs_return = F.abs("move")
    integer_residual = F.abs(
        abs_return - log(greatest(F.round(exp(abs_return)), lit(2)))
    )
    fractional_residual = least(
        *(F.abs(abs_return - math.log(ratio)) for ratio in _FRACTIONAL_SPLIT_RATIOS)
    )
    split_residual = least(integer_residual, fractional_residual)
    # Fractional ratios are closely spaced, so they need a tighter tolerance than integer ratios.
    spread = col("move_spread")
    matches_integer_ratio = integer_residual <= greatest(4 * spread, lit(0.03))
    matches_split_ratio = (abs_return >= _LOG_JUMP_THRESHOLD) & (
        matches_integer_ratio | (fractional_residual <= 3 * spread)
    )

    def is_offset_by(adjacent_return: Column) -> Column:
        return (abs_return >= _LOG_JUMP_THRESHOLD) & (
            F.abs(col("move") + adjacent_return) < abs_return / 5
        )

    jump_finding = (
        when(col("close") <= 0, "typo")
        .when(is_offset_by(lag("move").over(fund_date_window())), "typo_rebound")
        .when(is_offset_by(lead("move").over(fund_date_window())), "typo")
        .when(
            (abs_return >= _LOG_JUMP_THRESHOLD)
            & lead("close").over(fund_date_window()).isNull(),
            "unconfirmed_jump",
        )
        .when(
            col("is_split"), when(matches_split_ratio, "split").otherwise("erased_move")
        )
        .when(matches_split_ratio, "missed_split")
    )
    unexplained_return = when(col("jump") == "split", split_residual).otherwise(
        col("move")
    )
    scored_df = daily_df.withColumn("jump", jump_finding).withColumns(
        {
            "price_score": (unexplained_return - coalesce("move_median", lit(0.0)))
            / col("move_spread"),
            "volume_score": (col("log_volume") - col("log_volume_median"))
            / col("log_volume_spread"),
        }
    )
    fallback_finding = (
        when(F.abs("price_score") >= threshold, "unusual_move")
        .when(F.abs("volume_score") >= threshold, "unusual_volume")
        .otherwise("normal")
    )
    return scored_df.fillna(0.0, ["price_score", "volume_score"]).select(
        *BAR_KEY,
        *("close", "ratio", "is_split", "price_score", "volume_score"),
        hypot("price_score", "volume_score").alias("score"),
        coalesce("jump", fallback_finding).alias("finding"),
    )


def _with_robust_stats(
    df: DataFrame, value_col: str, least_spread: float, spread_if_new: float
) -> DataFrame:
    """Add each fund's median and spread, estimated from quartiles for robustness to outliers."""
    has_min_history = count(value_col).over(full_history_window()) >= _MIN_HISTORY_DAYS
    quartiles = when(
        has_min_history,
        percentile(value_col, [0.25, 0.5, 0.75]).over(full_history_window()),
    )
    q1, median, q3 = (get("quartiles", i) for i in range(3))
    spread = greatest(
        coalesce((q3 - q1) / _IQR_PER_STDDEV, lit(spread_if_new)), lit(least_spread)
    )
    return df.withColumn("quartiles", quartiles).withColumns(
        {f"{value_col}_median": median, f"{value_col}_spread": spread}
    )
