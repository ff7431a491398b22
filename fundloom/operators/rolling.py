"""Rolling mean and standard deviation at a per-row cost independent of the window size.

Spark recomputes a sliding frame for every row, and differences of running sums lose all precision
after one outlier. Instead, each history is split into blocks of the window size, so every frame
is the tail of one block plus the head of the next. Heads and tails are running aggregates, and the
two are merged without subtracting sums (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    least,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def with_rolling_moments(
    daily_rows: DataFrame,
    value_column: str,
    window_size: int,
    mean_column: str,
    stddev_column: str,
) -> DataFrame:
    """Add the mean and population standard deviation of ``value_column`` over each fund's last ``window_size`` rows.

    ``daily_rows`` must number each ticker's rows from 1 in ``day_no``. Nulls count toward the window size
    but are otherwise ignored. The standard deviation is exactly 0 when all values in the frame are equal.
    """
    block_window = Window.partitionBy("ticker", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ticker_window = Window.partitionBy("ticker").orderBy("block", "day_no")
    spans_previous_block = col("day_no") % window_size != 0
    partial_moments = (
        daily_rows.withColumn("block", floor((col("day_no") - 1) / window_size))
        .withColumn(
            "tail", _window_moments(value_column, block_window.orderBy(desc("day_no")))
        )
        .withColumn(
            "head", _window_moments(value_column, block_window.orderBy("day_no"))
        )
        .withColumn(
            "tail",
            when(
                spans_previous_block, lag("tail", window_size - 1).over(ticker_window)
            ),
        )
    )

    head_weight = try_divide(col("head.count"), col("head.count") + col("tail.count"))
    delta = col("head.mean") - col("tail.mean")
    merged_mean = col("tail.mean") + delta * head_weight
    merged_variance = head_weight * col("head.variance") + (1 - head_weight) * (
        col("tail.variance") + head_weight * delta * delta
    )
    variance = coalesce(merged_variance, "head.variance", "tail.variance")
    is_constant = least("head.low", "tail.low") == greatest("head.high", "tail.high")
    moments = {
        mean_column: coalesce(merged_mean, "head.mean", "tail.mean"),
        stddev_column: when(is_constant, 0.0).otherwise(sqrt(variance)),
    }
    return partial_moments.withColumns(moments).drop("block", "head", "tail")


def _window_moments(value_column: str, frame: WindowSpec) -> Column:
    aggregates = {
        "count": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return struct(
        *(
            aggregate(value_column).over(frame).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
