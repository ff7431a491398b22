"""Chart series: monthly bars, moving averages and momentum indicators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    min_by,
    row_number,
    signum,
    trunc,
    when,
)

from fundloom.functions.finance import fund_date_window
from fundloom.operators.rolling import with_rolling_moments
from fundloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS

_FLAT_TREND_TOLERANCE = 1e-8


def build_numbered_series(prices_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Return the bars of tracked funds, numbered by date within each fund. Each fund stays in one partition."""
    tracked_df = prices_df.join(funds_df, "ticker", "left_semi")
    return tracked_df.select(
        *BAR_KEY,
        row_number().over(fund_date_window()).alias("day_no"),
        *BAR_VALUE_COLUMNS,
    )


def aggregate_monthly_bars(prices_df: DataFrame) -> DataFrame:
    """Aggregate unadjusted daily bars by month, with a volume-weighted ``average_price``.

    A sum that overflows 64 bits is null.
    """

    def sum_as_decimal(column: Column) -> Column:
        return F.sum(column.cast("decimal(19,0)"))

    volume, amount = col("volume"), col("amount")
    has_trades = (volume > 0) & (amount > 0)
    average_price = sum_as_decimal(when(has_trades, amount)).cast(
        "double"
    ) / sum_as_decimal(when(has_trades, volume))
    return (
        prices_df.where(col("close").isNotNull())
        .groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("trading_days"),
            sum_as_decimal(volume).try_cast("bigint").alias("volume"),
            sum_as_decimal(amount).try_cast("bigint").alias("amount"),
            min_by("open", when(col("open").isNotNull(), col("trade_date"))).alias(
                "open"
            ),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "trade_date").alias("close"),
            F.sum("trades").alias("trades"),
            average_price.alias("average_price"),
        )
    )


def trend_direction(short_ma: Column, long_ma: Column) -> Column:
    """Return 1 if the short moving average is above the long one, -1 if below, and 0 if within tolerance."""
    return when(F.abs(short_ma - long_ma) < _FLAT_TREND_TOLERANCE, 0).otherwise(
        signum(short_ma - long_ma).cast("int")
    )


def moving_average_bands(adjusted_df: DataFrame) -> DataFrame:
    """Compute the 20- and 60-day simple moving averages, their crossovers and Bollinger Bands.

    The bands are two standard deviations above and below the 20-day average.
    """
    moments_df = with_rolling_moments(
        adjusted_df, "adjusted_close", 20, "mean_20", "deviation_20"
    )
    moments_df = with_rolling_moments(
        moments_df, "adjusted_close", 60, "mean_60", "deviation_60"
    )
    short_ma = when(col("day_no") >= 20, col("mean_20"))
    long_ma = when(col("day_no") >= 60, col("mean_60"))
    bands_df = moments_df.select(
        *BAR_KEY,
        short_ma.alias("sma_20"),
        long_ma.alias("sma_60"),
        (short_ma + 2 * col("deviation_20")).alias("upper_band"),
        (short_ma - 2 * col("deviation_20")).alias("lower_band"),
        trend_direction(short_ma, long_ma).alias("trend"),
    )
    trend = col("trend")
    previous_trend = lag("trend").over(fund_date_window())
    crossover = when((trend == 1) & (previous_trend < 1), "up").when(
        (trend == -1) & (previous_trend > -1), "down"
    )
    return bands_df.withColumn("crossing", crossover)


def compute_momentum_indicators(adjusted_df: DataFrame) -> DataFrame:
    """Compute MACD (12, 26, 9) and the 14-day relative strength index, smoothed from each fund's first day.

    Exponential smoothing is recursive and cannot be expressed as a window function, so it runs in
    pandas. Each Arrow batch processes many funds at once. The last fund in a batch may be
    incomplete, so it is buffered until the next batch.
    """

    def compute_indicators(bars_pdf: pd.DataFrame) -> pd.DataFrame:
        fund_id = (bars_pdf["day_no"] == 1).cumsum()

        def ema(values: pd.Series, alpha: float) -> pd.Series:
            return (
                values.groupby(fund_id)
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .droplevel(0)
            )

        price = bars_pdf["adjusted_close"]
        fast_ema = ema(price, 2 / 13)
        slow_ema = ema(price, 2 / 27)
        price_change = price.diff().where(bars_pdf["day_no"] > 1)
        avg_gain = ema(price_change.clip(lower=0), 1 / 14)
        avg_loss = ema((-price_change).clip(lower=0), 1 / 14)
        return bars_pdf[["ticker", "trade_date"]].assign(
            ema_12=fast_ema,
            ema_26=slow_ema,
            macd=fast_ema - slow_ema,
            macd_signal=ema(fast_ema - slow_ema, 2 / 10),
            rsi_14=(100 * avg_gain / (avg_gain + avg_loss)).where(
                bars_pdf["day_no"] > 14
            ),
        )

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered_pdf = None
        for batch in batches:
            bars_pdf = pd.concat([buffered_pdf, batch], ignore_index=True)
            last_fund_start = len(bars_pdf) - bars_pdf["day_no"].iat[-1]
            buffered_pdf = bars_pdf.iloc[last_fund_start:]
            if last_fund_start:
                yield compute_indicators(bars_pdf.iloc[:last_fund_start])
        if buffered_pdf is not None:
            yield compute_indicators(buffered_pdf)

    return (
        adjusted_df.select(*BAR_KEY, "day_no", "adjusted_close")
        .repartition("ticker")
        .sortWithinPartitions(*BAR_KEY)
        .mapInPandas(
            process_batches,
            "ticker string, trade_date date, ema_12 double, ema_26 double, "
            "macd double, macd_signal double, rsi_14 double",
        )
    )
