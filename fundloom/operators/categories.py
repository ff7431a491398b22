"""Comparing fund categories.

Category is a low-cardinality key, so daily rows are never shuffled by category alone: they are
pre-aggregated per fund or per date first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    lead,
    percentile_approx,
    product,
    row_number,
    trunc,
    try_divide,
    var_pop,
    when,
    year,
)

from fundloom.functions import finance
from fundloom.functions.finance import TRADING_DAYS_PER_YEAR, fund_date_window
from fundloom.operators.metrics import is_month_end
from fundloom.operators.skew import broadcast_if_small, exact_median
from fundloom.session import checkpoint

# A month, a quarter and a year, in trading days.
HOLDING_PERIOD_DAYS = (21, 63, 252)

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_MIN_GAIN = 1e-9


def with_category(df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Add each fund's category, dropping rows for uncategorized funds."""
    return df.join(
        funds_df.select("ticker", "category").filter(col("category").isNotNull()),
        "ticker",
    )


def compute_category_index(
    usable_returns_df: DataFrame, funds_df: DataFrame
) -> DataFrame:
    """Compute a daily equal-weight total return index per category, with a base of 100."""
    cumulative_window = (
        Window.partitionBy("category")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_category(usable_returns_df, funds_df)
        .groupBy("category", "trade_date")
        .agg(
            count("*").alias("fund_count"), avg("daily_return_tri").alias("mean_return")
        )
        .withColumn(
            "index_level", 100 * product(1 + col("mean_return")).over(cumulative_window)
        )
    )


def compute_category_beta(
    usable_returns_df: DataFrame, funds_df: DataFrame, min_days: int = 60
) -> DataFrame:
    """Compute each fund's beta, alpha, correlation and tracking error against each category index.

    Only days on which both the fund and the index have a return are used.
    """
    usable_returns_df = checkpoint(usable_returns_df)
    index_df = compute_category_index(usable_returns_df, funds_df).select(
        col("category").alias("index_category"), "trade_date", "mean_return"
    )
    fund_return = col("daily_return_tri")
    index_return = col("mean_return")
    covariance = covar_pop(fund_return, index_return)
    beta = when(
        finance.has_distinct_values(index_return),
        try_divide(covariance, var_pop(index_return)),
    )
    return (
        usable_returns_df.join(broadcast_if_small(index_df), "trade_date")
        .groupBy("ticker", "index_category")
        .agg(
            count("*").alias("pair_days"),
            beta.alias("beta"),
            (
                TRADING_DAYS_PER_YEAR * (avg(fund_return) - beta * avg(index_return))
            ).alias("alpha"),
            try_divide(
                covariance,
                finance.population_stddev(fund_return)
                * finance.population_stddev(index_return),
            ).alias("correlation"),
            finance.annualize(
                finance.population_stddev(fund_return - index_return)
            ).alias("tracking_error"),
        )
        .filter(col("pair_days") >= min_days)
    )


def build_leaderboard(
    metrics_df: DataFrame, funds_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` funds per category at each month end, by Sharpe ratio and by yield."""
    month_ends_df = metrics_df.withColumn("month_end", is_month_end()).filter(
        "month_end"
    )
    scores_df = checkpoint(
        with_category(month_ends_df, funds_df)
        .select(
            "category",
            trunc("trade_date", "month").alias("month_start"),
            "ticker",
            F.round("sharpe_252d", 8).alias("sharpe"),
            F.round("dividend_yield_12m", 8).alias("yield"),
        )
        .unpivot(
            ["category", "month_start", "ticker"],
            ["sharpe", "yield"],
            "measure",
            "score",
        )
        .filter(col("score").isNotNull())
    )
    # Count separately from ranking so Spark can limit each group to its top N rows before the shuffle.
    group_cols = ["category", "month_start", "measure"]
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("score"), "ticker")
    )
    return (
        scores_df.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(
            scores_df.groupBy(*group_cols).agg(count("*").alias("competitors")),
            group_cols,
        )
        .select(*group_cols, "place", "ticker", "score", "competitors")
    )


def compute_return_quantiles(
    returns_df: DataFrame, funds_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate quantiles of daily total returns per category and year.

    The relative rank error is at most 1/``accuracy``.
    """
    valid_df = returns_df.filter(
        (col("day_no") > 1) & col("daily_return_tri").isNotNull()
    )
    approx_quantiles = percentile_approx(
        "daily_return_tri", list(QUANTILES.values()), accuracy
    )
    return (
        with_category(valid_df, funds_df)
        .groupBy("category", year("trade_date").alias("calendar_year"))
        .agg(
            count("*").alias("return_count"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def compute_holding_period_stats(
    returns_df: DataFrame,
    funds_df: DataFrame,
    horizons: Sequence[int] = HOLDING_PERIOD_DAYS,
) -> DataFrame:
    """Summarize holding-period returns per category and horizon across all possible entry dates."""
    total_return = col("tri_total_return")
    forward_returns = {
        str(horizon): finance.return_between(
            total_return, lead(total_return, horizon).over(fund_date_window())
        )
        for horizon in horizons
    }
    entries_df = checkpoint(
        with_category(returns_df.withColumns(forward_returns), funds_df).select(
            "category", "ticker", *forward_returns
        )
    )
    holdings_df = (
        entries_df.unpivot(
            ["category", "ticker"], list(forward_returns), "horizon_rows", "outcome"
        )
        .filter(col("outcome").isNotNull())
        .withColumn("horizon_rows", col("horizon_rows").cast("int"))
    )
    group_cols = ["category", "horizon_rows"]
    summary_df = checkpoint(
        holdings_df.groupBy(*group_cols).agg(
            count("*").alias("holdings"),
            count_distinct("ticker").alias("fund_count"),
            avg((col("outcome") > _MIN_GAIN).cast("int")).alias("gain_share"),
            avg("outcome").alias("mean_return"),
            F.min("outcome").alias("worst_return"),
            F.max("outcome").alias("best_return"),
        )
    )
    max_group_size = summary_df.agg(F.max("holdings")).first()[0] or 0
    return summary_df.join(
        exact_median(holdings_df, group_cols, "outcome", max_group_size), group_cols
    ).select(
        *group_cols,
        *("holdings", "fund_count", "gain_share", "mean_return"),
        col("median").alias("median_return"),
        *("worst_return", "best_return"),
    )
