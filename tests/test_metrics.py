"""Tests for split adjustment and daily metrics against hand-computed results."""

from datetime import date

import numpy as np
import pytest
from pytest import approx

from fundloom.operators import metrics, splits
from fundloom.operators.rolling import with_rolling_moments
from tests.builders import (
    FIRST_DAY,
    make_bars,
    collect_columns,
    day,
    make_dividend,
    collect_sorted,
    make_market_dfs,
    random_closes,
    df_from_tuples,
)
from tests.comparison import assert_close, assert_same_rows


def test_split_thresholds_are_inclusive(spark):
    split_closes = (75, 125, 10, 500)
    non_split_closes = (75.001, 124.999, 9.999, 500.001, 0)
    prices = [
        bar
        for close in split_closes + non_split_closes
        for bar in make_bars(str(close), [100, close])
    ] + make_bars("EX", [100, 50])
    adjusted_df = splits.adjust_for_splits(
        *make_market_dfs(spark, prices, [make_dividend("EX", 1, None)])
    ).filter("day_no = 2")
    expected = (
        {str(close): 100 for close in split_closes}
        | {str(close): close for close in non_split_closes}
        | {"EX": 50}
    )
    assert dict(collect_sorted(adjusted_df, "ticker", "adjusted_close")) == expected


def test_review_classifies_each_price_jump(spark):
    closes = {"A": 50, "B": 50, "C": 600, "D": 78, "E": 80}
    prices = [
        bar
        for ticker, close in closes.items()
        for bar in make_bars(ticker, [100, None, close])
    ]
    review_df = splits.review_price_jumps(
        splits.detect_splits(
            *make_market_dfs(spark, prices, [make_dividend("B", 2, 0)])
        )
    )
    assert collect_sorted(review_df, "verdict", by=["ticker"]) == [
        "split",
        "ex_date",
        "out_of_band",
        "below_threshold",
    ]


def test_core_metrics(spark):
    actual = collect_columns(
        metrics.fund_metrics(
            *make_market_dfs(
                spark, make_bars("A", [100, 110, 99, 108.9]), [make_dividend("A", 2, 5)]
            )
        )
    )
    assert actual["daily_return"] == approx([0, 0.1, -0.1, 0.1])
    assert actual["daily_return_tri"] == approx([0, 0.1, -6 / 110, 0.1])
    assert actual["total_return"] == approx([0, 0.1, -0.01, 0.089])
    assert actual["tri_total_return"] == approx([0, 0.1, 0.04, 0.144])
    assert actual["drawdown"] == approx([0, 0, -0.1, -0.01])
    assert actual["mdd"] == approx([-0.1] * 4)
    assert actual["dividend_yield_12m"] == approx([None, None, 5 / 99, 5 / 108.9])
    assert actual["vol_252"] == actual["sharpe_252d"] == [None] * 4


def test_total_return_ignores_zero_close(spark):
    actual = collect_columns(
        metrics.fund_metrics(
            *make_market_dfs(
                spark, make_bars("A", [100, 0, 50, 55]) + make_bars("B", [0, 0])
            )
        )
    )
    assert actual["daily_return"] == approx([0, -1, None, 0.1, 0, None])
    assert actual["total_return"] == approx([0, 0, 0, 0.1, 0, 0])
    assert actual["drawdown"] == approx([0, -1, -0.5, -0.45, None, None])


@pytest.mark.parametrize(
    "scaled, last_return, last_yield", [(False, -3 / 104, 0.01), (True, 0, 0.04)]
)
def test_dividend_scaling_after_split(spark, scaled, last_return, last_yield):
    market_dfs = make_market_dfs(
        spark, make_bars("A", [100, 102, 25.5, 26, 25]), [make_dividend("A", 4, 1)]
    )
    actual = collect_columns(metrics.fund_metrics(*market_dfs, scale_dividends=scaled))
    assert actual["adjusted_close"] == [100, 102, 102, 104, 100]
    assert (actual["daily_return_tri"][-1], actual["dividend_yield_12m"][-1]) == approx(
        (last_return, last_yield)
    )


def test_trailing_sum_keeps_precision_after_large_scaled_dividend_leaves_window(spark):
    dividends = [make_dividend("A", 0, 99_999_999.9999), make_dividend("A", 10, 0.0001)]
    metrics_df = metrics.fund_metrics(
        *make_market_dfs(spark, make_bars("A", [1], first=370), dividends),
        scale_dividends=True,
    )
    assert collect_sorted(metrics_df, "dividend_12m") == [0.0001]


def test_risk_metrics_require_full_window_and_flat_prices_have_zero_volatility(spark):
    actual = collect_columns(
        metrics.fund_metrics(
            *make_market_dfs(spark, make_bars("A", [100] + [110] * 253))
        )
    )
    assert actual["vol_252"][250:] == [None, approx(0.09980139), approx(0.09980139), 0]
    assert actual["sharpe_252d"][250:] == [
        None,
        approx(1.00199005),
        approx(1.00199005),
        None,
    ]


def test_trailing_dividends_include_window_bounds_and_dates_without_prices(spark):
    ex_date_offset = (date(2023, 3, 1) - FIRST_DAY).days
    prices = [
        bar
        for offset in (-1, 1, 365, 366, 400)
        for bar in make_bars("A", [10], first=ex_date_offset + offset)
    ]
    dividends = [
        make_dividend("A", ex_date_offset, 1),
        make_dividend("A", ex_date_offset + 10, None),
        make_dividend("A", ex_date_offset + 390, 0),
    ]
    actual = collect_columns(
        metrics.fund_metrics(*make_market_dfs(spark, prices, dividends))
    )
    assert actual["dividend_12m"] == [None, 1, 1, None, 0]
    assert actual["tri_total_return"] == [0] * 5


@pytest.mark.parametrize("rows", [1, 7])
def test_rolling_moments_match_numpy_after_outlier(spark, rows):
    values = list(np.random.default_rng(3).normal(0, 1e-6, 60))
    values[5], values[20:30], values[40:50] = 1e9, [None] * 10, [0.1] * 10
    records = [("A", day(i), i + 1, value) for i, value in enumerate(values)]
    input_df = df_from_tuples(
        spark, "ticker string, trade_date date, day_no int, value double", records
    )
    actual = collect_columns(
        with_rolling_moments(input_df, "value", rows, "mean", "deviation")
    )

    windows = [
        [v for v in values[max(0, end - rows) : end] if v is not None]
        for end in range(1, len(values) + 1)
    ]
    assert_close(
        actual["mean"],
        [np.mean(window) if window else None for window in windows],
        rtol=1e-9,
        atol=1e-18,
    )
    assert_close(
        actual["deviation"],
        [np.std(window) if window else None for window in windows],
        rtol=1e-9,
        atol=1e-16,
    )
    assert actual["deviation"][46:50] == [0] * 4


def test_metric_window_inputs_have_no_high_precision_decimals(spark, monkeypatch):
    input_fields = []
    original_with_returns = metrics.with_returns
    monkeypatch.setattr(
        metrics,
        "with_returns",
        lambda df: input_fields.extend(df.schema) or original_with_returns(df),
    )
    actual = collect_columns(
        metrics.fund_metrics(
            *make_market_dfs(
                spark, make_bars("A", [100, 99]), [make_dividend("A", 1, 1.2345)]
            )
        )
    )
    assert actual["dividend_12m"] == [None, 1.2345]
    assert actual["daily_return_tri"] == [0, (99 + 1.2345) / 100 - 1]
    assert max(getattr(field.dataType, "precision", 0) for field in input_fields) <= 18


def test_metric_invariants_hold_for_positive_prices(spark):
    prices = [
        bar
        for seed in range(20)
        for bar in make_bars(str(seed), random_closes(seed, 60, spread=0.008 * seed))
    ]
    metrics_df = metrics.fund_metrics(*make_market_dfs(spark, prices))
    invariants = """
        mdd <= drawdown AND drawdown <= 0 AND tri_total_return = total_return
        AND abs(total_return - (adjusted_close / 100 - 1)) < 1e-12
    """
    assert metrics_df.filter(invariants).count() == len(prices)


def test_fund_metrics_are_independent_of_row_order_and_other_funds(spark):
    prices = make_bars("A", random_closes(1, 300))
    dividends = [make_dividend("A", 100, 1.5)]
    multi_fund_dfs = make_market_dfs(
        spark,
        make_bars("a", random_closes(2, 280)) + prices[::-1],
        [make_dividend("B", 100, 9), *dividends],
    )
    metrics_df = metrics.fund_metrics(*(df.repartition(5) for df in multi_fund_dfs))
    assert_same_rows(
        metrics_df.filter("ticker = 'A'"),
        metrics.fund_metrics(*make_market_dfs(spark, prices, dividends)),
        tolerance=0,
    )


def test_latest_rows_keep_ties_and_inactive_funds(spark):
    prices_df, _ = make_market_dfs(
        spark, make_bars("A", [1, 2, 3]) * 2 + make_bars("B", [7])
    )
    assert collect_sorted(metrics.get_latest_rows(prices_df), "ticker", "close") == [
        ("A", 3),
        ("A", 3),
        ("B", 7),
    ]
