"""Tests for dashboard and fact sheet metrics against hand-computed results or reference implementations."""

from datetime import date

import numpy as np
import pytest
from pytest import approx

from fundloom.operators import categories, factsheet, indicators, metrics, quality
from fundloom.operators.splits import adjust_for_splits
from fundloom.schemas import FUNDS, METRICS, PRICES
from tests.builders import (
    make_bars,
    collect_columns,
    day,
    make_dividend,
    make_df,
    collect_sorted,
    make_market_dfs,
    random_closes,
)
from tests.comparison import assert_close

CUMULATIVE_RETURNS_SCHEMA = "ticker string, trade_date date, tri_total_return double"


def make_report_filter(filter_id, tickers, start_date=None, end_date=None):
    return {
        "filter_id": filter_id,
        "tickers": tickers,
        "start_date": start_date,
        "end_date": end_date,
    }


def test_drawdown_episodes_start_at_latest_tied_peak(spark):
    drawdowns_df = metrics.with_drawdowns(
        adjust_for_splits(
            *make_market_dfs(spark, make_bars("A", [100, 100, 90, 95, 90, 100, 99]))
        )
    )
    episodes = collect_sorted(
        factsheet.drawdown_episodes(drawdowns_df),
        "peak_date",
        "trough_date",
        "recovery_date",
        "days_under",
    )
    assert episodes == [(day(1), day(2), day(5), 3), (day(5), day(6), None, 1)]


def test_dividend_recovery_search_is_unbounded(spark):
    prices = make_bars("A", [100, None] + [90] * 300 + [100, 101] + [95] * 100)
    dividend_rows = [
        make_dividend("A", offset, 1) for offset in (0, 1, 50, 304, 900)
    ] + [make_dividend("A", 60, 0)]
    prices, dividends = make_market_dfs(spark, prices, dividend_rows)
    recoveries_df = factsheet.compute_dividend_recovery(
        adjust_for_splits(prices, dividends), dividends
    )
    expected = [(day(1), day(302), 301), (day(50), day(50), 1), (day(304), None, None)]
    assert (
        collect_sorted(recoveries_df, "ex_date", "recovery_date", "trading_days")
        == expected
    )


def test_irr_discounts_cash_flows_to_purchase_price(spark):
    def make_holding_period_bars(ticker, first_close, last_close, holding_days):
        return make_bars(ticker, [first_close]) + make_bars(
            ticker, [last_close], first=holding_days
        )

    prices = (
        make_holding_period_bars("FLAT", 100, 100, 365)
        + make_holding_period_bars("GAIN", 100, 121, 730)
        + make_holding_period_bars("RUIN", 1000, 0.001, 365)
    )
    prices += make_holding_period_bars(
        "SHORT", 100, 110, 364
    ) + make_holding_period_bars("ZERO", 100, 0, 400)
    prices += make_holding_period_bars("PAYS", 100, 55, 800) + make_bars(
        "PAYS", [50], first=100
    )
    dividend_rows = [
        make_dividend("PAYS", 0, 9),
        make_dividend("PAYS", 1, 3, payable_date=day(-5)),
        make_dividend("PAYS", 300, 2),
        make_dividend("PAYS", 400, -1),
        make_dividend("PAYS", 800, 1, payable_date=day(830)),
        make_dividend("PAYS", 801, 9),
    ]
    prices, dividends = make_market_dfs(spark, prices, dividend_rows)
    rows_by_ticker = {
        row.ticker: row
        for row in factsheet.compute_buy_and_hold_irr(
            adjust_for_splits(prices, dividends), dividends
        ).collect()
    }

    dividend_fund = rows_by_ticker.pop("PAYS")
    assert {t: row.irr for t, row in rows_by_ticker.items()} == approx(
        {"FLAT": 0, "GAIN": 0.1, "RUIN": 1e-6 - 1}, abs=1e-12
    )
    cash_flows = {1: 3, 300: 4, 800: 110, 830: 2}
    assert dividend_fund.payments == 3
    assert sum(
        amount / (1 + dividend_fund.irr) ** (offset / 365)
        for offset, amount in cash_flows.items()
    ) == approx(100, abs=1e-10)


@pytest.fixture
def small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_momentum_indicators_match_reference_across_arrow_batches(
    spark, small_arrow_batches
):
    def compute_ema(values, alpha):
        result = list(values[:1])
        for value in values[1:]:
            result.append(alpha * value + (1 - alpha) * result[-1])
        return np.array(result)

    closes_by_ticker = {
        f"F{n:02}": np.round(random_closes(n, num_days), 3)
        for n, num_days in enumerate([1, 2, 15, 37, 200] * 4)
    }
    closes_by_ticker["STILL"] = np.full(20, 5.0)
    prices = [
        bar
        for ticker, closes in closes_by_ticker.items()
        for bar in make_bars(ticker, closes)
    ]
    actual = collect_columns(
        indicators.compute_momentum_indicators(
            adjust_for_splits(*make_market_dfs(spark, prices[::-1]))
        )
    )

    expected = {"ema_12": [], "ema_26": [], "macd": [], "macd_signal": [], "rsi_14": []}
    for closes in closes_by_ticker.values():
        fast_ema = compute_ema(closes, 2 / 13)
        slow_ema = compute_ema(closes, 2 / 27)
        price_changes = np.diff(closes)
        avg_gains, avg_losses = compute_ema(price_changes.clip(0), 1 / 14), compute_ema(
            (-price_changes).clip(0), 1 / 14
        )
        rsi = [
            100 * avg_gains[i] / total if i >= 13 and total else None
            for i, total in enumerate(avg_gains + avg_losses)
        ]
        for column, values in zip(
            expected,
            (
                fast_ema,
                slow_ema,
                fast_ema - slow_ema,
                compute_ema(fast_ema - slow_ema, 0.2),
                [None, *rsi],
            ),
        ):
            expected[column].extend(values)
    for column, values in expected.items():
        assert_close(actual[column], values, rtol=0, atol=1e-9)


def test_return_quantiles_are_within_rank_error_bound(spark):
    prices = [
        bar
        for n in range(20)
        for bar in make_bars(str(n), random_closes(n, 366, spread=0.002 * n))
    ]
    returns_df = metrics.with_returns(
        adjust_for_splits(
            *make_market_dfs(spark, prices + make_bars("ODD", [1, 0, 1, 900]))
        )
    )
    funds_df = make_df(
        spark,
        FUNDS,
        [
            {"ticker": ticker, "category": "c"}
            for ticker in [*map(str, range(20)), "ODD"]
        ],
    )
    sorted_returns = np.array(
        collect_sorted(
            returns_df.filter("day_no > 1 AND daily_return_tri IS NOT NULL"),
            "daily_return_tri",
        )
    )

    (row,) = categories.compute_return_quantiles(returns_df, funds_df).collect()
    assert row.return_count == len(sorted_returns) == 20 * 365 + 2
    for column, quantile in categories.QUANTILES.items():
        ranks = np.flatnonzero(sorted_returns == row[column]) + 1
        assert (
            np.abs(ranks - quantile * len(sorted_returns)).min()
            <= 0.001 * len(sorted_returns) + 1
        )


def test_monthly_sums_are_null_only_if_total_overflows(spark):
    volumes = {"FITS": [2**62, 2**62, -(2**62)], "OVER": [2**62, 2**62, None]}
    prices = [
        make_bars(ticker, [1], offset, volume=volume, amount=volume)[0]
        for ticker in volumes
        for offset, volume in enumerate(volumes[ticker])
    ]
    monthly_df = indicators.aggregate_monthly_bars(make_df(spark, PRICES, prices))
    assert collect_sorted(monthly_df, "ticker", "volume", "average_price") == [
        ("FITS", 2**62, 1),
        ("OVER", None, 1),
    ]


def test_store_health_counts_gaps_in_trading_days(spark):
    prices = [
        bar for offset in range(0, 70, 10) for bar in make_bars("FULL", [1], offset)
    ]
    prices += (
        make_bars("GAPS", [None])
        + make_bars("GAPS", [5], 30, high=4)
        + make_bars("GAPS", [5], 50, low=4)
    )
    funds_df = make_df(spark, FUNDS, [{"ticker": "GAPS"}, {"ticker": "NONE"}])
    health_df = quality.check_store_health(funds_df, make_df(spark, PRICES, prices))
    assert collect_sorted(
        health_df,
        "ticker",
        "tracked",
        "days_behind",
        "missing_days",
        "longest_gap",
        "bad_bars",
    ) == [
        ("FULL", False, 0, 0, 0, 0),
        ("GAPS", True, 1, 3, 2, 2),
        ("NONE", True, None, None, None, 0),
    ]
