"""Tests for backtests against a day-by-day reference calculation, and for jobs that use units outstanding."""

import random
import re

import numpy as np
import pytest
from pytest import approx

from fundloom.operators import units
from fundloom.operators.metrics import with_returns
from fundloom.operators.splits import (
    adjust_for_splits,
    detect_splits,
    review_price_jumps,
)
from fundloom.schemas import FUND_UNITS, FUNDS, PRICES
from tests.builders import (
    make_bars,
    day,
    make_df,
    collect_sorted,
    make_market_dfs,
    df_from_tuples,
)


def make_unit_reports(spark, rows):
    return df_from_tuples(
        spark,
        FUND_UNITS.ddl,
        [
            (ticker, day(day_offset), unit_count)
            for ticker, day_offset, unit_count in rows
        ],
    )


def test_fund_size_uses_latest_date_with_price_and_units_within_lookback(spark):
    prices = (
        make_bars("A", [2, 3, 0, 4, 5], first=27)
        + make_bars("EDGE", [7])
        + make_bars("STALE", [7], first=-1)
    )
    unit_reports = [
        ("A", 27, 10),
        ("A", 28, 2**62),
        ("A", 29, 10),
        ("A", 30, 0),
        ("A", 31, 10),
    ]
    unit_reports += [("EDGE", 0, 1), ("STALE", -1, 1)]
    sizes_df = units.compute_fund_sizes(
        make_df(spark, PRICES, prices),
        make_unit_reports(spark, unit_reports),
        as_of=day(30),
    )
    assert sorted(map(tuple, sizes_df.collect())) == [
        ("A", day(28), 3 * 2**62),
        ("EDGE", day(0), 7),
    ]


def test_selects_only_largest_of_similar_funds_per_category(spark):
    rows = [
        ("A", "x", 5, "A"),
        ("B", "x", 9, "A"),
        ("C", "x", 9, "A"),
        ("D", "y", 1, "A"),
        ("E", "x", 2, None),
    ]
    rows += [("F", "x", 2, None), ("G", None, 99, "A")]
    input_df = df_from_tuples(
        spark,
        "ticker string, category string, fund_size decimal(33,3), group_ticker string",
        rows,
    )
    funds_df = make_df(
        spark,
        FUNDS,
        [{"ticker": ticker, "category": category} for ticker, category, *_ in rows],
    )
    sizes_df = input_df.selectExpr("ticker", "current_date() AS size_date", "fund_size")
    selected_df = units.select_largest_distinct_funds(
        funds_df,
        sizes_df,
        input_df.select("ticker", "group_ticker").dropna(),
        per_category=2,
    )
    expected = [("x", 1, "B", 2), ("x", 2, "E", 0), ("y", 1, "D", 0)]
    assert (
        collect_sorted(selected_df, "category", "place", "ticker", "lookalikes_dropped")
        == expected
    )


def test_units_outstanding_distinguish_splits_from_crashes(spark):
    cases = {
        "CRASH": (50, 1_030_000, "no_split", "erased_move"),
        "DIP": (78, 1_000_000, "no_split", "confirmed"),
        "INFLOW": (50, 1_400_000, "unclear", "unverified"),
        "REVERSE": (1000, 100_000, "split", "missed_split"),
        "SILENT": (50, None, "no_report", "unverified"),
        "SPLIT": (50, 2_020_000, "split", "confirmed"),
        "THOUSANDS": (50, 2_000, "split", "confirmed"),
        "ZERO": (0, 1_000_000, "no_split", "confirmed"),
    }
    prices = [
        bar
        for ticker, (close, *_) in cases.items()
        for bar in make_bars(ticker, [100, close])
    ]
    unit_reports = [(ticker, 4, case[1]) for ticker, case in cases.items()]
    unit_reports += [
        row for ticker in cases for row in [(ticker, -3, 10**6), (ticker, 40, 7)]
    ]
    verified_df = units.verify_jumps(
        review_price_jumps(detect_splits(*make_market_dfs(spark, prices))),
        make_unit_reports(spark, unit_reports),
    )
    assert collect_sorted(verified_df, "ticker", "evidence", "finding") == [
        (ticker, *case[2:]) for ticker, case in cases.items()
    ]
