"""Tests of reports against hand-calculated results, covering nulls, ties and boundary values."""

from datetime import date
from math import sqrt

from pytest import approx

from fundloom import schemas
from fundloom.operators import (
    categories,
    deliveries,
    factsheet,
    feeds,
    indicators,
    metrics,
    splits,
)
from fundloom.operators.dividends import sum_daily_dividends
from fundloom.operators.raw_layer import reconcile_dividends
from fundloom.plans import warehouse
from fundloom.queries import loads
from fundloom.schemas import BAR_KEY, DIVIDENDS, FUNDS, METRICS, PRICES
from tests.builders import (
    NOW,
    make_bar_cells,
    make_bars,
    collect_columns,
    day,
    make_dividend,
    make_df,
    write_input_file,
    collect_sorted,
    make_market_dfs,
    make_response,
    df_from_tuples,
)
from tests.builders import make_dividend_cells as payment

TICKER_DATE_SCHEMA_PREFIX = "ticker string, trade_date date, "


def funds(spark, **category_by_ticker):
    return make_df(
        spark,
        FUNDS,
        [
            {"ticker": ticker, "category": category}
            for ticker, category in category_by_ticker.items()
        ],
    )


def collect_rows_excluding_columns(df, *excluded_columns):
    return collect_sorted(
        df, *(name for name in df.columns if name not in excluded_columns)
    )


def approx_rows(*rows):
    return [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def test_category_index_excludes_first_days_nulls_and_returns_at_threshold(spark):
    returns_by_ticker = {
        "A": [0.1, 0.1, 0.25, None, -0.2],
        "B": [0.1, 0.0, -0.249999996, None, 0.249999994],
        "UNFILED": [0.1] * 5,
    }
    rows = [
        (ticker, day(offset), offset + 1, daily_return)
        for ticker in returns_by_ticker
        for offset, daily_return in enumerate(returns_by_ticker[ticker])
    ]
    valid_returns_df = metrics.filter_valid_returns(
        df_from_tuples(
            spark,
            TICKER_DATE_SCHEMA_PREFIX + "day_no int, daily_return_tri double",
            rows,
        )
    )
    index_df = categories.compute_category_index(
        valid_returns_df, funds(spark, A="x", B="x", UNFILED=None)
    )
    assert collect_rows_excluding_columns(index_df) == approx_rows(
        ("x", day(1), 2, 0.05, 105.0), ("x", day(4), 2, 0.024999997, 105 * 1.024999997)
    )


def test_beta_requires_sixty_days_and_is_null_for_constant_index(spark):
    index_returns = [0.02, 0.0] * 30
    returns_by_ticker = {
        "INDEX": index_returns,
        "FLAT": [0.001] * 60,
        "TWICE": [2 * daily_return + 0.001 for daily_return in index_returns],
        "YOUNG": index_returns[1:],
    }
    rows = [
        (ticker, day(offset), daily_return)
        for ticker in returns_by_ticker
        for offset, daily_return in enumerate(returns_by_ticker[ticker])
    ]
    valid_returns_df = df_from_tuples(
        spark, TICKER_DATE_SCHEMA_PREFIX + "daily_return_tri double", rows
    )
    beta_df = categories.compute_category_beta(
        valid_returns_df, funds(spark, INDEX="x", FLAT="y")
    )
    assert collect_rows_excluding_columns(
        beta_df.filter("ticker != 'INDEX'")
    ) == approx_rows(
        ("FLAT", "x", 60, 0.0, 0.252, None, 0.01 * sqrt(252)),
        ("FLAT", "y", 60, None, None, None, 0.0),
        ("TWICE", "x", 60, 2.0, 0.252, 1.0, 0.01 * sqrt(252)),
        ("TWICE", "y", 60, None, None, None, 0.02 * sqrt(252)),
    )


def test_leaderboard_uses_month_end_values_and_breaks_rounded_ties_by_ticker(spark):
    scores = {
        "a": 2.000000004,
        "B": 2.0,
        "C": 3.0,
        "D": 1.0,
        "E": -1.0,
        "F": -2.0,
        "NULL": None,
        "UNFILED": 9.0,
    }
    rows = [(ticker, day(0), 50.0, 0.5) for ticker in scores]
    rows += [(ticker, day(9), score, None) for ticker, score in scores.items()]
    metrics_df = df_from_tuples(
        spark,
        TICKER_DATE_SCHEMA_PREFIX + "sharpe_252d double, dividend_yield_12m double",
        [*rows, ("F", day(31), None, 0.0)],
    )
    leaderboard_df = categories.build_leaderboard(
        metrics_df, funds(spark, **dict.fromkeys(scores, "x") | {"UNFILED": None})
    )
    leaders = enumerate([("C", 3), ("B", 2), ("a", 2), ("D", 1), ("E", -1)], 1)
    expected = [(day(0), "sharpe", rank, *leader, 6) for rank, leader in leaders] + [
        (day(31), "yield", 1, "F", 0, 1)
    ]
    assert collect_rows_excluding_columns(leaderboard_df, "category") == expected


def test_holding_periods_overlap_and_zero_return_is_not_a_gain(spark):
    levels = {"A": [1, 2, 2, 1], "B": [1, 1.5], "ONE_DAY": [1], "UNFILED": [1, 9, 9]}
    rows = [
        (ticker, day(7 * week), level - 1.0)
        for ticker in levels
        for week, level in enumerate(levels[ticker])
    ]
    returns_df = df_from_tuples(
        spark, TICKER_DATE_SCHEMA_PREFIX + "tri_total_return double", rows
    )
    stats_df = categories.compute_holding_period_stats(
        returns_df, funds(spark, A="x", B="x", ONE_DAY="x"), horizons=[1, 3, 4]
    )
    assert collect_rows_excluding_columns(stats_df) == [
        ("x", 1, 4, 2, 0.5, 0.25, 0.25, -0.5, 1),
        ("x", 3, 1, 1, 0, 0, 0, 0, 0),
    ]


def test_trailing_returns_start_on_or_before_end_of_short_month(spark):
    levels = {date(2023, 9, 30): 1, date(2023, 10, 1): 2, date(2024, 2, 29): 4}
    levels |= {date(2024, 3, 1): 5, date(2024, 3, 31): 8}
    rows = [
        ("A", trade_date, level - 1.0, level**2 - 1.0)
        for trade_date, level in levels.items()
    ] + [("NEW", day(0), 0.0, 0.0)]
    trailing_df = factsheet.trailing_returns(
        df_from_tuples(
            spark,
            TICKER_DATE_SCHEMA_PREFIX + "total_return double, tri_total_return double",
            rows,
        )
    )
    assert collect_rows_excluding_columns(trailing_df, "last_date") == [
        ("A", 1, date(2024, 2, 29), 1, 3),
        ("A", 3, date(2023, 10, 1), 3, 15),
        ("A", 6, date(2023, 9, 30), 7, 63),
    ]


def test_calendar_year_returns_skip_total_losses_and_count_only_positive_dividends(
    spark,
):
    daily_returns = [
        (0, 0.1, 0.2),
        (1, -1.0, -1.0),
        (2, None, None),
        (365, 0.1, 0.5),
        (366, None, -1.0),
        (731, 0.0, 0.0),
    ]
    rows = [("A", day(offset), *returns) for offset, *returns in daily_returns]
    returns_df = df_from_tuples(
        spark,
        TICKER_DATE_SCHEMA_PREFIX + "daily_return double, daily_return_tri double",
        rows,
    )
    dividend_rows = [
        make_dividend("A", offset, cash)
        for offset, cash in [(5, 1), (6, 0), (7, -4), (8, None), (365, 1), (366, 3)]
    ]
    yearly_df = factsheet.compute_calendar_year_returns(
        returns_df, make_df(spark, DIVIDENDS, dividend_rows)
    )
    assert collect_rows_excluding_columns(yearly_df, "ticker") == approx_rows(
        (2024, 4, 0.21, 0.8, 2, 2, None),
        (2025, 1, 0.0, 0.0, 1, 3, 0.5),
        (2026, 1, 0.0, 0.0, 0, 0, -1.0),
    )


def test_bollinger_bands_require_full_windows_and_detect_crossovers_from_flat_trend(
    spark,
):
    closes = [100] * 60 + [120, 100, 80, 70]
    bands = collect_columns(
        indicators.moving_average_bands(
            splits.adjust_for_splits(*make_market_dfs(spark, make_bars("A", closes)))
        )
    )
    assert (
        bands["sma_20"][18:20]
        == bands["upper_band"][18:20]
        == bands["sma_60"][58:60]
        == [None, 100]
    )
    assert (bands["lower_band"][60], bands["upper_band"][60]) == approx(
        (101 - 2 * sqrt(19), 101 + 2 * sqrt(19))
    )
    assert bands["trend"][58:] == [None, 0, 1, 1, 0, -1]
    assert bands["crossing"] == [None] * 60 + ["up", None, None, "down"]


def test_reconciliation_ignores_timestamps_and_distinguishes_null_from_empty_string(
    spark,
):
    stored_rows = [
        make_dividend(ticker, 0, 2)
        for ticker in ("EQUAL", "MISSING", "NAMED", "OUTDATED", "TWICE")
    ]
    raw_rows = [
        make_dividend("EQUAL", 0, 2, updated_at=NOW),
        make_dividend("EXTRA", 0, None),
        make_dividend("NAMED", 0, 2, short_name=""),
    ]
    raw_rows += [
        make_dividend("OUTDATED", 0, 1),
        make_dividend("OUTDATED", 0, 2),
        *[make_dividend("TWICE", 0, 2)] * 2,
    ]
    report_df = reconcile_dividends(
        make_df(spark, DIVIDENDS, stored_rows), make_df(spark, DIVIDENDS, raw_rows)
    )
    assert collect_rows_excluding_columns(report_df, "ex_date") == [
        ("EQUAL", 1, 1, "equal", 0),
        ("EXTRA", 1, 0, "extra", 0),
        ("MISSING", 0, 0, "missing", -2),
        ("NAMED", 1, 0, "different", 0),
        ("OUTDATED", 2, 1, "different", 1),
        ("TWICE", 2, 2, "repeated", 2),
    ]


def test_quote_mismatches_compare_only_latest_quote_and_history_records(spark):
    def make_landing_df(spec, closes):
        return make_df(
            spark,
            spec,
            [
                make_response(seq, ticker, [make_bar_cells("113/01/02", close)])
                for seq, (ticker, close) in enumerate(closes)
            ],
        )

    quotes_df = make_landing_df(
        schemas.QUOTE_LANDING,
        [("SAME", "9"), ("same", "10"), ("OFF", "11"), ("ZERO", "1"), ("NEW", "5")],
    )
    history_closes = [
        ("OFF", "11"),
        ("OFF", "10"),
        ("SAME", "10.0"),
        ("ZERO", "0"),
        ("OLD", "1"),
    ]
    history_df = make_landing_df(schemas.PRICE_LANDING, history_closes)
    mismatches_df = deliveries.find_quote_mismatches(
        feeds.parse_quotes(quotes_df), feeds.parse_prices(history_df)
    )
    expected = approx_rows(
        ("NEW", "unconfirmed", None),
        ("OFF", "different", 0.1),
        ("ZERO", "different", None),
    )
    assert collect_sorted(mismatches_df, "ticker", "status", "difference") == expected


def test_seed_adjusted_close_fills_only_nulls(spark):
    prices_df = make_df(
        spark,
        PRICES,
        make_bars("A", [1.5, None]) + make_bars("B", [2, None], adjusted_close=0),
    )
    assert collect_sorted(
        splits.seed_adjusted_close(prices_df), "adjusted_close", by=BAR_KEY
    ) == [1.5, None, 0, 0]


def test_dividends_with_duplicate_keys_are_summed(spark):
    dividend_rows = [make_dividend("A", 0, cash) for cash in (1, 1, 3, -0.5, None)] + [
        make_dividend("A", 1, None),
        make_dividend("a", 0, 7),
    ]
    totals_df = sum_daily_dividends(make_df(spark, DIVIDENDS, dividend_rows))
    assert collect_rows_excluding_columns(totals_df) == [
        ("A", day(0), 5, 4.5),
        ("A", day(1), 1, None),
        ("a", day(0), 1, 7),
    ]


def test_unscaled_dividends_understate_return_only_after_split(spark):
    price_rows = make_bars("A", [100, 102, 25.5, 26, 25]) + make_bars(
        "WHOLE", [100, 99]
    )
    comparison_df = metrics.compare_dividend_scaling(
        *make_market_dfs(
            spark, price_rows, [make_dividend("A", 4, 1), make_dividend("WHOLE", 1, 1)]
        )
    )
    assert collect_sorted(comparison_df, "tri_gap", by=BAR_KEY) == approx(
        [0, 0, 0, 0, 0.03, 0, 0]
    )
    assert (
        collect_rows_excluding_columns(comparison_df)[4]
        == approx_rows(("A", day(4), 0.0, 0.04, 0.04, 0.03))[0]
    )


def test_backfill_reports_each_row_as_inserted_changed_or_kept(spark, tmp_path):
    feed_values = {
        "volume": 1000,
        "amount": 10_000,
        "open": 10,
        "high": 10.5,
        "low": 9.5,
        "trades": 7,
    }
    write_input_file(tmp_path, FUNDS, [{"ticker": "A"}])
    write_input_file(tmp_path, PRICES, make_bars("A", [10, 10, 10], **feed_values))
    history_rows = [
        make_bar_cells("113/01/02"),
        make_bar_cells("113/01/03", volume="--"),
        make_bar_cells("113/01/04"),
    ]
    write_input_file(
        tmp_path, schemas.PRICE_LANDING, [make_response(1, "A", history_rows)]
    )
    write_input_file(tmp_path, DIVIDENDS, [make_dividend("A", 0, 1)])
    write_input_file(
        tmp_path,
        schemas.DIVIDEND_LANDING,
        [make_response(1, "A", [payment("113/01/01", "1")])],
    )
    outcomes = collect_sorted(
        loads.ingest_history(spark, str(tmp_path)),
        "outcome",
        by=["table_name", "row_date"],
    )
    assert outcomes == ["changed", "kept", "kept", "changed", "inserted"]


def test_control_report_counts_by_month_and_ignores_nulls_in_sums(spark, lake):
    lake.raw.table(PRICES).replace(
        make_df(
            spark,
            PRICES,
            make_bars("A", [1, None, 4], first=29) + make_bars("a", [2], first=3),
        )
    )
    lake.raw.table(DIVIDENDS).replace(
        make_df(spark, DIVIDENDS, [make_dividend("A", 5, None)] * 2)
    )
    lake.raw.table(METRICS).replace(
        make_df(spark, METRICS, make_bars("A", [1], adjusted_close=8))
    )
    assert collect_rows_excluding_columns(warehouse.build_control_report(lake.raw)) == [
        ("dividends", day(0), 2, 1, day(5), day(5), None),
        ("metrics", day(0), 1, 1, day(0), day(0), 8),
        ("prices", day(0), 3, 2, day(3), day(30), 3),
        ("prices", day(31), 1, 1, day(31), day(31), 4),
    ]
