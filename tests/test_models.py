"""Model tests on synthetic funds with known ground truth: held-out accuracy, data leakage and edge cases."""

import numpy as np
import pytest
from pytest import approx

from fundloom.models import anomalies, categories, clusters, payouts, volatility
from fundloom.models.categories import HIGH_DIVIDEND, MARKET_CAP
from fundloom.operators.splits import detect_splits
from fundloom.schemas import BAR_KEY, FUNDS
from tests.builders import (
    make_bars,
    day,
    make_dividend,
    make_df,
    collect_sorted,
    make_market_dfs,
    random_closes,
    df_from_tuples,
)

USABLE_RETURNS_SCHEMA = "ticker string, trade_date date, daily_return_tri double"
LATEST_METRICS_SCHEMA = "ticker string, trade_date date, " + ", ".join(
    f"{name} double" for name in clusters.FEATURES
)


@pytest.fixture(scope="module")
def two_kinds(spark):
    """Return split detection output where odd-numbered funds yield about three times as much as even-numbered ones."""
    prices = make_bars("NEW", [1] * 251) + make_bars("ZEROS", [0] * 260)
    dividends = []
    for fund_id in range(32):
        closes = random_closes(fund_id, 260)
        prices += make_bars(f"{fund_id:02}", closes)
        dividends += [
            make_dividend(
                f"{fund_id:02}",
                offset,
                closes[offset] * (0.015 if fund_id % 2 else 0.005),
            )
            for offset in (50, 120, 190)
        ]
    return detect_splits(*make_market_dfs(spark, prices, dividends))


def classify(detected_splits_df, category_by_ticker):
    funds_df = make_df(
        detected_splits_df.sparkSession,
        FUNDS,
        [{"ticker": t, "category": c} for t, c in category_by_ticker.items()],
    )
    return categories.classify_funds(detected_splits_df, funds_df)


def test_classifier_fits_on_training_set_only(two_kinds):
    category_by_ticker = {
        f"{fund_id:02}": HIGH_DIVIDEND if fund_id % 2 else MARKET_CAP
        for fund_id in range(30)
    }
    category_by_ticker |= {
        "30": None,
        "31": "Market_Cap",
        "NEW": MARKET_CAP,
        "ZEROS": None,
    }
    classified_df = classify(two_kinds, category_by_ticker)
    rows = {row.ticker: row for row in classified_df.collect()}

    assert set(rows) == set(category_by_ticker) - {"NEW"}
    assert sorted(t for t in rows if rows[t].subset == "test") == [
        "04",
        "09",
        "14",
        "19",
        "24",
        "29",
    ]
    assert categories.held_out_accuracy(classified_df) == {"tested": 6, "accuracy": 1}
    assert (rows["30"].subset, rows["30"].predicted) == ("unfiled", MARKET_CAP)
    assert (rows["31"].subset, rows["31"].predicted) == ("unfiled", HIGH_DIVIDEND)
    relabeled_df = classify(two_kinds, category_by_ticker | {"04": HIGH_DIVIDEND})
    assert dict(collect_sorted(relabeled_df, "ticker", "score")) == {
        ticker: row.score for ticker, row in rows.items()
    }


def test_single_class_training_set_gives_neutral_scores(two_kinds):
    classified_df = classify(two_kinds, {"00": MARKET_CAP, "01": None})
    assert (
        collect_sorted(classified_df, "score", "predicted")
        == [(0.5, HIGH_DIVIDEND)] * 2
    )


def cluster(spark, points, partitions=1):
    latest_metrics_df = df_from_tuples(
        spark,
        LATEST_METRICS_SCHEMA,
        [(f"{i:03}", day(0), *point) for i, point in enumerate(points)],
    )
    clustered_df = clusters.cluster_funds(
        latest_metrics_df.repartition(partitions), make_df(spark, FUNDS)
    )
    return np.array(collect_sorted(clustered_df, "cluster_no", by=["ticker"]))


def test_clustering_converges_with_low_inertia_and_is_deterministic(spark):
    rng = np.random.default_rng(10)
    points = np.vstack([rng.normal(size=(150, 4)) * [1, 50, 0.01, 0], [[40, 0, 0, 0]]])
    labels = cluster(spark, points.tolist())

    standardized = (points - points.mean(0))[:, :3] / points.std(0)[:3]
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([standardized[labels == label].mean(0) for label in range(4)])
    squared_distances = ((standardized[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).all()
    assert squared_distances.min(1).sum() <= 0.7 * (standardized**2).sum()
    assert (cluster(spark, points.tolist(), partitions=7) == labels).all()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    points = [
        (1.0, 1.0, 0.0, None),
        (1.0, 1.0, 0.0, 0.0),
        (2.0, 1.0, 0.0, 0.0),
        (2.0, None, 0.0, 0.0),
    ]
    assert list(cluster(spark, points)) == [0, 0, 1]
    assert list(cluster(spark, [])) == []


def generate_regime_returns(num_funds, num_days):
    """Generate daily returns whose volatility regime changes every 150 days, plus one fund with all-zero returns."""
    rng = np.random.default_rng(11)
    volatilities = np.repeat(
        rng.uniform(0.003, 0.03, (num_funds, num_days // 150 + 1)), 150, axis=1
    )[:, :num_days]
    return np.vstack([rng.normal(0, volatilities), np.zeros(num_days)])


def build_volatility_forecast(spark, returns, cutoff):
    rows = [
        (str(fund_id), day(offset), float(daily_return))
        for (fund_id, offset), daily_return in np.ndenumerate(returns)
    ]
    return volatility.forecast_volatility(
        df_from_tuples(spark, USABLE_RETURNS_SCHEMA, rows), cutoff
    )


def test_volatility_forecasts_beat_baseline_without_lookahead(spark):
    returns = generate_regime_returns(12, 1100)
    forecasts_df = build_volatility_forecast(spark, returns, day(731))
    errors = volatility.forecast_errors(forecasts_df)
    assert errors["tested"] > 100 and errors["forecast"] < errors["baseline"]

    for row in forecasts_df.collect():
        history = returns[int(row.ticker)] * 252**0.5
        end = (row.origin_date - day(0)).days + 1
        assert day(end).day == 1 or end == len(history)
        assert row.baseline == approx(history[end - 252 : end].std())
        assert row.actual == approx(
            history[end : end + 21].std() if end + 21 <= len(history) else None
        )
        assert 0 <= row.forecast < 5

    returns[:, 800:] *= 2
    before, after = (
        collect_sorted(
            df.filter(df.origin_date < day(800)),
            "forecast",
            by=["ticker", "origin_date"],
        )
        for df in (forecasts_df, build_volatility_forecast(spark, returns, day(731)))
    )
    assert before and after == approx(before, abs=1e-12)


@pytest.mark.parametrize(
    "cutoff", [0, 300], ids=["nothing to fit", "one example per fund"]
)
def test_volatility_forecasts_handle_short_history(spark, cutoff):
    rows = build_volatility_forecast(
        spark, generate_regime_returns(1, 340), day(cutoff)
    ).collect()
    assert rows and all(
        0 <= row.forecast < 5 and (cutoff or row.forecast == row.baseline)
        for row in rows
    )


def test_dividend_forecasts_beat_baseline_without_lookahead(spark):
    rng, prices, dividends = np.random.default_rng(12), [], []
    for ticker in map(str, range(15)):
        closes = random_closes(int(ticker), 800, spread=0.015)
        prices += make_bars(ticker, closes)
        dividends += [
            make_dividend(
                ticker, offset, closes[offset - 14] * rng.normal(0.01, 0.0005)
            )
            for offset in range(40, 800, 50)
        ]
    dividends += [
        make_dividend("UNPRICED", offset, amount)
        for offset, amount in zip(range(700, 800, 10), [1, 0, None, -1, 1, 1, 2])
    ]

    forecasts_df = payouts.forecast_next_dividend(
        *make_market_dfs(spark, prices, dividends), cutoff=day(550)
    )
    errors = payouts.evaluate_forecasts(forecasts_df.filter("ticker != 'UNPRICED'"))
    assert errors["tested"] == 75 and errors["forecast"] < 0.7 * errors["baseline"]
    assert collect_sorted(
        forecasts_df.filter("ticker = 'UNPRICED' AND forecast > 0"),
        "baseline",
        "actual",
    ) == [(1, 2)]

    prices = [
        bar | {"close": 1} if bar["trade_date"] > day(790 - 14) else bar
        for bar in prices
    ]
    dividends = [
        (
            dividend | {"cash_dividend": 50}
            if dividend["ex_date"] == day(790)
            else dividend
        )
        for dividend in dividends
    ]
    perturbed_df = payouts.forecast_next_dividend(
        *make_market_dfs(spark, prices, dividends), cutoff=day(550)
    )
    assert collect_sorted(perturbed_df, "forecast") == approx(
        collect_sorted(forecasts_df, "forecast"), abs=1e-12
    )


@pytest.mark.parametrize("cutoff", [0, 4], ids=["nothing to fit", "one example"])
def test_dividend_forecasts_handle_short_history(spark, cutoff):
    market_dfs = make_market_dfs(
        spark, [], [make_dividend("A", offset, 2) for offset in range(6)]
    )
    assert set(
        collect_sorted(
            payouts.forecast_next_dividend(*market_dfs, cutoff=day(cutoff)), "forecast"
        )
    ) == {2}


def test_injected_anomalies_are_classified_and_score_above_normal_days(spark):
    closes = np.array(random_closes(13, 300))
    closes[40] *= 10
    closes[80:] /= 4
    closes[120:] *= 0.62
    closes[160:] *= 8
    closes[200:] *= 0.85
    closes[240] = 0
    prices = (
        make_bars("A", closes)
        + make_bars("NEW", [10, 10.1])
        + make_bars("STILL", [5] * 50)
    )
    for i, bar in enumerate(prices[:300]):
        bar["volume"] = {20: None, 21: 0, 22: -5, 280: 10**7}.get(
            i, 1000 + i * 37 % 400
        )

    scored_rows = collect_sorted(
        anomalies.score_daily_anomalies(detect_splits(*make_market_dfs(spark, prices))),
        "trade_date",
        "finding",
        "score",
    )
    assert len(scored_rows) == len(prices)
    assert {
        (trade_date - day(0)).days: finding
        for trade_date, finding, _ in scored_rows
        if finding != "normal"
    } == {
        40: "typo",
        41: "typo_rebound",
        80: "split",
        120: "erased_move",
        160: "missed_split",
        200: "unusual_move",
        240: "typo",
        280: "unusual_volume",
    }
    assert all(
        (score < 5) == (finding in ("normal", "split"))
        for _, finding, score in scored_rows
    )


def test_anomaly_recall_and_false_positive_rate_across_many_funds(spark):
    anomaly_cases = [
        *(
            ("split", slice(100, None), ratio)
            for ratio in (1 / 2, 1 / 4, 3, 2 / 3, 2 / 5, 3 / 2)
        ),
        *(("missed_split", slice(100, None), ratio) for ratio in (1 / 20, 10, 4 / 5)),
        *(("erased_move", slice(100, None), ratio) for ratio in (0.57, 0.6, 0.45)),
        *(("typo", slice(100, 101), ratio) for ratio in (10, 0.1)),
        *(("unconfirmed_jump", slice(149, None), ratio) for ratio in (10, 0.1)),
    ] * 12
    rng = np.random.default_rng(14)
    prices = []
    expected = {}
    for fund_id, (finding, day_slice, ratio) in enumerate(anomaly_cases):
        closes = np.array(random_closes(fund_id, 150, spread=rng.uniform(0.004, 0.015)))
        closes[day_slice] *= ratio
        prices += make_bars(str(fund_id), closes)
        expected[str(fund_id), day(day_slice.start)] = finding

    scored_rows = collect_sorted(
        anomalies.score_daily_anomalies(detect_splits(*make_market_dfs(spark, prices))),
        *BAR_KEY,
        "finding",
        "score",
    )
    actual = {
        (ticker, trade_date): (finding, score)
        for ticker, trade_date, finding, score in scored_rows
        if finding != "typo_rebound"
    }
    for finding_type in set(expected.values()):
        findings, scores = zip(
            *(
                actual[key]
                for key, finding in expected.items()
                if finding == finding_type
            )
        )
        assert findings.count(finding_type) >= 0.95 * len(findings), finding_type
        assert (
            np.mean(
                (np.array(scores) >= anomalies.ANOMALY_SCORE_THRESHOLD)
                == (finding_type != "split")
            )
            >= 0.95
        ), finding_type
    assert (
        np.mean(
            [
                finding != "normal"
                for key, (finding, _) in actual.items()
                if key not in expected
            ]
        )
        < 1e-4
    )
