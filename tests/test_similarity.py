"""Tests for correlated peers, lookalike groups and lookalike pairs against the full correlation matrix."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fundloom.operators import similarity
from fundloom.operators.metrics import with_returns
from fundloom.operators.splits import adjust_for_splits
from tests.builders import (
    make_bars,
    closes_from_returns,
    collect_sorted,
    make_market_dfs,
)

TRADING_DAYS = 252


@pytest.fixture(scope="module")
def closes():
    """Return closes for standalone funds of varying beta, exact duplicates, and a chain with weakly correlated ends."""
    rng = np.random.default_rng(9)
    market_factor, second_factor = rng.normal(0, 0.01, (2, TRADING_DAYS))
    returns = {
        f"LONE{n:02}": market_factor * (n / 8 - 1) + rng.normal(0, 0.004, TRADING_DAYS)
        for n in range(24)
    }
    returns |= {f"COPY{n}": market_factor for n in range(8)}
    returns |= {
        f"CHAIN{n * 7 % 10}": np.cos(0.6 + n * 0.16) * market_factor
        + np.sin(0.6 + n * 0.16) * second_factor
        for n in range(10)
    }
    return {
        ticker: np.round(closes_from_returns(returns[ticker], start=1000), 3)
        for ticker in sorted(returns)
    }


@pytest.fixture(scope="module")
def series(spark, closes):
    ineligible_bars = make_bars("STILL", [5] * (TRADING_DAYS + 1)) + make_bars(
        "YOUNG", closes["COPY0"][-200:], first=TRADING_DAYS + 1 - 200
    )
    prices = [
        bar for ticker, history in closes.items() for bar in make_bars(ticker, history)
    ] + ineligible_bars
    return similarity.build_return_vectors(
        with_returns(adjust_for_splits(*make_market_dfs(spark, prices)))
    )


@pytest.fixture(scope="module")
def correlations(closes):
    corr_matrix = np.corrcoef(
        [history[1:] / history[:-1] - 1 for history in closes.values()]
    ).round(8)
    return {
        a: {b: corr_matrix[i, j] for j, b in enumerate(closes) if b != a}
        for i, a in enumerate(closes)
    }


@pytest.mark.parametrize("tile_size, block_size", [(2, 100), (15, 4), (None, 100)])
def test_peers_are_exact_for_any_tiling(series, correlations, tile_size, block_size):
    expected = [
        (ticker, rank, peer, approx(peers[peer], abs=1e-12))
        for ticker, peers in correlations.items()
        for rank, peer in enumerate(
            sorted(peers, key=lambda peer: (-peers[peer], peer))[:5], 1
        )
    ]
    peers_df = similarity.correlated_peers(
        series, tile_size=tile_size, block_size=block_size
    )
    assert (
        collect_sorted(peers_df, "ticker", "place", "peer", "correlation") == expected
    )


@pytest.mark.parametrize("tile_size, block_size", [(3, 100), (15, 4), (None, 100)])
def test_groups_are_exact_for_any_tiling(series, correlations, tile_size, block_size):
    adjacency = {
        a: {b for b, corr in peers.items() if corr >= 0.98}
        for a, peers in correlations.items()
    }
    groups = {ticker: {ticker} for ticker in adjacency}
    for _ in adjacency:
        groups = {
            ticker: group.union(*(adjacency[member] for member in group))
            for ticker, group in groups.items()
        }
    assert len(groups["CHAIN0"]) == 10 and len(adjacency["CHAIN0"]) == 1

    groups_df = similarity.lookalike_groups(
        series, tile_size=tile_size, block_size=block_size
    )
    expected = [
        (ticker, min(group), len(group), len(adjacency[ticker]))
        for ticker, group in groups.items()
    ]
    assert (
        collect_sorted(groups_df, "ticker", "group_ticker", "group_size", "links")
        == expected
    )


@pytest.mark.parametrize("tile_size", [3, 1000])
def test_approx_pairs_have_high_recall_and_no_false_positives(
    series, correlations, tile_size
):
    expected = {
        (a, b): corr
        for a, peers in correlations.items()
        for b, corr in peers.items()
        if a < b and corr >= 0.98
    }
    pairs_df = similarity.approx_lookalike_pairs(series, tile_size=tile_size)
    actual = collect_sorted(pairs_df, "ticker_a", "ticker_b", "correlation")
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert all(corr == approx(expected[a, b], abs=1e-12) for a, b, corr in actual)


def test_returns_no_rows_without_eligible_funds(spark):
    empty_df = similarity.build_return_vectors(
        with_returns(adjust_for_splits(*make_market_dfs(spark, [])))
    )
    for similarity_fn in (
        similarity.correlated_peers,
        similarity.lookalike_groups,
        similarity.approx_lookalike_pairs,
    ):
        assert similarity_fn(empty_df).collect() == []


def test_most_tile_pairs_are_pruned_for_clustered_funds_and_results_stay_exact(
    spark, monkeypatch
):
    rng = np.random.default_rng(10)
    vectors = np.repeat(rng.normal(size=(12, TRADING_DAYS)), 80, axis=0) + rng.normal(
        0, 0.14, (960, TRADING_DAYS)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"ticker": [f"{n:03}" for n in range(960)], "series": list(vectors)})
    )
    similarity_matrix = (vectors @ vectors.T - 2 * np.eye(960)).round(8)

    original_meet = similarity._meet
    compared_fractions = []

    def spy_on_tile_pairs(tile_pairs_df, *args):
        tile_pairs = tile_pairs_df.select("tile", "partner").distinct().collect()
        compared_fractions.append(len(tile_pairs) / (960 / 40) ** 2)
        return original_meet(tile_pairs_df, *args)

    monkeypatch.setattr(similarity, "_meet", spy_on_tile_pairs)
    peers = collect_sorted(
        similarity.correlated_peers(vectors_df, tile_size=40),
        "peer",
        by=["ticker", "place"],
    )
    assert (
        list(map(int, peers))
        == np.argsort(-similarity_matrix, kind="stable")[:, :5].ravel().tolist()
    )
    link_counts = collect_sorted(
        similarity.lookalike_groups(vectors_df, tile_size=40), "links", by=["ticker"]
    )
    assert (
        link_counts == (similarity_matrix >= 0.98).sum(axis=1).tolist()
        and sum(link_counts) > 10_000
    )
    assert (
        len(compared_fractions) == 3
        and compared_fractions[0] + compared_fractions[1] < 0.2
        and compared_fractions[2] < 0.2
    )
