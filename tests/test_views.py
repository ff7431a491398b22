"""Tests that views reflect changes to their source tables and can be restored in a new session."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from fundloom.functions.numbers import to_stored_decimal, to_stored_double
from fundloom.operators.metrics import fund_metrics
from fundloom.plans import metrics, workflows
from fundloom.plans.metrics_view import METRICS_VIEW, build_metrics_query
from fundloom.plans.upserts import upsert_into
from fundloom.schemas import AMOUNT_PER_UNIT_TYPE, BAR_KEY, DIVIDENDS, PRICES, RATE_TYPE
from fundloom.sources.inputs import Inputs
from fundloom.sources.lake import Lake
from tests.builders import (
    NOW,
    make_bars,
    make_dividend,
    make_df,
    collect_sorted,
    make_market_dfs,
    random_closes,
    df_from_tuples,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("threshold, scale_dividends", [(0.25, False), (0.2, True)])
def test_metrics_view_matches_metrics_job(
    spark, data_dir, capsys, threshold, scale_dividends
):
    inputs = Inputs(spark, data_dir / "sf0.01")
    view_df = spark.sql(
        build_metrics_query(inputs.working_lake().store, threshold, scale_dividends)
    )
    view_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_same_rows(
        view_df,
        fund_metrics(inputs.prices, inputs.dividends, threshold, scale_dividends),
    )


def test_metrics_view_avoids_sliding_window_frames_and_stays_exact_after_outliers(
    spark, lake, capsys
):
    closes = [
        *random_closes(1, 100),
        0.001,
        9e8,
        0,
        0,
        None,
        *random_closes(2, 420),
        *[100] * 300,
    ]
    dividend_rows = [
        make_dividend("A", offset, cash)
        for offset, cash in [(-366, 3), (-365, 2), (104, 1), (120, None), (500, 0)]
    ]
    prices_df, dividends_df = make_market_dfs(
        spark,
        make_bars("A", closes) + make_bars("B", [100, 50], 365),
        [*dividend_rows, make_dividend("B", 0, 1)],
    )
    lake.store.table(PRICES).replace(prices_df)
    lake.store.table(DIVIDENDS).replace(dividends_df)
    view_df = spark.sql(build_metrics_query(lake.store, 0.25, False))
    assert_same_rows(view_df, fund_metrics(prices_df, dividends_df))
    view_df.explain()
    assert not re.search(r"Frame, -\d+, currentrow", capsys.readouterr().out)


@pytest.mark.parametrize("kind", [RATE_TYPE, AMOUNT_PER_UNIT_TYPE])
def test_double_rounding_matches_stored_decimal_rounding(spark, kind):
    magnitudes = [
        0.0,
        1e-12,
        5e-9,
        5e-7,
        0.123456785,
        1.0000005,
        99999999.9,
        1e8,
        1e10,
        float("inf"),
        float("nan"),
    ]
    values = [
        None,
        *(
            sign * magnitude
            for magnitude in magnitudes + random_closes(1, 200)
            for sign in (1, -1)
        ),
    ]
    rounded_df = df_from_tuples(
        spark, "value double", [(value,) for value in values]
    ).select(
        to_stored_double("value", kind), to_stored_decimal("value", kind).cast("double")
    )
    actual, expected = zip(*rounded_df.collect())
    assert repr(actual) == repr(expected)


def test_views_reflect_upserts_and_are_restored_without_writing(spark, lake):
    lake.store.table(PRICES).replace(make_df(spark, PRICES, make_bars("A", [100, 50])))
    metrics.materialize_metrics(lake.store, NOW)
    workflows.run_warehouse_refresh(lake)
    upsert_into(
        lake.store.table(PRICES),
        make_df(
            spark, PRICES, make_bars("A", [None, 90], first=1) + make_bars("NEW", [5])
        ),
    )
    upsert_into(
        lake.store.table(DIVIDENDS),
        make_df(spark, DIVIDENDS, [make_dividend("A", 2, 10)]),
    )
    expected = [("A", 100, 0), ("A", 90, 0), ("NEW", 5, 0)]
    columns = ("ticker", "adjusted_close", "tri_total_return")
    assert (
        collect_sorted(lake.store.view(METRICS_VIEW), *columns, by=BAR_KEY) == expected
    )

    root = Path(urlparse(lake.root).path)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()
    }
    reopened_lake = Lake(spark.newSession(), lake.root, f"{lake.name}_again")
    assert not reopened_lake.spark.catalog.databaseExists(reopened_lake.store.database)
    reopened_lake.restore_views()

    assert (
        collect_sorted(reopened_lake.store.view(METRICS_VIEW), *columns, by=BAR_KEY)
        == expected
    )
    for view_name in ("prices", "dividends", "metrics", "metrics_latest"):
        assert_same_rows(
            reopened_lake.analytics.view(view_name), lake.analytics.view(view_name)
        )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()
    }
