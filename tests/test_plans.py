"""Scalability checks on physical query plans, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from fundloom.queries.catalog import all_queries
from fundloom.schemas import PRICE_FEED
from fundloom.sources.inputs import Inputs


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query_name, condition="true"):
        all_queries()[query_name](spark, str(data_dir / "sf0.001")).filter(
            condition
        ).explain()
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain_query
    for key in conf_overrides:
        spark.conf.unset(key)


def extract_plan_operators(plan):
    return re.findall(r"^[ :+-]+(\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "fund_metrics",
        "metrics_latest",
        "moving_average_bands",
        "momentum_indicators",
        "drawdown_episodes",
        "trailing_returns",
        "unmatched_dividends",
        "price_anomaly_scores",
    ],
)
def test_per_fund_queries_use_one_shuffle_and_no_joins(plan_of, name):
    plan = plan_of(name)
    assert extract_plan_operators(plan).count("Exchange") == 1
    assert not re.search("Join|SinglePartition|BatchEvalPython", plan)


def test_metrics_prune_columns_and_push_down_ticker_filter_to_both_scans(plan_of):
    plan = plan_of("fund_metrics", "ticker = 'X'")
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close:decimal(12,3)>" in plan
    )
    assert plan.count("EqualTo(ticker,X)") == 2


@pytest.mark.parametrize(
    "name",
    ["clean_prices", "clean_dividends", "latest_quote_scan", "empty_month_cutoff"],
)
def test_response_body_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count('{"bodies":[') == 1
    assert "Python" not in plan


@pytest.mark.parametrize("spread", [True, False])
def test_landing_repartition_depends_on_setting_not_file_size(
    spark, tmp_path, capsys, spread
):
    for size_bytes in (1, 1 << 30):
        (tmp_path / str(size_bytes)).mkdir()
        # Query planning only reads the file size, so the file does not need valid content.
        with open(
            tmp_path / str(size_bytes) / "price_landing.parquet", "wb"
        ) as landing_file:
            landing_file.truncate(size_bytes)
        Inputs(spark, tmp_path / str(size_bytes), spread_landings=spread).landing(
            PRICE_FEED
        ).explain()
        assert (
            extract_plan_operators(capsys.readouterr().out).count("Exchange") == spread
        )
