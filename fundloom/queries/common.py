"""Base DataFrames and helpers shared across queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from fundloom.operators import metrics, splits
from fundloom.schemas import BAR_KEY, METRIC_COLUMNS
from fundloom.sources.inputs import Inputs

# Dry runs use a fixed timestamp so that their output is deterministic.
FIXED_RUN_TIME = datetime(2026, 2, 13, 21, 0)


def get_detected_splits(inputs: Inputs) -> DataFrame:
    return splits.detect_splits(inputs.prices, inputs.dividends)


def get_adjusted_prices(inputs: Inputs) -> DataFrame:
    return splits.adjust_for_splits(inputs.prices, inputs.dividends)


def get_returns(inputs: Inputs) -> DataFrame:
    return metrics.with_returns(get_adjusted_prices(inputs))


def get_usable_returns(inputs: Inputs) -> DataFrame:
    return metrics.filter_valid_returns(get_returns(inputs))


def get_fund_metrics(inputs: Inputs) -> DataFrame:
    return metrics.fund_metrics(inputs.prices, inputs.dividends)


def cast_metrics_to_double(metrics_df: DataFrame) -> DataFrame:
    """Select the key and metric columns, casting the stored decimals to doubles."""
    metric_columns = (name for name in metrics_df.columns if name in METRIC_COLUMNS)
    return metrics_df.selectExpr(
        *BAR_KEY, *(f"CAST({name} AS double)" for name in metric_columns)
    )
