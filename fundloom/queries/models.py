"""Model output queries. Models with a holdout set also log their evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fundloom.models import anomalies, categories, clusters, payouts, volatility
from fundloom.queries.common import (
    get_fund_metrics,
    get_detected_splits,
    get_usable_returns,
)
from fundloom.sources.inputs import Inputs, Tables

log = logging.getLogger(__name__)


def classify_fund_category(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict the probability that each fund is a high-dividend fund, including unlabeled funds."""
    inputs = Inputs.of(spark, tables)
    predictions_df = categories.classify_funds(
        get_detected_splits(inputs), inputs.funds
    )
    log.info(
        "category model on the test funds: %s",
        categories.held_out_accuracy(predictions_df),
    )
    return predictions_df


def cluster_funds(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group funds into four clusters by latest risk and yield, and include their labeled categories."""
    inputs = Inputs.of(spark, tables)
    return clusters.cluster_funds(get_fund_metrics(inputs), inputs.funds)


def forecast_volatility(spark: SparkSession, tables: Tables) -> DataFrame:
    """Forecast next month's volatility, and include the trailing-year and realized values."""
    forecasts_df = volatility.forecast_volatility(
        get_usable_returns(Inputs.of(spark, tables))
    )
    log.info(
        "mean absolute errors of volatility: %s",
        volatility.forecast_errors(forecasts_df),
    )
    return forecasts_df


def forecast_next_dividend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Forecast each cash dividend, and include the previous and actual amounts."""
    inputs = Inputs.of(spark, tables)
    forecasts_df = payouts.forecast_next_dividend(inputs.prices, inputs.dividends)
    log.info(
        "root mean square log errors of dividends: %s",
        payouts.evaluate_forecasts(forecasts_df),
    )
    return forecasts_df


def price_anomaly_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute daily anomaly scores and flag likely typos, missed splits and crashes misclassified as splits."""
    return anomalies.score_daily_anomalies(
        get_detected_splits(Inputs.of(spark, tables))
    )
