"""Ridge regression shared by the dividend and volatility forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum, when

# Train/test split: models are trained on data known before this date and tested from this date on.
DEFAULT_CUTOFF = date(2025, 1, 1)

_RIDGE_PENALTY = 0.01


def fit_ridge(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression.

    The expression is null if the training set is empty.
    """
    if train_df.isEmpty():
        return lit(None).cast("double")
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol=label_col, regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(assembled_df)
    terms = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, feature_cols)
    )
    return sum(terms, lit(model.intercept))


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]`` so that one outlier cannot dominate a fit. Nulls are preserved."""
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(value)
