"""Classification of funds as high-dividend or market-cap from price and dividend features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    log1p,
    median,
    stddev_pop,
    when,
)

from fundloom.functions.finance import TRADING_DAYS_PER_YEAR, annualize
from fundloom.operators.metrics import MAX_PLAUSIBLE_RETURN
from fundloom.operators.skew import with_row_number
from fundloom.session import checkpoint

HIGH_DIVIDEND = "high_dividend"
MARKET_CAP = "market_cap"
TEST_SPLIT_INTERVAL = 5

_FEATURES = ("yearly_yield", "payments_a_year", "volatility")
_REG_PARAM = 0.01


def classify_funds(detected_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Predict the high-dividend probability of each tracked fund with at least a year of closes.

    Of the funds labeled with either category, every fifth by ticker is held out as the ``test``
    subset and the rest train a logistic regression. If the training set lacks either class, all
    funds score 0.5.
    """
    features_df = checkpoint(
        funds_df.select("ticker", "category").join(
            _build_features(detected_df), "ticker"
        )
    )
    is_labeled = col("category").isin(HIGH_DIVIDEND, MARKET_CAP)
    numbered_df = with_row_number(features_df.filter(is_labeled), "ticker", "number")
    subset = when(col("number") % TEST_SPLIT_INTERVAL == 0, "test").otherwise("train")
    split_df = numbered_df.select(
        *features_df.columns, subset.alias("subset")
    ).unionByName(
        features_df.filter(~is_labeled.eqNullSafe(True)).withColumn(
            "subset", lit("unfiled")
        )
    )

    df = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        split_df
    )
    train_df = df.filter("subset = 'train'").withColumn(
        "label", (col("category") == HIGH_DIVIDEND).cast("double")
    )
    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=_REG_PARAM).fit(train_df)
        df = model.transform(df).withColumn(
            "score", F.round(vector_to_array("probability")[1], 8)
        )
    else:
        df = df.withColumn("score", lit(0.5))
    predicted = when(col("score") >= 0.5, HIGH_DIVIDEND).otherwise(MARKET_CAP)
    return df.select(
        "ticker", "category", "subset", "score", predicted.alias("predicted")
    )


def held_out_accuracy(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the size of the test subset and the classification accuracy on it."""
    is_correct = (col("predicted") == col("category")).cast("int")
    test_df = predictions_df.filter("subset = 'test'")
    return (
        test_df.agg(count("*").alias("tested"), avg(is_correct).alias("accuracy"))
        .first()
        .asDict()
    )


def _build_features(detected_df: DataFrame) -> DataFrame:
    """Compute yield, payment frequency and volatility features per fund.

    Yields divide unadjusted cash by the unadjusted close, so splits do not distort them. Taking the
    median limits the effect of bad rows.
    """
    payment_yield = when(
        (col("cash") > 0) & (col("close") > 0),
        col("cash").cast("double") / col("close"),
    )
    payments_per_year = count(payment_yield) * TRADING_DAYS_PER_YEAR / count("*")
    plausible_ratio = when(F.abs(col("ratio") - 1) < MAX_PLAUSIBLE_RETURN, col("ratio"))
    annual_yield = least(
        coalesce(median(payment_yield), lit(0.0)) * payments_per_year, lit(0.2)
    )
    return (
        detected_df.groupBy("ticker")
        .agg(
            count("*").alias("closes"),
            annual_yield.alias("yearly_yield"),
            log1p(payments_per_year).alias("payments_a_year"),
            annualize(stddev_pop(plausible_ratio)).alias("volatility"),
        )
        .filter(col("closes") >= TRADING_DAYS_PER_YEAR)
    )
