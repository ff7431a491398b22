"""Clustering funds by their latest risk and yield, to set against the categories they are filed under."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit

from fundloom.functions.finance import population_stddev
from fundloom.operators.metrics import get_latest_rows
from fundloom.session import checkpoint

FEATURES = ("vol_252", "sharpe_252d", "mdd", "dividend_yield_12m")

# k-means starts again, up to this often, while a cluster is empty or too much variance is left.
_NUM_RESTARTS = 10
_MAX_UNEXPLAINED_VARIANCE = 0.6


def cluster_funds(
    metrics: DataFrame, funds: DataFrame, clusters: int = 4, partitions: int = 8
) -> DataFrame:
    """Give each fund with a current Sharpe ratio a ``cluster_no``, by k-means on standardized features.

    k-means runs in ``partitions`` tasks; allow one per few million funds. The seeded start depends on that
    number and on the funds alone, so equal settings give equal clusters on any cluster.
    """
    latest = (
        get_latest_rows(metrics)
        .filter(col("sharpe_252d").isNotNull())
        .select("ticker", *FEATURES)
        .fillna(0.0)
    )
    latest = checkpoint(
        latest.repartition(partitions, "ticker").sortWithinPartitions("ticker")
    )
    count, means, deviations = latest.agg(
        F.count("*"),
        array(*map(avg, FEATURES)),
        array(*(population_stddev(col(name)) for name in FEATURES)),
    ).first()
    standardized = (
        (col(name) - mean) / spread if spread else lit(0.0)
        for name, mean, spread in zip(FEATURES, means, deviations)
    )
    points = latest.withColumn("point", array(*standardized))

    distinct = sorted(
        row.point for row in points.select("point").distinct().take(clusters + 1)
    )
    if len(distinct) <= clusters:
        known = lit(distinct).cast("array<array<double>>")
        assigned = points.withColumn(
            "cluster_no", array_position(known, col("point")).cast("int") - 1
        )
    else:
        points = points.withColumn("features", array_to_vector("point"))
        assigned = _fit_best_model(
            points, clusters, variance=count * sum(map(bool, deviations))
        ).transform(points)
    return assigned.join(funds, "ticker", "left").select(
        "ticker", "category", *FEATURES, "cluster_no"
    )


def _fit_best_model(points: DataFrame, clusters: int, variance: float) -> KMeansModel:
    fits = []
    for seed in range(_NUM_RESTARTS):
        model = KMeans(
            k=clusters, seed=seed, initSteps=4, maxIter=200, predictionCol="cluster_no"
        ).fit(points)
        missing = clusters - sum(size > 0 for size in model.summary.clusterSizes)
        fits.append((missing, model.summary.trainingCost, seed, model))
        if (
            not missing
            and model.summary.trainingCost <= _MAX_UNEXPLAINED_VARIANCE * variance
        ):
            break
    return min(fits)[-1]
