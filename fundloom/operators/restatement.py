"""Preview the impact of pending price corrections on the published history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, when

from fundloom.operators.keyed import full_outer_join_versions
from fundloom.operators.metrics import with_drawdowns, with_returns
from fundloom.operators.splits import adjust_for_splits
from fundloom.schemas import BAR_KEY
from fundloom.session import checkpoint

# Adjusted closes have 6 decimal places, and two of them may differ by this much through rounding alone.
_ROUNDING_TOLERANCE = 0.0000025


def compute_restatement_impact(
    prices: DataFrame, pending: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Return before and after metrics for each fund that would have a bar added or a close changed.

    ``pending`` has one row per bar. Only the affected funds are recomputed. ``restated_rows``
    counts the days whose adjusted close changes.
    """
    joined = full_outer_join_versions(
        prices.select(*BAR_KEY, "close"), pending.select(*BAR_KEY, "close"), BAR_KEY
    ).select(
        *BAR_KEY,
        col("old").isNull().alias("is_added"),
        col("old.close").alias("close_before"),
        coalesce("new", "old")["close"].alias("close_after"),
    )
    is_changed = col("is_added") | ~col("close_before").eqNullSafe(col("close_after"))
    bars = checkpoint(
        joined.withColumn(
            "touched", F.max(is_changed).over(Window.partitionBy("ticker"))
        ).filter("touched")
    )
    changes = (
        bars.filter(is_changed)
        .groupBy("ticker")
        .agg(
            count_if("is_added").alias("rows_added"),
            count_if(~col("is_added")).alias("closes_changed"),
            F.min("trade_date").alias("first_changed"),
        )
    )

    def compute_history(close_column: str) -> DataFrame:
        adjusted = adjust_for_splits(
            bars.select(*BAR_KEY, col(close_column).alias("close")), dividends
        )
        return with_drawdowns(with_returns(adjusted)).select(
            *BAR_KEY, "adjusted_close", "tri_total_return", "mdd"
        )

    def get_latest_value(side: str, name: str) -> Column:
        return max_by(f"{side}.{name}", when(col(side).isNotNull(), col("trade_date")))

    is_restated = (
        F.abs(col("new.adjusted_close") - col("old.adjusted_close"))
        > _ROUNDING_TOLERANCE
    )
    metric_impact = (
        full_outer_join_versions(
            compute_history("close_before"), compute_history("close_after"), BAR_KEY
        )
        .groupBy("ticker")
        .agg(
            count_if(is_restated).alias("restated_rows"),
            get_latest_value("old", "tri_total_return").alias("tri_before"),
            get_latest_value("new", "tri_total_return").alias("tri_after"),
            get_latest_value("old", "mdd").alias("mdd_before"),
            get_latest_value("new", "mdd").alias("mdd_after"),
        )
    )
    return changes.join(metric_impact, "ticker", "left").fillna(0, ["restated_rows"])


def compute_dividend_impact(
    reloaded: DataFrame, metrics_before: DataFrame, metrics_after: DataFrame
) -> DataFrame:
    """Summarize a dividend load per fund: row counts by ``outcome``, and latest return and yield before and after."""
    impact = reloaded.groupBy("ticker").agg(
        count("*").alias("dividend_rows"),
        F.sum("cash_dividend").alias("cash_total"),
        *(
            count_if(col("outcome") == outcome).alias(f"rows_{outcome}")
            for outcome in ("inserted", "changed")
        ),
    )
    summary_columns = impact.columns
    for suffix, daily_metrics in (("before", metrics_before), ("after", metrics_after)):
        latest = daily_metrics.groupBy("ticker").agg(
            max_by("tri_total_return", "trade_date")
            .cast("double")
            .alias(f"tri_{suffix}"),
            max_by("dividend_yield_12m", "trade_date")
            .cast("double")
            .alias(f"yield_{suffix}"),
        )
        impact = impact.join(latest, "ticker", "left")
    return impact.select(
        *summary_columns, "tri_before", "tri_after", "yield_before", "yield_after"
    )
