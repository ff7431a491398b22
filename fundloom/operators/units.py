"""Use units outstanding to compute fund sizes and verify whether price jumps were splits."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    log,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from fundloom.operators.dividends import asof_join_bars
from fundloom.schemas import BAR_KEY

RECENT_DAYS = 30

# Reports further than this from a jump are ignored, because fund flows accumulate over time.
_MAX_REPORT_GAP_DAYS = 10
# Units count as unchanged if they explain less than this fraction of a jump, and as a match if within this of all of it.
_UNIT_TOLERANCE = 0.35
# Issuers occasionally report in thousands.
_REPORTING_UNIT = 1000.0


def compute_fund_sizes(
    prices: DataFrame, units: DataFrame, as_of: date, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute each fund's size as units times raw close, on the latest day in the last ``recent_days`` with both."""
    is_recent = col("trade_date").between(
        str(as_of - timedelta(days=recent_days)), str(as_of)
    )
    size = (col("units").cast("decimal(20,0)") * col("close")).cast("decimal(33,3)")
    return (
        prices.filter(is_recent & (col("close") > 0))
        .join(_get_valid_unit_reports(units).filter(is_recent), list(BAR_KEY))
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("size_date"),
            max_by(size, "trade_date").alias("fund_size"),
        )
    )


def select_largest_distinct_funds(
    funds: DataFrame, sizes: DataFrame, groups: DataFrame, per_category: int = 5
) -> DataFrame:
    """Return the largest funds in each category, keeping only its largest fund from each look-alike group.

    Ties are broken by ascending ticker. Both steps reduce before the shuffle, so skewed categories are safe.
    """
    candidates = (
        funds.filter("category IS NOT NULL")
        .join(sizes, "ticker")
        .join(groups, "ticker", "left")
    )
    largest = min_by(
        struct("ticker", "name", "size_date", "fund_size"),
        struct(-col("fund_size"), "ticker"),
    )
    deduplicated = candidates.groupBy(
        "category", coalesce("group_ticker", "ticker")
    ).agg(largest.alias("fund"), (count("*") - 1).alias("lookalikes_dropped"))
    size_rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("fund.fund_size"), "fund.ticker")
    )
    ranked = deduplicated.select(
        "category", size_rank.alias("place"), "fund.*", "lookalikes_dropped"
    )
    return ranked.filter(col("place") <= per_category)


def verify_jumps(jumps: DataFrame, units: DataFrame) -> DataFrame:
    """Check each reviewed price jump against the nearest unit reports before it and on or after it.

    A split changes units inversely to the price, while a crash or a typo leaves them unchanged. ``evidence``
    is split, no_split, unclear or no_report. ``finding`` compares it with how the metrics treat the day:
    confirmed, missed_split, erased_move or unverified.
    """
    jumps_with_reports = asof_join_bars(
        jumps, _get_valid_unit_reports(units), on="trade_date"
    )

    def get_reported_units(side: str) -> Column:
        is_within_max_gap = (
            F.abs(datediff(f"{side}.trade_date", "trade_date")) <= _MAX_REPORT_GAP_DAYS
        )
        return when(is_within_max_gap, col(f"{side}.units"))

    log_units_ratio = log(_REPORTING_UNIT, col("units_after") / col("units_before"))
    explained_fraction = try_divide(
        F.round(log_units_ratio) - log_units_ratio, log(_REPORTING_UNIT, col("ratio"))
    )
    evidence = (
        when(log_units_ratio.isNull(), "no_report")
        .when(
            (col("ratio") <= 0) | (F.abs(explained_fraction) < _UNIT_TOLERANCE),
            "no_split",
        )
        .when(F.abs(explained_fraction - 1) < _UNIT_TOLERANCE, "split")
        .otherwise("unclear")
    )
    has_split_evidence = col("evidence") == "split"
    is_detected_split = col("verdict") == "split"
    finding = (
        when(col("evidence").isin("unclear", "no_report"), "unverified")
        .when(has_split_evidence == is_detected_split, "confirmed")
        .otherwise(when(has_split_evidence, "missed_split").otherwise("erased_move"))
    )
    return (
        jumps_with_reports.select(
            *jumps.columns,
            get_reported_units("before").alias("units_before"),
            get_reported_units("onward").alias("units_after"),
        )
        .withColumn("evidence", evidence)
        .withColumn("finding", finding)
    )


def _get_valid_unit_reports(units: DataFrame) -> DataFrame:
    return units.filter("units > 0").select(
        "ticker", col("report_date").alias("trade_date"), "units"
    )
