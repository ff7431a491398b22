"""Monthly price history coverage: expected months, ingested months and end-of-history detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, lit, when

from fundloom.operators.deliveries import count_aggregates
from fundloom.operators.feeds import NO_DATA_STATUSES

# Number of consecutive empty months after which a fund is considered to have stopped trading.
EMPTY_STREAK_THRESHOLD = 2

_HAS_RESPONSE_SQL = "empty + rejected_rows + valid_rows > 0"


def month_starts(start: date, end: date) -> list[date]:
    """Return every first-of-month date from ``start`` to ``end``. A mid-month start skips that month."""
    first_month_idx = start.year * 12 + start.month - (start.day == 1)
    return [
        date(month_idx // 12, month_idx % 12 + 1, 1)
        for month_idx in range(first_month_idx, end.year * 12 + end.month)
    ]


def count_by_month(parsed_prices_df: DataFrame) -> DataFrame:
    """Count responses and rows per ticker and requested month."""
    is_response_start = col("reason").isin(*NO_DATA_STATUSES) | (col("pos") == 0)
    return parsed_prices_df.groupBy("ticker", "month").agg(
        count_if(is_response_start).alias("responses"), *count_aggregates()
    )


def build_coverage_grid(
    funds_df: DataFrame,
    monthly_counts_df: DataFrame,
    start: date,
    end: date,
    as_of: date,
) -> DataFrame:
    """Label each fund's expected months as missing, failed, empty or filled.

    ``monthly_counts_df`` comes from :func:`count_by_month`. Missing and failed months must be requested again.
    """
    expected_months = lit(
        [str(month) for month in month_starts(start, min(end, as_of))]
    ).cast("array<date>")
    status = (
        when(col("responses").isNull(), "missing")
        .when(~expr(_HAS_RESPONSE_SQL), "failed")
        .when(col("valid_rows") == 0, "empty")
        .otherwise("filled")
    )
    return (
        funds_df.select("ticker", explode(expected_months).alias("month"))
        .join(monthly_counts_df, ["ticker", "month"], "left")
        .select("ticker", "month", "responses", "valid_rows", status.alias("status"))
        .fillna(0, ["responses", "valid_rows"])
    )


def empty_month_cutoff(
    monthly_counts_df: DataFrame, streak_length: int = EMPTY_STREAK_THRESHOLD
) -> DataFrame:
    """Return each ticker's first filled month, its ``stop_month``, and the row counts before and after the stop.

    ``stop_month`` completes the first streak of ``streak_length`` consecutive empty months after a
    filled month. Months with no successful response neither extend nor reset a streak.
    """
    month_window = Window.partitionBy("ticker", expr(_HAS_RESPONSE_SQL)).orderBy(
        "month"
    )
    cumulative_rows = F.sum("valid_rows").over(
        month_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    recent_rows = F.sum("valid_rows").over(
        month_window.rowsBetween(1 - streak_length, 0)
    )
    flagged_df = monthly_counts_df.withColumns(
        {
            "rows_so_far": cumulative_rows,
            "stops": (cumulative_rows > 0) & (recent_rows == 0),
        }
    )
    rows_before_cutoff = coalesce(
        F.min(when(col("stops"), col("rows_so_far"))), F.sum("valid_rows")
    )
    return flagged_df.groupBy("ticker").agg(
        F.min(when(col("valid_rows") > 0, col("month"))).alias("first_month"),
        F.min(when(col("stops"), col("month"))).alias("stop_month"),
        rows_before_cutoff.alias("rows_kept"),
        (F.sum("valid_rows") - rows_before_cutoff).alias("rows_cut"),
    )
