"""Compaction and reconciliation of raw tables, where append loads leave duplicates and stale versions.

Both operators aggregate duplicates into counts before the shuffle, so heavily duplicated rows do
not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from fundloom.schemas import DIVIDEND_KEY, DIVIDEND_VALUE_COLUMNS


def compact(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a raw table, keeping the distinct rows with the latest ``updated_at`` for each key.

    Rows that tie on ``updated_at`` but differ are all kept and flagged as a ``conflict``, since there
    is no tiebreaker. ``rows_before`` is the number of input rows for the key.
    """
    distinct_df = raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies"))
    latest_versions_df = (
        distinct_df.groupBy(*keys, "updated_at")
        .agg(F.sum("copies").alias("copies"), count("*").alias("variants"))
        .groupBy(*keys)
        .agg(
            F.max("updated_at").alias("updated_at"),
            (max_by("variants", "updated_at") > 1).alias("conflict"),
            F.sum("copies").alias("rows_before"),
        )
    )
    return distinct_df.join(latest_versions_df, [*keys, "updated_at"]).select(
        *raw_df.columns, "conflict", "rows_before"
    )


def reconcile_dividends(stored_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compare raw to stored dividends and classify each key as extra, missing, different, repeated or equal.

    Timestamps are ignored. ``cash_excess`` is the raw cash total minus the stored cash total.
    """
    compare_cols = (*DIVIDEND_KEY, *DIVIDEND_VALUE_COLUMNS)
    combined_df = raw_df.select(*compare_cols, lit(False).alias("in_store")).union(
        stored_df.select(*compare_cols, lit(True))
    )
    row_counts_df = combined_df.groupBy(*compare_cols).agg(
        count_if(~col("in_store")).alias("raw_copies"),
        count_if("in_store").alias("stored_copies"),
    )
    excess_cash = (col("raw_copies") - col("stored_copies")) * col("cash_dividend")
    key_stats_df = row_counts_df.groupBy(*DIVIDEND_KEY).agg(
        F.sum("stored_copies").alias("stored_rows"),
        F.sum("raw_copies").alias("raw_rows"),
        F.sum(when(col("stored_copies") > 0, col("raw_copies")).otherwise(0)).alias(
            "matching_rows"
        ),
        coalesce(F.sum(excess_cash), lit(0)).cast("decimal(24,4)").alias("cash_excess"),
    )
    status = (
        when(col("stored_rows") == 0, "extra")
        .when(col("raw_rows") == 0, "missing")
        .when(col("matching_rows") < col("raw_rows"), "different")
        .when(col("raw_rows") > 1, "repeated")
        .otherwise("equal")
    )
    return key_stats_df.select(
        *DIVIDEND_KEY,
        "raw_rows",
        "matching_rows",
        status.alias("status"),
        "cash_excess",
    )
