"""Keep the metrics table and adjusted closes in sync with stored prices and dividends.

A fund's full history is always recomputed, because a corrected close changes every later split
factor and a new low changes every earlier ``mdd``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from fundloom.functions.dates import timestamp_ntz_literal
from fundloom.functions.numbers import to_stored_decimal
from fundloom.operators.keyed import full_outer_join_versions, with_audit_timestamps
from fundloom.operators.metrics import fund_metrics
from fundloom.operators.skew import broadcast_if_small
from fundloom.operators.splits import SPLIT_THRESHOLD
from fundloom.plans.metrics_view import METRICS_VIEW, build_metrics_query
from fundloom.plans.runs import run_concurrently
from fundloom.plans.upserts import upsert_into
from fundloom.schemas import (
    AMOUNT_PER_UNIT_TYPE,
    BAR_KEY,
    DIVIDENDS,
    METRIC_COLUMNS,
    METRICS,
    PRICES,
)
from fundloom.session import checkpoint
from fundloom.sources.lake import Layer
from fundloom.sources.tables import Table


def materialize_metrics(
    store: Layer,
    now: datetime,
    threshold: float = SPLIT_THRESHOLD,
    scale_dividends: bool = False,
    tickers: DataFrame | None = None,
) -> None:
    """Upsert the metrics of all funds, or only of ``tickers``, and write back their adjusted closes.

    A run limited to ``tickers`` reads and writes only their buckets. Only changed adjusted closes are written,
    so a typical daily run does not rewrite historical price partitions. A full refresh replaces the metrics
    view as its last step, so the view's existence means both writes have completed.
    """
    prices, dividends, metrics = (
        store.table(spec).create() for spec in (PRICES, DIVIDENDS, METRICS)
    )
    if tickers is None:
        prices_df, dividends_df = prices.read(), dividends.read()
    else:
        tickers = broadcast_if_small(tickers.select("ticker").distinct())
        prices_df, dividends_df = prices.read_funds(tickers), dividends.read_funds(
            tickers
        )

    def compute_metrics() -> DataFrame:
        stored_prices_df = prices_df.withColumnRenamed("adjusted_close", "last_written")
        return checkpoint(
            fund_metrics(
                stored_prices_df,
                dividends_df,
                threshold,
                scale_dividends,
                keep=["last_written"],
            )
        )

    def build_view_sql() -> str | None:
        return (
            build_metrics_query(store, threshold, scale_dividends)
            if tickers is None
            else None
        )

    metrics_df, view_sql = run_concurrently(
        store.spark, {"metrics": compute_metrics, "view": build_view_sql}
    ).values()

    def write_changed_closes() -> None:
        has_changed = ~to_stored_decimal(
            "adjusted_close", AMOUNT_PER_UNIT_TYPE
        ).eqNullSafe(col("last_written"))
        changed_df = metrics_df.filter(has_changed).select(*BAR_KEY, "adjusted_close")
        # Checkpoint on a partial refresh: the upsert reads its batch several times, and few closes change.
        write_back_adjusted_close(
            prices, changed_df if tickers is None else checkpoint(changed_df), now
        )

    run_concurrently(
        store.spark,
        {
            "metrics": lambda: upsert_metrics(metrics, metrics_df, now, tickers),
            "prices": write_changed_closes,
        },
    )
    if view_sql:
        store.replace_view(METRICS_VIEW, view_sql)


def is_materialized(store: Layer) -> bool:
    """Return whether a full metrics refresh has ever completed."""
    return store.has_view(METRICS_VIEW)


def upsert_metrics(
    table: Table, metrics_df: DataFrame, now: datetime, tickers: DataFrame | None = None
) -> None:
    """Upsert the full metrics history of all funds, or of the distinct ``tickers``, as decimals.

    Existing rows keep their ``created_at``, and ``updated_at`` is always refreshed. Metrics are deleted
    for any date that no longer has a close.
    """
    updates_df = with_audit_timestamps(
        metrics_df.select(*BAR_KEY, *cast_metrics_to_schema()), now
    )

    def merge_updates(stored_df: DataFrame) -> DataFrame:
        if not stored_df.inputFiles():
            return updates_df
        other_funds_df = (
            stored_df.limit(0)
            if tickers is None
            else stored_df.join(tickers, "ticker", "left_anti")
        )
        joined_df = full_outer_join_versions(
            stored_df.select(*BAR_KEY, "created_at"),
            updates_df.unionByName(other_funds_df),
            BAR_KEY,
        )
        created_at = coalesce("old.created_at", timestamp_ntz_literal(now))
        merged_df = joined_df.filter("new IS NOT NULL").withColumn(
            "new", col("new").withField("created_at", created_at)
        )
        return merged_df.select(*BAR_KEY, "new.*")

    if tickers is None:
        table.create().rewrite(merge_updates, clustered=True)
    else:
        table.create().update(tickers, merge_updates)


def cast_metrics_to_schema(
    cast_fn: Callable[[str, str], Column] = to_stored_decimal,
) -> list[Column]:
    """Cast the metric columns from doubles to the table's types. ``cast_fn`` takes a column name and target type."""
    return [
        cast_fn(name, data_type).alias(name)
        for name, data_type in METRIC_COLUMNS.items()
    ]


def write_back_adjusted_close(
    prices: Table, adjusted_df: DataFrame, now: datetime
) -> None:
    """Update ``adjusted_close`` on existing price rows without inserting new ones."""
    updates_df = adjusted_df.select(
        *BAR_KEY,
        to_stored_decimal("adjusted_close", AMOUNT_PER_UNIT_TYPE).alias(
            "adjusted_close"
        ),
    )
    upsert_into(prices, with_audit_timestamps(updates_df, now), insert=False)
