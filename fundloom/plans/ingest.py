"""Ingest landed responses into the store.

Each job parses its landing data once, upserts the latest record per key and returns a report with
counts of failed, undecodable and empty responses, rejected and valid rows, and loaded keys. A bad
response never blocks the others, and every job is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from fundloom.functions.dates import in_date_range
from fundloom.operators import deliveries, feed_audit, feeds
from fundloom.operators.coverage import EMPTY_STREAK_THRESHOLD, empty_month_cutoff
from fundloom.operators.keyed import get_latest_per_key, with_audit_timestamps
from fundloom.plans.runs import Report, run_concurrently
from fundloom.plans.upserts import upsert_into
from fundloom.schemas import BAR_KEY, DIVIDENDS, PRICES, REJECTED_FEED_ROWS, TableSpec
from fundloom.session import checkpoint
from fundloom.sources.lake import Layer
from fundloom.sources.tables import Table

log = logging.getLogger(__name__)

# Default date range for a load. Loads never go past the current month.
HISTORY_START = date(2020, 1, 1)
HISTORY_END = date(2100, 12, 31)


def ingest_price_history(
    store: Layer,
    landing_df: DataFrame,
    funds: DataFrame,
    now: datetime,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    empty_streak: int | None = EMPTY_STREAK_THRESHOLD,
) -> Report:
    """Load the tracked funds' monthly responses for the months from ``start`` to ``end``.

    A fund's history is cut off after ``empty_streak`` consecutive empty months; ``None`` disables the cutoff.
    """
    parsed_df = feeds.parse_prices(
        feeds.filter_by_requested_month(
            feeds.filter_by_funds(landing_df, funds), start, min(end, now.date())
        )
    )
    aggregated_df = checkpoint(deliveries.aggregate_bars(parsed_df, "month"))
    within_cutoff_df = aggregated_df
    if empty_streak:
        monthly_counts_df = aggregated_df.groupBy("ticker", "month").agg(
            *deliveries.sum_count_aggregates()
        )
        cutoffs_df = empty_month_cutoff(monthly_counts_df, empty_streak).filter(
            "stop_month IS NOT NULL"
        )
        within_cutoff_df = aggregated_df.join(cutoffs_df, "ticker", "left").filter(
            "stop_month IS NULL OR month <= stop_month"
        )
    latest_df = checkpoint(
        get_latest_per_key(
            deliveries.get_latest_bars(within_cutoff_df), BAR_KEY, feeds.DELIVERY_ORDER
        )
    )
    load = partial(upsert_responses, store.table(PRICES), latest_df, now)
    return _build_load_report(
        PRICES, aggregated_df.agg(*deliveries.sum_count_aggregates()), load
    )


def ingest_latest_quotes(store: Layer, landing_df: DataFrame, now: datetime) -> Report:
    """Load the closing quote of every response, whether or not its ticker is tracked."""
    aggregated_df = checkpoint(
        deliveries.aggregate_bars(feeds.parse_quotes(landing_df))
    )
    load = partial(
        upsert_into,
        store.table(PRICES),
        with_audit_timestamps(deliveries.get_latest_bars(aggregated_df), now),
    )
    return _build_load_report(
        PRICES, aggregated_df.agg(*deliveries.sum_count_aggregates()), load
    )


def ingest_dividends(
    store: Layer,
    landing_df: DataFrame,
    now: datetime,
    start: date | None = None,
    end: date | None = None,
) -> Report:
    """Load dividends, optionally limited to ex-dates from ``start`` to ``end``, and count out-of-range rows.

    Cash amounts with the same ex-date are summed within a response, never across responses.
    """
    parsed_df = checkpoint(feeds.parse_dividends(landing_df))
    in_range = in_date_range(col("ex_date"), start, end)
    latest_df = checkpoint(deliveries.get_latest_dividends(parsed_df.filter(in_range)))
    out_of_range_count = count_if(col("reason").isNull() & ~in_range).alias(
        "rows_outside_range"
    )
    load = partial(upsert_responses, store.table(DIVIDENDS), latest_df, now)
    return _build_load_report(
        DIVIDENDS,
        parsed_df.agg(*deliveries.count_aggregates(), out_of_range_count),
        load,
    )


def upsert_responses(table: Table, latest_df: DataFrame, now: datetime) -> int:
    """Upsert the latest record per key, unless a batch or streaming job has already stored a newer one."""
    versioned_df = latest_df.withColumnRenamed("batch_seq", "response_seq")
    return upsert_into(
        table, with_audit_timestamps(versioned_df, now), newer_by="response_seq"
    )


def quarantine_rejected_rows(store: Layer, landings: feed_audit.Landings) -> None:
    """Append rows rejected during cleaning to the quarantine table, skipping those already present."""
    table = store.table(REJECTED_FEED_ROWS).create()
    table.append(
        feed_audit.rejected_rows(landings).join(
            table.read(), list(table.spec.keys), "left_anti"
        )
    )


def _build_load_report(
    spec: TableSpec, tallies: DataFrame, load: Callable[[], int]
) -> Report:
    counts, rows_loaded = run_concurrently(
        tallies.sparkSession, {"tallies": tallies.first, "load": load}
    ).values()
    report = counts.asDict() | {"rows_loaded": rows_loaded}
    error_count = report["failed"] + report["undecodable"]
    log.log(
        logging.WARNING if error_count else logging.INFO,
        "loaded %s: %s",
        spec.name,
        report,
    )
    return report
