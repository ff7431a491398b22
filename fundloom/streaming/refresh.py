"""Streaming jobs that upsert into the store.

The queries are stateless. Each stored row records the sequence number of its last update, so results
do not depend on arrival order, micro-batch boundaries or replays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fundloom.operators import deliveries, feeds
from fundloom.operators.keyed import with_audit_timestamps, union_batches
from fundloom.operators.records import get_latest_price_records
from fundloom.plans import ingest, metrics
from fundloom.plans.runs import run_concurrently
from fundloom.plans.upserts import upsert_into
from fundloom.plans.workflows import Settings
from fundloom.schemas import DIVIDENDS, PRICES, TableSpec
from fundloom.session import checkpoint
from fundloom.sources.lake import Layer
from fundloom.streaming import runner

Clock = Callable[[], datetime]


def refresh_from_responses(
    store: Layer,
    price_stream: DataFrame,
    dividend_stream: DataFrame,
    funds: DataFrame,
    settings: Settings,
    progress_folder: str,
    interval: str | None = None,
    clock: Clock | None = None,
) -> StreamingQuery:
    """Upsert prices and dividends as responses arrive, and recompute metrics for the affected funds.

    If metrics were never fully materialized, they are first backfilled for all funds. Empty months do not
    truncate a fund's history here, since that would depend on arrival order. Pass a ``clock`` for
    long-running streams; otherwise every micro-batch is timestamped with ``settings.now``.
    """
    if not metrics.is_materialized(store):
        metrics.materialize_metrics(
            store, settings.now, settings.threshold, settings.scale_dividends
        )

    def process_batch(batch_df: DataFrame) -> None:
        _apply_responses(
            store,
            batch_df,
            funds,
            replace(settings, now=clock()) if clock else settings,
        )

    # Union both feeds into one stream so that the metrics table has a single writer.
    combined_stream = price_stream.withColumn("is_price", lit(True)).unionByName(
        dividend_stream.withColumn("is_price", lit(False)), allowMissingColumns=True
    )
    return runner.start(combined_stream, process_batch, progress_folder, interval)


def upsert_price_records(
    store: Layer,
    record_stream: DataFrame,
    progress_folder: str,
    clock: Clock,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid record for each bar, ordered by ``batch_id`` and then ``pos``."""

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = checkpoint(get_latest_price_records(batch_df))
        upsert_into(
            store.table(PRICES),
            with_audit_timestamps(latest_df, clock()),
            newer_by="record_seq",
        )

    return runner.start(record_stream, process_batch, progress_folder, interval)


def _apply_responses(
    store: Layer, responses_df: DataFrame, funds: DataFrame, settings: Settings
) -> None:
    last_month = min(settings.end, settings.now.date())
    requested_df = feeds.filter_by_requested_month(
        feeds.filter_by_funds(responses_df.filter("is_price"), funds),
        settings.start,
        last_month,
    )
    bars_df = deliveries.get_latest_bars(
        deliveries.aggregate_bars(feeds.parse_prices(requested_df))
    )
    dividends_df = deliveries.get_latest_dividends(
        feeds.parse_dividends(responses_df.filter("NOT is_price"))
    )

    def upsert_batch(spec: TableSpec, latest_df: DataFrame) -> DataFrame:
        batch_df = checkpoint(latest_df)
        ingest.upsert_responses(store.table(spec), batch_df, settings.now)
        return batch_df.select("ticker")

    upsert_tasks = {
        "prices": partial(upsert_batch, PRICES, bars_df),
        "dividends": partial(upsert_batch, DIVIDENDS, dividends_df),
    }
    # Include every ticker in the batch, even if unchanged: a batch replayed after a failure must still refresh its metrics.
    affected_tickers_df = union_batches(
        run_concurrently(store.spark, upsert_tasks).values()
    )
    metrics.materialize_metrics(
        store,
        settings.now,
        settings.threshold,
        settings.scale_dividends,
        affected_tickers_df,
    )
