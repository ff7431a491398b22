"""Streaming jobs that maintain small monitoring tables: the quote board, feed health and split alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lead, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from fundloom.functions.finance import relative_change
from fundloom.operators import feed_audit, feeds
from fundloom.operators.keyed import get_latest_per_key
from fundloom.operators.skew import broadcast_if_small
from fundloom.operators.splits import SPLIT_THRESHOLD, detect_splits, get_split_events
from fundloom.plans.upserts import upsert_into
from fundloom.schemas import (
    BAR_KEY,
    FEED_HEALTH,
    QUOTE_BOARD,
    SEEN_CLOSES,
    SPLIT_ALERTS,
)
from fundloom.session import checkpoint
from fundloom.sources.lake import Layer
from fundloom.streaming import runner


def start_quote_monitor(
    layer: Layer,
    quote_stream: DataFrame,
    progress_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of each ticker's latest close and its change from the previous quoted day.

    The two days stored per ticker are the only state required, because a quote for an older day can
    never affect the result.
    """
    board_table = layer.table(QUOTE_BOARD).create()

    def process_batch(batch_df: DataFrame) -> None:
        quotes_df = feeds.filter_valid_rows(feeds.parse_quotes(batch_df))
        board_table.rewrite(
            lambda existing_df: _update_quote_board(existing_df, quotes_df),
            clustered=True,
        )

    return runner.start(quote_stream, process_batch, progress_folder, interval)


def start_feed_health_monitor(
    layer: Layer,
    landings: feed_audit.Landings,
    progress_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain response counts by status for each feed and hour. Streaming state is one row per group."""
    table = layer.table(FEED_HEALTH).create()
    counts_df = feed_audit.compute_hourly_health(feed_audit.audit_responses(landings))
    return runner.start(
        counts_df,
        lambda batch_df: upsert_into(table, checkpoint(batch_df)),
        progress_folder,
        interval,
    )


def start_split_monitor(
    layer: Layer,
    bar_stream: DataFrame,
    dividends: DataFrame,
    progress_folder: str,
    interval: str | None = None,
    threshold: float = SPLIT_THRESHOLD,
) -> StreamingQuery:
    """Maintain alerts for bars that indicate a split relative to the closest preceding bar received.

    A late-arriving bar can create, change or retract the alert on the next bar, so all received closes
    are persisted in a table and alerts are recomputed from it for the funds in each micro-batch. A
    micro-batch reads and writes only the buckets of its funds.
    """
    closes_table = layer.table(SEEN_CLOSES).create()
    alerts_table = layer.table(SPLIT_ALERTS).create()

    def process_batch(batch_df: DataFrame) -> None:
        closes_df = batch_df.filter(col("close").isNotNull()).select(
            *SEEN_CLOSES.columns
        )
        closes_df = checkpoint(
            get_latest_per_key(closes_df, BAR_KEY, ["updated_at", "close"])
        )
        upsert_into(closes_table, closes_df, newer_by="updated_at")
        tickers_df = broadcast_if_small(closes_df.select("ticker").distinct())
        dividends_df = dividends.join(tickers_df, "ticker", "left_semi")
        alerts_df = get_split_events(
            detect_splits(closes_table.read_funds(tickers_df), dividends_df, threshold)
        )
        alerts_table.rewrite(
            lambda df: df.join(tickers_df, "ticker", "left_anti").unionByName(
                alerts_df
            ),
            near=tickers_df,
        )

    return runner.start(bar_stream, process_batch, progress_folder, interval)


def _update_quote_board(board_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    columns = (*BAR_KEY, "close", "volume", "batch_seq")
    previous_quotes_df = board_df.filter("previous_date IS NOT NULL").select(
        "ticker", "previous_date", "previous_close", lit(None), "previous_seq"
    )
    all_quotes_df = (
        board_df.select(*columns)
        .union(previous_quotes_df)
        .union(quotes_df.select(*columns))
    )
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    return (
        get_latest_per_key(all_quotes_df, BAR_KEY, ["batch_seq"])
        .withColumns(
            {
                "recency": row_number().over(date_desc_window),
                "previous_date": lead("trade_date").over(date_desc_window),
                "previous_close": lead("close").over(date_desc_window),
                "previous_seq": lead("batch_seq").over(date_desc_window),
            }
        )
        .filter("recency = 1")
        .withColumn("change_rate", relative_change(col("close"), col("previous_close")))
    )
