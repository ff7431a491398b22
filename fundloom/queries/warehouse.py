"""Dry runs of the warehouse jobs. Each runs in a scratch lake and returns the resulting data."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from fundloom.operators import raw_layer
from fundloom.operators.keyed import union_batches
from fundloom.operators.metrics import get_latest_rows
from fundloom.plans import warehouse, workflows
from fundloom.plans.metrics import upsert_metrics
from fundloom.queries.common import (
    FIXED_RUN_TIME,
    get_fund_metrics,
    cast_metrics_to_double,
)
from fundloom.schemas import (
    DIVIDENDS,
    LATEST_METRICS,
    METRICS,
    PRICES,
    SERVING_METRICS,
    WAREHOUSE_DIVIDENDS,
)
from fundloom.session import new_scratch_dir
from fundloom.sources.inputs import Inputs, Tables
from fundloom.sources.lake import DEFAULT_LAYOUT, Lake
from fundloom.sources.layouts import PartitionLayout
from fundloom.sources.tables import Table

log = logging.getLogger(__name__)


def sync_raw_layer(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sync the store to the raw layer, overwriting its existing dividends, and return the control report."""
    inputs = Inputs.of(spark, tables)
    lake = _create_lake_with_metrics(inputs)
    lake.raw.table(DIVIDENDS).create(adopt=inputs.path(WAREHOUSE_DIVIDENDS))
    warehouse.sync_raw_layer(lake.store, lake.raw, "replace")
    return warehouse.build_control_report(lake.raw)


def publish_analytics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Publish and return the snapshot of each fund's latest metrics."""
    inputs = Inputs.of(spark, tables)
    lake = _create_lake_with_raw_layer(inputs)
    upsert_metrics(lake.raw.table(METRICS), get_fund_metrics(inputs), FIXED_RUN_TIME)
    warehouse.publish_analytics(lake.raw, lake.analytics)
    return cast_metrics_to_double(lake.analytics.read(LATEST_METRICS))


def warehouse_refresh(spark: SparkSession, tables: Tables) -> DataFrame:
    """Refresh in replace mode, then in append mode, and return the snapshot, which contains every fund twice."""
    lake = _create_lake_with_metrics(Inputs.of(spark, tables))
    workflows.run_warehouse_refresh(lake, "replace")
    workflows.run_warehouse_refresh(lake, "append")
    return cast_metrics_to_double(lake.analytics.read(LATEST_METRICS))


def serve_date_range(
    spark: SparkSession,
    tables: Tables,
    start: date | None = date(2024, 12, 16),
    end: date | None = date(2025, 1, 15),
) -> DataFrame:
    """Return all funds' bars, dividends and metrics for a date range, scanning only its monthly partitions."""
    lake = _create_lake_with_metrics(
        Inputs.of(spark, tables), replace(DEFAULT_LAYOUT, grain="month")
    )
    workflows.run_warehouse_refresh(lake)
    log.info(
        "files from %s to %s: %s",
        start,
        end,
        warehouse.count_files_in_range(lake.raw, start, end),
    )
    serving_df = warehouse.serve_date_range(lake.analytics, start, end)
    return serving_df.withColumns(
        {name: col(name).cast("double") for name in SERVING_METRICS}
    )


def metrics_daily_view(spark: SparkSession, tables: Tables) -> DataFrame:
    """Publish the daily metrics serving view and read it from the catalog, as a dashboard would."""
    inputs = Inputs.of(spark, tables)
    lake = _create_lake_with_raw_layer(inputs)
    upsert_metrics(lake.raw.table(METRICS), get_fund_metrics(inputs), FIXED_RUN_TIME)
    warehouse.publish_views(lake.raw, lake.analytics, (METRICS,))
    return cast_metrics_to_double(lake.analytics.view(METRICS.name))


def raw_table_views(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each dividend to the close on its ex-date, using the views of the two raw tables."""
    lake = _create_lake_with_raw_layer(Inputs.of(spark, tables))
    warehouse.publish_views(lake.raw, lake.analytics, (PRICES, DIVIDENDS))
    closes_df = lake.analytics.view(PRICES.name).select(
        "ticker", col("trade_date").alias("ex_date"), "close"
    )
    return lake.analytics.view(DIVIDENDS.name).join(
        closes_df, list(DIVIDENDS.keys), "left"
    )


def replace_view(spark: SparkSession, tables: Tables) -> DataFrame:
    """Redefine the published price view to exclude rows with a null close, and return it."""
    lake = _create_lake_with_raw_layer(Inputs.of(spark, tables))
    warehouse.publish_views(lake.raw, lake.analytics, (PRICES,))
    traded_days_sql = (
        f"SELECT * FROM {lake.raw.table(PRICES).sql_name} WHERE close IS NOT NULL"
    )
    lake.analytics.replace_view(PRICES.name, traded_days_sql)
    return lake.analytics.view(PRICES.name)


def replace_table_as_select(spark: SparkSession, tables: Tables) -> DataFrame:
    """Create an analytics table from a query of each ticker's latest stored bar, and return it."""
    analytics = Lake.scratch(spark).analytics.create()
    spec = replace(PRICES, name="prices_latest", date_column=None)
    analytics.replace_table(spec, get_latest_rows(Inputs.of(spark, tables).prices))
    return analytics.view(spec.name)


def ensure_tables(spark: SparkSession, tables: Tables) -> DataFrame:
    """Create missing store tables, leaving existing ones unchanged, and return row and ticker counts per table."""
    return union_batches(
        table.read().agg(
            lit(table.spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
        )
        for table in Inputs.of(spark, tables).working_lake().store.ensure_tables()
    )


def load_table(spark: SparkSession, tables: Tables, mode: str = "append") -> DataFrame:
    """Load the store's dividends into the existing raw dividend table and return it."""
    inputs = Inputs.of(spark, tables)
    table = _create_raw_dividends_table(inputs)
    table.load(inputs.dividends, mode)
    return table.read()


def partitioned_write(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write a new price table and report the rows, tickers and dates in each partition."""
    table = Lake.scratch(spark).raw.table(PRICES)
    table.replace(Inputs.of(spark, tables).prices)
    return warehouse.build_partition_report(table)


def incremental_raw_sync(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sync only the recently changed rows to the raw dividend table and return it."""
    inputs = Inputs.of(spark, tables)
    table = _create_raw_dividends_table(inputs)
    warehouse.sync_changes(inputs.dividends, table)
    return table.read()


def backfill_raw_range(
    spark: SparkSession,
    tables: Tables,
    start: date = date(2024, 11, 15),
    end: date = date(2025, 6, 10),
) -> DataFrame:
    """Backfill an ex-date range from the store and return the raw dividend table."""
    inputs = Inputs.of(spark, tables)
    table = _create_raw_dividends_table(inputs)
    warehouse.backfill_range(inputs.dividends, table, start, end)
    return table.read()


def compact_raw_layer(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compact the raw dividend table and return the retained rows, with conflicts flagged."""
    return warehouse.compact_table(
        _create_raw_dividends_table(Inputs.of(spark, tables))
    )


def reconcile_raw_layer(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile the raw layer's dividends against the store by key."""
    inputs = Inputs.of(spark, tables)
    return raw_layer.reconcile_dividends(
        inputs.dividends, inputs.read(WAREHOUSE_DIVIDENDS)
    )


def ordered_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Export and return the tracked funds' bars. Each fund's rows are in a single file, sorted by date."""
    inputs = Inputs.of(spark, tables)
    return warehouse.export_price_series(
        inputs.prices, inputs.funds, new_scratch_dir(spark)
    ).read()


def _create_lake_with_metrics(
    inputs: Inputs, layout: PartitionLayout = DEFAULT_LAYOUT
) -> Lake:
    lake = inputs.working_lake(layout)
    upsert_metrics(lake.store.table(METRICS), get_fund_metrics(inputs), FIXED_RUN_TIME)
    return lake


def _create_lake_with_raw_layer(inputs: Inputs) -> Lake:
    lake = Lake.scratch(inputs.spark)
    inputs.seed(lake.raw)
    return lake


def _create_raw_dividends_table(inputs: Inputs) -> Table:
    return (
        Lake.scratch(inputs.spark)
        .raw.table(DIVIDENDS)
        .create(adopt=inputs.path(WAREHOUSE_DIVIDENDS))
    )
