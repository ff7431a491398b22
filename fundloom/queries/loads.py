"""Dry runs of the jobs that modify the store. Each runs on a scratch copy and returns the result."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundloom import schemas
from fundloom.functions.numbers import to_stored_double
from fundloom.operators import keyed, records, restatement
from fundloom.operators.splits import SPLIT_THRESHOLD
from fundloom.plans import ingest, metrics, upserts, workflows
from fundloom.plans.metrics_view import METRICS_VIEW
from fundloom.plans.workflows import Settings
from fundloom.queries.common import (
    FIXED_RUN_TIME,
    get_adjusted_prices,
    cast_metrics_to_double,
)
from fundloom.schemas import (
    AUDIT_COLUMNS,
    BAR_KEY,
    DIVIDEND_BATCHES,
    DIVIDENDS,
    METRICS,
    PRICE_BATCHES,
    PRICES,
)
from fundloom.session import checkpoint
from fundloom.sources.inputs import Inputs, Tables
from fundloom.sources.lake import Lake


def ingest_price_history(
    spark: SparkSession,
    tables: Tables,
    now: datetime = FIXED_RUN_TIME,
    start: date = ingest.HISTORY_START,
    end: date = ingest.HISTORY_END,
) -> DataFrame:
    """Ingest the tracked funds' monthly responses and return the price table."""
    inputs = Inputs.of(spark, tables)
    store = inputs.working_lake().store
    ingest.ingest_price_history(
        store, inputs.landing(schemas.PRICE_FEED), inputs.funds, now, start, end
    )
    return store.read(PRICES)


def ingest_dividends(
    spark: SparkSession, tables: Tables, now: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Ingest all dividend responses and return the dividend table."""
    inputs = Inputs.of(spark, tables)
    store = inputs.working_lake().store
    ingest.ingest_dividends(store, inputs.landing(schemas.DIVIDEND_FEED), now)
    return store.read(DIVIDENDS)


def ingest_latest_quotes(
    spark: SparkSession, tables: Tables, now: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Ingest each day's closing quotes and return the price table."""
    inputs = Inputs.of(spark, tables)
    store = inputs.working_lake().store
    ingest.ingest_latest_quotes(store, inputs.landing(schemas.QUOTE_FEED), now)
    return store.read(PRICES)


def ingest_history(
    spark: SparkSession,
    tables: Tables,
    start: date = ingest.HISTORY_START,
    end: date = date(2025, 9, 1),
) -> DataFrame:
    """Backfill both feeds and return every price and dividend row with its upsert outcome."""
    inputs = Inputs.of(spark, tables)
    lake = inputs.working_lake()
    workflows.ingest_history(lake, inputs, Settings(FIXED_RUN_TIME, start, end))
    return keyed.union_batches(
        keyed.with_upsert_outcome(
            inputs.read(spec), lake.store.read(spec), spec.keys
        ).select(
            lit(spec.name).alias("table_name"),
            "ticker",
            col(spec.date_column).alias("row_date"),
            col(value_column).alias("row_value"),
            "outcome",
        )
        for spec, value_column in ((PRICES, "close"), (DIVIDENDS, "cash_dividend"))
    )


def materialize_metrics(
    spark: SparkSession, tables: Tables, threshold: float = SPLIT_THRESHOLD
) -> DataFrame:
    """Materialize metrics from the input prices and dividends and return the stored table."""
    store = Inputs.of(spark, tables).working_lake().store
    metrics.materialize_metrics(store, FIXED_RUN_TIME, threshold)
    return cast_metrics_to_double(store.read(METRICS))


def keyed_update(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the split-adjusted closes back to the price table and return it."""
    inputs = Inputs.of(spark, tables)
    prices_table = inputs.working_lake().store.table(PRICES)
    adjusted_df = checkpoint(
        get_adjusted_prices(inputs).select(*BAR_KEY, "adjusted_close")
    )
    metrics.write_back_adjusted_close(prices_table, adjusted_df, FIXED_RUN_TIME)
    return prices_table.read()


def daily_refresh(
    spark: SparkSession, tables: Tables, start: date = date(2025, 10, 1)
) -> DataFrame:
    """Run the daily job on recent prices and all dividends and return the metrics table."""
    inputs = Inputs.of(spark, tables)
    lake = inputs.working_lake()
    workflows.run_daily_refresh(lake, inputs, Settings(FIXED_RUN_TIME, start))
    return cast_metrics_to_double(lake.store.read(METRICS))


def dividend_backfill(
    spark: SparkSession,
    tables: Tables,
    start: date | None = date(2024, 11, 15),
    end: date | None = date(2025, 6, 10),
) -> DataFrame:
    """Backfill an ex-date range and return the impact on each fund's dividends, total return and yield."""
    inputs = Inputs.of(spark, tables)
    lake = inputs.working_lake()
    metrics.materialize_metrics(lake.store, FIXED_RUN_TIME)
    metrics_before_df = lake.store.read(METRICS)
    workflows.backfill_dividends(lake, inputs, Settings(FIXED_RUN_TIME), start, end)
    backfilled_df = keyed.with_upsert_outcome(
        inputs.dividends, lake.store.read(DIVIDENDS), DIVIDENDS.keys
    )
    return restatement.compute_dividend_impact(
        backfilled_df, metrics_before_df, lake.store.read(METRICS)
    )


def live_metrics_view(spark: SparkSession, tables: Tables) -> DataFrame:
    """Apply both batch logs, restore the metrics view in a new session and join it to the stale stored total return."""
    inputs = Inputs.of(spark, tables)
    lake = inputs.working_lake()
    metrics.materialize_metrics(lake.store, FIXED_RUN_TIME)
    upserts.apply_price_batches(lake.store, inputs.read(PRICE_BATCHES))
    upserts.apply_dividend_batches(lake.store, inputs.read(DIVIDEND_BATCHES))
    adjusted_df = get_adjusted_prices(Inputs(spark, inputs.folder, lake.store)).select(
        *BAR_KEY, "adjusted_close"
    )
    metrics.write_back_adjusted_close(
        lake.store.table(PRICES), checkpoint(adjusted_df), FIXED_RUN_TIME
    )

    # Sessions in one application share a catalog, so the reopened lake needs a new name to start without views.
    reopened_lake = Lake(spark.newSession(), lake.root, f"{lake.name}_reopened")
    reopened_lake.restore_views()
    view_df = Lake(spark, lake.root, reopened_lake.name).store.view(METRICS_VIEW)
    live_df = view_df.select(
        *BAR_KEY, *metrics.cast_metrics_to_schema(to_stored_double)
    )
    stored_return = (
        col("tri_total_return").cast("double").alias("stored_tri_total_return")
    )
    return live_df.join(
        lake.store.read(METRICS).select(*BAR_KEY, stored_return), list(BAR_KEY), "left"
    )


def end_to_end_run(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run all five stages, starting from the landed responses, and return the published snapshot."""
    inputs = Inputs.of(spark, tables)
    lake = inputs.working_lake()
    workflows.run_stages(lake, inputs, Settings(FIXED_RUN_TIME))
    return cast_metrics_to_double(lake.analytics.read(schemas.LATEST_METRICS))


def conform_price_batches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the quarantined price records with each table constraint they violate."""
    store = Lake.scratch(spark).store
    upserts.conform_price_batches(store, Inputs.of(spark, tables).read(PRICE_BATCHES))
    return store.read(schemas.REJECTED_PRICE_RECORDS)


def conform_dividend_batches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the dividend records that would be rejected or overwritten on load, with the reasons."""
    return records.get_rejected_records(
        Inputs.of(spark, tables).read(DIVIDEND_BATCHES), DIVIDENDS
    )


def keyed_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert the price batch log and return the price table, with audit timestamps from the batch load times."""
    inputs = Inputs.of(spark, tables)
    store = inputs.working_lake().store
    upserts.apply_price_batches(store, inputs.read(PRICE_BATCHES))
    return store.read(PRICES)


def audit_timestamps(
    spark: SparkSession, tables: Tables, now: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Return each bar's audit timestamps after upserting only its latest record at ``now``."""
    inputs = Inputs.of(spark, tables)
    batch_df = keyed.with_audit_timestamps(
        records.get_latest_price_records(inputs.read(PRICE_BATCHES)), now
    )
    return keyed.upsert(inputs.prices, batch_df, BAR_KEY).select(
        *BAR_KEY, *AUDIT_COLUMNS
    )


def partial_column_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert batches that contain only a subset of the columns and return the dividend table."""
    inputs = Inputs.of(spark, tables)
    store = inputs.working_lake().store
    upserts.apply_dividend_batches(store, inputs.read(DIVIDEND_BATCHES))
    return store.read(DIVIDENDS).drop(*AUDIT_COLUMNS)


def price_revision_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every version of each daily bar with the batch range in which it was valid."""
    inputs = Inputs.of(spark, tables)
    store = inputs.working_lake().store
    upserts.record_price_revisions(store, inputs.read(PRICE_BATCHES))
    return store.read(schemas.PRICE_REVISIONS)


def restatement_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute how the pending price batches would restate each fund's history, return and maximum drawdown."""
    inputs = Inputs.of(spark, tables)
    pending_df = records.get_latest_price_records(inputs.read(PRICE_BATCHES))
    return restatement.compute_restatement_impact(
        inputs.prices, pending_df, inputs.dividends
    )


def approx_upload_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return approximate distinct counts of tickers and bars per upload day, plus the cumulative bar count."""
    return records.profile_uploads(Inputs.of(spark, tables).read(PRICE_BATCHES))
