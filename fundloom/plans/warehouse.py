"""Warehouse jobs: sync the store to the raw layer, publish analytics and maintain raw tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    max_by,
    regexp_extract,
    struct,
    trunc,
)

from fundloom.functions.dates import in_date_range
from fundloom.operators import raw_layer
from fundloom.operators.indicators import build_numbered_series
from fundloom.operators.keyed import union_batches
from fundloom.operators.metrics import get_latest_rows
from fundloom.operators.skew import broadcast_if_small
from fundloom.plans.runs import Report, run_concurrently
from fundloom.schemas import (
    BAR_KEY,
    LATEST_METRICS,
    METRICS,
    PRICE_SERIES,
    SERVING_METRICS,
    STORE_TABLES,
    TableSpec,
)
from fundloom.session import checkpoint
from fundloom.sources.external import Source
from fundloom.sources.lake import Layer
from fundloom.sources.tables import Table, check_load_mode

# The column summed as each table's control total in the control report.
_CONTROL_TOTAL_COLUMNS = {
    "prices": "close",
    "dividends": "cash_dividend",
    "metrics": "adjusted_close",
}


def sync_raw_layer(
    source: Source, raw: Layer, mode: str = "replace", load_id: str | None = None
) -> Report:
    """Copy prices, dividends and metrics to the raw layer. Return each table's row count after the load.

    Append mode appends every source row, producing duplicate keys. Passing a ``load_id`` makes the append
    idempotent across retries.
    """
    check_load_mode(mode)
    raw.create()

    def copy_table(spec: TableSpec) -> int:
        table = raw.table(spec)
        table.load(source.read(spec), mode, load_id)
        if not table.exists():
            raise RuntimeError(
                f"{spec.name} is missing from the raw layer after its load"
            )
        return table.read().count()

    return run_concurrently(
        raw.spark, {spec.name: partial(copy_table, spec) for spec in STORE_TABLES}
    )


def publish_views(
    raw: Layer, analytics: Layer, specs: tuple[TableSpec, ...] = STORE_TABLES
) -> None:
    """Create or replace the views over the raw tables. The metrics view exposes only the serving columns."""
    raw.create()
    analytics.create()
    for spec in specs:
        columns = (*BAR_KEY, *SERVING_METRICS) if spec is METRICS else spec.columns
        analytics.replace_view(
            spec.name, f"SELECT {', '.join(columns)} FROM {raw.table(spec).register()}"
        )


def publish_analytics(raw: Layer, analytics: Layer) -> Report:
    """Replace the three views and the snapshot of each fund's latest metrics."""
    publish_views(raw, analytics)
    snapshot = analytics.replace_table(
        LATEST_METRICS, get_latest_rows(raw.read(METRICS))
    )
    return {LATEST_METRICS.name: snapshot.read().count()}


def serve_date_range(
    analytics: Layer, start: date | None, end: date | None
) -> DataFrame:
    """Join the published price, dividend and metrics views by ticker and ``row_date``, from ``start`` to ``end``.

    A ``None`` bound is open-ended. Partitions outside the range are pruned.
    """
    join_keys = ["ticker", "row_date"]
    views = (
        analytics.view(spec.name).withColumnRenamed(spec.date_column, "row_date")
        for spec in STORE_TABLES
    )
    prices_df, dividends_df, metrics_df = (
        view.filter(in_date_range(col("row_date"), start, end)) for view in views
    )
    bars_df = prices_df.select(
        *join_keys, lit(True).alias("has_price"), "close", "volume"
    )
    payments_df = dividends_df.select(
        *join_keys, lit(True).alias("has_dividend"), "cash_dividend"
    )
    return (
        bars_df.join(metrics_df, join_keys, "left")
        .join(payments_df, join_keys, "full")
        .fillna(False)
        .select(
            *join_keys,
            "has_price",
            "has_dividend",
            "close",
            "volume",
            "cash_dividend",
            *SERVING_METRICS,
        )
    )


def count_files_in_range(
    raw: Layer, start: date | None, end: date | None
) -> dict[str, Report]:
    """Return, per raw table, the number of files scanned for the date range and the total file count."""

    def count_files(spec: TableSpec) -> Report:
        scanned_files, total_files = (
            len(df.inputFiles()) for df in (raw.read(spec, start, end), raw.read(spec))
        )
        return {"files_opened": scanned_files, "files_held": total_files}

    return run_concurrently(
        raw.spark, {spec.name: partial(count_files, spec) for spec in STORE_TABLES}
    )


def join_raw_tables_by_day(raw: Layer) -> DataFrame:
    """Return each raw table's row count and latest row per ticker and ``row_date``."""
    table_dfs = (
        raw.read(spec).select(
            "ticker",
            col(spec.date_column).alias("row_date"),
            struct("*").alias(spec.name),
        )
        for spec in STORE_TABLES
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)
        .groupBy("ticker", "row_date")
        .agg(
            *(count(spec.name).alias(f"{spec.name}_rows") for spec in STORE_TABLES),
            *(
                max_by(spec.name, f"{spec.name}.updated_at").alias(spec.name)
                for spec in STORE_TABLES
            ),
        )
    )


def build_control_report(raw: Layer) -> DataFrame:
    """Return counts, date range and a control total per raw table and month, for reconciliation with the source."""
    combined_df = union_batches(
        raw.read(spec).select(
            lit(spec.name).alias("table_name"),
            "ticker",
            col(spec.date_column).alias("row_date"),
            col(_CONTROL_TOTAL_COLUMNS[spec.name]).alias("row_value"),
        )
        for spec in STORE_TABLES
    )
    return combined_df.groupBy(
        "table_name", trunc("row_date", "month").alias("month_start")
    ).agg(
        *_coverage_aggregates("row_date"),
        F.sum("row_value").cast("double").alias("value_sum"),
    )


def build_partition_report(table: Table) -> DataFrame:
    """Return counts and date range per physical partition, derived from each row's input file path."""
    period = regexp_extract(input_file_name(), r"/period=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    return (
        table.read()
        .withColumn("period", period)
        .groupBy("period")
        .agg(*_coverage_aggregates(table.spec.date_column))
    )


def sync_changes(source_df: DataFrame, table: Table) -> int:
    """Incrementally sync the rows changed at or after the raw table's latest ``updated_at``.

    Each changed row replaces all raw rows with its key. The watermark is read from the table itself and
    advances with the write, so an interrupted run loses no changes. Return the number of rows synced.
    """
    watermark = table.create().read().agg(F.max("updated_at").cast("string")).first()[0]
    changes_df = checkpoint(
        source_df.filter(col("updated_at") >= lit(watermark).cast("timestamp_ntz"))
        if watermark
        else source_df
    )
    keys_df = broadcast_if_small(changes_df.select(*table.spec.keys))
    table.rewrite(
        lambda stored_df: _append_rows(
            stored_df.join(keys_df, keys_df.columns, "left_anti"), changes_df
        ),
        near=changes_df,
    )
    return changes_df.count()


def backfill_range(source_df: DataFrame, table: Table, start: date, end: date) -> None:
    """Overwrite the raw rows dated from ``start`` to ``end`` with the source rows, leaving other dates unchanged."""
    date_column = table.spec.date_column
    in_range = col(date_column).between(str(start), str(end))
    affected_dates_df = (
        table.create()
        .read(start, end)
        .select(date_column)
        .union(source_df.select(date_column))
        .filter(in_range)
    )
    table.rewrite(
        lambda stored_df: _append_rows(
            stored_df.filter(~in_range), source_df.filter(in_range)
        ),
        near=affected_dates_df,
    )


def compact_table(table: Table) -> DataFrame:
    """Remove duplicates and superseded versions from a raw table. Return the remaining rows with conflicts flagged."""
    compacted_df = checkpoint(raw_layer.compact(table.read(), table.spec.keys))
    table.replace(compacted_df)
    return compacted_df


def export_price_series(
    prices_df: DataFrame, funds_df: DataFrame, output_dir: str
) -> Table:
    """Overwrite the export of the tracked funds' bars, with each fund in a single file and sorted by date."""
    table = Table(prices_df.sparkSession, output_dir, PRICE_SERIES)
    table.replace(build_numbered_series(prices_df, funds_df), clustered=True)
    return table


def _coverage_aggregates(date_column: str) -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_distinct("ticker").alias("ticker_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    ]


def _append_rows(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return stored_df.unionByName(new_df, allowMissingColumns=True)
