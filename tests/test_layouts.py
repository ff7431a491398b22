"""Tests that I/O for small batches and selective reads scales with the data accessed, not with table size."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from fundloom import schemas
from fundloom.plans import metrics, warehouse
from fundloom.plans.upserts import upsert_into
from fundloom.plans.workflows import Settings
from fundloom.schemas import BAR_KEY, DIVIDENDS, PRICES, STORE_TABLES
from fundloom.sources import tables
from fundloom.sources.inputs import Inputs
from fundloom.sources.lake import Lake
from fundloom.sources.layouts import PartitionLayout
from fundloom.sources.tables import Table
from fundloom.streaming import monitors, refresh
from tests.builders import (
    LATER,
    NOW,
    make_bar_cells,
    make_bars,
    day,
    make_dividend,
    make_df,
    write_input_file,
    collect_sorted,
    make_response,
)

TICKERS = [f"T{i}" for i in range(24)]
HISTORY = [bar for ticker in TICKERS for bar in make_bars(ticker, [10, 11, 12])]


@pytest.fixture
def opened(monkeypatch):
    """Record the bucketed table files listed by each Parquet read."""
    files = []
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        files.extend(file for file in df.inputFiles() if "/bucket=" in file)
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    return files


def get_file_buckets(files):
    return {re.search(r"(\w+)/data/.*bucket=(\d+)", file).groups() for file in files}


def list_input_files(layer, specs):
    return {file for spec in specs for file in layer.read(spec).inputFiles()}


def sum_plan_metric(df, node_prefix, metric_name):
    """Execute ``df`` and sum a metric over the executed plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric_name).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_streaming_refresh_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, opened
):
    store = Lake.scratch(spark, PartitionLayout("year", buckets=5)).store
    inputs = Inputs(spark, tmp_path)
    store.table(PRICES).replace(make_df(spark, PRICES, HISTORY))
    store.table(DIVIDENDS).replace(
        make_df(spark, DIVIDENDS, [make_dividend(ticker, 1, 1) for ticker in TICKERS])
    )
    metrics.materialize_metrics(store, NOW)
    files_before = list_input_files(store, STORE_TABLES)

    write_input_file(
        tmp_path, schemas.FUNDS, [{"ticker": ticker} for ticker in TICKERS]
    )
    write_input_file(
        tmp_path,
        schemas.PRICE_LANDING,
        [make_response(1, "T3", [make_bar_cells("113/01/03", "12.5")])],
    )
    write_input_file(tmp_path, schemas.DIVIDEND_LANDING)
    landing_streams = (
        inputs.stream(schemas.PRICE_LANDING),
        inputs.stream(schemas.DIVIDEND_LANDING),
    )
    opened.clear()
    refresh.refresh_from_responses(
        store, *landing_streams, inputs.funds, Settings(LATER), f"{tmp_path}/at"
    ).awaitTermination()

    bucket = str(spark.sql("SELECT pmod(hash('T3'), 5)").first()[0])
    assert len(get_file_buckets(files_before)) == 15
    assert get_file_buckets(opened) == {(spec.name, bucket) for spec in STORE_TABLES}
    assert get_file_buckets(files_before ^ list_input_files(store, STORE_TABLES)) == {
        ("prices", bucket),
        ("metrics", bucket),
    }
    assert collect_sorted(
        store.read(schemas.METRICS, start=day(2)), "adjusted_close"
    ) == [12] * 23 + [12.5]


def test_split_monitor_reads_and_rewrites_only_affected_bucket(
    spark, lake, tmp_path, opened
):
    def run_split_monitor(new_bars):
        write_input_file(tmp_path, PRICES, new_bars)
        stream_df = Inputs(spark, tmp_path).stream(PRICES)
        opened.clear()
        monitors.start_split_monitor(
            lake.analytics, stream_df, make_df(spark, DIVIDENDS), f"{tmp_path}/at"
        ).awaitTermination()
        return get_file_buckets(opened), list_input_files(
            lake.analytics, (schemas.SEEN_CLOSES, schemas.SPLIT_ALERTS)
        )

    _, files_before = run_split_monitor(
        [bar for ticker in TICKERS for bar in make_bars(ticker, [10, 5])]
    )
    buckets_read, files_after = run_split_monitor(make_bars("T3", [20], first=2))
    assert buckets_read == get_file_buckets(files_before ^ files_after)
    assert sorted(table_name for table_name, _ in buckets_read) == [
        "seen_closes",
        "split_alerts",
    ]
    assert lake.analytics.read(schemas.SPLIT_ALERTS).count() == len(TICKERS) + 1


def test_upsert_does_not_shuffle_unmatched_rows_or_rewrite_files_on_insert(
    spark, monkeypatch
):
    table = Lake.scratch(spark, PartitionLayout("year", buckets=1)).store.table(PRICES)
    table.replace(make_df(spark, PRICES, HISTORY))
    original_write, write_stats = Table._write, []

    def spy_write(table, df, *args):
        write_stats.append(
            (df.count(), sum_plan_metric(df, "Exchange", "shuffleRecordsWritten"))
        )
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    for close, day_offset in [(13, 3), (14, 3), (9, 0)]:
        upsert_into(
            table, make_df(spark, PRICES, make_bars("T0", [close], first=day_offset))
        )
    assert write_stats == [(1, 1), (1, 2), (len(HISTORY), 2)]
    assert collect_sorted(
        table.read().filter("ticker = 'T0'"), "close", by=BAR_KEY
    ) == [9, 11, 12, 14]


def test_partition_with_many_small_files_is_compacted(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "_FILES_PER_PARTITION", 2)
    table, file_counts = lake.store.table(PRICES), []
    for day_offset, num_days in [(0, 2), (2, 1), (3, 1), (4, 1)]:
        upsert_into(
            table,
            make_df(
                spark,
                PRICES,
                make_bars(
                    "A", range(day_offset, day_offset + num_days), first=day_offset
                ),
            ),
        )
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 3, 1]
    assert collect_sorted(table.read(), "close") == [0, 1, 2, 3, 4]


def test_table_keeps_partition_layout_until_repartitioned(spark):
    lake = Lake.scratch(spark, PartitionLayout(buckets=3))
    lake.store.table(PRICES).create()
    table = Lake(
        spark, lake.root, lake.name, PartitionLayout("day", buckets=7)
    ).store.table(PRICES)
    table.replace(make_df(spark, PRICES, HISTORY))
    assert len(table.read().inputFiles()) == 3
    table.rearrange(PartitionLayout("day", buckets=2))
    assert len(table.read().inputFiles()) == 6 and table.read().count() == len(HISTORY)


@pytest.mark.parametrize(
    "grain, files_opened, files_held", [("day", 2, 6), ("month", 2, 4), ("year", 1, 3)]
)
def test_date_range_read_prunes_partitions(spark, grain, files_opened, files_held):
    lake = Lake.scratch(spark, PartitionLayout(grain))
    rows = [
        make_bars("A", [1], first=day_offset)[0] | make_dividend("A", day_offset, 1)
        for day_offset in (-40, 0, 29, 32, 50, 400)
    ]
    for spec in STORE_TABLES:
        lake.raw.table(spec).replace(make_df(spark, spec, rows))
    warehouse.publish_views(lake.raw, lake.analytics)
    start, end = date(2024, 1, 29), date(2024, 2, 2)

    view_df = lake.analytics.view(PRICES.name)
    assert view_df.columns == list(PRICES.columns)
    for filtered_df in (
        view_df.filter(f"trade_date BETWEEN '{start}' AND '{end}'"),
        lake.raw.read(PRICES, start, end),
    ):
        assert sum_plan_metric(filtered_df, "Scan parquet", "numFiles") == files_opened
        assert collect_sorted(filtered_df, "trade_date") == [day(29), day(32)]

    served_df = warehouse.serve_date_range(lake.analytics, start, end)
    assert sum_plan_metric(served_df, "Scan parquet", "numFiles") == 3 * files_opened
    expected_report = {"files_opened": files_opened, "files_held": files_held}
    assert (
        list(warehouse.count_files_in_range(lake.raw, start, end).values())
        == [expected_report] * 3
    )
    for bounds, expected_count in [
        ((None, start), 2),
        ((end, None), 3),
        ((end, start), 0),
    ]:
        assert (
            warehouse.serve_date_range(lake.analytics, *bounds).count()
            == expected_count
        )
