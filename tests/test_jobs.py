"""Tests for batch job reports, idempotency and resuming after a failure. All malformed responses are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from fundloom.plans import ingest, metrics, warehouse, workflows
from fundloom.plans.metrics_view import METRICS_VIEW
from fundloom.plans.upserts import upsert_into
from fundloom.plans.workflows import Settings
from fundloom.schemas import (
    BAR_KEY,
    DIVIDEND_LANDING,
    DIVIDENDS,
    FUNDS,
    LATEST_METRICS,
    METRICS,
    PRICE_FEED,
    PRICE_LANDING,
    PRICES,
    REJECTED_FEED_ROWS,
    SERVING_METRICS,
    STORE_TABLES,
)
from fundloom.sources.external import TsvSource
from fundloom.sources.inputs import Inputs
from fundloom.sources.lake import Lake
from fundloom.sources.layouts import PartitionLayout
from fundloom.sources.tables import Table
from tests.builders import (
    LATER,
    NOW,
    STORED_AT,
    make_bar_cells,
    make_bars,
    day,
    make_dividend,
    make_df,
    write_input_file,
    collect_sorted,
    make_dividend_cells,
    make_response,
)
from tests.comparison import assert_same_rows


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


@pytest.fixture
def inputs(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    write_input_file(input_dir, FUNDS, [{"ticker": "A"}])
    write_input_file(
        input_dir,
        DIVIDEND_LANDING,
        [make_response(1, "a", [make_dividend_cells("113年01月04日", "1")])],
    )
    responses = [
        make_response(1, "A", [make_bar_cells("113/01/02", "99"), "subtotal"]),
        make_response(
            2,
            "a",
            [
                make_bar_cells("113/01/02", "100"),
                make_bar_cells("113/01/03", "50"),
                make_bar_cells("113/01/04", "55"),
            ],
        ),
        make_response(3, "A", [make_bar_cells("113/01/02", "1")], ok=False),
        make_response(4, "A", [], date(2024, 2, 1)),
        make_response(5, "A", [], date(2024, 3, 1)),
        make_response(6, "A", [make_bar_cells("113/04/01", "56")], date(2024, 4, 1)),
        make_response(7, "A", [make_bar_cells("115/01/05", "57")], date(2026, 1, 1)),
        make_response(8, "UNTRACKED", [make_bar_cells("113/01/02")]),
    ]
    write_input_file(input_dir, PRICE_LANDING, responses)
    return Inputs(spark, input_dir)


def test_price_ingest_reports_counts_and_is_idempotent(lake, inputs):
    ingest_args = (lake.store, inputs.landing(PRICE_FEED), inputs.funds)
    report = ingest.ingest_price_history(*ingest_args, NOW)
    assert report == {
        "failed": 1,
        "undecodable": 0,
        "empty": 2,
        "rejected_rows": 1,
        "valid_rows": 5,
        "rows_loaded": 3,
    }
    loaded_df = lake.store.read(PRICES)
    assert collect_sorted(loaded_df, "close", by=BAR_KEY) == [100, 50, 55]

    ingest.ingest_price_history(*ingest_args, LATER)
    assert_same_rows(lake.store.read(PRICES), loaded_df)

    ingest.ingest_price_history(*ingest_args, LATER, empty_streak=None)
    assert collect_sorted(lake.store.read(PRICES), "close", by=BAR_KEY) == [
        100,
        50,
        55,
        56,
    ]


def test_quarantine_is_idempotent(lake, inputs):
    for _ in range(2):
        ingest.quarantine_rejected_rows(
            lake.store, [(PRICE_FEED, inputs.landing(PRICE_FEED))]
        )
    assert collect_sorted(
        lake.store.read(REJECTED_FEED_ROWS), "batch_seq", "reason"
    ) == [(1, "not_list")]


def test_materialize_metrics_updates_adjusted_close_and_preserves_created_at(
    spark, lake
):
    store = lake.store
    store.table(PRICES).replace(
        make_df(spark, PRICES, make_bars("A", [100, 50, None, 55], adjusted_close=100))
    )
    metrics.materialize_metrics(store, NOW)
    assert collect_sorted(
        store.read(PRICES), "adjusted_close", "updated_at", by=BAR_KEY
    ) == [
        *[(100, STORED_AT)] * 3,
        (110, NOW),
    ]
    assert collect_sorted(store.view(METRICS_VIEW), "adjusted_close") == [100, 100, 110]

    upsert_into(
        store.table(PRICES), make_df(spark, PRICES, make_bars("A", [None, 60], first=3))
    )
    metrics.materialize_metrics(store, LATER, threshold=0.6)
    stored_rows = collect_sorted(
        store.read(METRICS), "adjusted_close", "created_at", "updated_at", by=BAR_KEY
    )
    assert stored_rows == [(100, NOW, LATER), (50, NOW, LATER), (60, LATER, LATER)]


def test_single_fund_refresh_does_not_rewrite_other_partitions(spark, lake):
    store = lake.store
    store.table(PRICES).replace(
        make_df(
            spark,
            PRICES,
            [bar for ticker in "ABCDEF" for bar in make_bars(ticker, [10, 11])],
        )
    )
    metrics.materialize_metrics(store, NOW)
    files_before = {
        spec.name: set(store.read(spec).inputFiles()) for spec in (PRICES, METRICS)
    }

    upsert_into(
        store.table(PRICES), make_df(spark, PRICES, make_bars("A", [9.9], first=400))
    )
    metrics.materialize_metrics(
        store, LATER, tickers=make_df(spark, FUNDS, [{"ticker": "A"}])
    )

    assert set(collect_sorted(store.read(METRICS), "ticker", "mdd")) == {
        ("A", -0.1),
        *((ticker, 0) for ticker in "BCDEF"),
    }
    assert store.read(METRICS).count() == 13
    assert files_before["prices"] < set(store.read(PRICES).inputFiles())
    assert (
        len(files_before["metrics"] - set(store.read(METRICS).inputFiles()))
        == 1
        < len(files_before["metrics"])
    )


def test_failed_stage_blocks_downstream_stages_and_rerun_resumes_from_it(
    lake, inputs, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ingest, "ingest_price_history", stop)
        workflows.run_stages(lake, inputs, Settings(NOW), run_id="nightly")
    assert lake.store.read(DIVIDENDS).count() == 1
    assert not lake.store.table(METRICS).exists()

    monkeypatch.setattr(ingest, "ingest_dividends", stop)
    reports = workflows.run_stages(lake, inputs, Settings(NOW), run_id="nightly")
    assert tuple(reports) == workflows.STAGES
    assert reports["dividends"]["rows_loaded"] == 1
    assert collect_sorted(
        lake.analytics.view(LATEST_METRICS.name), "trade_date", "tri_total_return"
    ) == [(day(3), 0.11)]
    assert lake.analytics.view(METRICS.name).columns == [*BAR_KEY, *SERVING_METRICS]
    assert_same_rows(lake.analytics.view(PRICES.name), lake.store.read(PRICES))


def test_resumed_append_does_not_duplicate_rows(spark, lake, monkeypatch):
    for spec in STORE_TABLES:
        lake.store.table(spec).replace(
            make_df(spark, spec, [make_bars("A", [1])[0] | make_dividend("A", 0, 1)])
        )
    workflows.run_warehouse_refresh(lake, "replace")

    original_load = Table.load
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            Table,
            "load",
            lambda table, *args: (
                stop() if table.spec is METRICS else original_load(table, *args)
            ),
        )
        workflows.run_warehouse_refresh(lake, "append", run_id="second")
    assert lake.analytics.read(LATEST_METRICS).count() == 1

    reports = workflows.run_warehouse_refresh(lake, "append", run_id="second")
    assert reports == {
        "sync": {"prices": 2, "dividends": 2, "metrics": 2},
        "publish": {"metrics_latest": 2},
    }


def test_warehouse_is_published_only_after_all_dumps_load(spark, lake, tmp_path):
    tsv_source = TsvSource(spark, str(tmp_path))
    row = make_bars("007", [1], tri_total_return=9.5)[0] | make_dividend(
        "007", 0, 1, short_name=" two\nlines "
    )
    lake.raw.table(METRICS).replace(make_df(spark, METRICS, make_bars("OLD", [1])))
    for spec in (PRICES, DIVIDENDS):
        tsv_source.write(spec, make_df(spark, spec, [row]))
    with pytest.raises(PySparkException, match="metrics"):
        workflows.run_warehouse_refresh(lake, run_id="outside", source=tsv_source)
    assert collect_sorted(lake.raw.read(METRICS), "ticker") == [
        "OLD"
    ] and not lake.analytics.has_view(PRICES.name)

    tsv_source.write(METRICS, make_df(spark, METRICS, [row]))
    workflows.run_warehouse_refresh(lake, run_id="outside", source=tsv_source)
    for spec in STORE_TABLES:
        assert_same_rows(lake.raw.read(spec), make_df(spark, spec, [row]))
    assert collect_sorted(
        lake.analytics.view(LATEST_METRICS.name), "ticker", "tri_total_return"
    ) == [("007", 9.5)]


def test_dividend_backfill_respects_date_range_and_refreshes_affected_funds_on_resume(
    spark, tmp_path, monkeypatch
):
    write_input_file(
        tmp_path, PRICES, make_bars("A", [10] * 5) + make_bars("B", [10] * 5)
    )
    write_input_file(tmp_path, DIVIDENDS, [make_dividend("A", 0, 7)])
    dividend_rows = [
        make_dividend_cells(f"113/01/0{day_of_month}", "1")
        for day_of_month in (1, 2, 3, 4)
    ]
    failed_response = make_response(3, "B", [], ok=False)
    write_input_file(
        tmp_path,
        DIVIDEND_LANDING,
        [
            make_response(1, "a", dividend_rows),
            make_response(2, "B", dividend_rows[3:]),
            failed_response,
        ],
    )
    inputs = Inputs(spark, tmp_path)
    lake = inputs.working_lake()
    metrics.materialize_metrics(lake.store, NOW)
    assert (
        ingest.ingest_dividends(
            lake.store, inputs.read(DIVIDEND_LANDING), NOW, day(2), day(1)
        )["rows_loaded"]
        == 0
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(metrics, "materialize_metrics", stop)
        workflows.backfill_dividends(
            lake, inputs, Settings(LATER), day(1), day(2), run_id="once"
        )
    reports = workflows.backfill_dividends(
        lake, inputs, Settings(LATER), day(1), day(2), run_id="once"
    )

    assert (
        reports["dividends"].items()
        >= {"failed": 1, "rows_loaded": 2, "rows_outside_range": 3}.items()
    )
    assert collect_sorted(lake.store.read(DIVIDENDS), "ex_date", "cash_dividend") == [
        (day(0), 7),
        (day(1), 1),
        (day(2), 1),
    ]
    latest_metrics = collect_sorted(
        lake.store.read(METRICS, start=day(4)),
        "ticker",
        "tri_total_return",
        "updated_at",
    )
    assert latest_metrics == [("A", 0.21, LATER), ("B", 0, NOW)]


def test_invalid_arguments_raise_before_any_write(lake, inputs):
    with pytest.raises(ValueError, match="mode"):
        workflows.run_warehouse_refresh(lake, "apend")
    with pytest.raises(ValueError, match="stages"):
        workflows.run_stages(lake, inputs, Settings(NOW), ["prices", "metric"])
    with pytest.raises(ValueError, match="run id"):
        workflows.run_stages(lake, inputs, Settings(NOW), run_id="../elsewhere")
    assert not any(layer.table(PRICES).exists() for layer in (lake.store, lake.raw))


def test_incremental_sync_copies_only_rows_changed_since_watermark(spark, lake):
    table = lake.raw.table(DIVIDENDS)
    initial_rows = [
        make_dividend("OLD", 0, 1),
        *[make_dividend("AT", 400, 1, updated_at=NOW)] * 2,
    ]
    assert warehouse.sync_changes(make_df(spark, DIVIDENDS, initial_rows), table) == 3

    changed_rows = [
        make_dividend("OLD", 0, 2),
        make_dividend("AT", 400, 2, updated_at=NOW),
        make_dividend("NEW", 800, 2, updated_at=LATER),
    ]
    for expected_count in (2, 1):
        assert (
            warehouse.sync_changes(make_df(spark, DIVIDENDS, changed_rows), table)
            == expected_count
        )
        assert collect_sorted(table.read(), "ticker", "cash_dividend") == [
            ("AT", 2),
            ("NEW", 2),
            ("OLD", 1),
        ]


def test_backfill_clears_stale_partitions_and_preserves_rows_outside_range(spark):
    table = Lake.scratch(spark, PartitionLayout("month")).raw.table(DIVIDENDS)
    table.replace(
        make_df(
            spark,
            DIVIDENDS,
            [
                make_dividend("A", day_offset, 1)
                for day_offset in (9, 9, 10, 40, 71, 200)
            ],
        )
    )
    source_df = make_df(
        spark,
        DIVIDENDS,
        [make_dividend("A", day_offset, 2) for day_offset in (9, 70, 71)],
    )
    warehouse.backfill_range(source_df, table, day(10), day(70))
    expected = [(day(9), 1), (day(9), 1), (day(70), 2), (day(71), 1), (day(200), 1)]
    assert collect_sorted(table.read(), "ex_date", "cash_dividend") == expected


def test_compaction_keeps_conflicting_versions(spark, lake):
    table = lake.raw.table(DIVIDENDS)
    rows = [
        make_dividend("A", 0, 1),
        make_dividend("A", 0, 2, updated_at=NOW),
        make_dividend("B", 0, 3),
        make_dividend("B", 0, None),
    ]
    table.replace(make_df(spark, DIVIDENDS, rows * 2))
    compacted_rows = collect_sorted(
        warehouse.compact_table(table), "cash_dividend", "conflict", "rows_before"
    )
    assert compacted_rows == [(2, False, 4), (3, True, 4), (None, True, 4)]
    assert collect_sorted(table.read(), "cash_dividend") == [2, 3, None]
