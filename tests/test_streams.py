"""Streaming tests for late-arriving data, restarts and replays. The malformed responses are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from fundloom import schemas
from fundloom.plans import ingest, metrics, workflows
from fundloom.plans.metrics_view import METRICS_VIEW
from fundloom.plans.workflows import Settings
from fundloom.schemas import (
    AUDIT_COLUMNS,
    BAR_KEY,
    DIVIDEND_LANDING,
    METRICS,
    PRICE_LANDING,
    PRICES,
    QUOTE_LANDING,
)
from fundloom.sources.inputs import Inputs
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
    make_dividend_cells,
    make_response,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, tmp_path)


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def test_streaming_refresh_matches_batch_after_mid_batch_failure(
    inputs, tmp_path, progress, monkeypatch
):
    write_input_file(tmp_path, schemas.FUNDS, [{"ticker": "A"}, {"ticker": "IDLE"}])
    write_input_file(
        tmp_path, PRICES, make_bars("A", [100, 101, 102]) + make_bars("IDLE", [5, 6])
    )
    write_input_file(tmp_path, schemas.DIVIDENDS)
    lake = inputs.working_lake()
    metrics.materialize_metrics(lake.store, NOW)

    def run_stream():
        landing_streams = (
            inputs.stream(PRICE_LANDING),
            inputs.stream(DIVIDEND_LANDING),
        )
        query = refresh.refresh_from_responses(
            lake.store, *landing_streams, inputs.funds, Settings(LATER), progress
        )
        query.awaitTermination()

    write_input_file(
        tmp_path,
        PRICE_LANDING,
        [
            make_response(
                9,
                "a",
                [make_bar_cells("113/01/02", "50"), make_bar_cells("113/01/03", "51")],
            )
        ],
    )
    write_input_file(
        tmp_path,
        DIVIDEND_LANDING,
        [make_response(9, "A", [make_dividend_cells("113/01/03", "2")])],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(metrics, "fund_metrics", lambda *_, **__: 1 / 0)
        run_stream()

    late_responses = [
        make_response(
            1,
            "A",
            [make_bar_cells("113/01/02", "77"), make_bar_cells("113/01/04", "40")],
        )
    ]
    write_input_file(
        tmp_path,
        PRICE_LANDING,
        [*late_responses, make_response(2, "IDLE", [], body="<html>")],
    )
    write_input_file(
        tmp_path,
        DIVIDEND_LANDING,
        [make_response(1, "A", [make_dividend_cells("113/01/03", "7")])],
    )
    run_stream()

    batch_lake = inputs.working_lake()
    workflows.run_daily_refresh(batch_lake, inputs, Settings(LATER, empty_streak=None))
    for spec in schemas.STORE_TABLES:
        assert_same_rows(
            lake.store.read(spec).drop(*AUDIT_COLUMNS),
            batch_lake.store.read(spec).drop(*AUDIT_COLUMNS),
        )
    assert collect_sorted(lake.store.read(PRICES), "adjusted_close", by=BAR_KEY) == [
        100,
        100,
        102,
        80,
        5,
        6,
    ]
    assert set(collect_sorted(lake.store.read(METRICS), "ticker", "updated_at")) == {
        ("A", LATER),
        ("IDLE", NOW),
    }


def run_streaming_refresh(lake, inputs, checkpoint_dir):
    landing_streams = (inputs.stream(PRICE_LANDING), inputs.stream(DIVIDEND_LANDING))
    refresh.refresh_from_responses(
        lake.store, *landing_streams, inputs.funds, Settings(LATER), checkpoint_dir
    ).awaitTermination()


@pytest.mark.parametrize(
    "failing_write", ["upsert_metrics", "write_back_adjusted_close"]
)
def test_stream_completes_interrupted_initial_materialization(
    inputs, tmp_path, progress, failing_write
):
    write_input_file(tmp_path, schemas.FUNDS, [{"ticker": "A"}])
    write_input_file(
        tmp_path, PRICES, make_bars("A", [10]) + make_bars("IDLE", [100, 50, 55])
    )
    write_input_file(
        tmp_path,
        PRICE_LANDING,
        [make_response(1, "A", [make_bar_cells("113/01/02", "11")])],
    )
    write_input_file(
        tmp_path,
        DIVIDEND_LANDING,
        [make_response(1, "A", [make_dividend_cells("113/01/02", "1")])],
    )
    write_input_file(tmp_path, schemas.DIVIDENDS)
    lake = inputs.working_lake()
    batch_lake = inputs.working_lake()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(metrics, failing_write, lambda *_: 1 / 0)
        run_streaming_refresh(lake, inputs, progress)
    run_streaming_refresh(lake, inputs, progress)

    workflows.run_daily_refresh(batch_lake, inputs, Settings(LATER))
    for spec in schemas.STORE_TABLES:
        assert_same_rows(lake.store.read(spec), batch_lake.store.read(spec))
    assert collect_sorted(lake.store.read(PRICES), "adjusted_close", by=BAR_KEY) == [
        10,
        11,
        100,
        100,
        110,
    ]


def test_stale_streamed_response_does_not_overwrite_newer_batch_load(
    spark, lake, inputs, tmp_path, progress
):
    write_input_file(tmp_path, schemas.FUNDS, [{"ticker": "A"}])
    newer_price_df = make_df(
        spark,
        PRICE_LANDING,
        [make_response(9, "A", [make_bar_cells("113/01/02", "109")])],
    )
    newer_dividend_df = make_df(
        spark,
        DIVIDEND_LANDING,
        [make_response(9, "A", [make_dividend_cells("113/01/02", "9")])],
    )
    ingest.ingest_price_history(lake.store, newer_price_df, inputs.funds, NOW)
    ingest.ingest_dividends(lake.store, newer_dividend_df, NOW)

    write_input_file(
        tmp_path,
        PRICE_LANDING,
        [make_response(1, "A", [make_bar_cells("113/01/02", "91")])],
    )
    write_input_file(
        tmp_path,
        DIVIDEND_LANDING,
        [make_response(1, "A", [make_dividend_cells("113/01/02", "1")])],
    )
    run_streaming_refresh(lake, inputs, progress)
    assert collect_sorted(
        lake.store.read(METRICS), "adjusted_close", "dividend_12m"
    ) == [(109, 9)]

    write_input_file(
        tmp_path,
        PRICE_LANDING,
        [make_response(10, "A", [make_bar_cells("113/01/02", "110")])],
    )
    run_streaming_refresh(lake, inputs, progress)
    assert collect_sorted(lake.store.view(METRICS_VIEW), "adjusted_close") == [110]


def test_upsert_ignores_stale_records_and_is_idempotent_on_full_replay(
    lake, inputs, tmp_path
):
    def make_record(batch_id, pos, close):
        return {
            "batch_id": batch_id,
            "pos": pos,
            "ticker": "a",
            "trade_date": day(0),
            "close": close,
        }

    for records in (
        [make_record(5, 2, 3.0), make_record(6, 0, float("nan"))],
        [make_record(5, 1, 2.0), make_record(4, 9, 1.0)],
    ):
        write_input_file(tmp_path, schemas.PRICE_BATCHES, records)
    for checkpoint_name, clock in (("first", lambda: NOW), ("replay", lambda: LATER)):
        stream_df = inputs.stream(schemas.PRICE_BATCHES, files_per_batch=1)
        refresh.upsert_price_records(
            lake.store, stream_df, str(tmp_path / checkpoint_name), clock
        ).awaitTermination()
        assert collect_sorted(
            lake.store.read(PRICES), "ticker", "close", "updated_at"
        ) == [("A", 3, NOW)]


def test_late_quote_updates_previous_close_but_not_latest_close(
    lake, inputs, tmp_path, progress
):
    batches = [
        ([(5, "113/01/10", "12")], (12, None, None)),
        ([(1, "113/01/10", "99"), (2, "113/01/02", "0")], (12, 0, None)),
        ([(7, "113/01/05", "8")], (12, 8, 0.5)),
        ([(6, "113/01/05", "99"), (8, "113/01/02", "99")], (12, 8, 0.5)),
    ]
    for quotes, expected in batches:
        write_input_file(
            tmp_path,
            QUOTE_LANDING,
            [
                make_response(seq, "A", [make_bar_cells(trade_date, close)])
                for seq, trade_date, close in quotes
            ],
        )
        monitors.start_quote_monitor(
            lake.analytics, inputs.stream(QUOTE_LANDING), progress
        ).awaitTermination()
        assert collect_sorted(
            lake.analytics.read(schemas.QUOTE_BOARD),
            "close",
            "previous_close",
            "change_rate",
        ) == [expected]


def test_feed_health_counts_replayed_and_late_responses_once(
    lake, inputs, tmp_path, progress, monkeypatch
):
    def run_stream():
        feed_streams = [(schemas.QUOTE_FEED, inputs.stream(QUOTE_LANDING))]
        monitors.start_feed_health_monitor(
            lake.analytics, feed_streams, progress
        ).awaitTermination()

    write_input_file(
        tmp_path,
        QUOTE_LANDING,
        [
            make_response(1, "A", [0, 0]),
            make_response(2, "A", [], fetched_at=datetime(2030, 1, 1)),
        ],
    )
    original_upsert_into = monitors.upsert_into
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(
            monitors, "upsert_into", lambda *args: original_upsert_into(*args) / 0
        )
        run_stream()
    write_input_file(tmp_path, QUOTE_LANDING, [make_response(3, "A", [0], ok=False)])
    run_stream()

    counts = collect_sorted(
        lake.analytics.read(schemas.FEED_HEALTH),
        "hour_start",
        "responses",
        "elements",
        "error_share",
    )
    assert counts == [
        (NOW.replace(minute=0), 2, 2, 0.5),
        (datetime(2030, 1, 1), 1, 0, 0),
    ]


def test_late_bar_updates_or_retracts_split_alert(
    spark, lake, inputs, tmp_path, progress
):
    dividends_df = make_df(spark, schemas.DIVIDENDS, [make_dividend("EX", 1, 1)])
    initial_bars = (
        make_bars("A", [100])
        + make_bars("A", [64], first=9)
        + make_bars("B", [10, 20])
        + make_bars("EX", [100, 50])
    )
    batches = [
        (initial_bars, [("A", 100, "split"), ("B", 10, "reverse_split")]),
        (
            make_bars("A", [90, None], first=2),
            [("A", 90, "split"), ("B", 10, "reverse_split")],
        ),
        (make_bars("A", [75], first=5), [("B", 10, "reverse_split")]),
    ]
    for bars, expected in batches:
        write_input_file(tmp_path, PRICES, bars)
        query = monitors.start_split_monitor(
            lake.analytics, inputs.stream(PRICES), dividends_df, progress
        )
        query.awaitTermination()
        assert (
            collect_sorted(
                lake.analytics.read(schemas.SPLIT_ALERTS),
                "ticker",
                "previous_close",
                "kind",
            )
            == expected
        )
