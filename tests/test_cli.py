"""Tests that each CLI load and stream command writes to its target table."""

import json

import pytest

from fundloom import cli, schemas
from fundloom.sources.external import TsvSource
from fundloom.sources.lake import Lake
from tests.builders import (
    NOW,
    make_bar_cells,
    make_bars,
    day,
    make_dividend,
    write_input_file,
    collect_sorted,
    make_dividend_cells,
    make_response,
)


@pytest.fixture
def job(spark, tmp_path, capsys):
    input_dir = tmp_path / "inputs"
    batch_metadata = {
        "batch_id": 1,
        "pos": 0,
        "loaded_at": NOW,
        "carried": ["cash_dividend"],
    }
    write_input_file(
        input_dir, schemas.PRICE_BATCHES, make_bars("A", [1.0], **batch_metadata)
    )
    write_input_file(
        input_dir,
        schemas.DIVIDEND_BATCHES,
        [make_dividend("A", 0, 1, **batch_metadata)],
    )
    write_input_file(
        input_dir,
        schemas.QUOTE_LANDING,
        [
            make_response(1, "A", [make_bar_cells("113/01/02")]),
            make_response(2, "A", ["total"]),
        ],
    )
    write_input_file(input_dir, schemas.PRICES, make_bars("A", [100, 50]))
    for spec in (schemas.DIVIDENDS, schemas.PRICE_LANDING, schemas.DIVIDEND_LANDING):
        write_input_file(input_dir, spec)

    def run_cli(*args):
        cli.main([*args, "--inputs", str(input_dir), "--lake", str(tmp_path / "lake")])
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize(
    "command, layer, spec",
    [
        ("load quotes", "store", schemas.PRICES),
        ("load price-batches", "store", schemas.PRICES),
        ("load dividend-batches", "store", schemas.DIVIDENDS),
        ("load rejects", "store", schemas.REJECTED_FEED_ROWS),
        ("stream records", "store", schemas.PRICES),
        ("stream quotes", "analytics", schemas.QUOTE_BOARD),
        ("stream health", "analytics", schemas.FEED_HEALTH),
        ("stream splits", "analytics", schemas.SPLIT_ALERTS),
    ],
)
def test_command_populates_target_table_and_prints_report(
    spark, job, tmp_path, command, layer, spec
):
    assert json.loads(job(*command.split()))
    assert getattr(Lake(spark, str(tmp_path / "lake")), layer).read(spec).count() == 1


def test_dry_run_does_not_modify_store(spark, job, tmp_path):
    job("load", "price-batches")
    job("query", "ingest_latest_quotes", "--output", str(tmp_path / "trial"))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "trial")), "close") == [
        1,
        10,
    ]
    assert collect_sorted(
        Lake(spark, str(tmp_path / "lake")).store.read(schemas.PRICES), "close"
    ) == [1]


def test_backfill_fund_selection_repartition_sync_and_serve_end_to_end(
    spark, job, tmp_path, capsys
):
    def run_lake_command(*args):
        cli.main([*args, "--lake", str(tmp_path / "lake"), "--name", "served"])
        return json.loads(capsys.readouterr().out)

    write_input_file(
        tmp_path / "inputs",
        schemas.DIVIDEND_LANDING,
        [make_response(1, "A", [make_dividend_cells("113/01/01", "1")])],
    )
    write_input_file(
        tmp_path / "inputs", schemas.FUNDS, [{"ticker": "A", "category": "market_cap"}]
    )
    write_input_file(
        tmp_path / "inputs",
        schemas.FUND_UNITS,
        [{"ticker": "A", "report_date": day(0), "units": 5}],
    )
    run_lake_command("init", "--adopt", str(tmp_path / "inputs"))
    assert json.loads(job("backfill-dividends", "--first", "2024-01-01"))[
        "metrics"
    ] == {"funds_refreshed": 1}
    assert json.loads(job("choose-funds", "2024-01-02", "--name", "served")) == {
        "funds": 1
    }
    assert run_lake_command(
        "rearrange", "prices", "--grain", "day", "--buckets", "2"
    ) == {"files": 2}

    tsv_source = TsvSource(spark, str(tmp_path / "dumps"))
    for spec in schemas.STORE_TABLES:
        tsv_source.write(spec, Lake(spark, str(tmp_path / "lake")).store.read(spec))
    assert run_lake_command("sync-dumps", tsv_source.folder, "--grain", "day")[
        "sync"
    ] == {"prices": 2, "dividends": 1, "metrics": 2}
    assert "served_analytics.metrics" in run_lake_command("restore-views")
    report = run_lake_command(
        "serve", "--first", "2024-01-02", "--output", str(tmp_path / "served")
    )
    assert report["prices"] == {"files_opened": 1, "files_held": 2}
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "served")), "close", "adjusted_close"
    ) == [(50, 100)]
