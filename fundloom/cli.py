"""Command-line interface for scheduled and interactive use: ``python -m fundloom --help``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from fundloom import schemas
from fundloom.plans import ingest, universe, upserts, warehouse, workflows
from fundloom.plans.workflows import Settings
from fundloom.queries.catalog import all_queries
from fundloom.session import build_session
from fundloom.sources.external import TsvSource
from fundloom.sources.inputs import Inputs
from fundloom.sources.lake import DEFAULT_LAYOUT, Lake
from fundloom.sources.layouts import GRAINS, PartitionLayout
from fundloom.sources.tables import LOAD_MODES
from fundloom.streaming import monitors, refresh

EXCHANGE_TIMEZONE = "Asia/Taipei"

_TABLES = {spec.name: spec for spec in schemas.STORE_TABLES}
_STREAMS = ("responses", "records", "quotes", "health", "splits")

Job = Callable[[Lake, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:26} {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _run_query(spark, args)
    else:
        lake = Lake(
            spark, args.lake, args.name, PartitionLayout(args.grain, args.buckets)
        )
        print(json.dumps(args.job(lake, args)))


def exchange_time() -> datetime:
    return datetime.now(ZoneInfo(EXCHANGE_TIMEZONE)).replace(tzinfo=None, microsecond=0)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Lake(spark, args.lake).store if args.lake else None
    result_df = all_queries()[args.query](spark, Inputs(spark, args.inputs, store))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(
        **{"now": exchange_time()}
        | {name: value for name, value in overrides.items() if value is not None}
    )


def _init_store(lake: Lake, args: argparse.Namespace) -> object:
    """Create the store tables, optionally seeding them with prices and dividends from a directory."""
    if args.adopt:
        Inputs(lake.spark, args.adopt).seed(lake.store)
    return {
        table.spec.name: table.read().count() for table in lake.store.ensure_tables()
    }


def _run_pipeline(lake: Lake, args: argparse.Namespace) -> object:
    """Run the pipeline from landed responses to the published snapshot, or only selected stages."""
    inputs = Inputs(lake.spark, args.inputs)
    return workflows.run_stages(
        lake, inputs, _build_settings(args), args.stages, args.run_id
    )


def _load(lake: Lake, args: argparse.Namespace) -> object:
    """Load closing quotes or record batches, or quarantine feed rows rejected during cleaning."""
    inputs = Inputs(lake.spark, args.inputs)
    store = lake.store
    match args.what:
        case "quotes":
            return ingest.ingest_latest_quotes(
                store, inputs.landing(schemas.QUOTE_FEED), _build_settings(args).now
            )
        case "price-batches":
            return {
                "rows_loaded": upserts.apply_price_batches(
                    store, inputs.read(schemas.PRICE_BATCHES)
                )
            }
        case "dividend-batches":
            return {
                "rows_loaded": upserts.apply_dividend_batches(
                    store, inputs.read(schemas.DIVIDEND_BATCHES)
                )
            }
        case _:
            ingest.quarantine_rejected_rows(store, inputs.landings())
            return {
                "rows_in_quarantine": store.read(schemas.REJECTED_FEED_ROWS).count()
            }


def _run_streams(lake: Lake, args: argparse.Namespace) -> object:
    """Run a streaming query that updates tables as files land in the input directories."""
    inputs = Inputs(lake.spark, args.inputs)
    stream_options = {
        "progress_folder": f"{lake.root}/progress/{args.what}",
        "interval": args.interval,
    }
    clock = (lambda: args.now) if args.now else exchange_time
    match args.what:
        case "responses":
            landing_streams = (
                inputs.stream(schemas.PRICE_LANDING),
                inputs.stream(schemas.DIVIDEND_LANDING),
            )
            settings = _build_settings(args)
            query = refresh.refresh_from_responses(
                lake.store,
                *landing_streams,
                inputs.funds,
                settings,
                clock=clock,
                **stream_options,
            )
        case "records":
            query = refresh.upsert_price_records(
                lake.store,
                inputs.stream(schemas.PRICE_BATCHES),
                clock=clock,
                **stream_options,
            )
        case "quotes":
            query = monitors.start_quote_monitor(
                lake.analytics, inputs.stream(schemas.QUOTE_LANDING), **stream_options
            )
        case "health":
            feeds = [(feed, inputs.stream(feed.landing)) for feed in schemas.FEEDS]
            query = monitors.start_feed_health_monitor(
                lake.analytics, feeds, **stream_options
            )
        case _:
            query = monitors.start_split_monitor(
                lake.analytics,
                inputs.stream(schemas.PRICES),
                inputs.dividends,
                **stream_options,
            )
    query.awaitTermination()
    return {"caught_up": args.what}


def _backfill_dividends(lake: Lake, args: argparse.Namespace) -> object:
    """Backfill landed dividends for a range of ex-dates and refresh the affected funds."""
    inputs = Inputs(lake.spark, args.inputs)
    date_range = (args.first, args.last)
    return workflows.backfill_dividends(
        lake, inputs, _build_settings(args), *date_range, args.run_id
    )


def _sync_dumps(lake: Lake, args: argparse.Namespace) -> object:
    """Load the raw layer from TSV dumps of an external store, then publish."""
    return workflows.run_warehouse_refresh(
        lake, args.mode, args.run_id, TsvSource(lake.spark, args.dumps)
    )


def _restore_views(lake: Lake, _: argparse.Namespace) -> object:
    """Re-register the lake's views in the current session catalog. No data is written."""
    return lake.restore_views()


def _export_date_range(lake: Lake, args: argparse.Namespace) -> object:
    """Export published bars, dividends and metrics for a date range and report the number of files scanned."""
    lake.restore_views()
    warehouse.serve_date_range(lake.analytics, args.first, args.last).write.parquet(
        args.output
    )
    return warehouse.count_files_in_range(lake.raw, args.first, args.last)


def _select_funds(lake: Lake, args: argparse.Namespace) -> object:
    """Write the fund universe: the largest funds per category that track distinct indexes."""
    inputs = Inputs(lake.spark, args.inputs, lake.store)
    return {
        "funds": universe.refresh_fund_universe(
            inputs, lake.analytics, args.as_of, args.per_category
        ).count()
    }


def _repartition_table(lake: Lake, args: argparse.Namespace) -> object:
    """Rewrite a store table with the given partition grain and bucket count."""
    table = lake.store.table(_TABLES[args.table])
    table.rearrange(lake.store.layout)
    return {"files": len(table.read().inputFiles())}


def _sync_changes(lake: Lake, args: argparse.Namespace) -> object:
    """Incrementally sync a table's recently changed rows to the raw layer."""
    spec = _TABLES[args.table]
    return {
        "rows_sent": warehouse.sync_changes(lake.store.read(spec), lake.raw.table(spec))
    }


def _backfill_raw_table(lake: Lake, args: argparse.Namespace) -> object:
    """Backfill a date range of a raw table from the store."""
    spec = _TABLES[args.table]
    warehouse.backfill_range(
        lake.store.read(spec), lake.raw.table(spec), args.start, args.end
    )
    return {"rows": lake.raw.read(spec).count()}


def _compact_raw_table(lake: Lake, args: argparse.Namespace) -> object:
    """Remove duplicates and superseded row versions left in a raw table by append loads."""
    compacted_df = warehouse.compact_table(lake.raw.table(_TABLES[args.table]))
    return {
        "rows": compacted_df.count(),
        "conflicts": compacted_df.filter("conflict").count(),
    }


def _list_unused_folders(lake: Lake, _: argparse.Namespace) -> object:
    """List data directories no longer referenced by any table. Nothing is deleted."""
    return [folder for layer in lake.layers for folder in layer.unused_folders()]


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", required=True, help="root folder of the store and the warehouse"
    )
    lake_parser.add_argument(
        "--name", default="funds", help="prefix of the catalog databases"
    )
    lake_parser.add_argument(
        "--grain",
        choices=GRAINS,
        default=DEFAULT_LAYOUT.grain,
        help="period of a new table's folders",
    )
    lake_parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_LAYOUT.buckets,
        help="ticker buckets of a new table",
    )

    date_range_parser = argparse.ArgumentParser(add_help=False)
    date_range_parser.add_argument(
        "--first",
        type=date.fromisoformat,
        help="first day of the range; open if left out",
    )
    date_range_parser.add_argument(
        "--last",
        type=date.fromisoformat,
        help="last day of the range; open if left out",
    )

    run_id_parser = argparse.ArgumentParser(add_help=False)
    run_id_parser.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )

    inputs_parser = argparse.ArgumentParser(add_help=False)
    inputs_parser.add_argument(
        "--inputs",
        required=True,
        help="folder that holds each input table as NAME.parquet",
    )

    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument("table", choices=_TABLES)

    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the exchange's local time"
    )
    settings_parser.add_argument(
        "--start", type=date.fromisoformat, help="first month of prices to load"
    )
    settings_parser.add_argument(
        "--end", type=date.fromisoformat, help="last month of prices to load"
    )
    settings_parser.add_argument(
        "--threshold", type=float, help="smallest move that is taken as a split"
    )
    settings_parser.add_argument(
        "--scale-dividends",
        action="store_true",
        help="rescale cash for splits, like prices",
    )

    parser = argparse.ArgumentParser(
        prog="fundloom", description="Fund performance analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[lake_parser, *parents],
            help=job.__doc__,
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        return subparser

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query",
        parents=[inputs_parser],
        help="Show a query's first rows, or write them all.",
    )
    query_parser.add_argument("query", choices=all_queries(), metavar="QUERY")
    query_parser.add_argument(
        "--lake", help="take prices and dividends from this lake's store"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )

    add_command("init", _init_store).add_argument(
        "--adopt", help="folder with prices.parquet and dividends.parquet"
    )

    run_parser = add_command(
        "run", _run_pipeline, inputs_parser, settings_parser, run_id_parser
    )
    run_parser.add_argument(
        "--stages", nargs="+", choices=workflows.STAGES, default=workflows.STAGES
    )
    run_parser.add_argument(
        "--mode", choices=LOAD_MODES, help="how the raw layer is loaded"
    )
    run_parser.add_argument(
        "--empty-streak",
        type=int,
        help="empty months in a row that end a history; 0 for never",
    )

    load_parser = add_command("load", _load, inputs_parser)
    load_parser.add_argument(
        "what", choices=("quotes", "price-batches", "dividend-batches", "rejects")
    )
    load_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the exchange's local time"
    )

    stream_parser = add_command("stream", _run_streams, inputs_parser, settings_parser)
    stream_parser.add_argument("what", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval",
        help='keep running, e.g. "1 minute"; otherwise stop when caught up',
    )

    sync_dumps_parser = add_command("sync-dumps", _sync_dumps, run_id_parser)
    sync_dumps_parser.add_argument(
        "dumps",
        help="folder with a tab-separated dump of prices, dividends and metrics",
    )
    sync_dumps_parser.add_argument(
        "--mode",
        choices=LOAD_MODES,
        default="replace",
        help="how the raw layer is loaded",
    )

    choose_funds_parser = add_command("choose-funds", _select_funds, inputs_parser)
    choose_funds_parser.add_argument("as_of", type=date.fromisoformat)
    choose_funds_parser.add_argument("--per-category", type=int, default=5)

    add_command("serve", _export_date_range, date_range_parser).add_argument(
        "--output", required=True, help="a new folder for the rows, as Parquet"
    )
    add_command(
        "backfill-dividends",
        _backfill_dividends,
        inputs_parser,
        settings_parser,
        date_range_parser,
        run_id_parser,
    )
    add_command("restore-views", _restore_views)
    add_command("rearrange", _repartition_table, table_parser)
    add_command("sync-changes", _sync_changes, table_parser)
    add_command("unused", _list_unused_folders)
    add_command("compact", _compact_raw_table, table_parser)
    backfill_parser = add_command("backfill", _backfill_raw_table, table_parser)
    backfill_parser.add_argument("start", type=date.fromisoformat)
    backfill_parser.add_argument("end", type=date.fromisoformat)
    return parser
