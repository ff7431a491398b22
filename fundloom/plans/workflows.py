"""Scheduled jobs. Each runs a subset of the same five stages in order and is resumable.

A failed stage blocks the downstream stages. Rerunning the job with the same ``run_id``
skips the completed stages.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql.functions import col

from fundloom.functions.dates import in_date_range
from fundloom.operators import feeds
from fundloom.operators.coverage import EMPTY_STREAK_THRESHOLD
from fundloom.operators.splits import SPLIT_THRESHOLD
from fundloom.plans import ingest, metrics, warehouse
from fundloom.plans.runs import Report, Run, run_concurrently
from fundloom.schemas import DIVIDEND_FEED, METRICS, PRICE_FEED
from fundloom.session import checkpoint
from fundloom.sources.external import Source
from fundloom.sources.inputs import Inputs
from fundloom.sources.lake import Lake
from fundloom.sources.tables import check_load_mode

LOAD_STAGES = ("dividends", "prices")
WAREHOUSE_STAGES = ("sync", "publish")
STAGES = (*LOAD_STAGES, "metrics", *WAREHOUSE_STAGES)


@dataclass(frozen=True)
class Settings:
    """Run configuration. ``now`` is the exchange's local time; ``start`` and ``end`` bound the price months loaded."""

    now: datetime
    start: date = ingest.HISTORY_START
    end: date = ingest.HISTORY_END
    empty_streak: int | None = EMPTY_STREAK_THRESHOLD
    threshold: float = SPLIT_THRESHOLD
    scale_dividends: bool = False
    mode: str = "replace"

    def __post_init__(self) -> None:
        check_load_mode(self.mode)


def run_stages(
    lake: Lake,
    inputs: Inputs,
    settings: Settings,
    stages: Collection[str] = STAGES,
    run_id: str | None = None,
) -> dict[str, Report]:
    """Run the pipeline from landed responses to the published snapshot, or only the given ``stages``."""
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"stages must be among {STAGES}, unlike {sorted(unknown_stages)}"
        )
    run = Run(lake, run_id)

    def load_dividends() -> Report:
        return ingest.ingest_dividends(
            lake.store, inputs.landing(DIVIDEND_FEED), settings.now
        )

    def load_prices() -> Report:
        history_args = (settings.start, settings.end, settings.empty_streak)
        return ingest.ingest_price_history(
            lake.store,
            inputs.landing(PRICE_FEED),
            inputs.funds,
            settings.now,
            *history_args,
        )

    def refresh_metrics() -> Report:
        metrics.materialize_metrics(
            lake.store, settings.now, settings.threshold, settings.scale_dividends
        )
        return {METRICS.name: lake.store.read(METRICS).count()}

    load_tasks = {"dividends": load_dividends, "prices": load_prices}
    reports = run_concurrently(
        lake.spark,
        {
            name: partial(run.stage, name, task)
            for name, task in load_tasks.items()
            if name in stages
        },
    )
    if "metrics" in stages:
        reports["metrics"] = run.stage("metrics", refresh_metrics)
    return reports | _run_warehouse_stages(lake.store, lake, settings.mode, run, stages)


def ingest_history(
    lake: Lake, inputs: Inputs, settings: Settings, run_id: str | None = None
) -> dict[str, Report]:
    """Backfill prices and dividends, blocking until both loads complete."""
    return run_stages(lake, inputs, settings, LOAD_STAGES, run_id)


def run_daily_refresh(
    lake: Lake, inputs: Inputs, settings: Settings, run_id: str | None = None
) -> dict[str, Report]:
    """Load prices and dividends and, once both have succeeded, refresh the metrics."""
    return run_stages(lake, inputs, settings, (*LOAD_STAGES, "metrics"), run_id)


def backfill_dividends(
    lake: Lake,
    inputs: Inputs,
    settings: Settings,
    start: date | None = None,
    end: date | None = None,
    run_id: str | None = None,
) -> dict[str, Report]:
    """Reload dividends with ex-dates from ``start`` to ``end``, and refresh the affected funds' metrics."""
    run = Run(lake, run_id)
    landing_df = inputs.landing(DIVIDEND_FEED)

    def refresh_metrics() -> Report:
        # Derive tickers from the landing data, not from the rows the load changed, so a resumed run gets the same set.
        dividends_df = feeds.filter_valid_rows(
            feeds.parse_dividends(landing_df)
        ).filter(in_date_range(col("ex_date"), start, end))
        affected_tickers_df = checkpoint(dividends_df.select("ticker").distinct())
        metrics.materialize_metrics(
            lake.store,
            settings.now,
            settings.threshold,
            settings.scale_dividends,
            affected_tickers_df,
        )
        return {"funds_refreshed": affected_tickers_df.count()}

    tasks = {
        "dividends": partial(
            ingest.ingest_dividends, lake.store, landing_df, settings.now, start, end
        ),
        "metrics": refresh_metrics,
    }
    return {name: run.stage(name, task) for name, task in tasks.items()}


def run_warehouse_refresh(
    lake: Lake,
    mode: str = "replace",
    run_id: str | None = None,
    source: Source | None = None,
) -> dict[str, Report]:
    """Copy the store, or an external ``source``, to the raw layer, then publish. A resumed run never appends twice."""
    return _run_warehouse_stages(
        source or lake.store, lake, mode, Run(lake, run_id), WAREHOUSE_STAGES
    )


def _run_warehouse_stages(
    source: Source, lake: Lake, mode: str, run: Run, stages: Collection[str]
) -> dict[str, Report]:
    tasks = {
        "sync": lambda: warehouse.sync_raw_layer(
            source, lake.raw, mode, load_id=run.run_id
        ),
        "publish": lambda: warehouse.publish_analytics(lake.raw, lake.analytics),
    }
    return {
        name: run.stage(name, task) for name, task in tasks.items() if name in stages
    }
