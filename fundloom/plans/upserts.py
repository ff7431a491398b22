"""Upsert into stored tables and apply record batches submitted by loaders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fundloom import schemas
from fundloom.operators import records, revisions
from fundloom.operators.keyed import upsert
from fundloom.plans.runs import run_concurrently
from fundloom.schemas import DIVIDENDS, PRICES
from fundloom.session import checkpoint
from fundloom.sources.lake import Layer
from fundloom.sources.tables import Table


def upsert_into(
    table: Table, batch_df: DataFrame, insert: bool = True, newer_by: str | None = None
) -> int:
    """Upsert a batch with one row per key, rewriting only the affected partitions. Return its row count.

    The batch is read several times, so checkpoint it first if it is expensive to compute.
    """
    keys = table.spec.keys
    return table.create().update(
        batch_df.select(*keys),
        lambda stored_df: upsert(stored_df, batch_df, keys, insert, newer_by),
    )


def conform_price_batches(store: Layer, batches_df: DataFrame) -> None:
    """Write accepted records cast to the price table's schema, and quarantine rejected records."""
    outputs = {
        store.table(schemas.ACCEPTED_PRICE_RECORDS): records.get_accepted_records(
            batches_df, PRICES
        ),
        store.table(schemas.REJECTED_PRICE_RECORDS): records.get_rejected_records(
            batches_df, PRICES
        ),
    }
    run_concurrently(
        store.spark,
        {table.spec.name: partial(table.replace, df) for table, df in outputs.items()},
    )


def apply_price_batches(store: Layer, batches_df: DataFrame) -> int:
    """Apply a log of price batches in one write, as if applied sequentially. Return the number of distinct bars."""
    compacted_df = revisions.compact_price_log(
        records.get_valid_records(batches_df, PRICES)
    )
    return upsert_into(store.table(PRICES), checkpoint(compacted_df))


def apply_dividend_batches(store: Layer, batches_df: DataFrame) -> int:
    """Apply dividend batches that contain only a subset of columns. Return the number of distinct keys."""
    return upsert_into(
        store.table(DIVIDENDS), checkpoint(records.merge_partial_batches(batches_df))
    )


def record_price_revisions(store: Layer, batches_df: DataFrame) -> None:
    """Write the revision history that a log of unapplied batches would produce for the stored bars."""
    history_df = revisions.build_revision_history(
        store.read(PRICES), records.get_valid_records(batches_df, PRICES)
    )
    store.table(schemas.PRICE_REVISIONS).replace(history_df)
