"""Build the version history of each daily bar from a log of price records.

A version is a run of consecutive entries with equal values. Finding runs requires sorting each bar's
entries, and a bar can be redelivered any number of times. The log of a skewed bar is therefore
split into batch ranges, whose runs are computed independently and then merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from fundloom.operators.keyed import get_latest_per_key
from fundloom.operators.skew import find_skewed_keys, with_range_block
from fundloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, RECORD_ORDER
from fundloom.session import checkpoint

ENTRIES_PER_TASK = 20_000


def build_revision_history(
    prices: DataFrame,
    valid_records: DataFrame,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return every version of each bar, starting from its stored row and applying ``valid_records`` in order.

    A version is effective from ``from_batch`` (null for the stored row) until ``to_batch`` (null for
    the current version). ``deliveries`` counts the batches that delivered it.
    """
    entries = _entries(valid_records, *RECORD_ORDER, "loaded_at").unionByName(
        _entries(prices), allowMissingColumns=True
    )
    versions = _versions(
        entries, find_skewed_keys(valid_records, BAR_KEY, entries_per_task)
    )
    return versions.select(
        *BAR_KEY, "version", "bar.*", "from_batch", "to_batch", "deliveries"
    )


def compact_price_log(
    valid_records: DataFrame, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return one upsert row per bar, equivalent to applying ``valid_records`` batch by batch.

    ``updated_at`` is the load time of the first record of the latest version. ``revised`` means the bar
    changed within the log, so the timestamp must be updated even if the final values equal the original ones.
    """
    first_loaded_at = first("loaded_at").over(
        Window.partitionBy(*BAR_KEY).orderBy("from_batch")
    )
    return (
        _versions(
            _entries(valid_records, *RECORD_ORDER, "loaded_at"),
            find_skewed_keys(valid_records, BAR_KEY, entries_per_task),
        )
        .filter("version = 1 OR to_batch IS NULL")
        .withColumn("created_at", first_loaded_at)
        .filter("to_batch IS NULL")
        .select(
            *BAR_KEY,
            "bar.*",
            "created_at",
            col("loaded_at").alias("updated_at"),
            (col("version") > 1).alias("revised"),
        )
    )


def _entries(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.select(
        *BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias("bar"), *extra_columns
    )


def _versions(entries: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    if skewed_keys.isEmpty():
        return _build_unskewed_versions(entries)
    entries = checkpoint(entries)
    unskewed, skewed = (
        entries.join(skewed_keys, list(BAR_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    return _build_unskewed_versions(unskewed).unionByName(
        _build_skewed_versions(skewed)
    )


def _build_unskewed_versions(entries: DataFrame) -> DataFrame:
    """Build versions with one shuffle by bar key, shared by deduplication and run detection."""
    return _collapse_unchanged_runs(
        _deduplicate_within_batch(entries.repartition(*BAR_KEY))
    )


def _build_skewed_versions(entries: DataFrame) -> DataFrame:
    bucketed = with_range_block(
        checkpoint(_deduplicate_within_batch(entries)), "batch_id"
    )
    return _merge_block_runs(_collapse_unchanged_runs(bucketed, "block"))


def _deduplicate_within_batch(entries: DataFrame) -> DataFrame:
    return get_latest_per_key(entries, (*BAR_KEY, "batch_id"), ["pos"])


def _collapse_unchanged_runs(entries: DataFrame, *extra_keys: str) -> DataFrame:
    batch_window = Window.partitionBy(*BAR_KEY, *extra_keys).orderBy("batch_id")
    delivery_count = count("batch_id")
    flagged = entries.withColumns(
        {
            "starts": ~lag("bar").over(batch_window).eqNullSafe(col("bar")),
            "earlier": delivery_count.over(
                batch_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "total": delivery_count.over(
                batch_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return flagged.filter("starts").select(
        *BAR_KEY,
        *extra_keys,
        row_number().over(batch_window).alias("version"),
        "bar",
        "loaded_at",
        col("batch_id").alias("from_batch"),
        lead("batch_id").over(batch_window).alias("to_batch"),
        (coalesce(lead("earlier").over(batch_window), "total") - col("earlier")).alias(
            "deliveries"
        ),
    )


def _merge_block_runs(runs: DataFrame) -> DataFrame:
    """Renumber the runs of consecutive blocks, and merge those that span a block boundary."""
    blocks = runs.groupBy(*BAR_KEY, "block").agg(
        count("*").alias("runs"),
        min_by(struct("bar", "from_batch"), "version").alias("first"),
        max_by("bar", "version").alias("last_bar"),
    )
    block_window = Window.partitionBy(*BAR_KEY).orderBy("block")
    continues_previous_run = (
        lag("last_bar").over(block_window).eqNullSafe(col("first.bar"))
    )
    block_offsets = blocks.withColumn(
        "new_runs", col("runs") - continues_previous_run.cast("int")
    ).select(
        *BAR_KEY,
        "block",
        (F.sum("new_runs").over(block_window) - col("runs")).alias("offset"),
        lead("first.from_batch").over(block_window).alias("next_batch"),
    )
    return (
        runs.join(block_offsets, [*BAR_KEY, "block"])
        .groupBy(
            *BAR_KEY, (col("offset") + col("version")).cast("int").alias("version")
        )
        .agg(
            *(
                min_by(name, "block").alias(name)
                for name in ("bar", "loaded_at", "from_batch")
            ),
            max_by(coalesce("to_batch", "next_batch"), "block").alias("to_batch"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
