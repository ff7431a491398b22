"""Deduplication and upsert operations for keyed DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, first, max_by, struct, when

from fundloom.functions.dates import timestamp_ntz_literal
from fundloom.schemas import AUDIT_COLUMNS


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one row
    per task.
    """
    latest = max_by(_non_key_struct(df, keys), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("row")).select(*keys, "row.*")


def with_audit_timestamps(batch_df: DataFrame, now: datetime) -> DataFrame:
    """Set both audit timestamps to ``now``. :func:`upsert` decides which of them are applied."""
    return batch_df.withColumns(
        dict.fromkeys(AUDIT_COLUMNS, timestamp_ntz_literal(now))
    )


def full_outer_join_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables with unique keys, returning their values as the structs ``old`` and ``new``.

    The result is partitioned by the first key only. Unlike a join on all keys, this colocates each
    fund's rows, so window functions or a clustered write need no second shuffle.
    """
    return (
        old_df.select(*keys, _non_key_struct(old_df, keys).alias("old"))
        .unionByName(
            new_df.select(*keys, _non_key_struct(new_df, keys).alias("new")),
            allowMissingColumns=True,
        )
        .repartition(keys[0])
        .groupBy(*keys)
        .agg(
            first("old", ignorenulls=True).alias("old"),
            first("new", ignorenulls=True).alias("new"),
        )
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    insert: bool = True,
    sequence_col: str | None = None,
) -> DataFrame:
    """Upsert a batch with one row per key into the target. Rows are never deleted.

    For matched rows, only the columns present in the batch are overwritten, including with nulls.
    New keys are inserted unless ``insert`` is false. Some batch columns have a special meaning:

    * ``created_at`` is set on insert only.
    * ``updated_at`` is set only on insert, if a value changes, or if the row's ``revised`` flag is set.
    * ``carried``, a list of column names, restricts which value columns that row sets.
    * The column named by ``sequence_col`` orders updates: a row older than the target row is ignored.
    """
    provided_cols = [
        name
        for name in target_df.columns
        if name in batch_df.columns and name not in keys
    ]
    value_cols = [
        name for name in provided_cols if name not in (*AUDIT_COLUMNS, sequence_col)
    ]

    is_new = col("old").isNull()
    should_apply = col("new").isNotNull()
    if sequence_col:
        should_apply &= col(f"old.{sequence_col}").isNull() | (
            col(f"new.{sequence_col}") >= col(f"old.{sequence_col}")
        )

    update_conditions = dict.fromkeys(provided_cols, should_apply)
    if "carried" in batch_df.columns:
        update_conditions |= {
            name: should_apply & array_contains("new.carried", name)
            for name in value_cols
        }
    change_conditions = [
        update_conditions[name] & expr(f"NOT new.`{name}` <=> old.`{name}`")
        for name in value_cols
    ]
    if "revised" in batch_df.columns:
        change_conditions.append(should_apply & col("new.revised"))
    update_conditions |= {
        "created_at": is_new,
        "updated_at": reduce(or_, change_conditions, is_new),
        sequence_col: should_apply,
    }

    def merge_column(name: str) -> Column:
        existing = col(name if name in keys else f"old.{name}")
        return (
            when(update_conditions[name], col(f"new.{name}"))
            .otherwise(existing)
            .alias(name)
            if name in provided_cols
            else existing
        )

    joined_df = full_outer_join_versions(target_df, batch_df, keys)
    return (joined_df if insert else joined_df.filter(~is_new)).select(
        *map(merge_column, target_df.columns)
    )


def with_upsert_outcome(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` of inserted, changed or kept to each row of ``after_df``, ignoring audit timestamps."""
    value_struct = struct(
        *(name for name in after_df.columns if name not in (*keys, *AUDIT_COLUMNS))
    )
    outcome = when(col("earlier").isNull(), "inserted").when(
        col("earlier") == value_struct, "kept"
    )
    joined_df = after_df.join(
        before_df.select(*keys, value_struct.alias("earlier")), list(keys), "left"
    )
    return joined_df.select(
        *after_df.columns, outcome.otherwise("changed").alias("outcome")
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))
