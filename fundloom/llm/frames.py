"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fundloom.operators.skew import broadcast_if_small
from fundloom.session import checkpoint


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes empty) and ``extra_cols`` from rows with a non-null id."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def filter_documents(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``keep_ids``, deduplicated by id and text."""
    filtered = docs.join(
        keep_ids.select("doc_id"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filtered.select(*quoted_columns(docs))


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names with special characters resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files to free disk space without waiting for garbage collection."""
    checkpointed = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def find_skewed_groups(
    df: DataFrame, group_col: str, weight: Column, max_weight: int
) -> DataFrame:
    """Return the groups whose total weight exceeds ``max_weight``, with the number of ``slices`` each needs."""
    slice_counts = df.groupBy(group_col).agg(
        ceil(F.sum(weight) / max_weight).alias("slices")
    )
    return broadcast_if_small(slice_counts.filter("slices > 1"))


def with_salt(df: DataFrame, skewed_groups: DataFrame, *salt_cols: str) -> DataFrame:
    """Add each row's salt (``slice``) and its group's salt count (``slices``), which is 1 unless the group is skewed."""
    with_slice_counts = df.join(skewed_groups, skewed_groups.columns[0], "left").fillna(
        1, ["slices"]
    )
    return with_slice_counts.withColumn(
        "slice", pmod(xxhash64(*salt_cols), col("slices"))
    )


def explode_range(count: Column) -> Column:
    """Explode a row into one row per integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0), count.cast("long") - 1))
