"""Skew-tolerant joins and exact aggregations for groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from fundloom.session import checkpoint, get_shuffle_partitions

# Maximum row count at which a narrow DataFrame gets a broadcast hint.
BROADCAST_ROWS = 200_000

_RANGE_BLOCKS = 1000
_QUANTILE_STEPS = 1000
_SKETCH_ACCURACY = 10 * _QUANTILE_STEPS
# Narrowed bounds span at most three quantile steps, plus the sketch's error at either end.
_NARROWING_FACTOR = _QUANTILE_STEPS / 4
_MAX_VALUES_TO_SORT = 20 * _QUANTILE_STEPS


def find_skewed_keys(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows and their ``row_count``, materialized for joining."""
    counts = rows.groupBy(*keys).agg(count("*").alias("row_count"))
    return broadcast_if_small(counts.filter(col("row_count") > threshold))


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per ``key``, salting the join key to handle skew.

    The salt is a hash of ``spread_by``, which spreads a key's rows over all partitions. Each table row is
    replicated only for the salts its key uses, so small keys add little overhead. ``rows`` is read twice.
    """
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    salted_table = salted_rows.select(key, "salt").distinct().join(table, key)
    return salted_rows.join(salted_table, [key, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the narrow ``table`` has few enough rows, otherwise a :func:`salted_join`."""
    table = checkpoint(table)
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how)


def with_range_block(rows: DataFrame, order: str) -> DataFrame:
    """Add ``block``, an ascending quantile bucket of the numeric ``order`` column (nulls first)."""
    probabilities = [step / _RANGE_BLOCKS for step in range(1, _RANGE_BLOCKS)]
    boundaries = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *rows.approxQuantile(order, probabilities, 0.5 / _RANGE_BLOCKS),
        }
    )
    with_sort_key = rows.withColumn(
        "place", coalesce(col(order).cast("double"), lit(-math.inf))
    )
    bucketed = Bucketizer(
        splits=boundaries, inputCol="place", outputCol="block"
    ).transform(with_sort_key)
    return bucketed.select(*rows.columns, col("block").cast("int"))


def with_row_number(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Add a global 1-based row number ordered by a unique column, numbering range partitions in parallel."""
    partitioned = checkpoint(
        rows.repartitionByRange(order).withColumn("range", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    local_row_number = row_number().over(Window.partitionBy("range").orderBy(order))
    offset = get(lit(list(offsets)).cast("array<bigint>"), col("range"))
    return partitioned.withColumn(name, offset + local_row_number).drop("range")


def exact_median(
    rows: DataFrame, keys: Sequence[str], column: str, max_group_size: int
) -> DataFrame:
    """Compute the exact ``median`` of a column per group, for groups of up to ``max_group_size`` rows.

    Quantile sketches narrow the bounds around each group's median until few values lie between them.
    Values outside are then clamped to the bounds, which preserves the median, so only the few remaining
    distinct values are sorted. ``rows`` is read once per iteration and should be cheap to rescan.
    """
    keys = list(keys)
    values = rows.select(*keys, col(column).alias("value")).filter(
        col("value").isNotNull()
    )
    bounded = values.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    max_candidates = max_group_size
    while max_candidates > _MAX_VALUES_TO_SORT:
        bounded = values.join(_narrow_median_bounds(bounded, keys), keys)
        max_candidates /= _NARROWING_FACTOR

    clamped = greatest("low", least("high", "value")).alias("value")
    value_window = Window.partitionBy(*keys).orderBy("value")
    ranked = bounded.groupBy(*keys, clamped).agg(count("*").alias("copies"))
    ranked = ranked.withColumns(
        {
            "rank": F.sum("copies").over(
                value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("copies").over(Window.partitionBy(*keys)),
        }
    )
    lower_median = F.min(when(col("rank") * 2 >= col("total"), col("value")))
    upper_median = F.min(when(col("rank") * 2 > col("total"), col("value")))
    return ranked.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame, and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark cannot estimate how small an aggregate is, and would first shuffle the join's large side.
    """
    rows = checkpoint(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def _narrow_median_bounds(bounded: DataFrame, keys: list[str]) -> DataFrame:
    value = col("value")
    low = col("low")
    high = col("high")
    value_in_bounds = when((value > low) & (value < high), value)
    probabilities = expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    summary = bounded.groupBy(*keys, "low", "high").agg(
        ((count("*") + 1) / 2 - count_if(value <= low)).alias("middle"),
        count(value_in_bounds).alias("inside"),
        percentile_approx(value_in_bounds, probabilities, _SKETCH_ACCURACY).alias(
            "cuts"
        ),
    )
    quantiles = when(col("inside") > _MAX_VALUES_TO_SORT, col("cuts"))
    median_index = (
        greatest(lit(0.0), least(lit(1.0), try_divide("middle", "inside")))
        * _QUANTILE_STEPS
    )
    return broadcast_if_small(
        summary.select(
            *keys,
            coalesce(get(quantiles, floor(median_index).cast("int") - 1), low).alias(
                "low"
            ),
            coalesce(get(quantiles, ceil(median_index).cast("int") + 1), high).alias(
                "high"
            ),
        )
    )
