"""Validate and deduplicate the typed record batches that loaders submit.

A record is identified by ``batch_id`` and ``pos``. Retries produce exact duplicates, which count once.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    max_by,
    min_by,
    size,
    struct,
    upper,
    when,
    xxhash64,
)

from fundloom.functions.numbers import overflows_decimal, to_stored_decimal
from fundloom.operators.keyed import get_latest_per_key
from fundloom.operators.skew import lookup_join
from fundloom.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DIVIDEND_KEY,
    DIVIDEND_VALUE_COLUMNS,
    DIVIDENDS,
    MAX_LENGTHS,
    PRICE_TYPE,
    PRICES,
    RECORD_ORDER,
    TableSpec,
)

# Records are joined to their batch metadata in blocks of this many positions, so that a very large
# batch is spread across many tasks.
_POSITIONS_PER_BLOCK = 1 << 15
# 2^14 registers keep a distinct count's standard error under 1%.
_HLL_LG_CONFIG_K = 14


def build_validation_rules(records: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map each rejection reason to a non-null condition that is true when a record violates the table spec."""
    violations = defaultdict(list, null_key=[col(key).isNull() for key in spec.keys])
    for name, source_type in records.dtypes:
        target_type = spec.columns.get(name, source_type)
        if name in MAX_LENGTHS:
            violations[f"{name}_too_long"].append(length(name) > MAX_LENGTHS[name])
        elif (source_type, target_type) == ("double", PRICE_TYPE):
            violations["bad_price"].append(overflows_decimal(name, target_type))
        elif source_type != target_type:
            violations[f"{name}_out_of_range"].append(
                col(name).isNotNull() & col(name).try_cast(target_type).isNull()
            )
    return {
        reason: reduce(or_, conditions).eqNullSafe(True)
        for reason, conditions in violations.items()
    }


def get_valid_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the records that pass validation, cast to the table's types and with upper-cased tickers."""
    normalized_columns = {"ticker": upper("ticker")}
    for name, source_type in records.dtypes:
        target_type = spec.columns.get(name, source_type)
        if (source_type, target_type) == ("double", PRICE_TYPE):
            normalized_columns[name] = to_stored_decimal(name, target_type)
        elif source_type != target_type:
            normalized_columns[name] = col(name).try_cast(target_type)
    return records.filter(
        ~reduce(or_, build_validation_rules(records, spec).values())
    ).withColumns(normalized_columns)


def get_accepted_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the last valid record for each key in each batch."""
    return get_latest_per_key(
        get_valid_records(records, spec), ("batch_id", *spec.keys), ["pos"]
    )


def get_rejected_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per record and violated rule, with the record's original key values.

    A valid record is rejected as ``repeated_key`` if a later valid record in its batch has the same key.
    """
    rules = build_validation_rules(records, spec)
    reasons = array_compact(
        array(*(when(is_violated, reason) for reason, is_violated in rules.items()))
    )
    key = struct(
        "batch_id",
        *(upper(name).alias(name) if name == "ticker" else name for name in spec.keys),
    )
    checked = records.select(
        *RECORD_ORDER, *spec.keys, key.alias("key"), reasons.alias("reasons")
    )

    valid = checked.filter(size("reasons") == 0)
    duplicate_keys = (
        valid.groupBy("key")
        .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
        .filter("first_pos < last_pos")
    )
    superseded = lookup_join(valid, duplicate_keys, "key", spread_by="pos").filter(
        "pos < last_pos"
    )
    return (
        checked.select(*RECORD_ORDER, explode("reasons").alias("reason"), *spec.keys)
        .union(superseded.select(*RECORD_ORDER, lit("repeated_key"), *spec.keys))
        .distinct()
    )


def get_latest_price_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each bar, with its log position as ``record_seq``."""
    record_seq = struct(*RECORD_ORDER).alias("record_seq")
    bars = get_valid_records(records, PRICES).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, record_seq
    )
    return get_latest_per_key(bars, BAR_KEY, ["record_seq"])


def merge_partial_batches(records: DataFrame) -> DataFrame:
    """Merge dividend batches that update only some columns into one upsert row per key.

    A batch updates every column that any of its records lists in ``carried``, and each of its records
    sets all of them. The result holds each column's latest value and lists the columns set by any batch.
    """
    rules = build_validation_rules(records, DIVIDENDS)
    records = records.withColumn("stretch", floor(col("pos") / _POSITIONS_PER_BLOCK))

    batch_window = Window.partitionBy("batch_id")
    batch_columns = records.groupBy("batch_id", "stretch").agg(
        *(
            F.max(array_contains("carried", name)).alias(f"sets_{name}")
            for name in DIVIDEND_VALUE_COLUMNS
        )
    )
    batch_columns = batch_columns.withColumns(
        {
            f"sets_{name}": F.max(f"sets_{name}").over(batch_window)
            for name in DIVIDEND_VALUE_COLUMNS
        }
    )

    valid_key_records = records.filter(
        ~rules["null_key"] & ~rules["ticker_too_long"]
    ).withColumn("ticker", upper("ticker"))
    last_in_batch = get_latest_per_key(
        valid_key_records.drop("carried"), ("batch_id", *DIVIDEND_KEY), ["pos"]
    )

    update_batch_ids = {
        name: when(col(f"sets_{name}"), col("batch_id"))
        for name in DIVIDEND_VALUE_COLUMNS
    }
    updated_columns = (
        when(count(batch_id) > 0, name) for name, batch_id in update_batch_ids.items()
    )
    return (
        last_in_batch.join(batch_columns, ["batch_id", "stretch"])
        .groupBy(*DIVIDEND_KEY)
        .agg(
            *(
                max_by(name, batch_id).alias(name)
                for name, batch_id in update_batch_ids.items()
            ),
            array_compact(array(*updated_columns)).alias("carried"),
            min_by("loaded_at", "batch_id").alias("created_at"),
            max_by("loaded_at", "batch_id").alias("updated_at"),
        )
    )


def profile_uploads(records: DataFrame) -> DataFrame:
    """Return each load date's exact row count and approximate distinct tickers, bars and cumulative bars.

    Only fixed-size HyperLogLog sketches are shuffled. The running union reads one row per day.
    """
    ticker = upper("ticker")
    daily_sketches = (
        records.filter(col("ticker").isNotNull() & col("trade_date").isNotNull())
        .groupBy(col("loaded_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(ticker), _HLL_LG_CONFIG_K).alias("tickers"),
            hll_sketch_agg(xxhash64(ticker, "trade_date"), _HLL_LG_CONFIG_K).alias(
                "bars"
            ),
        )
    )
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "load_date",
        "row_count",
        hll_sketch_estimate("tickers").alias("ticker_count"),
        hll_sketch_estimate("bars").alias("bar_count"),
        hll_sketch_estimate(hll_union_agg("bars").over(cumulative_window)).alias(
            "bars_to_date"
        ),
    )
