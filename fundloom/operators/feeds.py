"""Parse landed responses into typed rows without a shuffle.

The ``parse_`` functions flag invalid rows rather than dropping them. They return one row per parsed
element, with a ``reason`` that is null for valid rows. A response with no elements produces one
placeholder row whose reason is its status. Valid rows, the quarantine and load reports are all
derived from this result. Setting ``spelled`` adds each element's JSON text, at the cost of parsing
each body a second time.
"""

from __future__ import annotations

from datetime import date
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    explode,
    format_string,
    get,
    length,
    posexplode_outer,
    raise_error,
    size,
    transform,
    upper,
    when,
)

from fundloom.functions import dates
from fundloom.functions.numbers import (
    cast_number,
    looks_like_cash,
    plain_number,
    to_plain_numbers,
)
from fundloom.functions.payloads import parse_data_array, quote_json_numbers
from fundloom.schemas import (
    BAR_VALUE_COLUMNS,
    DIVIDEND_FEED,
    MAX_LENGTHS,
    PRICE_FEED,
    QUOTE_FEED,
)

DELIVERY_ORDER = ("batch_seq", "pos")
NO_DATA_STATUSES = ("failed", "undecodable", "empty")
REJECTION_REASONS = ("not_list", "wrong_width", "bad_date", "bad_number", "too_large")

_COUNT_COLUMNS = ("volume", "amount", "trades")
_CASH_LIMIT = 100_000_000


def filter_by_requested_month(
    landing_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Keep responses whose requested month begins between ``start`` and ``end``, regardless of row dates."""
    return landing_df.filter(col("month").between(str(start), str(end)))


def filter_by_funds(landing_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Keep responses for the given funds, ignoring the request's ticker case, to avoid decoding the rest."""
    return landing_df.withColumn("ticker", upper("ticker")).join(
        funds_df, "ticker", "left_semi"
    )


def decode_responses(landing_df: DataFrame) -> DataFrame:
    """Upper-case each response's ticker and add its ``status`` and its ``rows`` of string cells.

    The status is failed, undecodable (not a single JSON object), empty (no list of rows) or data.
    An element that is not a list becomes a null row.
    """
    status = (
        when(~col("ok"), "failed")
        .when(col("rows").isNull(), "undecodable")
        .when(size("rows") == 0, "empty")
        .otherwise("data")
    )
    decoded_df = landing_df.withColumns(
        {"ticker": upper("ticker"), "rows": _parsed_rows_expr()}
    )
    return decoded_df.withColumn("status", status)


def elements(landing_df: DataFrame, spelled: bool = False) -> DataFrame:
    """Explode responses into one row per element, with ``pos`` and ``cells`` columns.

    A response with no elements produces one placeholder row.
    """
    passthrough_cols = [
        *(name for name in landing_df.columns if name != "body"),
        "status",
    ]
    if not spelled:
        return decode_responses(landing_df).select(
            *passthrough_cols, posexplode_outer("rows").alias("pos", "cells")
        )
    zipped = arrays_zip(
        col("rows").alias("cells"), _element_texts_expr().alias("element_text")
    )
    exploded_df = decode_responses(landing_df).select(
        *passthrough_cols, posexplode_outer(zipped).alias("pos", "element")
    )
    return exploded_df.select(*passthrough_cols, "pos", "element.*")


def parse_prices(landing_df: DataFrame, spelled: bool = False) -> DataFrame:
    """Parse and validate every row of the monthly price responses.

    A bar requires a parseable date and close. Other unparseable cells become null.
    """
    parsed_df = _with_bar_values(
        elements(landing_df, spelled), dates.price_date(_bar_cell("trade_date"))
    )
    return _with_rejection_reason(
        parsed_df,
        wrong_width=size("cells") < PRICE_FEED.width,
        bad_date=col("trade_date").isNull(),
        bad_number=_number("close").isNull(),
        too_large=_bar_overflows(),
    )


def parse_quotes(landing_df: DataFrame, spelled: bool = False) -> DataFrame:
    """Parse and validate the last row, by position, of each quote response.

    Validation is stricter than for historical prices: a quote requires exactly nine cells, a
    well-formed date and integer counts.
    """
    last_index = when(col("status") == "data", size("rows") - 1)
    text_cols = (
        {"element_text": get(_element_texts_expr(), last_index)} if spelled else {}
    )
    quotes_df = (
        decode_responses(landing_df)
        .withColumns({"pos": last_index, "cells": get("rows", last_index), **text_cols})
        .drop("body", "rows")
    )
    invalid_count_conditions = (
        _number(name).isNull() | _bar_cell(name).rlike("[.eE]")
        for name in _COUNT_COLUMNS
    )
    return _with_rejection_reason(
        _with_bar_values(quotes_df, dates.quote_date(_bar_cell("trade_date"))),
        wrong_width=size("cells") != QUOTE_FEED.width,
        bad_date=col("trade_date").isNull(),
        bad_number=reduce(or_, invalid_count_conditions, _number("close").isNull()),
        too_large=_bar_overflows(),
    )


def parse_dividends(landing_df: DataFrame, spelled: bool = False) -> DataFrame:
    """Parse and validate every row of the dividend responses.

    A payment requires an ex-date and a cash amount. An unparseable record or payable date defaults
    to the ex-date.
    """
    parsed_dates = {
        name: dates.dividend_date(_dividend_cell(name)) for name in DIVIDEND_FEED.dates
    }
    parsed_df = (
        elements(landing_df, spelled)
        .withColumns(parsed_dates)
        .withColumn("cash_text", extract_cash_text(col("cells")))
    )
    parsed_df = parsed_df.withColumns(
        {
            "short_name": _dividend_cell("short_name"),
            "record_date": coalesce("record_date", "ex_date"),
            "payable_date": coalesce("payable_date", "ex_date"),
            "cash": cast_number(col("cash_text"), "decimal(18,6)"),
        }
    )
    cash_overflows = col("cash").isNull() | (F.abs("cash") >= _CASH_LIMIT)
    return _with_rejection_reason(
        parsed_df,
        wrong_width=size("cells") < DIVIDEND_FEED.width,
        bad_date=col("ex_date").isNull(),
        bad_number=col("cash_text").isNull(),
        too_large=cash_overflows
        | _exceeds_max_length("short_name")
        | _exceeds_max_length("ticker"),
    ).drop("cash_text")


def extract_cash_text(cells: Column) -> Column:
    """Extract a dividend row's cash amount as a normalized numeric string.

    Remarks sometimes shift the amount to the right, so if the cash cell is unparseable, fall back
    to the first later cell that looks like a cash amount.
    """
    cash_index = DIVIDEND_FEED.cells.index("cash")
    candidates = F.filter(
        cells,
        lambda cell, i: (i == cash_index) | ((i > cash_index) & looks_like_cash(cell)),
    )
    return get(array_compact(transform(candidates, plain_number)), 0)


def filter_valid_rows(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows. With ``strict``, an invalid row fails the query instead of being dropped."""
    reason = col("reason")
    if strict:
        error_message = format_string(
            "response %d holds a bad row: %s", "batch_seq", "reason"
        )
        reason = when(
            reason.isin(*REJECTION_REASONS), raise_error(error_message)
        ).otherwise(reason)
    return parsed_df.filter(reason.isNull()).drop("reason")


@cache
def _parsed_rows_expr() -> Column:
    """Build the expression that parses a response body into rows.

    Cached because building it takes as long as decoding a small batch, so a stream should only do it once.
    """
    return parse_data_array(
        quote_json_numbers(when(col("ok"), col("body"))), "array<string>"
    )


def _element_texts_expr() -> Column:
    return parse_data_array(when(col("status") == "data", col("body")), "string")


def _bar_cell(name: str) -> Column:
    return get("cells", PRICE_FEED.cells.index(name))


def _dividend_cell(name: str) -> Column:
    return get("cells", DIVIDEND_FEED.cells.index(name))


def _number(name: str) -> Column:
    return get("numbers", list(BAR_VALUE_COLUMNS).index(name))


def _exceeds_max_length(name: str) -> Column:
    return length(name) > MAX_LENGTHS[name]


def _with_bar_values(df: DataFrame, trade_date: Column) -> DataFrame:
    numbers = to_plain_numbers(*map(_bar_cell, BAR_VALUE_COLUMNS))
    typed_values = {
        name: cast_number(_number(name), data_type)
        for name, data_type in BAR_VALUE_COLUMNS.items()
    }
    return df.withColumn("numbers", numbers).withColumns(
        {"trade_date": trade_date, **typed_values}
    )


def _bar_overflows() -> Column:
    overflows = (
        _number(name).isNotNull() & col(name).isNull() for name in BAR_VALUE_COLUMNS
    )
    return reduce(or_, overflows, _exceeds_max_length("ticker"))


def _with_rejection_reason(df: DataFrame, **rejection_rules: Column) -> DataFrame:
    reason = when(col("status") != "data", col("status")).when(
        col("cells").isNull(), "not_list"
    )
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    # Use explode to block predicate pushdown. A filter on a regular column would be pushed down
    # with a duplicate of all the parsing expressions inlined.
    return df.withColumn("reason", explode(array(reason))).drop(
        "ok", "status", "cells", "numbers"
    )
