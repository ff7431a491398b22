"""Feed auditing: response statuses, date and number format profiles, and rejected rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    get,
    lit,
    raise_error,
    schema_of_variant,
    size,
)

from fundloom.functions import dates
from fundloom.functions.numbers import cast_number, plain_number
from fundloom.functions.payloads import parse_data_array
from fundloom.operators import feeds
from fundloom.operators.keyed import union_batches
from fundloom.schemas import REJECTED_FEED_ROWS, Feed

Landings = Iterable[tuple[Feed, DataFrame]]

_PARSERS = {
    "price": feeds.parse_prices,
    "quote": feeds.parse_quotes,
    "dividend": feeds.parse_dividends,
}


def audit_responses(landings: Landings) -> DataFrame:
    """Return each response's status, element count and number of rows with at least the expected width."""
    responses_df = union_batches(
        landing_df.select(
            lit(feed.name).alias("feed"),
            lit(feed.width).alias("width"),
            *("batch_seq", "ticker", "ok", "body", "fetched_at"),
        )
        for feed, landing_df in landings
    )
    rows = coalesce("rows", array())
    return feeds.decode_responses(responses_df).select(
        *("feed", "batch_seq", "ticker", "fetched_at", "status"),
        size(rows).alias("elements"),
        size(F.filter(rows, lambda cells: size(cells) >= col("width"))).alias(
            "full_rows"
        ),
    )


def compute_hourly_health(audit_df: DataFrame) -> DataFrame:
    """Count responses by status for each feed and clock hour. Supports batch and streaming input."""
    return (
        audit_df.groupBy(
            "feed", dates.hour_start(col("fetched_at")).alias("hour_start")
        )
        .agg(
            count("*").alias("responses"),
            *(
                count_if(col("status") == status).alias(status)
                for status in feeds.NO_DATA_STATUSES
            ),
            F.sum("elements").alias("elements"),
        )
        .withColumn(
            "error_share", (col("failed") + col("undecodable")) / col("responses")
        )
    )


def rejected_rows(landings: Landings) -> DataFrame:
    """Return every rejected element with the first validation rule it fails and its JSON text."""
    return union_batches(
        _PARSERS[feed.name](landing_df, spelled=True)
        .filter(col("reason").isin(*feeds.REJECTION_REASONS))
        .withColumns(
            {
                "feed": lit(feed.name),
                "element_text": coalesce("element_text", lit("null")),
            }
        )
        .select(*REJECTED_FEED_ROWS.columns)
        for feed, landing_df in landings
    )


def full_rows(landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Return rows with at least the expected width, with their cells as named, unparsed columns."""
    cell_columns = (
        get("cells", index).alias(name) for index, name in enumerate(feed.cells)
    )
    complete_df = feeds.elements(landing_df).filter(size("cells") >= feed.width)
    return complete_df.select(
        "batch_seq", "pos", "ticker", size("cells").alias("cell_count"), *cell_columns
    )


def normalize_columns(
    df: DataFrame,
    columns: Sequence[str],
    parser: Callable[[Column], Column],
    strict: bool = False,
) -> DataFrame:
    """Replace string columns with their parsed values.

    An unparseable value sets ``<name>_rejected``, or fails the query if ``strict`` is set.
    """

    def parse_column(name: str) -> Column:
        parsed = parser(col(name))
        return (
            coalesce(parsed, raise_error(format_string("unreadable: %s", name)))
            if strict
            else parsed
        )

    parsed_df = df.withColumns({name: parse_column(name) for name in columns})
    return parsed_df.withColumns(
        {f"{name}_rejected": col(name).isNull() for name in columns}
    )


def normalize_numbers(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Parse numeric columns with :func:`normalize_columns` and cast them to ``data_type``.

    A value that overflows ``data_type`` becomes null but is not flagged as rejected.
    """
    normalized_df = normalize_columns(df, columns, plain_number)
    return normalized_df.withColumns(
        {name: cast_number(col(name), data_type) for name in columns}
    )


def profile_date_formats(landings: Landings) -> DataFrame:
    """Count each distinct string in the date cells and parse it with every feed's date parser."""
    raw_text = col("raw_text")
    return _count_cell_strings(landings, lambda feed: feed.dates).withColumns(
        {
            "price_date": dates.price_date(raw_text),
            "dividend_date": dates.dividend_date(raw_text),
            "quote_date": dates.quote_date(raw_text),
        }
    )


def profile_number_formats(landings: Landings) -> DataFrame:
    """Count each distinct string in the numeric cells and parse it as both a decimal and a bigint."""
    normalized = col("plain")
    return (
        _count_cell_strings(landings, lambda feed: feed.numbers)
        .withColumn("plain", plain_number(col("raw_text")))
        .select(
            "raw_text",
            "occurrences",
            cast_number(normalized, "decimal(38,6)").alias("decimal_value"),
            cast_number(normalized, "bigint").alias("count_value"),
            normalized.isNull().alias("rejected"),
        )
    )


def _count_cell_strings(
    landings: Landings, get_cell_names: Callable[[Feed], Sequence[str]]
) -> DataFrame:
    """Count occurrences of each JSON string in the selected cells of all rows.

    Unquoted JSON numbers are skipped because they have no string format to profile.
    """
    bodies_df = union_batches(
        landing_df.filter("ok").select(
            "body", lit(feed.places(get_cell_names(feed))).alias("places")
        )
        for feed, landing_df in landings
    )
    rows_df = bodies_df.select(
        "places",
        explode(parse_data_array(col("body"), "array<variant>")).alias("cells"),
    )
    cell = get("cells", col("place"))
    return (
        rows_df.select("cells", explode("places").alias("place"))
        .filter(schema_of_variant(cell) == "STRING")
        .groupBy(cell.cast("string").alias("raw_text"))
        .agg(count("*").alias("occurrences"))
    )
