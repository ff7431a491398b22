"""Parse numeric strings from the feeds and convert numbers to their storage types.

Feed text is never parsed through a double. It is normalized to plain decimal notation and then cast, so
rounding and truncation apply to the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    repeat,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# The ten digits in their full-width and ASCII forms.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

_PLAIN_NUMBER_PATTERN = r"-?[0-9]++\.?[0-9]*+"
# Capture groups: sign, integer digits, fraction digits, exponent.
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\s*+\z"
)
# At most 12 characters: an optional minus sign, digits, a decimal point, digits.
_CASH_AMOUNT_PATTERN = r"(?U)^\s*+(?=\S{1,12}\s*+\z)-?[0-9０-９]++\.[0-9０-９]++\s*+\z"
# Shifting the decimal point further than this past the digits overflows or yields zero in every column type.
_MAX_EXPONENT_SHIFT = 40


def plain_number(text: Column) -> Column:
    """Normalize a numeric string to plain ASCII decimal notation, or return null if it is not a number.

    Supports thousands separators, surrounding whitespace, full-width digits, a sign and an exponent.
    Placeholders such as ``--``, ``nan`` and ``inf`` return null.
    """
    cleaned = _remove_commas(text)
    normalized = translate(cleaned, FULL_WIDTH_DIGITS, ASCII_DIGITS)
    return when(cleaned.rlike(rf"^{_PLAIN_NUMBER_PATTERN}\z"), cleaned).when(
        normalized.rlike(_NUMBER_PATTERN), _apply_exponent(normalized)
    )


def to_plain_numbers(*texts: Column) -> Column:
    """Return an array of each text's :func:`plain_number`. Already-plain rows take a fast path of one regex match."""
    joined = _remove_commas(array_join(array(*texts), " ", null_replacement="?"))
    all_plain = joined.rlike(
        "^" + " ".join([_PLAIN_NUMBER_PATTERN] * len(texts)) + r"\z"
    )
    return when(all_plain, split(joined, " ")).otherwise(
        transform(array(*texts), plain_number)
    )


def cast_number(plain_text: Column, data_type: str) -> Column:
    """Cast a plain numeric string: decimals round half away from zero, integers truncate toward zero.

    Returns null on overflow.
    """
    if data_type.startswith("decimal"):
        return plain_text.try_cast(data_type)
    return substring_index(plain_text, ".", 1).try_cast(data_type)


def looks_like_cash(text: Column) -> Column:
    """Check whether the text is a short amount with a fractional part, rather than a year or free text."""
    return _remove_commas(text).rlike(_CASH_AMOUNT_PATTERN)


def to_stored_decimal(column: str, data_type: str) -> Column:
    """Round a double column half away from zero to a decimal of up to 18 digits; null on overflow.

    Spark's cast formats every double as a string, which is slow. It is used only for values so close to a rounding
    tie that their shortest string representation decides the result; all others are scaled to an integer instead.
    """
    precision, scale = _parse_precision_and_scale(data_type)
    units_sql = f"`{column}` * 1e{scale}"
    rounded_sql = f"try_cast(try_cast(rint({units_sql}) AS bigint) AS decimal({precision},0)) * 1e-{scale}BD"
    return expr(
        f"if({_not_near_tie_sql(units_sql)}, cast({rounded_sql} AS {data_type}), try_cast(`{column}` AS {data_type}))"
    )


def to_stored_double(column: str, data_type: str) -> Column:
    """Return the :func:`to_stored_decimal` value as a double. Only near-tie or overflowing values are cast to decimal."""
    precision, scale = _parse_precision_and_scale(data_type)
    units_sql = f"`{column}` * 1e{scale}"
    use_fast_path = (
        f"{_not_near_tie_sql(units_sql)} AND abs(rint({units_sql})) < 1e{precision}"
    )
    # Adding zero normalizes -0.0, which decimals cannot represent, to 0.0.
    return expr(
        f"if({use_fast_path}, rint({units_sql}) / 1e{scale} + 0D, double(try_cast(`{column}` AS {data_type})))"
    )


def overflows_decimal(column: str, data_type: str) -> Column:
    """Check whether a double column is NaN, infinite or overflows the decimal type after rounding."""
    precision, scale = _parse_precision_and_scale(data_type)
    return F.abs(column) >= (10**precision - 0.5) / 10**scale


def _not_near_tie_sql(units_sql: str) -> str:
    return f"abs({units_sql} - rint({units_sql})) < 0.499"


def _parse_precision_and_scale(decimal_type: str) -> tuple[int, int]:
    precision, scale = (
        decimal_type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    return int(precision), int(scale)


def _remove_commas(text: Column) -> Column:
    return replace(text, lit(","))


def _apply_exponent(number: Column) -> Column:
    sign, integer_part, fraction_part, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = concat(integer_part, fraction_part)
    max_shift = length(number) + _MAX_EXPONENT_SHIFT
    shift = greatest(
        -max_shift, least(max_shift, coalesce(exponent.try_cast("double"), lit(0)))
    )
    point_position = length(integer_part) + shift.cast("int")
    zero = lit("0")
    padded = concat(
        repeat(zero, 1 - point_position),
        digits,
        repeat(zero, point_position - length(digits)),
    )
    return concat(
        sign, overlay(padded, lit("."), greatest(point_position, lit(1)) + 1, 0)
    )
