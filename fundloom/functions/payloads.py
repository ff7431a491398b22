"""Parse the ``data`` array from a JSON response body."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}
# Random token that ends the envelope around a body. It is unguessable, so a body cannot close the envelope early.
_SENTINEL_TOKEN = secrets.token_hex(8)
_UNQUOTED_FLOAT_HINT_PATTERN = r"[.eE][+-]?\d++[\s,\]]"
# Group 1 skips punctuation and complete string literals; group 2 is the next number outside a string.
_NEXT_UNQUOTED_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)'


def parse_data_array(body: Column, element_type: str) -> Column:
    """Parse the body's ``data`` field as an array of ``element_type``.

    Returns null unless the body is exactly one JSON object, and an empty array if ``data`` is missing
    or not an array. Elements that do not match the type become null and keep their position.
    """
    # Spark's JSON parsers stop after the first value. Wrapping the body in an envelope exposes trailing text.
    envelope = concat(lit('{"bodies":['), body, lit(f'],"seal":"{_SENTINEL_TOKEN}"}}'))
    schema = _envelope_schema(f"array<{element_type}>")

    # from_json is the faster parser, but one malformed element makes it discard the whole array.
    def reparse_if_corrupt(parsed: Column) -> Column:
        corrupt_record = parsed["irregular"]
        variant_parsed = try_variant_get(try_parse_json(corrupt_record), "$", schema)
        return when(corrupt_record.isNull(), parsed).otherwise(
            coalesce(variant_parsed, _parse_in_stages(corrupt_record, element_type))
        )

    def extract_data(parsed: Column) -> Column:
        response = get(parsed["bodies"], 0)
        is_single_object = (
            (parsed["seal"] == _SENTINEL_TOKEN)
            & (size(parsed["bodies"]) == 1)
            & response.isNotNull()
        )
        return when(is_single_object, coalesce(response["data"], array()))

    # Transforming a single-element array binds each step's result to a lambda variable, so it is evaluated once.
    parsed = array(from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    return get(transform(transform(parsed, reparse_if_corrupt), extract_data), 0)


def quote_json_numbers(body: Column) -> Column:
    """Quote JSON numbers in bodies where parsing them as doubles could change their original text."""
    quoted = regexp_replace(body, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return when(body.rlike(_UNQUOTED_FLOAT_HINT_PATTERN), quoted).otherwise(body)


def _envelope_schema(data_type: str) -> str:
    return (
        f"struct<bodies:array<struct<data:{data_type}>>,seal:string,irregular:string>"
    )


def _parse_in_stages(envelope: Column, element_type: str) -> Column:
    """Parse ``data`` as a string, then as a string array, then per element. Only this fallback accepts duplicate keys."""

    def parse_value(text: Column, data_type: str) -> Column:
        # Parsed as strings, an array and a JSON-encoded array look identical, but only the latter was quoted in the source.
        was_string = envelope.contains(
            concat(lit('"'), replace(text, lit('"'), lit(r"\"")), lit('"'))
        )
        return (
            text
            if data_type == "string"
            else when(~was_string, from_json(text, data_type, _STRICT_JSON_OPTIONS))
        )

    def parse_data(body: Column) -> Column:
        elements = transform(
            parse_value(body["data"], "array<string>"),
            lambda element: parse_value(element, element_type),
        )
        return when(body.isNotNull(), struct(elements.alias("data")))

    def parse_bodies(parsed: Column) -> Column:
        bodies = transform(parsed["bodies"], parse_data)
        return when(parsed["irregular"].isNull(), parsed.withField("bodies", bodies))

    return get(
        transform(
            array(
                from_json(envelope, _envelope_schema("string"), _STRICT_JSON_OPTIONS)
            ),
            parse_bodies,
        ),
        0,
    )
