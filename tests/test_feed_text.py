"""Tests for parsing dates, numbers and JSON bodies. All malformed inputs are synthetic."""

import json
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from fundloom.functions import dates
from fundloom.functions.numbers import cast_number, plain_number, to_stored_decimal
from fundloom.functions.payloads import parse_data_array, quote_json_numbers
from fundloom.operators.feeds import extract_cash_text
from tests.builders import df_from_tuples

DAY = date(2020, 8, 3)
TEXT_COLUMN = "value"


def read(spark, values, *columns, kind="string"):
    df = df_from_tuples(
        spark, f"place int, value {kind}", enumerate(values)
    ).repartition(2)
    results = sorted(df.select("place", *columns).collect())
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in results]


def test_date_parsers_apply_feed_specific_rules(spark):
    expected = {
        "109/08/03": (DAY, DAY, DAY),
        "2020/8/3": (DAY, DAY, DAY),
        "0000000000109/008/03": (DAY, DAY, DAY),
        "\u3000109 /\t08/ 03\n": (DAY, DAY, DAY),
        "１０９/０８/０３": (DAY, DAY, DAY),
        "1 09/08/03": (DAY, DAY, None),
        "2020-08-03": (DAY, DAY, None),
        "１０９／０８－０３": (DAY, DAY, None),
        "109/08/03*": (DAY, DAY, None),
        "109/08/03日": (DAY, DAY, None),
        "109年08月03日": (None, DAY, DAY),
        "109/08月03": (None, DAY, None),
        "78/01/01": (date(1989, 1, 1), None, date(1989, 1, 1)),
        "300/01/01": (date(2211, 1, 1), None, date(2211, 1, 1)),
        "1910/01/01": (date(1910, 1, 1), None, date(1910, 1, 1)),
        "2100/12/31": (date(2100, 12, 31),) * 3,
    }
    invalid_dates = [
        "112/02/30",
        "109/13/01",
        "20200803",
        "109//03",
        "109/08/03/1",
        "-109/08/03",
        "109.8.3",
    ]
    expected |= dict.fromkeys(
        [*invalid_dates, "10000/01/01", "2147483647/1/1", "9" * 30 + "/1/1", "", None],
        (None,) * 3,
    )
    parsed_cols = (
        parser(col(TEXT_COLUMN))
        for parser in (dates.price_date, dates.dividend_date, dates.quote_date)
    )
    assert dict(zip(expected, read(spark, expected, *parsed_cols))) == expected


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    hours = read(
        spark,
        [datetime(2025, 3, 9, 2, 59, 59)],
        dates.hour_start(col(TEXT_COLUMN)),
        kind="timestamp_ntz",
    )
    assert hours == [datetime(2025, 3, 9, 2)]


def read_numbers(spark, texts):
    normalized_col = plain_number(col(TEXT_COLUMN))
    return read(
        spark,
        texts,
        cast_number(normalized_col, "decimal(38,6)"),
        cast_number(normalized_col, "bigint"),
        normalized_col.isNotNull(),
    )


def test_numeric_casts_round_and_truncate_exactly(spark):
    expected = {
        "1,234.50": (Decimal("1234.5"), 1234, True),
        "-12.9": (Decimal("-12.9"), -12, True),
        "+3e+3": (3000, 3000, True),
        ".5": (Decimal("0.5"), 0, True),
        "5.": (5, 5, True),
        "\u3000３７.９５\t": (Decimal("37.95"), 37, True),
        "-0.0000005": (Decimal("-0.000001"), 0, True),
        "0." + "9" * 60: (1, 0, True),
        "9223372036854775808": (2**63, None, True),
        "-9223372036854775808.9": (Decimal("-9223372036854775808.9"), -(2**63), True),
        "1e400": (None, None, True),
        "1e99999999999999": (None, None, True),
        "1e-99999999999999": (0, 0, True),
        "0e99999999999999": (0, 0, True),
    }
    invalid_numbers = [
        "--",
        "X0.00",
        "nan",
        "inf",
        "1_000",
        "12d",
        "1 200",
        "1.2.3",
        ".",
        "e3",
        "1e",
        "-",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_numbers, (None, None, False))
    assert dict(zip(expected, read_numbers(spark, expected))) == expected


def test_random_numeric_strings_match_decimal_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("00123456789959.,e-+ ", k=rng.randint(1, 14)))
        for _ in range(6000)
    ]

    def reference_parse_number(text):
        cleaned = text.replace(",", "").strip()
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cleaned):
            return None, None, False
        number = Decimal(cleaned)
        if number.copy_abs() >= 10**32:
            return None, None, True
        rounded = number.quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=50))
        return rounded, int(number) if -(2**63) <= int(number) < 2**63 else None, True

    assert read_numbers(spark, texts) == [
        reference_parse_number(text) for text in texts
    ]


def test_extract_cash_text_uses_cash_cell_or_falls_back_to_later_cells(spark):
    cases = [
        (["2", "9.9"], "2"),
        (["0", "9.9"], "0"),
        (["--", "113", None, "0.35", "0.40"], "0.35"),
        ([None, " 1,234.5 "], "1234.5"),
        (["", "123456789.12"], "123456789.12"),
        (["", "1234567890.12", "+1.5", ".5", "1.5e1"], None),
        (["--"], None),
    ]
    rows = [["1.1", "2.2", "3.3", "4.4", "5.5", *cells] for cells, _ in cases]
    assert read(
        spark, rows, extract_cash_text(col(TEXT_COLUMN)), kind="array<string>"
    ) == [cash for _, cash in cases]


def test_to_stored_decimal_rounds_half_away_from_zero_or_returns_null(spark):
    values = [
        0.125,
        -0.125,
        0.1249,
        99.994,
        99.996,
        1e300,
        float("nan"),
        float("inf"),
        None,
    ]
    expected = [Decimal(text) for text in ("0.13", "-0.13", "0.12", "99.99")] + [
        None
    ] * 5
    assert (
        read(
            spark, values, to_stored_decimal(TEXT_COLUMN, "decimal(4,2)"), kind="double"
        )
        == expected
    )


def reference_parse_rows(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(
            body, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    data = payload.get("data")
    return (
        [row if isinstance(row, list) else None for row in data]
        if isinstance(data, list)
        else []
    )


DATA_ARRAY_JSON = (
    '[["a\\"1.5,", 2.50, null, 1e3, 7], "[1]", 0, {"k": "v"}, null, [], ["0.1"]]'
)
WHOLE = '{"n": 1.5, "d\\u0061ta": ' + DATA_ARRAY_JSON + ', "z": [1]}'
JSON_SUFFIXES = (" \n", "x", "]", "}", "]}", ",", ",{}", "{}")


@pytest.mark.parametrize(
    "bodies",
    [
        [WHOLE[:end] for end in range(len(WHOLE) + 1)],
        [WHOLE[:idx] + WHOLE[idx + 1 :] for idx in range(len(WHOLE))],
        [
            body + suffix
            for body in (WHOLE, '{"data":[["a"]]}')
            for suffix in JSON_SUFFIXES
        ],
        [
            "null",
            "[]",
            "[{}]",
            '""',
            '"{}"',
            "3",
            "{}",
            "{'data':[]}",
            "{1.5:2}",
            '{"data":[[NaN]]}',
            "<html>",
        ],
        [
            '{"data":null}',
            '{"data":""}',
            '{"data":"[[1]]"}',
            '{"data":{}}',
            '{"Data":[[1]]}',
            '{"data":["",["a"]]}',
        ],
        [json.dumps({"note": "x\\" * 50_000, "data": [["a", 0.5]] * 3000 + [0]})],
    ],
    ids=[
        "cut off",
        "a character missing",
        "trailing text",
        "not an object",
        "odd data",
        "very long",
    ],
)
def test_body_parsing_matches_strict_json_parser(spark, bodies):
    parsed = read(
        spark,
        bodies,
        parse_data_array(quote_json_numbers(col(TEXT_COLUMN)), "array<string>"),
    )
    assert dict(zip(bodies, parsed)) == {
        body: reference_parse_rows(body) for body in bodies
    }
