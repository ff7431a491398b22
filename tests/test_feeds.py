"""Tests for cleaning landed responses and computing monthly coverage. All malformed responses are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from fundloom.functions.dates import quote_date
from fundloom.operators import coverage, deliveries, feed_audit, feeds
from fundloom.schemas import (
    DIVIDEND_LANDING,
    FUNDS,
    PRICE_FEED,
    PRICE_LANDING,
    QUOTE_LANDING,
)
from tests.builders import (
    make_bar_cells,
    make_df,
    collect_sorted,
    make_dividend_cells,
    make_response,
    df_from_tuples,
)


def test_each_element_is_valid_or_rejected_with_first_failed_check(spark):
    cases = [
        (make_bar_cells("113/01/02", "0", volume="--"), None),
        (make_bar_cells("113/01/02", 10.0005) + ["extra"], None),
        ("subtotal", "not_list"),
        (None, "not_list"),
        (make_bar_cells("nonsense")[:8], "wrong_width"),
        (make_bar_cells("113年01月02日", "--"), "bad_date"),
        (make_bar_cells("113/01/02", "--", volume="1e30"), "bad_number"),
        (make_bar_cells("113/01/02", "999,999,999.9995"), "too_large"),
        (make_bar_cells("113/01/02", volume="1e30"), "too_large"),
    ]
    landing_df = make_df(
        spark, PRICE_LANDING, [make_response(1, "0001b", [cells for cells, _ in cases])]
    )
    parsed_df = feeds.parse_prices(landing_df)

    assert collect_sorted(parsed_df, "reason", by=["pos"]) == [
        reason for _, reason in cases
    ]
    assert collect_sorted(
        feeds.filter_valid_rows(parsed_df), "close", "volume", "ticker"
    ) == [(0, None, "0001B"), (10.001, 1000, "0001B")]
    rejected_rows = collect_sorted(
        feed_audit.rejected_rows([(PRICE_FEED, landing_df)]), "pos", "element_text"
    )
    assert len(rejected_rows) == 7
    assert rejected_rows[:2] == [(2, "subtotal"), (3, "null")]


def test_audit_classifies_responses_by_status(spark):
    rows = [make_bar_cells("113/01/02"), "subtotal", ["short"]]
    responses = [
        make_response(1, "A", rows, ok=False),
        make_response(2, "A", rows, body=None),
        make_response(3, "A", rows, body='{"data": [["113/01/02"'),
        make_response(4, "A", "withheld"),
        make_response(5, "A", []),
        make_response(6, "A", rows),
    ]
    audit_df = feed_audit.audit_responses(
        [(PRICE_FEED, make_df(spark, PRICE_LANDING, responses))]
    )
    statuses = ["failed", "undecodable", "undecodable", "empty", "empty"]
    expected = [(status, 0, 0) for status in statuses] + [("data", 3, 1)]
    assert (
        collect_sorted(audit_df, "status", "elements", "full_rows", by=["batch_seq"])
        == expected
    )


def test_parse_quotes_uses_only_last_row_of_each_response(spark):
    valid_row = make_bar_cells("113/01/09")
    responses = [
        make_response(1, "A", [valid_row, make_bar_cells("113年01月02日", "11")]),
        make_response(2, "A", [valid_row, valid_row + ["extra"]]),
        make_response(3, "A", [valid_row, make_bar_cells("113/01/02*")]),
        make_response(4, "A", [make_bar_cells("113/01/02", volume=1200.0)]),
        make_response(5, "A" * 17, [valid_row]),
        make_response(6, "A", []),
    ]
    parsed_df = feeds.parse_quotes(make_df(spark, QUOTE_LANDING, responses))

    expected_reasons = [
        None,
        "wrong_width",
        "bad_date",
        "bad_number",
        "too_large",
        "empty",
    ]
    assert collect_sorted(parsed_df, "reason", by=["batch_seq"]) == expected_reasons
    assert collect_sorted(
        feeds.filter_valid_rows(parsed_df), "trade_date", "close"
    ) == [(date(2024, 1, 2), 11)]
    assert (
        feeds.filter_valid_rows(
            parsed_df.filter("batch_seq IN (1, 6)"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="holds a bad row"):
        feeds.filter_valid_rows(parsed_df, strict=True).collect()


def test_unparseable_text_is_flagged_or_raises_in_strict_mode(spark):
    df = df_from_tuples(spark, "day string", [("113/01/02",), ("2024-01-02",)])
    normalized_df = feed_audit.normalize_columns(df, ["day"], quote_date)
    assert collect_sorted(normalized_df, "day", "day_rejected") == [
        (date(2024, 1, 2), False),
        (None, True),
    ]
    with pytest.raises(PySparkException, match="unreadable: 2024-01-02"):
        feed_audit.normalize_columns(df, ["day"], quote_date, strict=True).collect()


def test_same_day_dividends_are_summed_before_rounding(spark):
    rows = [
        make_dividend_cells("113年01月04日", "0.50003", name=None),
        make_dividend_cells("113/01/04", "0.25003", name="Second"),
        make_dividend_cells("113年02月04日", "60,000,000"),
        make_dividend_cells("113年02月04日", "60,000,000"),
        make_dividend_cells("113年03月04日", "1", name="x" * 65),
    ]
    dividends_df = feeds.filter_valid_rows(
        feeds.parse_dividends(
            make_df(spark, DIVIDEND_LANDING, [make_response(1, "A", rows)])
        )
    )
    merged_rows = collect_sorted(
        deliveries.merge_same_day_dividends(dividends_df),
        "short_name",
        "record_date",
        "cash_dividend",
    )
    assert merged_rows == [(None, date(2024, 1, 4), 0.7501)]


def make_monthly_landing(spark, tickers):
    """Return monthly counts for tickers with one character per month: digit = valid row count, X = failed request, - = no request."""
    responses = []
    for ticker in tickers:
        for month, code in enumerate(ticker, 1):
            rows = [make_bar_cells("113/01/02")] * int(code) if code.isdigit() else []
            if code != "-":
                responses.append(
                    make_response(
                        len(responses),
                        ticker,
                        rows,
                        date(2024, month, 1),
                        ok=code != "X",
                    )
                )
    return coverage.count_by_month(
        feeds.parse_prices(make_df(spark, PRICE_LANDING, responses))
    )


@pytest.mark.parametrize(
    "streak, kept",
    [
        (
            2,
            {
                "00055": 10,
                "50505": 15,
                "5005": 5,
                "50X05": 5,
                "50-05": 5,
                "5XX5": 10,
                "XX": 0,
            },
        ),
        (3, {"5005": 10, "50005": 5}),
    ],
)
def test_consecutive_empty_months_truncate_history(spark, streak, kept):
    cutoffs_df = coverage.empty_month_cutoff(make_monthly_landing(spark, kept), streak)
    assert dict(collect_sorted(cutoffs_df, "ticker", "rows_kept")) == kept


def test_coverage_grid_spans_first_full_month_to_as_of_date(spark):
    funds_df = make_df(spark, FUNDS, [{"ticker": "120X-1"}])
    monthly_counts_df = make_monthly_landing(spark, ["120X-1"])
    grid_df = coverage.build_coverage_grid(
        funds_df,
        monthly_counts_df,
        date(2024, 1, 15),
        date(2100, 12, 31),
        as_of=date(2024, 5, 20),
    )
    assert collect_sorted(grid_df, "status", by=["month"]) == [
        "filled",
        "empty",
        "failed",
        "missing",
    ]
    assert coverage.build_coverage_grid(
        funds_df,
        monthly_counts_df,
        date(2024, 3, 1),
        date(2024, 2, 1),
        date(2024, 5, 20),
    ).isEmpty()


def test_duplicate_json_keys_drop_no_rows_and_envelope_injection_is_rejected(spark):
    row_json = json.dumps(make_bar_cells("113/01/02"))
    expected = {
        f'{{"stat":"a","stat":"b","data":[{row_json},"subtotal"]}}': ("data", 2, 1),
        f'{{"data":[{{"k":1,"k":2}},{row_json},{json.dumps(row_json)},null,7]}}': (
            "data",
            5,
            1,
        ),
        '{"stat":"a","stat":"b","data":"[1]"}': ("empty", 0, 0),
        '{"stat":"a","stat":"b","data":{"k":1}}': ("empty", 0, 0),
        f'{{"stat":"a","stat":"b","data":[{row_json},"subtotal"]}} junk': (
            "undecodable",
            0,
            0,
        ),
        f'{{"data":[{row_json}]}}],"closed":true}} junk': ("undecodable", 0, 0),
        f'{{"data":[{row_json}]}}],"seal":"0"}} junk': ("undecodable", 0, 0),
    }
    landing_df = make_df(
        spark,
        PRICE_LANDING,
        [make_response(seq, "A", [], body=body) for seq, body in enumerate(expected)],
    )
    audit_df = feed_audit.audit_responses([(PRICE_FEED, landing_df)])
    assert collect_sorted(
        audit_df, "status", "elements", "full_rows", by=["batch_seq"]
    ) == list(expected.values())


def test_numeric_overflow_is_null_but_not_rejected(spark):
    df = df_from_tuples(
        spark,
        "pos int, volume string",
        enumerate(["99999999999999999999", "1,2.9", "--", None]),
    )
    normalized_df = feed_audit.normalize_numbers(df, ["volume"], "bigint")
    expected = [(None, False), (12, False), (None, True), (None, True)]
    assert (
        collect_sorted(normalized_df, "volume", "volume_rejected", by=["pos"])
        == expected
    )


def test_find_rejected_rows_does_not_reference_body_after_explode(spark, capsys):
    landing_df = make_df(
        spark,
        PRICE_LANDING,
        [make_response(1, "A", [*map(str, range(8000)), None, ["short"]])],
    )
    rejected_df = feed_audit.rejected_rows([(PRICE_FEED, landing_df.repartition(2))])
    assert collect_sorted(rejected_df, "element_text", by=["pos"]) == [
        *map(str, range(8000)),
        "null",
        '["short"]',
    ]
    rejected_df.explain()
    assert "body#" not in capsys.readouterr().out.partition("posexplode")[0]
