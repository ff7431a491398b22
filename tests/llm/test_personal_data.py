"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import random
import re

import pytest

from fundloom.llm.identifiers import find_mentions
from fundloom.llm.personal_data import BootstrapConfig, find_personal_data
from fundloom.operators import skew
from tests.llm.builders import documents, make_documents_df, with_conflicting_columns


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def test_anchored_search_matches_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"@@..+-_ ()é😀",
        "a",
        "b.c",
        "@d.e",
        "1",
        "0",
        "25",
        "256",
        "1.2",
        ".3.4",
        "4111",
        "4111 1111",
        "+49 30",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            (m["kind"], m["start"], m["end"]) for m in find_mentions(text) if m["kind"]
        ] == expected
        seen_kinds |= {kind for kind, *_ in expected}
    assert seen_kinds == set(REFERENCE_RULES)


def test_scans_long_character_runs_in_linear_time():
    text = (
        "a" * 500_000
        + " "
        + "7" * 500_000
        + ".1.1.1 "
        + "@a" * 100_000
        + " x@y.example"
    )
    assert [mention["value"] for mention in find_mentions(text)] == ["x@y.example"]


@pytest.fixture(scope="module")
def texts():
    non_seed_phones = [f"(030) 555-01{number}" for number in range(10, 14)]
    return [
        *(f"You may ring: +1 202 555 01{number}" for number in range(10, 22)),
        *(f"Please ring {number}." for number in non_seed_phones),
        *(f"Pager {number}" for number in [*non_seed_phones, "PX-7731/4"]),
        "Scribbled on a napkin: PX-7731/4",
        *(f"See the user{number}@mail.example" for number in range(8)),
        "See the 1234567 figure. " + "See the end. " * 400,
        *(
            f"Invoice {number}"
            for number in ["10.0.0.1", "10.0.0.2", "10.0.0.3", *range(700_000, 700_020)]
        ),
        *["Copied 10.9.9.9 and copied AB-12345"] * 9,
    ]


def detect_identifiers(spark, texts, **options):
    rows = find_personal_data(
        with_conflicting_columns(documents(spark, texts), "spans", "mentions", "value"),
        **options,
    ).collect()
    assert len(rows) == len(texts)
    return sorted(
        texts[row.doc_id][s.start : s.end]
        for row in rows
        for s in row.spans
        if s.kind == "identifier"
    )


def test_bootstrap_expands_seeds_only_via_specific_high_confidence_patterns(
    spark, texts
):
    first_iteration_matches = sorted(
        [f"(030) 555-01{number}" for number in range(10, 14)] * 2
    )
    assert (
        detect_identifiers(spark, texts, bootstrap=BootstrapConfig(iterations=1))
        == first_iteration_matches
    )
    assert detect_identifiers(spark, texts) == [
        *first_iteration_matches,
        "PX-7731/4",
        "PX-7731/4",
    ]


def test_detects_same_identifiers_when_graph_exceeds_broadcast_threshold(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert detect_identifiers(spark, texts) == sorted(
        [*(f"(030) 555-01{number}" for number in range(10, 14)), "PX-7731/4"] * 2
    )


def test_uses_known_values_as_seeds(spark):
    badges = ["B-1000", "B-1010", "B-1020", "B-1030", "jane.doe", "@j_doe"]
    known_df = spark.createDataFrame([(badge,) for badge in badges[:3]], "value string")
    assert detect_identifiers(
        spark, [f"badge {badge}." for badge in [*badges, "missing"]], known=known_df
    ) == sorted(badges)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "😀 +1.2.33.1234 1.2.3.4@x.example"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (None, "a@b.c"),
    ]
    rows.append((4, "long " * 400_000 + "a@b.c"))
    actual = (
        find_personal_data(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [[span[:3] for span in row.spans] for row in actual] == [
        [],
        [],
        [("email", 15, 32), ("ip", 15, 22), ("phone", 2, 22)],
        [("email", 0, 5)],
        [("email", 0, 5)],
        [("email", 2_000_000, 2_000_005)],
    ]
    assert find_personal_data(documents(spark, [])).count() == 0
