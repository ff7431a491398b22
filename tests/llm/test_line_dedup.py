import random
import zlib
from fractions import Fraction

import pytest

from fundloom.llm import line_dedup
from fundloom.llm.line_dedup import remove_repeated_lines
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_documents_df,
    with_conflicting_columns,
    words,
)


def brute_force(rows, similarity):
    numerator, denominator = Fraction(str(similarity)).as_integer_ratio()
    seen_word_sets, results = [], {}
    for doc_id, _, text in sorted(
        {
            (doc_id, zlib.crc32((text or "").encode()), text or "")
            for doc_id, text in rows
        }
    ):
        lines, removed = text.split("\n"), []
        for line_number, line in enumerate(lines):
            if word_set := set(line.encode().lower().split()):
                if any(
                    len(word_set & other) * denominator
                    >= len(word_set | other) * numerator
                    for other in seen_word_sets
                ):
                    removed.append(line_number)
                seen_word_sets.append(word_set)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed),
            removed,
        )
    return sorted(results[doc_id, text or ""] for doc_id, text in rows)


@pytest.mark.parametrize(
    "similarity, slice_size", [(0.8, 500_000), (0.8, 300), (0.55, 2000)]
)
def test_removed_lines_match_brute_force(spark, similarity, slice_size):
    rng = random.Random(slice_size)
    lines = [words(rng, rng.randrange(9), vocabulary=14) for _ in range(300)]
    for length, num_copies in ((5, 30), (10, 30), (24, 300), (60, 30), (700, 12)):
        original = words(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randrange(3 + length // 3))
            for _ in range(num_copies)
        ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(map(" ".join, lines[i::150])) for i in range(150)),
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    rows += [rows[30], (rows[31][0], rows[31][1] + "\nmore")]

    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, texts[40])]),
        "lines",
        "place",
        "checksum",
        "n_lines",
    )
    result_df = remove_repeated_lines(docs_df, similarity, slice_size)
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows, similarity)


def test_ignores_word_order_and_case_and_threshold_is_inclusive(spark):
    docs_df = documents(
        spark, ["a b c d\n\nD C B A\n \t\nq r s", "a b c d e\nq r s t", "b c d e"]
    )
    actual = remove_repeated_lines(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["a b c d\n\n \t\nq r s", "q r s t", ""]


def test_large_near_duplicate_cluster_is_not_replicated_to_every_slice(
    spark, monkeypatch
):
    template = " ".join(words(random.Random(1), 9))
    shuffled_row_counts = []
    original_map_groups = line_dedup.map_groups

    def counting_map_groups(df, *args):
        shuffled_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(line_dedup, "map_groups", counting_map_groups)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    assert [
        row.doc_id
        for row in remove_repeated_lines(docs_df, slice_size=10_000).collect()
        if row.text
    ] == [0]
    # The cluster spans 52 slices, but each line is sent to only one group per prefix word (at most three).
    assert max(shuffled_row_counts) < 3 * 20_000


def test_handles_long_document_and_empty_input(spark):
    lines = [f"line{i % 60_000}" for i in range(120_000)]
    assert remove_repeated_lines(
        documents(spark, ["\n".join(lines)])
    ).first().text == "\n".join(lines[:60_000])
    assert remove_repeated_lines(documents(spark, [])).count() == 0
