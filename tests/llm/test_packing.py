import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm.complements import best_fit_decreasing, plan_patterns
from fundloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    reference_token_ids,
    load_tokenizer_pair,
    with_conflicting_columns,
    words,
)


def reference_best_fit(lengths, capacity):
    residuals = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= length), default=capacity
        )
        if residual < capacity:
            residuals.remove(residual)
        residuals.append(residual - length)
    return len(residuals)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_plan_packs_all_items_in_no_more_bins_than_best_fit(lengths):
    plan = plan_patterns(Counter(lengths), 24)
    assert sorted(
        length for pattern in plan.elements() for length in pattern
    ) == sorted(lengths)
    assert all(sum(pattern) <= 24 for pattern in plan)
    assert best_fit_decreasing(
        np.bincount(np.array(lengths, int), minlength=25), 24
    ).total() == reference_best_fit(lengths, 24)
    assert plan.total() <= reference_best_fit(lengths, 24)


@pytest.mark.parametrize("pattern", [(60, 40), (40, 35, 25), (47, 26, 16, 11)])
def test_residual_capacity_is_filled_exactly_by_up_to_three_items(pattern):
    assert plan_patterns(dict.fromkeys(pattern, 10**12), 100) == {pattern: 10**12}


def test_packed_sequences_preserve_all_tokens_without_gaps(spark):
    rng = random.Random(4)
    vocabulary, tokenizer = load_tokenizer_pair("byte_bpe_50k.json", 2)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(words(rng, 20_000)),
    ]
    texts += [" ".join(words(rng, rng.randrange(30))) for _ in range(400)]
    packed_df = pack_documents(
        with_conflicting_columns(
            documents(spark, texts), "length", "offset", "rank", "ids"
        ),
        vocabulary,
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece)):
        assert row.start == len(reconstructed[row.doc_id])
        assert row.length == 64 or row.piece == 0
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert reconstructed == {
        doc_id: reference_token_ids(tokenizer, text, 2)
        for doc_id, text in enumerate(texts)
    }

    total_tokens = sum(map(len, reconstructed.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= total_tokens / 64 * 1.01


def test_packs_duplicate_rows_and_drops_null_ids(spark):
    vocabulary, _ = load_tokenizer_pair("byte_bpe_50k.json", 2)
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a b c")] * 3 + [(None, "d")]), vocabulary, 8
    )
    assert sorted((row.sequence_id, row.offset) for row in packed_df.collect()) == [
        (0, 0),
        (1, 0),
        (1, 4),
    ]
    assert pack_documents(documents(spark, []), vocabulary, 8).count() == 0
