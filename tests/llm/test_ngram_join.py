import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from fundloom.llm import ngram_join
from fundloom.llm.ngram_join import jaccard_components
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_documents_df,
    with_conflicting_columns,
    words,
)


def brute_force(rows, width, similarity):
    shingles = defaultdict(set)
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] |= {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and Fraction(
            overlap, len(shingles[left]) + len(shingles[right]) - overlap
        ) >= Fraction(str(similarity)):
            degrees[left] += 1
            degrees[right] += 1
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def generate_varied_texts(rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo ",
        "two one",
        "É b",
        "é b",
        "x " * 50,
        "x " * 9,
    ]
    texts += ["y" * 100_000, "y" * 100_000 + "z", "y" * 50_000 + "z" + "y" * 50_000]
    shared_passage = words(rng, 40)
    for length in (5, 12, 30, 30, 80, 80, 200, 8000):
        original = words(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randrange(2 + length // 25)))
            for _ in range(12)
        ]
        texts.append(" ".join(original[:20] + shared_passage))
    for template, num_unique_words in (
        (words(rng, 80), 1),
        (words(rng, 40), 5),
        (words(rng, 30), 4),
    ):
        texts += [
            " ".join([*template, *words(rng, num_unique_words, vocabulary=10**12)])
            for _ in range(15)
        ]
    texts.append(" ".join(template))
    cluster_base, chain = words(rng, 90), words(rng, 100)
    texts += [
        " ".join(apply_random_edits(rng, cluster_base, rng.randrange(5)))
        for _ in range(150)
    ]
    texts += [" ".join(chain := apply_random_edits(rng, chain, 1)) for _ in range(60)]
    return texts + [
        " ".join(words(rng, rng.randrange(4, 14), vocabulary=2)) for _ in range(120)
    ]


@pytest.mark.parametrize(
    "width, similarity, slice_shingles",
    [(4, 0.85, 500_000), (5, 0.8, 4000), (1, 0.5, 4000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, similarity, slice_shingles
):
    rng = random.Random(width)
    texts = generate_varied_texts(rng)
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    rows += [rows[40], (rows[50][0], "another text under a used id")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, texts[40])]),
        "size",
        "block",
        "component_id",
        "digest",
    )
    result_df = jaccard_components(docs_df, width, similarity, slice_shingles)
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        rows, width, similarity
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    docs_df = documents(
        spark,
        [
            make_text("a", 20),
            make_text("a", 17),
            make_text("b", 200),
            make_text("b", 169),
        ],
    )
    assert [
        row.component_id
        for row in jaccard_components(docs_df, 4, 0.85).orderBy("doc_id").collect()
    ] == [0, 0, 2, 3]


def test_duplicate_and_templated_documents_are_collapsed_before_join(
    spark, monkeypatch
):
    template = " ".join(words(random.Random(1), 60))
    join_input_counts = []
    original_leader_groups = ngram_join._leader_groups
    monkeypatch.setattr(
        ngram_join,
        "_leader_groups",
        lambda df: join_input_counts.append(df.count()) or original_leader_groups(df),
    )
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', if(id % 2 = 0, '', string(id))) AS text"
    )
    counts_df = jaccard_components(docs_df).groupBy("component_id", "n_links").count()
    assert list(map(tuple, counts_df.collect())) == [
        (0, 29_999, 30_000)
    ] and join_input_counts == [2]


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_handles_empty_input_and_blank_documents(spark, texts):
    result_df = jaccard_components(documents(spark, texts))
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, 0, doc_id, 0) for doc_id in range(len(texts))
    ]
