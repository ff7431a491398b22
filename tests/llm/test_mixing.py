import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, when

from fundloom.llm.mixing import MixtureSpec, round_robin_weights
from fundloom.llm.queries import training_mix
from fundloom.operators import skew
from tests.llm.builders import with_conflicting_columns


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def reference_targets(sizes, weights, budget, max_epochs):
    """Cap sources at their epoch limit and redistribute the remaining budget until no source exceeds its limit."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if weights[s] * budget_per_weight > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(3)
    sources = ["B", "a", "a", "a", "a", "é", "～", "😀", "😀", "😀", None, None]
    rows = [
        (doc_id, "word\t" * rng.randrange(40), rng.choice(sources))
        for doc_id in range(1500)
    ]
    return make_corpus_df(
        spark,
        [*rows, (1500, None, "a"), (1501, "", "void"), (1502, "x " * 3000, "long")],
    )


def test_sources_meet_redistributed_targets_using_full_epochs_first(uneven):
    rows = (
        training_mix()
        .plan(
            with_conflicting_columns(
                uneven, "size", "key", "target", "weight", "copies"
            )
        )
        .collect()
    )
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)

    assert len(rows) == 1503
    for source, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        full_epochs = int(targets[source] // max(sizes[source], 1))
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, 2),
        }


def test_apply_matches_plan_regardless_of_partitioning(uneven):
    planned_copies = {
        row.doc_id: row.copies
        for row in training_mix().plan(uneven).collect()
        if row.copies
    }
    docs_df = with_conflicting_columns(uneven.repartition(3), "size", "key", "copies")
    mixed_df = training_mix().apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_salted_join_matches_broadcast_join_with_skewed_sources(spark, monkeypatch):
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            "word " * int(rng.paretovariate(1)),
            f"host{doc_id}" if doc_id % 3 else None,
        )
        for doc_id in range(6000)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted_sources)
    }

    broadcast_rows = training_mix().plan(make_corpus_df(spark, rows)).collect()
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    salted_rows = training_mix().plan(make_corpus_df(spark, rows)).collect()
    assert sorted(salted_rows) == sorted(broadcast_rows)
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert {row.source: row.target for row in salted_rows} == pytest.approx(targets)


def test_higher_quality_documents_are_sampled_more_often(spark):
    rows = [
        (doc_id, "plain words" if doc_id % 2 else "junk### 12$$", "only")
        for doc_id in range(2000)
    ]
    sampled_rows = (
        MixtureSpec(lit(1), share=0.25)
        .plan(make_corpus_df(spark, rows))
        .filter("copies = 1")
        .collect()
    )
    assert len(sampled_rows) == 500
    assert sum(row.doc_id % 2 for row in sampled_rows) > 450


def test_handles_null_weights_invalid_quality_scores_and_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, "c d", "s"),
        (3, "e f", "s"),
        (4, "g", "off"),
        (None, "h", "s"),
    ]
    quality = expr("CASE doc_id WHEN 1 THEN 1.0D WHEN 2 THEN double('nan') END")
    spec = MixtureSpec(when(col("source") == "s", 1), share=4 / 9, quality=quality)
    copies = sorted(
        (row.doc_id, row.copies)
        for row in spec.plan(make_corpus_df(spark, rows)).collect()
    )
    assert copies == [(1, 1), (1, 1), (2, 0), (3, 0), (4, 0)]


def test_caps_oversized_budget_at_max_epochs_and_handles_empty_input(spark):
    spec = MixtureSpec(round_robin_weights([3, 1]), share=9, max_epochs=3)
    plan_df = spec.plan(
        make_corpus_df(spark, [(1, "a", "x"), (2, "long " * 400_000, "y")])
    )
    assert sorted((row.copies, row.taken) for row in plan_df.collect()) == [
        (3, 3),
        (3, 1_200_000),
    ]
    assert spec.plan(make_corpus_df(spark, [])).count() == 0
