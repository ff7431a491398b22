import numpy as np
import pytest

from fundloom.llm.metric_tree import SCORE_LIMIT, MetricTree
from fundloom.llm.vector_search import VectorIndex, quantize
from tests.llm.builders import with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force(queries, rows, k):
    neighbors = []
    for query_id, query in queries:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("largest", [3, 1000, 500_000_000])
def test_search_matches_brute_force_across_shards_and_blocks(spark, largest):
    rng = np.random.default_rng(largest)
    random_vectors = (
        rng.integers(-largest, largest + 1, (500, 4)) // rng.integers(1, 4, (500, 1))
    ).tolist()
    rows = list(
        enumerate(
            [
                [0, 0, 0, 0],
                [],
                [5],
                [1, 2, 3, 4, 5, 6],
                *random_vectors,
                *[random_vectors[0]] * 200,
            ]
        )
    )
    queries = rows[:6] + rows[10::17]
    rows += [rows[7]]
    invalid_rows = [(900, None), (901, [1, None, 3, 4]), (None, [9, 9, 9, 9])]

    vectors_df = with_conflicting_columns(
        vectors(spark, rows + invalid_rows), "part", "score"
    )
    index = VectorIndex.build(vectors_df, shard_rows=200, page_size=6)
    neighbors_df = index.search(
        vectors(spark, queries + queries[:3] + invalid_rows), k=7, block_rows=16
    )
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force(queries, rows, 7)


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (40, 16))[
        rng.integers(0, 40, 8000)
    ] + rng.integers(-30, 30, (8000, 16))
    ids = np.arange(len(points))
    result = MetricTree.build(ids, points, page_size=32).search(
        ids[:200], points[:200], k=5, skip_own=False
    )
    np.testing.assert_array_equal(
        result.scores, -np.sort(-(points[:200] @ points.T), axis=1)[:, :5]
    )
    assert result.computed.mean() < 0.2 * len(points)


def test_search_handles_reloaded_index_smaller_than_k_and_empty_inputs(spark, tmp_path):
    vectors_df = vectors(spark, [(1, [1]), (2, [-2])])
    empty_df = vectors(spark, [])
    VectorIndex.build(vectors_df).pages.write.parquet(str(tmp_path / "pages"))
    index = VectorIndex(spark.read.parquet(str(tmp_path / "pages")))
    assert sorted(map(tuple, index.search(vectors_df, k=10).collect())) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]
    assert (
        index.search(empty_df, k=3).count()
        == VectorIndex.build(empty_df).search(vectors_df, k=3).count()
        == 0
    )


def test_large_components_give_exact_dot_products_up_to_score_limit(spark):
    vectors_df = vectors(
        spark, [(1, [2**40 + 1, 2**50]), (2, [2**20 + 1, 0]), (3, [0, 2**50])]
    )
    neighbors_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1"), k=2
    )
    assert sorted(map(tuple, neighbors_df.collect())) == [
        (1, 1, 3, SCORE_LIMIT),
        (1, 2, 2, (2**40 + 1) * (2**20 + 1)),
    ]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.3, -0.3, float("nan"), float("-inf"), None],), (None,)],
        "embedding array<float>",
    )
    assert [row[0] for row in df.select(quantize("embedding", 4)).collect()] == [
        [1, -2, None, None, None],
        None,
    ]
