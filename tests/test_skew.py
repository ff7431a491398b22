"""Tests that skew-handling operators return exact results when distributing a large group across tasks."""

import random

import numpy as np
import pyarrow as pa

from fundloom.operators import skew
from fundloom.operators.components import find_component_roots
from fundloom.schemas import PRICES
from tests.builders import collect_sorted, df_from_tuples


def test_median_is_exact_for_any_group_size_and_distribution(spark):
    rng = np.random.default_rng(6)
    groups = {
        "even": rng.standard_cauchy(60_000),
        "odd": rng.normal(size=50_001),
        "two values": np.repeat([-1e300, 5.0], 15_000),
        "tied middle": np.append(np.zeros(40_000), rng.normal(size=20_000)),
        "middle just past a tie": np.append(np.zeros(30_000), rng.random(30_000)),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([7.0]),
    }
    group_names = np.repeat(list(groups), [len(values) for values in groups.values()])
    df = spark.createDataFrame(
        pa.table({"name": group_names, "x": np.concatenate(list(groups.values()))})
    ).repartition(8)
    expected = {name: np.median(values) for name, values in groups.items()}
    for max_group_size in (60_000, 10**9):
        assert (
            dict(
                collect_sorted(
                    skew.exact_median(df, ["name"], "x", max_group_size),
                    "name",
                    "median",
                )
            )
            == expected
        )


def test_row_numbers_follow_code_point_order_across_partitions(spark):
    rng = random.Random(7)
    keys = [f"{rng.getrandbits(128):x}" for _ in range(30_000)] + [
        "",
        "Z",
        "é",
        "\uffee",
        "😀",
    ]
    numbered_df = skew.with_row_number(
        df_from_tuples(spark, "key string", zip(keys)), "key", "number"
    )
    assert collect_sorted(numbered_df, "number", "key") == list(
        enumerate(sorted(keys), 1)
    )


def test_connected_components_handle_long_chains_in_any_order(spark):
    shuffled_nodes = random.Random(8).sample(range(100, 160), 60)
    components = [list(range(60)), shuffled_nodes, [300, 301]]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])] + [
        (301, 300),
        (999, 999),
    ]
    roots_df = find_component_roots(df_from_tuples(spark, "a int, b int", edges))
    expected = sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )
    assert collect_sorted(roots_df, "node", "root") == expected


def test_salted_and_lookup_joins_match_regular_join(spark, monkeypatch):
    skewed_df = df_from_tuples(
        spark,
        "id int, key string",
        enumerate(["hot"] * 500 + ["cold", "unknown", None]),
    )
    lookup_df = df_from_tuples(
        spark, "key string, value int", [("hot", 1), ("cold", 2), ("unused", 3)]
    )
    for how in ("inner", "left"):
        joined_df = skew.salted_join(skewed_df, lookup_df, "key", "id", how)
        assert collect_sorted(joined_df, "id", "value") == collect_sorted(
            skewed_df.join(lookup_df, "key", how), "id", "value"
        )
    for broadcast_threshold in (3, 2):
        monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_threshold)
        assert collect_sorted(
            skew.lookup_join(skewed_df, lookup_df, "key", "id"), "value"
        ) == [1] * 500 + [2]
        assert collect_sorted(
            skew.lookup_join(skewed_df, lookup_df, "key", "id", "left").filter(
                "value IS NULL"
            ),
            "id",
        ) == [501, 502]
