"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Chains of any length converge in a logarithmic number of iterations, and the edge list never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from fundloom.operators.skew import salted_join
from fundloom.session import checkpoint


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    endpoint_cols = edges_df.columns
    directed_edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges_df = checkpoint(directed_edges_df.filter("node != root").distinct())
    while not _has_converged(directed_edges_df):
        directed_edges_df = checkpoint(
            _small_star(checkpoint(_large_star(directed_edges_df)))
        )
    return directed_edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return salted_join(edges_df, min_neighbours_df, "root", "node", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        edges_df.join(_find_min_neighbours(edges_df), "node")
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .filter("node != root")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself the root of another node."""
    endpoints_df = edges_df.select("node", lit(True).alias("is_member")).union(
        edges_df.select("root", lit(False))
    )
    is_unconverged = bool_or("is_member") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
