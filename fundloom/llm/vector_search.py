"""Exact top-k inner product search over a table of M-tree pages.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot skew a task. Each
shard holds one tree. Every block of queries searches every tree, and Spark merges the per-shard results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from fundloom.llm.arrays import lengths_to_parent_indices, concat_ranges
from fundloom.llm.frames import explode_range
from fundloom.llm.metric_tree import ENTRY_DTYPE, NO_SCORE, MetricTree, Page
from fundloom.llm.tasks import ship_library
from fundloom.session import checkpoint


def quantize(embedding_col: str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""
    doubles = col(embedding_col).cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < float("inf"), floor(x * scale)))


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index. ``pages`` is a regular DataFrame that can be saved and reloaded.

    Both vectors and queries have the columns ``vec_id`` and ``vector`` (an integer array). Vectors that are null
    or contain a null are skipped, and shorter vectors are zero-padded. Inner products saturate at the 64-bit
    limits. Rows with a null id are dropped, other columns are ignored, and empty input returns no results.
    """

    pages: DataFrame

    @classmethod
    def build(
        cls, vectors_df: DataFrame, shard_rows: int = 8192, page_size: int = 128
    ) -> VectorIndex:
        """Index all vectors. ``shard_rows`` bounds per-task memory; neither setting affects search results."""

        def build_shard_pages(shard: pa.Table) -> pa.Table:
            tree = MetricTree.build(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_size
            )
            shard_fields = {"shard": shard["part"][0].as_py(), "scale": tree.scale}
            return pa.Table.from_pylist(
                [
                    shard_fields
                    | {
                        "page": page_id,
                        "entries": page.entries.tobytes(),
                        "vectors": page.vectors.tobytes(),
                    }
                    for page_id, page in enumerate(tree.pages)
                ]
            )

        ship_library(vectors_df.sparkSession)
        shards_df, _ = _partition_vectors(vectors_df, shard_rows)
        schema = "shard long, scale double, page long, entries binary, vectors binary"
        return cls(
            checkpoint(
                shards_df.groupBy("part").applyInArrow(build_shard_pages, schema)
            )
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        skip_own: bool = True,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them.
        ``skip_own`` excludes vectors with the same id as the query. Duplicate indexed rows count as separate
        candidates; queries with the same id share one ranking.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")

        def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(pages) and len(query_block)):
                return pa.table(
                    dict.fromkeys(
                        ("query_id", "vec_id", "score"), np.zeros(0, np.int64)
                    )
                )
            ids_and_vectors = np.unique(
                np.column_stack(
                    [query_block["vec_id"], _to_matrix(query_block["vector"])]
                ),
                axis=0,
            )
            query_ids = ids_and_vectors[:, 0]
            top_k = _load_tree(pages).search(
                query_ids, ids_and_vectors[:, 1:], k, skip_own
            )
            rows, ranks = np.nonzero(top_k.scores != NO_SCORE)
            columns = [
                query_ids[rows],
                top_k.ids[rows, ranks],
                top_k.scores[rows, ranks],
            ]
            return pa.table(columns, names=["query_id", "vec_id", "score"])

        ship_library(queries_df.sparkSession)
        query_blocks, block_count = _partition_vectors(queries_df, block_rows)
        max_shard_id = self.pages.agg(F.max("shard")).first()[0] or 0
        grouped_pages = self.pages.withColumn(
            "block", explode_range(lit(block_count))
        ).groupBy("shard", "block")
        query_blocks = query_blocks.withColumn(
            "tree", explode_range(lit(max_shard_id + 1))
        ).groupBy("tree", "part")
        candidates_df = grouped_pages.cogroup(query_blocks).applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _partition_vectors(
    vectors_df: DataFrame, target_rows: int
) -> tuple[DataFrame, int]:
    """Assign each valid vector a hash partition (``part``) of about ``target_rows`` rows.

    Returns the vectors and the partition count.
    """
    partition_count = vectors_df.count() // target_rows + 1
    vectors_df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = vectors_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return (
        valid_df.withColumn("part", pmod(xxhash64("vec_id"), lit(partition_count))),
        partition_count,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _load_tree(page_table: pa.Table) -> MetricTree:
    pages = []
    for row in page_table.sort_by("page").to_pylist():
        entries = np.frombuffer(row["entries"], ENTRY_DTYPE)
        pages.append(
            Page(
                entries,
                np.frombuffer(row["vectors"], np.int64).reshape(len(entries), -1),
            )
        )
    return MetricTree(pages, page_table["scale"][0].as_py())
