"""Exact deduplication against a persistent index of text digests, using only DataFrame operations.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its digests,
anti-joined with the index using a sort-merge join that never shuffles the index, and appended to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
)

from fundloom.llm.frames import select_texts
from fundloom.operators.skew import salted_join
from fundloom.session import checkpoint, new_scratch_dir
from fundloom.sources.catalog import sql_text
from fundloom.sources.files import HadoopDirectory

_WHITESPACE = " \t\n\x0b\x0c\r"
_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column) -> Column:
    """Return the lowercase hex SHA-256 of the text with ASCII whitespace removed."""
    for character in _WHITESPACE:
        text = replace(text, lit(character))
    return sha2(text, 256)


class DigestIndex:
    """Persistent mapping from the digest of every ingested text to the id of its canonical document.

    ``buckets`` only applies when the index is created; use one bucket per few million expected texts. Opening
    the same ``path`` again, in any session, reuses the existing index. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1024):
        directory = HadoopDirectory(spark, path)
        if not directory.has(_LAYOUT_FILE):
            directory.publish_json(_LAYOUT_FILE, {"buckets": buckets})
        self.spark = spark
        self.buckets: int = directory.read_json(_LAYOUT_FILE)["buckets"]
        self.table_name = (
            f"digest_index_{hashlib.sha256(directory.path.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name} (text_sha256 string, keep_id bigint) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS "
            f"LOCATION {sql_text(directory.path)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index in the session's shared scratch directory, with one bucket per shuffle partition."""
        return cls(
            spark,
            new_scratch_dir(spark),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table_name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows of ``digests`` whose ``text_sha256`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "text_sha256", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch (``doc_id``, ``text``) within itself and against all previous batches.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (within the batch), ``kept`` and ``text_sha256`` for
        each row. Texts that differ only in whitespace are duplicates, and null is treated as empty. A document
        from a previous batch takes precedence; otherwise the longest original text is kept, with ties broken by
        smallest id. Among identical rows, only one is kept. The operation is idempotent: retrying a batch, e.g.
        after a failure, returns the same result and writes no duplicate entries. Texts are hashed without
        truncation, rows with a null id are dropped, other columns are ignored, and an empty batch returns no rows.
        """
        self.spark.catalog.refreshTable(self.table_name)
        digests = checkpoint(
            select_texts(docs).select(
                "doc_id",
                text_digest(col("text")).alias("text_sha256"),
                length("text").alias("length"),
                monotonically_increasing_id().alias("row"),
            )
        )
        best_row = F.min(struct(-col("length"), "doc_id", "row"))
        groups = checkpoint(
            digests.groupBy("text_sha256").agg(
                count("*").alias("group_size"), best_row.alias("best")
            )
        )

        new_entries = self.unseen(
            groups.select("text_sha256", col("best.doc_id").alias("keep_id"))
        )
        writer = (
            new_entries.repartition(self.buckets, "text_sha256")
            .write.format("parquet")
            .mode("append")
        )
        writer.bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(
            self.table_name
        )

        resolved_groups = groups.join(self.entries().hint("merge"), "text_sha256")
        is_kept = (col("doc_id") == col("keep_id")) & (col("row") == col("best.row"))
        joined = salted_join(digests, resolved_groups, "text_sha256", spread_by="row")
        return joined.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )
