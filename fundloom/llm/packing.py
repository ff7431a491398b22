"""Pack tokenized documents into a small number of fixed-capacity sequences, without splitting documents that fit.

Spark computes a histogram of piece lengths over the whole corpus. A single packing plan is built from it by
matching exact complements, and each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from fundloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_blobs,
)
from fundloom.llm.complements import Pattern, plan_patterns
from fundloom.llm.frames import select_texts
from fundloom.llm.tasks import map_text_batches
from fundloom.llm.tokens import Vocabulary
from fundloom.operators.skew import broadcast_if_small
from fundloom.session import checkpoint, get_shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int) -> DataFrame:
    """Split documents (``doc_id``, ``text``) into pieces and assign each a ``sequence_id`` and ``offset``.

    A null or empty text becomes one piece containing only the end token. Duplicate rows, such as extra epochs,
    are each packed. The result is deterministic for a given number of shuffle partitions. Texts are never
    truncated, rows with a null id are dropped, other columns are ignored, and empty input returns
    no pieces.
    """
    return assign_pieces_to_sequences(
        checkpoint(split_into_pieces(docs, vocabulary, capacity)), capacity
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (bytes in the vocabulary's dtype) per piece.

    Only documents longer than ``capacity`` are split, and every piece after the first is full.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = vocabulary.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_index = lengths_to_parent_indices(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        end = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_blobs(token_ids, lengths_to_offsets(end - start)),
            }
        )

    return map_text_batches(
        select_texts(docs),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (dense, zero-based) and ``offset`` columns. ``pieces`` is read twice and shuffled once."""
    # Most pieces may be full-length, so salt to avoid skew: rank within each bucket, offset by the earlier buckets' sizes.
    salt = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(pieces) * 8))
    salted = pieces.withColumn("salt", salt)
    bucket_counts = checkpoint(salted.groupBy("length", "salt").count())
    histogram = dict(bucket_counts.groupBy("length").agg(F.sum("count")).collect())
    slots = _build_slots(pieces.sparkSession, plan_patterns(histogram, capacity))

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
        )
        - 1
    )
    ranked = salted.join(
        bucket_counts.select("length", "salt", bucket_offset.alias("before")),
        ["length", "salt"],
    )
    ranked = ranked.withColumn("rank", col("before") + rank_in_bucket)

    assigned = ranked.join(broadcast_if_small(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, with the ``doc_ids`` and ``lengths`` needed to build attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table that maps rank ranges of each piece length to runs of sequences with the same pattern."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
