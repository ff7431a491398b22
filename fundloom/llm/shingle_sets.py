"""Per-document shingle sets, sorted rarest first by corpus-wide document frequency.

Documents are hash-partitioned into blocks and shingles into cells. Each block sends its local shingle counts
to the corresponding cells, and each cell returns the corpus-wide frequency levels in the same order.
This shuffles about five bytes per shingle, and even the most frequent shingle is sent only once per block.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from fundloom.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    lengths_to_parent_indices,
    run_offsets,
    run_start_mask,
    to_blobs,
)
from fundloom.llm.frames import select_texts
from fundloom.llm.jaccard import JaccardThreshold, frequency_levels, encode_rarest_first
from fundloom.llm.tasks import BATCH_BYTES, ROW_BYTES, ship_library
from fundloom.llm.words import hash_shingles
from fundloom.session import get_shuffle_partitions

_BLOCKS_PER_CELL = 4


def build_shingle_sets(
    docs_df: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``doc_id``, set ``size``, ``digest``, ``shingles`` and ``prefix`` for each document.

    Shingles unique to one document sort first and can never match, so they count toward ``size`` but are
    omitted from the output. If they fill the entire prefix, the last three columns are null. Documents with
    the same digest differ only in such shingles, so they have the same similarity to any other document.
    """
    texts_df = select_texts(docs_df)
    full_block_count = (
        texts_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // BATCH_BYTES
    block_count = get_shuffle_partitions(docs_df) + full_block_count
    cell_count = get_shuffle_partitions(docs_df) + full_block_count // _BLOCKS_PER_CELL
    blocks_df = texts_df.withColumn("block", pmod(xxhash64("doc_id"), lit(block_count)))

    def count_shingles(documents: pa.Table) -> pa.Table:
        return _ShingleBlock(documents, width, cell_count).counts()

    def sort_shingles(documents: pa.Table, cell_levels: pa.Table) -> pa.Table:
        levels, _ = from_blobs(cell_levels.sort_by("cell")["levels"], np.uint8)
        return _ShingleBlock(documents, width, cell_count).ordered(levels, threshold)

    ship_library(docs_df.sparkSession)
    counts_df = blocks_df.groupBy("block").applyInArrow(
        count_shingles, "asker long, cell long, keys binary, counts binary"
    )
    levels_df = counts_df.groupBy("cell").applyInArrow(
        _compute_cell_frequency_levels, "asker long, cell long, levels binary"
    )
    cogrouped = blocks_df.groupBy("block").cogroup(levels_df.groupBy("asker"))
    return cogrouped.applyInArrow(
        sort_shingles,
        "doc_id long, size long, digest binary, shingles binary, prefix array<long>",
    )


def _compute_cell_frequency_levels(block_counts: pa.Table) -> pa.Table:
    keys, offsets = from_blobs(block_counts["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    levels = frequency_levels(
        np.bincount(key_indices, from_blobs(block_counts["counts"], np.uint32)[0])
    )
    return block_counts.select(["asker", "cell"]).append_column(
        "levels", to_blobs(levels[key_indices], offsets)
    )


class _ShingleBlock:
    """The distinct shingles of each document in a block.

    Within a cell, shingles are keyed by 32 bits of their hash. A collision overestimates the frequency of both
    shingles, which is safe because the join only requires a consistent ordering across documents.
    """

    def __init__(self, documents: pa.Table, width: int, cell_count: int):
        documents = documents.sort_by("doc_id")
        self._number = documents["block"][0].as_py()
        row_offsets = run_offsets(documents["doc_id"].to_numpy())
        self._doc_ids = documents["doc_id"].take(row_offsets[:-1])

        hashes, shingles_per_row = hash_shingles(documents["text"], width)
        offsets = lengths_to_offsets(shingles_per_row)[row_offsets]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(lengths_to_parent_indices(np.diff(offsets)), hashes)
        self._hashes = hashes[is_first]
        self._bounds = lengths_to_offsets(is_first)[offsets]
        self._keys = (self._hashes >> 32) % cell_count << 32 | self._hashes & 0xFFFFFFFF

    def counts(self) -> pa.Table:
        keys, counts = np.unique(self._keys, return_counts=True)
        cells = (keys >> 32).astype(np.int64)
        offsets = run_offsets(cells)
        return pa.table(
            {
                "asker": np.full(len(offsets) - 1, self._number),
                "cell": cells[offsets[:-1]],
                "keys": to_blobs(keys.astype(np.uint32), offsets),
                "counts": to_blobs(counts.astype(np.uint32), offsets),
            }
        )

    def ordered(self, levels: np.ndarray, threshold: JaccardThreshold) -> pa.Table:
        levels = levels[np.unique(self._keys, return_inverse=True)[1]]
        shingles = encode_rarest_first(self._hashes, levels)
        sizes = np.diff(self._bounds)
        singleton_counts = np.diff(lengths_to_offsets(levels == 0)[self._bounds])
        prefix_lengths = np.minimum(threshold.prefix_length(sizes), sizes)

        digests, shared_shingles, prefixes = ([None] * len(sizes) for _ in range(3))
        for i in np.flatnonzero(singleton_counts < prefix_lengths):
            doc_shingles = np.sort(shingles[self._bounds[i] : self._bounds[i + 1]])
            shared_shingles[i] = doc_shingles[singleton_counts[i] :].tobytes()
            digests[i] = hashlib.blake2b(
                shared_shingles[i], digest_size=16, salt=sizes[i].tobytes()
            ).digest()
            prefixes[i] = doc_shingles[singleton_counts[i] : prefix_lengths[i]].view(
                np.int64
            )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(shared_shingles, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )
