"""An exact Jaccard self-join on word n-grams using prefix filtering (Xiao et al., 2008).

1. Shingles are ordered rarest-first. Exact duplicates are collapsed to one document, as are instances of a
   template, which differ only in shingles that occur in no other document.
2. Documents are joined on their prefix shingles. Near-duplicates share many of these, so each shingle elects
   a leader among its documents, and a document is shuffled once per leader instead of once per shingle.
3. Each leader's group is split into tiles of bounded size. Within a tile, pairs go through the length, positional
   and suffix filters and are verified. Only the leader of a pair's first common shingle handles it, so it counts once.
4. Tiles emit spanning trees and link counts instead of pairs, and the trees are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    least,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from fundloom.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    lengths_to_parent_indices,
    concat_ranges,
)
from fundloom.llm.frames import (
    explode_range,
    find_skewed_groups,
    checkpoint_and_clean_shuffles,
    with_salt,
)
from fundloom.llm.jaccard import JaccardThreshold
from fundloom.llm.shingle_sets import build_shingle_sets
from fundloom.llm.tasks import map_groups
from fundloom.operators.components import find_component_roots
from fundloom.operators.skew import salted_join

# Fixed per-document cost added to its shingle count, which caps the number of short documents in a slice.
_DOCUMENT_WEIGHT = 64
# The suffix filter first splits suffixes in half, then rechecks the remaining candidates with a finer split.
_SUFFIX_PARTS = (2, 8)


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    slice_shingles: int = 500_000,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose ``width``-word shingle sets reach a Jaccard ``similarity``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``n_links`` per document. Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``width`` words is one shingle; a null or blank text has no shingles or links. The threshold is inclusive. Rows
    with the same id form one document with the union of their shingles. Shingles are compared by 57-bit
    hashes. ``slice_shingles`` bounds task memory and does not affect the result. Texts are never
    truncated, rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    threshold = JaccardThreshold(similarity)
    shingle_sets = checkpoint_and_clean_shuffles(
        build_shingle_sets(docs, width, threshold)
    )
    shared_columns = (
        first(name).alias(name) for name in ("size", "shingles", "prefix")
    )
    by_digest = shingle_sets.filter(col("digest").isNotNull()).groupBy("digest")
    distinct_sets = checkpoint_and_clean_shuffles(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *shared_columns
        )
    )

    members = checkpoint_and_clean_shuffles(_leader_groups(distinct_sets))
    skewed_groups = find_skewed_groups(
        members, "leader", col("size") + _DOCUMENT_WEIGHT, slice_shingles
    )
    salted_members = with_salt(members, skewed_groups, "doc_id").join(
        distinct_sets.select("doc_id", "copies", "shingles"), "doc_id"
    )
    replicated_members = salted_members.withColumn(
        "other", explode_range(col("slices"))
    )
    trees = map_groups(
        replicated_members.withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        ),
        ["leader", "low", "high"],
        lambda tiles, offsets: _link_tiles(tiles, offsets, threshold),
        "doc_id long, root long, links long",
    )
    trees = checkpoint_and_clean_shuffles(trees)

    roots = find_component_roots(trees.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = trees.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components = distinct_sets.join(roots, "doc_id", "left").join(
        link_counts, "doc_id", "left"
    )
    copies_are_similar = threshold.is_met(
        _stored_shingle_count(), col("size"), col("size")
    )
    n_links = zeroifnull("links") + when(
        copies_are_similar, col("copies") - 1
    ).otherwise(0)
    components = components.filter(n_links > 0).select(
        "digest",
        coalesce("root", "doc_id").alias("component_id"),
        n_links.alias("n_links"),
    )
    return salted_join(
        shingle_sets.select("doc_id", "size", "digest"),
        components,
        "digest",
        "doc_id",
        "left",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _stored_shingle_count() -> Column:
    return expr("octet_length(shingles) div 8")


def _leader_groups(shingle_sets: DataFrame) -> DataFrame:
    """Return, per ``leader`` and document, the prefix positions (``places``) assigned to that leader.

    A shingle's leader is the document in which it comes earliest in rarest-first order. Among near-duplicates
    this is the document with the fewest edits, so most shingles get the same leader.
    """
    unshared_count = (col("size") - _stored_shingle_count()).alias("unshared")
    postings = shingle_sets.select(
        "doc_id", "size", unshared_count, posexplode("prefix").alias("place", "shingle")
    )
    earliest = F.min(struct(col("unshared") + col("place"), "doc_id"))
    leaders = postings.groupBy("shingle").agg(
        earliest["doc_id"].alias("leader"), count("*").alias("holders")
    )
    postings_with_leader = salted_join(
        postings, leaders.filter("holders > 1"), "shingle", spread_by="doc_id"
    )
    return postings_with_leader.groupBy("leader", "doc_id", "size").agg(
        collect_list("place").alias("places")
    )


def _link_tiles(
    tiles: pa.Table, offsets: np.ndarray, threshold: JaccardThreshold
) -> pa.RecordBatch:
    """Return each linked document's ``root`` and number of ``links`` within its tile, counting duplicates."""
    results = []
    for start, end in pairwise(offsets.tolist()):
        members = tiles.slice(start, end - start).sort_by("slice")
        doc_ids = members["doc_id"].to_numpy()
        copies = members["copies"].to_numpy()
        roots = doc_ids.copy()
        link_counts = np.zeros_like(copies)
        for member, matches in _Tile(members, threshold).similar_pairs():
            link_counts[member] += copies[matches].sum()
            link_counts[matches] += copies[member]
            merged_roots = np.unique(roots[np.append(matches, member)])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
        results.append(np.stack([doc_ids, roots, link_counts])[:, link_counts > 0])
    return pa.record_batch(
        dict(zip(("doc_id", "root", "links"), np.concatenate(results, axis=1)))
    )


class _Tile:
    """The sorted shingle sets of one tile, concatenated. A *flat index* is a position in the concatenated array."""

    def __init__(self, members: pa.Table, threshold: JaccardThreshold):
        self._threshold = threshold
        self._sizes = members["size"].to_numpy()
        shingles, self._bounds = from_blobs(members["shingles"], np.uint64)
        _, self._ranks, doc_frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._owners = lengths_to_parent_indices(np.diff(self._bounds))
        slices = members["slice"].to_numpy()
        self._is_indexed = slices == members["low"].to_numpy()
        self._probes = slices == members["high"].to_numpy()

        positions = members["places"].combine_chunks()
        self._is_ours = np.zeros(len(shingles), bool)
        self._is_ours[
            self._bounds[pc.list_parent_indices(positions)]
            + positions.flatten().to_numpy()
        ] = True
        self._note_deviations(is_usual=doc_frequencies * 2 > len(self._sizes))

    def similar_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member of the high slice with the earlier members of the low slice that are similar to it."""
        num_shingles = len(self._ranks)
        prefix_lengths = (
            np.diff(self._bounds) - self._threshold.smallest_partner(self._sizes) + 1
        )
        prefix_indices = concat_ranges(
            self._bounds[:-1], prefix_lengths * self._is_indexed
        )
        inverted_index = np.sort(
            self._ranks[prefix_indices] * num_shingles + prefix_indices
        )
        posting_indices = inverted_index % num_shingles
        posting_members = self._owners[posting_indices]

        for member in np.flatnonzero(self._probes):
            start = self._bounds[member]
            prefix_keys = (
                self._ranks[start : start + prefix_lengths[member]] * num_shingles
            )
            list_starts = np.searchsorted(inverted_index, prefix_keys)
            hits = concat_ranges(
                list_starts,
                np.searchsorted(inverted_index, prefix_keys + start) - list_starts,
            )
            if len(hits):
                first_common = np.full(member, num_shingles)
                np.minimum.at(
                    first_common, posting_members[hits], posting_indices[hits]
                )
                matches = self._verified(
                    member,
                    self._filtered(member, first_common[first_common < num_shingles]),
                )
                if len(matches):
                    yield member, matches

    def _filtered(self, member: int, first_common: np.ndarray) -> np.ndarray:
        """Return the candidates that pass all filters, given the flat index of each one's first shingle shared with ``member``."""
        size = self._sizes[member]
        start = self._bounds[member]
        member_ranks = self._ranks[start : self._bounds[member + 1]]
        positions = np.searchsorted(member_ranks, self._ranks[first_common])
        candidates = self._owners[first_common]
        sizes = self._sizes[candidates]
        remaining = self._bounds[candidates + 1] - first_common
        min_overlap = self._threshold.overlap(size, sizes)

        passes_length = np.minimum(size, sizes) >= self._threshold.smallest_partner(
            np.maximum(size, sizes)
        )
        passes_position = (
            np.minimum(len(member_ranks) - positions, remaining) >= min_overlap
        )
        passing = np.flatnonzero(
            self._is_ours[start + positions] & passes_length & passes_position
        )
        for num_parts in _SUFFIX_PARTS:
            # Split both suffixes at the same shingles. The overlap of two parts is at most the shorter one's length.
            splits = np.arange(num_parts + 1)[:, None] * remaining[passing] // num_parts
            member_splits = np.searchsorted(
                member_ranks, self._ranks[first_common[passing] + splits[:-1]]
            )
            max_overlaps = np.minimum(
                np.diff(splits, axis=0),
                np.diff(member_splits, axis=0, append=len(member_ranks)),
            )
            passing = passing[max_overlaps.sum(axis=0) >= min_overlap[passing]]
        return candidates[passing]

    def _note_deviations(self, is_usual: np.ndarray) -> None:
        """Store each set's symmetric difference from the majority shingles, which is small for near-duplicates."""
        majority_ranks = np.flatnonzero(is_usual)
        in_majority = is_usual[self._ranks]
        is_missing = np.ones((len(self._sizes), len(majority_ranks)), bool)
        is_missing[
            self._owners[in_majority],
            lengths_to_offsets(is_usual)[self._ranks[in_majority]],
        ] = False
        missing_rows, missing_columns = np.nonzero(is_missing)
        owners = np.append(self._owners[~in_majority], missing_rows)
        self._deviations = np.append(
            self._ranks[~in_majority], majority_ranks[missing_columns]
        )[np.argsort(owners, kind="stable")]
        self._deviation_bounds = lengths_to_offsets(
            np.bincount(owners, minlength=len(self._sizes))
        )
        self._marks = np.zeros(len(is_usual), bool)

    def _verified(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact overlap meets the threshold. Two sets differ exactly where their deviations do."""
        offsets = self._deviation_bounds
        member_deviations = self._deviations[offsets[member] : offsets[member + 1]]
        counts = offsets[candidates + 1] - offsets[candidates]
        self._marks[member_deviations] = True
        cumulative_shared = lengths_to_offsets(
            self._marks[self._deviations[concat_ranges(offsets[candidates], counts)]]
        )
        self._marks[member_deviations] = False

        symmetric_diff_sizes = (
            len(member_deviations)
            + counts
            - 2 * np.diff(cumulative_shared[lengths_to_offsets(counts)])
        )
        total_stored = (
            self._bounds[member + 1]
            - self._bounds[member]
            + self._bounds[candidates + 1]
            - self._bounds[candidates]
        )
        return candidates[
            self._threshold.is_met(
                (total_stored - symmetric_diff_sizes) // 2,
                self._sizes[member],
                self._sizes[candidates],
            )
        ]
