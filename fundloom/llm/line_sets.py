"""Lines as word sets ordered rarest-first, with filters that generate candidate pairs for Jaccard similarity."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fundloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from fundloom.llm.jaccard import JaccardThreshold, encode_rarest_first
from fundloom.llm.words import hash_words

# One posting per word in a line's prefix. ``remaining`` is the number of words from this one to the end of the set.
# ``left`` and ``right`` form a 128-bit bitmap in which each word of the line flips one bit, so the Hamming
# distance between two bitmaps is a lower bound on the number of words in which the lines differ.
POSTING_DTYPE = np.dtype(
    [
        ("word", "<i4"),
        ("size", "<i4"),
        ("remaining", "<i4"),
        ("doc_id", "<i8"),
        ("place", "<i8"),
        ("left", "<u8"),
        ("right", "<u8"),
    ]
)

_CHUNK_SIZE = 1 << 18


class LineSets:
    """The deduplicated word hashes of each line, concatenated in ``words``. Every line must contain a word.

    ``levels`` holds the frequency level of each hash bucket. Its length must be a power of two.
    """

    def __init__(self, lines: pa.Array | pa.ChunkedArray, levels: np.ndarray):
        words, counts = hash_words(lines)
        line_bits = len(lines).bit_length() + 1
        keys = (
            encode_rarest_first(words, levels[words.view(np.int64) & len(levels) - 1])
            >> line_bits
        )
        keys |= np.repeat(
            np.arange(len(lines), dtype=np.uint64) << 64 - line_bits, counts
        )
        order = np.argsort(keys)
        is_first = run_start_mask(keys[order])
        self.words = words[order[is_first]]
        self.bounds = lengths_to_offsets(is_first)[lengths_to_offsets(counts)]
        self.sizes = np.diff(self.bounds)

    def summaries(
        self, threshold: JaccardThreshold
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return each line's ``size``, ``digest``, bitmap halves and ``prefix`` (31 bits per word hash)."""
        starts = self.bounds[:-1]
        prefix_lengths = threshold.prefix_length(self.sizes)
        bit = self.words >> 24 & 63
        is_right = self.words >> 30 & 1
        prefixes = (self.words[concat_ranges(starts, prefix_lengths)] >> 33).astype(
            np.int32
        )
        return {
            "size": self.sizes,
            "digest": np.add.reduceat(self.words, starts).view(np.int64),
            "left": np.bitwise_xor.reduceat((is_right ^ 1) << bit, starts).view(
                np.int64
            ),
            "right": np.bitwise_xor.reduceat(is_right << bit, starts).view(np.int64),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
            ),
        }


def build_postings(summaries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings for a batch of line summaries, and the source row index of each posting."""
    prefix_lengths = summaries["prefix"].value_lengths().to_numpy()
    rows = lengths_to_parent_indices(prefix_lengths)
    postings = np.zeros(len(rows), POSTING_DTYPE)
    for name in ("size", "doc_id", "place", "left", "right"):
        postings[name] = summaries[name].to_numpy()[rows]
    postings["word"] = summaries["prefix"].flatten().to_numpy()
    postings["remaining"] = postings["size"] - concat_ranges(0, prefix_lengths)
    return postings, rows


class PostingLists:
    """Postings sorted by word and size, so the length and positional filters give one contiguous range per probe."""

    def __init__(self, postings: np.ndarray, threshold: JaccardThreshold):
        keys = postings["word"].astype(np.int64) << 32 | postings["size"]
        self.order = np.argsort(keys)
        self._threshold, self._keys = threshold, keys[self.order]
        self._sizes, self._remaining = (
            postings[name][self.order].astype(np.int64)
            for name in ("size", "remaining")
        )
        self._left, self._right = (
            postings["left"][self.order],
            postings["right"][self.order],
        )

    def have_partners(self) -> np.ndarray:
        """Return the input indices of postings that pass all filters with another posting of the same word."""
        all_indices = np.arange(len(self.order))
        has_candidate = np.zeros(len(all_indices), bool)

        def mark_probes(probes: np.ndarray, _: np.ndarray) -> None:
            has_candidate[probes] = True

        # The smaller line of a pair must have the common word in a shorter prefix, so few postings qualify.
        smaller_side = np.flatnonzero(
            self._remaining >= self._threshold.overlap(self._sizes, self._sizes)
        )
        self.scan(
            all_indices, smaller_side, mark_probes, has_candidate.take, only_before=True
        )
        self.scan(
            smaller_side[~has_candidate[smaller_side]],
            np.flatnonzero(has_candidate),
            mark_probes,
            has_candidate.take,
        )
        return self.order[has_candidate]

    def scan(
        self,
        probes: np.ndarray,
        targets: np.ndarray,
        on_candidates: Callable[[np.ndarray, np.ndarray], None],
        is_done: Callable[[np.ndarray], np.ndarray],
        only_before: bool = False,
    ) -> None:
        """Call ``on_candidates`` with the (probe, target) pairs that pass the filters, until each probe is done.

        In a cluster of near-duplicates each probe stops after a few targets, so large clusters take linear time.
        """
        sizes = self._sizes[probes]
        target_keys = self._keys[targets]
        word_keys = self._keys[probes] - sizes
        cursors = np.searchsorted(
            target_keys, word_keys + self._threshold.smallest_partner(sizes)
        )
        max_sizes = self._threshold.largest_partner(sizes, self._remaining[probes])
        ends = np.searchsorted(
            target_keys, word_keys + np.minimum(max_sizes, (1 << 32) - 1), "right"
        )
        if only_before:
            ends = np.minimum(ends, np.searchsorted(targets, probes))

        window_size = 4
        while len(active := np.flatnonzero((cursors < ends) & ~is_done(probes))):
            probes = probes[active]
            cursors = cursors[active]
            ends = ends[active]
            for chunk_start in range(0, len(probes), _CHUNK_SIZE // window_size):
                chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE // window_size)
                counts = np.minimum(ends[chunk] - cursors[chunk], window_size)
                on_candidates(
                    *self._passing(
                        np.repeat(probes[chunk], counts),
                        targets[concat_ranges(cursors[chunk], counts)],
                    )
                )
            cursors = cursors + window_size
            window_size = min(4 * window_size, _CHUNK_SIZE)

    def _passing(
        self, probes: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hamming_distance = np.bitwise_count(self._left[probes] ^ self._left[targets])
        hamming_distance += np.bitwise_count(self._right[probes] ^ self._right[targets])
        probe_sizes = self._sizes[probes]
        target_sizes = self._sizes[targets]
        max_overlap = np.minimum(
            probe_sizes + target_sizes - hamming_distance >> 1, self._remaining[targets]
        )
        passing = np.flatnonzero(
            max_overlap >= self._threshold.overlap(probe_sizes, target_sizes)
        )
        return probes[passing], targets[passing]


def has_earlier_match(
    lines: pa.Table, groups: np.ndarray, levels: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a mask of the rows (``doc_id``, ``place``, ``line``) that are similar to an earlier row in their group."""
    line_sets = LineSets(lines["line"], levels)
    key_columns = {name: lines[name].to_numpy() for name in ("doc_id", "place")}
    sort_order = np.lexsort((key_columns["place"], key_columns["doc_id"]))
    ranks = np.cumsum(
        run_start_mask(*(column[sort_order] for column in key_columns.values()))
    )[np.argsort(sort_order)]
    postings, rows = build_postings(
        pa.record_batch(key_columns | line_sets.summaries(threshold))
    )
    postings["word"] = np.unique(
        groups[rows] << 32 | postings["word"], return_inverse=True
    )[1]
    posting_lists = PostingLists(postings, threshold)
    rows = rows[posting_lists.order]

    vocabulary, word_ids = np.unique(line_sets.words, return_inverse=True)
    line_word_keys = np.sort(
        lengths_to_parent_indices(line_sets.sizes) * len(vocabulary) + word_ids
    )
    matched = np.zeros(len(ranks), bool)

    def verify_candidates(probes: np.ndarray, targets: np.ndarray) -> None:
        later, earlier = rows[probes], rows[targets]
        pairs = np.unique((earlier * len(ranks) + later)[ranks[earlier] < ranks[later]])
        while len(pairs := pairs[~matched[pairs % len(ranks)]]):
            batch_size = (
                np.searchsorted(
                    np.cumsum(line_sets.sizes[pairs % len(ranks)]), _CHUNK_SIZE
                )
                + 1
            )
            (earlier, later), pairs = (
                np.divmod(pairs[:batch_size], len(ranks)),
                pairs[batch_size:],
            )
            sizes = line_sets.sizes[later]
            lookup_keys = (
                np.repeat(earlier * len(vocabulary), sizes)
                + word_ids[concat_ranges(line_sets.bounds[later], sizes)]
            )
            is_shared = (
                line_word_keys.take(
                    np.searchsorted(line_word_keys, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            overlap = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
            matched[
                later[overlap >= threshold.overlap(sizes, line_sets.sizes[earlier])]
            ] = True

    all_indices = np.arange(len(rows))
    posting_lists.scan(
        all_indices,
        all_indices,
        verify_candidates,
        lambda probes: matched[rows[probes]],
    )
    return matched
