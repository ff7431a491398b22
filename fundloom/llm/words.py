"""Vectorized tokenization and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundloom.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    lengths_to_parent_indices,
    concat_ranges,
    to_blobs,
)

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LETTERS_ONLY_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def normalize_letters(texts: pa.Array) -> pa.BinaryArray:
    """Lowercase the texts and replace each non-letter ASCII character with a space."""
    data, offsets = from_blobs(pc.utf8_lower(texts), np.uint8)
    return to_blobs(_LETTERS_ONLY_TABLE[data], offsets)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word count of each text.

    Texts are split on ASCII whitespace. Hashing is case-insensitive for ASCII letters only.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " " * 8
    )
    data, text_offsets = from_blobs(padded, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = ends - starts

    # Hash words in 8-byte chunks; most words fit in a single chunk.
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    hashes = mix_hash_bits(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = long_word_idx[lengths_to_parent_indices(tail_counts)]
    offset = concat_ranges(1, tail_counts) * 8
    tail_chunks = (
        chunks[starts[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix_hash_bits(tail_chunks + offset.astype(np.uint64) * _MIX_1),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, text_offsets))


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle and the shingle count of each text.

    A text with at least one but fewer than ``width`` words is padded to a single shingle.
    """
    word_hashes, word_counts = hash_words(texts)
    padding = np.maximum(width - word_counts, 0) * (word_counts > 0)
    word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), padding), 0)
    word_counts = word_counts + padding

    shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingle_hashes = (
            shingle_hashes * _GOLDEN
            + word_hashes[offset : offset + len(shingle_hashes)]
        )
    shingle_counts = np.maximum(word_counts - width + 1, 0)
    return (
        mix_hash_bits(
            shingle_hashes[
                concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
            ]
        ),
        shingle_counts,
    )
