"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import zlib
from dataclasses import dataclass, field
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundloom.llm.arrays import lengths_to_offsets, from_blobs, to_blobs

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 128

# Lookup table of the last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _UNICODE_SPACE_SUFFIXES[tuple(_space.encode()[-2:])] = True


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the EOS token id appended to each document.

    Set ``by_word`` only if tokenizing a word never depends on the whitespace, comma or period that follows
    it. This holds for byte-level BPE without a prefix space and for BPE with end-of-word markers. Each
    distinct word is then encoded once, which produces the same ids several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> Vocabulary:
        """Load a tokenizer file. Executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    @functools.cached_property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        definition = json.loads(self.definition)
        vocab = definition["model"]["vocab"]
        ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        max_id = max(
            self.end_id, *ids, *(token["id"] for token in definition["added_tokens"])
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        return _get_encoder(self).encode(texts)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Int64Array:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian uint32."""
    return pa.array(
        [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in pairwise(offsets.tolist())
        ],
        pa.int64(),
    )


class _CachingEncoder:
    """Encodes texts segment by segment, keeping the token ids of each segment in a size-bounded cache.

    Cache entry 0 maps the empty segment to the EOS token. Splitting a text never produces an empty segment.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts = pa.array([b""])
        self._ids = to_blobs(np.array([vocabulary.end_id], vocabulary.dtype), [0, 1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_blobs(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._vocabulary.by_word:
            is_boundary[_find_word_ends(data)] = True
        segment_offsets = np.flatnonzero(is_boundary)
        first_segment_indices = np.searchsorted(segment_offsets, text_offsets)

        segments = pc.dictionary_encode(to_blobs(data, segment_offsets))
        cache_indices = np.insert(
            self._entries(segments.dictionary)[segments.indices.to_numpy()],
            first_segment_indices[1:],
            0,
        )
        ids, token_offsets = from_blobs(
            self._ids.take(cache_indices), self._vocabulary.dtype
        )
        return (
            ids,
            token_offsets[
                first_segment_indices + np.arange(len(first_segment_indices))
            ],
        )

    def _entries(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, tokenizing and caching any misses."""
        while self._parts.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = (len(self._parts) + 1) // 2
            self._parts, self._ids = self._parts[:half], self._ids[:half]

        hit_positions = pc.index_in(self._parts, value_set=distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1, np.int32)
        cache_indices[hit_positions.drop_null().to_numpy()] = pc.indices_nonzero(
            hit_positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._parts) + np.arange(len(misses))

        new_segments = distinct_segments.take(misses)
        encoded = [
            self._tokenize(new_segments[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._parts, self._ids = pa.concat_arrays(
            [self._parts, new_segments]
        ), pa.concat_arrays([self._ids, *encoded])
        return cache_indices

    def _tokenize(self, segments: pa.Array) -> pa.BinaryArray:
        encodings = self._tokenizer.encode_batch_fast(
            segments.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return to_blobs(
            np.fromiter(chain.from_iterable(ids), self._vocabulary.dtype),
            lengths_to_offsets(list(map(len, ids))),
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _CachingEncoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return _CachingEncoder(vocabulary)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a space or newline follows non-whitespace, or a comma or period follows a-z."""
    current, previous = data[2:], data[1:-1]
    ends_at_space = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    ends_at_punctuation = (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    ends = np.flatnonzero(ends_at_space | ends_at_punctuation)
    return ends[~_UNICODE_SPACE_SUFFIXES[data[ends], previous[ends]]] + 2
