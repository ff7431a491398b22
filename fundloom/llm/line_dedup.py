"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

1. Count word frequencies across the corpus and sort each line's words rarest first.
2. Deduplicate lines with identical word sets, keeping the earliest.
3. Shuffle compact postings keyed by each line's prefix words. The length, positional and bitmap
   filters prune nearly all candidates without shuffling any text.
4. Fetch the text of the remaining candidates and verify them in slices of bounded size. One earlier match is
   enough to remove a line, so only the few with no match in their own slice are compared with the other slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from fundloom.llm.arrays import (
    from_blobs,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from fundloom.llm.frames import (
    explode_range,
    find_skewed_groups,
    checkpoint_and_clean_shuffles,
    select_texts,
    with_salt,
)
from fundloom.llm.jaccard import JaccardThreshold, frequency_levels
from fundloom.llm.line_sets import (
    POSTING_DTYPE,
    LineSets,
    PostingLists,
    has_earlier_match,
    build_postings,
)
from fundloom.llm.tasks import map_groups, ship_library, split_batches_by_size
from fundloom.llm.words import hash_words, mix_hash_bits
from fundloom.session import get_shuffle_partitions

_WHITESPACE = " \t\x0b\x0c\r"
_WORD_BUCKETS = 1 << 22
_STRIPE_BUCKETS = 1 << 14
# ``place`` packs the line number in the low bits and the text checksum above it, to distinguish rows with the same id.
_LINE_BITS = 31
# Fixed per-line overhead added to the word count when sizing slices. Bounds the number of short lines per slice.
_LINE_WEIGHT = 16


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, slice_size: int = 500_000
) -> DataFrame:
    """Remove every line that is similar to an earlier line from the documents (``doc_id``, ``text``).

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` (zero-based).
    Lines are split on line feeds and compared by the Jaccard similarity of their word sets, ignoring ASCII
    case; the ``similarity`` threshold is inclusive. Lines are ordered by id, then line number, and an earlier
    line counts even if it is itself removed. Blank lines are always kept, and null text becomes empty. Duplicate
    rows count as one document and get the same result; different texts with the same id are ordered by checksum.
    ``slice_size`` bounds the number of postings or words per task and does not affect the result. Texts are never
    truncated, rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    threshold = JaccardThreshold(similarity)
    texts = select_texts(docs)
    levels = docs.sparkSession.sparkContext.broadcast(
        _compute_word_frequency_levels(texts)
    )
    texts = texts.withColumn("checksum", crc32("text"))

    distinct_lines = checkpoint_and_clean_shuffles(
        _deduplicate_word_sets(texts, levels, threshold)
    )
    candidates = checkpoint_and_clean_shuffles(
        _find_candidate_lines(distinct_lines, threshold, slice_size)
    )
    matched = _verified(texts, candidates, levels, threshold, slice_size)

    match_flags = distinct_lines.select(
        "doc_id", "place", lit(False).alias("matched")
    ).union(matched.select("*", lit(True)))
    unmatched_line_numbers = array_except(
        collect_set(_line_number()), collect_set(when(col("matched"), _line_number()))
    )
    lines_to_keep = match_flags.groupBy("doc_id", _checksum()).agg(
        unmatched_line_numbers.alias("originals")
    )
    return _drop_duplicate_lines(
        texts.join(lines_to_keep, ["doc_id", "checksum"], "left")
    )


def _compute_word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Count all words in the corpus into a fixed number of hash buckets and return each bucket's frequency level.

    Hash collisions overestimate word frequencies. This can produce extra candidates, but never a missed match.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_BUCKETS, np.int64)
        for batch in split_batches_by_size(batches, "text"):
            np.add.at(
                counts,
                hash_words(batch["text"])[0].view(np.int64) & _WORD_BUCKETS - 1,
                1,
            )
        nonempty_buckets = np.flatnonzero(counts).astype(np.int32)
        offsets = run_offsets(nonempty_buckets // _STRIPE_BUCKETS)
        columns = {
            "buckets": to_blobs(nonempty_buckets, offsets),
            "counts": to_blobs(counts[nonempty_buckets], offsets),
        }
        yield pa.record_batch(
            {"stripe": nonempty_buckets[offsets[:-1]] // _STRIPE_BUCKETS} | columns
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_BUCKETS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                from_blobs(batch["buckets"], np.int32)[0],
                from_blobs(batch["counts"], np.int64)[0],
            )
        for stripe, stripe_counts in enumerate(counts.reshape(-1, _STRIPE_BUCKETS)):
            if stripe_counts.any():
                yield pa.record_batch(
                    {
                        "stripe": [stripe],
                        "levels": [frequency_levels(stripe_counts).tobytes()],
                    }
                )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "stripe int, buckets binary, counts binary"
    )
    levels = np.zeros(_WORD_BUCKETS, np.uint8).reshape(-1, _STRIPE_BUCKETS)
    for stripe, stripe_levels in (
        partial_counts.repartition("stripe")
        .mapInArrow(merge_counts, "stripe long, levels binary")
        .collect()
    ):
        levels[stripe] = np.frombuffer(stripe_levels, np.uint8)
    return levels.ravel()


def _deduplicate_word_sets(
    texts: DataFrame, levels: Broadcast, threshold: JaccardThreshold
) -> DataFrame:
    def summarize_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in split_batches_by_size(
            map(_split_nonblank_lines, split_batches_by_size(batches, "text")),
            "line",
            size=1 << 18,
        ):
            summaries = LineSets(lines["line"], levels.value).summaries(threshold)
            yield pa.record_batch(
                {"doc_id": lines["doc_id"], "place": lines["place"]} | summaries
            )

    lines = texts.mapInArrow(
        summarize_lines,
        "doc_id long, place long, size long, digest long, left long, right long, prefix array<int>",
    )
    earliest = F.min(struct("doc_id", "place", "size", "prefix")).alias("earliest")
    return (
        lines.groupBy("digest", "left", "right")
        .agg(earliest)
        .select("earliest.*", "left", "right")
    )


def _split_nonblank_lines(texts: pa.RecordBatch) -> pa.RecordBatch:
    split_texts = pc.split_pattern(texts["text"], "\n")
    line_counts = split_texts.value_lengths().to_numpy()
    line_keys = np.repeat(
        texts["checksum"].to_numpy() << _LINE_BITS, line_counts
    ) + concat_ranges(0, line_counts)
    lines = {
        "doc_id": texts["doc_id"].take(lengths_to_parent_indices(line_counts)),
        "place": line_keys,
        "line": split_texts.flatten(),
    }
    return pa.record_batch(lines).filter(
        pc.not_equal(pc.ascii_ltrim(lines["line"], _WHITESPACE), "")
    )


def _find_candidate_lines(
    lines: DataFrame, threshold: JaccardThreshold, slice_size: int
) -> DataFrame:
    """Return candidate lines, grouped so that both lines of every similar pair share at least one group.

    Words are hash-partitioned into cells that average half of ``slice_size``. A cell skewed by a very frequent
    word is too large to filter in one task, so all of its lines go on to verification.
    """
    posting_count = lines.agg(F.sum(size("prefix"))).first()[0] or 0
    cell_count = get_shuffle_partitions(lines) + 2 * posting_count // slice_size
    cells = lines.select(explode("prefix").alias("word")).select(
        (col("word") % cell_count).alias("cell")
    )

    def partition_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings, _ = build_postings(batch)
            postings = postings.take(
                np.argsort(postings["word"] % cell_count, kind="stable")
            )
            offsets = run_offsets(postings["word"] % cell_count)
            first_postings = postings[offsets[:-1]]
            columns = {
                "cell": first_postings["word"] % cell_count,
                "sender": first_postings["doc_id"] ^ first_postings["place"],
            }
            yield pa.record_batch(columns | {"postings": to_blobs(postings, offsets)})

    def filter_cells(posting_blocks: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
        candidate_batches = []
        for start, end in pairwise(offsets):
            postings, _ = from_blobs(
                posting_blocks["postings"][start:end], POSTING_DTYPE
            )
            is_whole_cell = posting_blocks["slices"][start].as_py() == 1
            candidate_batches.append(
                _filter_candidates(postings, threshold)
                if is_whole_cell
                else _build_grouped_batch(postings, postings["word"])
            )
        return pa.concat_batches(candidate_batches)

    posting_blocks = lines.mapInArrow(
        partition_postings, "cell int, sender long, postings binary"
    )
    salted_blocks = with_salt(
        posting_blocks, find_skewed_groups(cells, "cell", lit(1), slice_size), "sender"
    )
    return map_groups(
        salted_blocks,
        ["cell", "slice"],
        filter_cells,
        "group long, doc_id long, place long, size int",
    ).distinct()


def _filter_candidates(
    postings: np.ndarray, threshold: JaccardThreshold
) -> pa.RecordBatch:
    """Return the lines with a candidate match under some word, keyed by the line where that word has the lowest position.

    Near-duplicates share many words, so this maps most of those words to the same group id.
    """
    postings = postings.take(PostingLists(postings, threshold).have_partners())
    position = postings["size"] - postings["remaining"]
    postings = postings.take(
        np.lexsort((postings["place"], postings["doc_id"], position, postings["word"]))
    )
    offsets = run_offsets(postings["word"])
    representatives = postings[offsets[:-1]]
    group_ids = (
        mix_hash_bits(representatives["doc_id"].astype(np.uint64)).view(np.int64)
        ^ representatives["place"]
    )
    return _build_grouped_batch(postings, np.repeat(group_ids, np.diff(offsets)))


def _build_grouped_batch(postings: np.ndarray, group_ids: np.ndarray) -> pa.RecordBatch:
    columns = {name: postings[name].copy() for name in ("doc_id", "place", "size")}
    return pa.record_batch({"group": group_ids.astype(np.int64)} | columns)


def _verified(
    texts: DataFrame,
    candidates: DataFrame,
    levels: Broadcast,
    threshold: JaccardThreshold,
    slice_size: int,
) -> DataFrame:
    """Return the ``doc_id`` and ``place`` of the candidates confirmed to match an earlier line."""

    def verify_groups(lines: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
        matched = has_earlier_match(
            lines, lengths_to_parent_indices(np.diff(offsets)), levels.value, threshold
        )
        return pa.record_batch(
            {name: lines[name].to_numpy()[matched] for name in ("doc_id", "place")}
        )

    def find_matches(lines: DataFrame, *keys: str) -> DataFrame:
        return map_groups(
            lines, ["group", *keys], verify_groups, "doc_id long, place long"
        )

    def find_skewed_line_groups(lines: DataFrame) -> DataFrame:
        return find_skewed_groups(
            lines, "group", col("size") + _LINE_WEIGHT, slice_size
        )

    skewed_groups = find_skewed_line_groups(candidates)
    if skewed_groups.isEmpty():
        return find_matches(_fetch_line_text(texts, candidates))
    lines = checkpoint_and_clean_shuffles(
        with_salt(_fetch_line_text(texts, candidates), skewed_groups, "doc_id", "place")
    )
    matched = checkpoint_and_clean_shuffles(find_matches(lines, "slice"))

    skewed_lines = lines.filter("slices > 1").withColumnsRenamed(
        {"slice": "host", "slices": "hosts"}
    )
    unmatched = checkpoint_and_clean_shuffles(
        skewed_lines.join(matched, ["doc_id", "place"], "left_anti")
    )
    skewed_unmatched_groups = find_skewed_line_groups(unmatched)
    probe_side = with_salt(
        unmatched, skewed_unmatched_groups, "doc_id", "place"
    ).withColumn("host", explode_range(col("hosts")))
    build_side = with_salt(skewed_lines, skewed_unmatched_groups, "doc_id").withColumn(
        "slice", explode_range(col("slices"))
    )
    return matched.union(
        find_matches(probe_side.unionByName(build_side), "host", "slice")
    )


def _fetch_line_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each candidate's text as ``line``. Each document is split only once, however many candidates it contains."""
    candidate_list = collect_list(struct("group", "place", "size")).alias("wanted")
    candidate_docs = texts.join(
        candidates.groupBy("doc_id", _checksum()).agg(candidate_list),
        ["doc_id", "checksum"],
    )
    lines = candidate_docs.withColumn("lines", split("text", "\n")).select(
        "doc_id", "lines", inline("wanted")
    )
    return lines.select(*candidates.columns, get("lines", _line_number()).alias("line"))


def _drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines whose numbers are listed in ``originals``."""
    nonblank_line_numbers = transform(
        "lines",
        lambda line, line_number: when(
            btrim(line, lit(_WHITESPACE)) != "", line_number
        ),
    )
    removed_line_numbers = array_except(
        array_compact(nonblank_line_numbers), coalesce("originals", array())
    )
    split_docs = docs.select("doc_id", "originals", split("text", "\n").alias("lines"))
    kept_line_numbers = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    return split_docs.withColumn("removed_lines", removed_line_numbers).select(
        "doc_id",
        array_join(
            transform(kept_line_numbers, lambda line_number: get("lines", line_number)),
            "\n",
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def _checksum() -> Column:
    return shiftright("place", _LINE_BITS).alias("checksum")


def _line_number() -> Column:
    return (col("place") % (1 << _LINE_BITS)).cast("int")
