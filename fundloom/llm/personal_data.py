"""PII detection by bootstrapping context patterns from seed values (after Agichtein and Gravano, 2000).

The seeds are emails, IP addresses, card numbers and phone numbers that pass format validation. Patterns are
extracted from the surrounding words. Patterns and the values they match form a bipartite graph, on which
Spark alternates two steps: score each pattern from its values, then score each value from the
high-confidence patterns that match it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from fundloom.llm.frames import select_texts
from fundloom.llm.identifiers import PLACEHOLDER, PII_HINT_PATTERN, find_mentions
from fundloom.llm.tasks import map_text_batches, split_batches_by_size
from fundloom.llm.words import normalize_letters
from fundloom.operators.skew import broadcast_if_small, lookup_join, salted_join
from fundloom.session import checkpoint

DISCOVERED_KIND = "identifier"

_MENTIONS_DDL = "array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>>>"
_TEXT, _PLACE = pa.string(), pa.int64()
_MENTION_TYPE = pa.struct(
    {
        "kind": _TEXT,
        "start": _PLACE,
        "end": _PLACE,
        "value": _TEXT,
        "patterns": pa.list_(_TEXT),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a pattern, and the maximum number of trust propagation ``iterations``.

    A pattern needs at least ``min_support`` distinct trusted values and a mean trust of ``min_confidence`` over
    all its values. It must also account for at least a ``min_specificity`` fraction of the corpus-wide
    occurrences of its rarest word, which filters out stop words like "the" that appear in any context.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.05


def find_personal_data(
    docs_df: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``confidence``) for each row's full ``text``.

    Offsets are in code points, with an exclusive end. Format-validated spans come first, sorted by kind and
    start, and may overlap across kinds. Spans of kind ``identifier`` follow: every mention of a discovered value
    or of a value in the ``value`` column of ``known``. Null and empty texts have no spans. Duplicate rows each
    produce an output row, but do not raise a pattern's confidence because support counts distinct values.
    Runtime is linear in text length. Rows with a null id are dropped, other columns are ignored, and empty
    input returns no rows.
    """
    scanned_df = checkpoint(
        _scan(select_texts(docs_df)).withColumn("row", monotonically_increasing_id())
    )
    mentions_df = scanned_df.select("row", inline("mentions"))
    seeds_df = mentions_df.filter("kind IS NOT NULL").select("value")
    if known is not None:
        seeds_df = seeds_df.union(known.select("value"))
    trusted_df = _propagate_trust(
        _build_pattern_graph(mentions_df, docs_df, bootstrap), seeds_df, bootstrap
    )

    # Only a minority of candidates are trusted, so this join usually avoids shuffling the mentions.
    candidates_df = mentions_df.filter("kind IS NULL")
    confirmed_df = lookup_join(
        candidates_df,
        trusted_df.join(candidates_df.select("value").distinct(), "value"),
        "value",
        "row",
    )
    span = struct(
        lit(DISCOVERED_KIND).alias("kind"),
        "start",
        "end",
        col("trust").alias("confidence"),
    )
    discovered_df = confirmed_df.groupBy("row").agg(
        sort_array(collect_list(span)).alias("added")
    )
    validated_spans = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: mention.dropFields("value", "patterns").withField(
            "confidence", lit(1.0)
        ),
    )
    spans = concat(validated_spans, coalesce("added", array()))
    return scanned_df.join(discovered_df, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _scan(texts_df: DataFrame) -> DataFrame:
    def extract_mentions(batch: pa.RecordBatch) -> pa.RecordBatch:
        mentions = pa.array(
            [find_mentions(text) if text else [] for text in batch["text"].to_pylist()],
            pa.list_(_MENTION_TYPE),
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "mentions": mentions})

    # Prefilter in the JVM so that texts that cannot contain a mention are not serialized to Python.
    prefiltered_text = when(col("text").rlike(PII_HINT_PATTERN), col("text")).otherwise(
        ""
    )
    return map_text_batches(
        texts_df.withColumn("text", prefiltered_text),
        extract_mentions,
        f"doc_id long, mentions {_MENTIONS_DDL}",
    )


def _build_pattern_graph(
    mentions_df: DataFrame, docs_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return one edge per sufficiently specific ``pattern`` and matched ``value``.

    The ``values`` column holds the pattern's distinct value count.
    """
    edges_df = mentions_df.select("value", explode("patterns").alias("pattern"))
    edges_df = checkpoint(edges_df.groupBy("pattern", "value").count())
    patterns_df = edges_df.groupBy("pattern").agg(
        count("*").alias("values"), F.sum("count").alias("mentions")
    )
    pattern_words_df = patterns_df.filter(col("values") >= bootstrap.min_support)
    pattern_words_df = checkpoint(
        pattern_words_df.withColumn(
            "word", explode(array_remove(split("pattern", " "), PLACEHOLDER))
        )
    )

    word_counts_df = (
        select_texts(docs_df)
        .select("text")
        .mapInArrow(_count_words, "word string, uses long")
    )
    word_counts_df = word_counts_df.join(
        broadcast_if_small(pattern_words_df.select("word").distinct()),
        "word",
        "left_semi",
    )
    pattern_words_df = lookup_join(
        pattern_words_df,
        word_counts_df.groupBy("word").agg(F.sum("uses").alias("uses")),
        "word",
        "pattern",
        "left",
    )
    pattern_stats_df = pattern_words_df.groupBy("pattern", "values", "mentions").agg(
        F.min(zeroifnull("uses")).alias("uses")
    )
    specific_df = pattern_stats_df.filter(
        col("mentions") >= bootstrap.min_specificity * col("uses")
    ).select("pattern", "values")
    return checkpoint(
        lookup_join(edges_df.drop("count"), specific_df, "pattern", "value")
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        counts = (
            pc.ascii_split_whitespace(
                normalize_letters(batch["text"]).cast(pa.string())
            )
            .flatten()
            .value_counts()
        )
        yield pa.record_batch(
            {"word": counts.field("values"), "uses": counts.field("counts")}
        )


def _propagate_trust(
    graph_df: DataFrame, seeds_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Compute ``trust`` for each seed and discovered ``value``, stopping early when no new values are found."""
    trusted_df = checkpoint(seeds_df.distinct().withColumn("trust", lit(1.0)))
    trusted_count = trusted_df.count()
    for _ in range(bootstrap.iterations):
        scores_df = salted_join(graph_df, trusted_df, "value", "pattern").groupBy(
            "pattern"
        )
        scores_df = scores_df.agg(
            count("*").alias("support"),
            F.round(F.sum("trust") / F.max("values"), 9).alias("score"),
        )
        supported_df = scores_df.filter(col("support") >= bootstrap.min_support)
        confident_df = supported_df.filter(col("score") >= bootstrap.min_confidence)
        propagated_df = lookup_join(graph_df, confident_df, "pattern", "value").select(
            "value", col("score").alias("trust")
        )
        trusted_df = checkpoint(
            trusted_df.union(propagated_df)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        trusted_count, previous_count = trusted_df.count(), trusted_count
        if trusted_count == previous_count:
            break
    return trusted_df
