"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target size. To fill the remainder, each document
gets an exponentially distributed sampling key divided by its quality, and documents are selected in key order
until their sizes add up to the remainder. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fundloom.llm.frames import quoted_columns
from fundloom.operators.skew import broadcast_if_small, lookup_join, with_row_number
from fundloom.session import checkpoint, get_shuffle_partitions

_MIN_QUALITY = 1e-9


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def prose_quality() -> Column:
    """Score ``text`` from 1 (plain words) down to nearly 0 (symbols and digits)."""
    noise_chars = regexp_count("text", lit(r"[0-9#$%&*+/<=>@\\^_|~]"))
    return F.pow(1 - try_divide(noise_chars, length("text")), 4)


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin by ``source_rank``."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("source_rank") % len(weights)).cast("int"),
    )


@dataclass(frozen=True)
class MixtureSpec:
    """A data mixture specification for documents with ``doc_id`` and ``source`` columns.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code point
    order, nulls last). A budget of ``share`` times the corpus size is split across sources by weight. Each source
    is capped at ``max_epochs`` times its own size, and any excess is redistributed to the others. ``size`` and
    ``quality`` are per-document expressions.

    A null source is treated like any other, and sources without a positive weight contribute nothing. A null or
    negative size counts as 0. Documents without a positive quality are sampled last. Duplicate rows count
    separately, get the same sampling key and are selected together. Documents are never split, so a source can miss
    its target by up to half of the last document sampled. The result depends only on ``seed`` and the input rows.
    Null and empty texts have size 0 by default, and texts are counted in full regardless of length. Rows with a
    null id are dropped, other columns are never modified, and empty input returns no rows.
    """

    weight: Column
    share: float = 1.0
    max_epochs: float = 4.0
    size: Column = field(default_factory=word_count)
    quality: Column = field(default_factory=prose_quality)
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` per row."""
        keyed_docs = checkpoint(self._drawn(docs))
        sampled_size = (col("copies") * col("size")).alias("taken")
        planned_docs = _with_copy_counts(keyed_docs, self._rules(keyed_docs))
        return planned_docs.select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row as planned. Texts are not shuffled if the rules are broadcast."""
        rules = self._rules(checkpoint(self._drawn(docs)))
        planned_docs = _with_copy_counts(
            self._drawn(docs, struct(*quoted_columns(docs)).alias("row")), rules
        )
        return planned_docs.select(inline(array_repeat("row", col("copies"))))

    def _drawn(self, docs: DataFrame, *extra_columns: Column) -> DataFrame:
        doc_id = col("doc_id").cast("long")
        uniform = (
            shiftrightunsigned(xxhash64(doc_id, lit(self.seed)), 12) + 0.5
        ) / 2.0**52
        quality = greatest(
            nanvl(self.quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)
        )
        source = col("source").cast("string")
        return docs.filter(doc_id.isNotNull()).select(
            doc_id,
            source,
            # Non-null join key for the source, encoded so that the null source sorts last.
            coalesce(concat(lit("0"), source), lit("1")).alias("origin"),
            greatest(self.size.cast("long"), lit(0)).alias("size"),
            (-log(uniform) / least(quality, lit(1 / _MIN_QUALITY))).alias("key"),
            *extra_columns,
        )

    def _rules(self, keyed_docs: DataFrame) -> DataFrame:
        """Return each source's size, target, number of full epochs, and the key cutoff for one extra copy."""
        # For any quality distribution, a log-key band of this width holds less than one partition's share of a source.
        banded_docs = keyed_docs.withColumn(
            "band", floor(log("key") * get_shuffle_partitions(keyed_docs))
        )
        band_sizes = checkpoint(
            banded_docs.groupBy("origin", "source", "band").agg(
                F.sum("size").alias("size")
            )
        )
        targets = self._targets(
            band_sizes.groupBy("origin", "source").agg(
                F.sum("size").alias("source_size")
            )
        )

        # Use prefix sums over the bands to find where the budget runs out, so only that band needs sorting.
        remaining_budget = (
            col("target")
            - col("epochs") * col("source_size")
            - _preceding_cumulative_size("band")
        )
        cutoff_bands = band_sizes.join(targets, "origin").withColumn(
            "missing", remaining_budget
        )
        cutoff_bands = cutoff_bands.filter("missing > 0 AND missing <= size").select(
            "origin", "band", "missing"
        )
        cutoff_band_docs = banded_docs.join(
            broadcast_if_small(cutoff_bands), ["origin", "band"]
        )
        key_sizes = cutoff_band_docs.groupBy("origin", "missing", "key").agg(
            F.sum("size").alias("size")
        )
        key_sizes = key_sizes.withColumn(
            "fits", _preceding_cumulative_size("key") + col("size") / 2 < col("missing")
        )
        cutoffs = key_sizes.groupBy("origin").agg(
            F.min("key").alias("first_contested"),
            F.max(when(col("fits"), col("key"))).alias("last_taken"),
        )
        return targets.join(cutoffs, "origin", "left")

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Return each source's ``target`` and full ``epochs``. Sources can be high-cardinality, e.g. crawl hosts."""
        ranked = with_row_number(sources, "origin", "number").withColumn(
            "source_rank", col("number") - 1
        )
        weight = greatest(nanvl(self.weight.cast("double"), lit(0.0)), lit(0.0))
        limit = col("source_size") * float(self.max_epochs)
        weighted = checkpoint(
            ranked.select(
                "origin", "source_size", weight.alias("weight"), limit.alias("limit")
            )
        )

        target = least("limit", col("weight") * self._level(weighted))
        epochs = zeroifnull(floor(try_divide("target", "source_size")))
        return weighted.select(
            "origin", "source_size", target.alias("target")
        ).withColumn("epochs", epochs)

    def _level(self, sources: DataFrame) -> float:
        """Find the water-filling level: the size per unit weight at which sources, capped at their limits, fill the budget.

        Each iteration redistributes the budget left over by capped sources. This is Newton's method on a concave
        piecewise linear function, so it converges to the exact level in a few iterations.
        """
        level = 0.0
        while True:
            is_capped = col("weight") * level > col("limit")
            total_size, capped_size, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, col("source_size")).otherwise(0)),
                # Sum as decimals so the result does not depend on row order.
                F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
            ).first()
            next_level = (
                (total_size * self.share - capped_size * self.max_epochs)
                / float(uncapped_weight)
                if uncapped_weight
                else level
            )
            if next_level <= level:
                return level
            level = next_level


def _with_copy_counts(keyed_docs: DataFrame, rules: DataFrame) -> DataFrame:
    has_extra_copy = (col("key") < col("first_contested")) | (
        col("key") <= col("last_taken")
    )
    copies = col("epochs") + when(has_extra_copy, 1).otherwise(0)
    return lookup_join(keyed_docs, rules, "origin", spread_by="doc_id").withColumn(
        "copies", copies.cast("int")
    )


def _preceding_cumulative_size(order_by: str) -> Column:
    preceding_rows = (
        Window.partitionBy("origin")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("size").over(preceding_rows))
