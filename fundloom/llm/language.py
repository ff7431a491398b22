"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton is built from each language's training text. A document is parsed into the longest phrases
each automaton accepts, and the language with the fewest phrases, adjusted for training text size, is predicted.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    map_from_arrays,
    rlike,
    row_number,
    xxhash64,
)

from fundloom.llm.arrays import from_blobs, concat_ranges
from fundloom.llm.frames import select_texts
from fundloom.llm.suffix_automaton import END_OF_TEXT, SuffixAutomaton
from fundloom.llm.tasks import ship_library, split_batches_by_size
from fundloom.llm.words import normalize_letters

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Encoding a phrase costs about one literal byte in addition to its offset in the training text.
_PHRASE_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_rows: int = 256,
        training_bytes: int = 100_000,
    ) -> LanguageModel:
        """Train on documents with ``doc_id``, ``text`` and ``lang``, ignoring those with no label or no letters.

        Each language is trained on the ``sample_rows`` documents with the lowest id hashes, with ``training_bytes``
        split evenly among them. The model uses about 14 bytes per training byte per language. More than
        ``MAX_LANGUAGES`` labels raise an error, which keeps the model small enough to broadcast.
        """
        texts = select_texts(labelled_docs, col("lang").cast("string"))
        valid_texts = texts.filter(col("lang").isNotNull() & contains_letter("text"))
        counts = valid_texts.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(
                f"there are at least {len(counts)} labels, but at most {MAX_LANGUAGES} can be learned"
            )
        if not counts:
            return cls({})

        # Prefilter by hash so that only about twice the sample size is shuffled, regardless of corpus size.
        labels, fractions = zip(
            *((lang, 2 * (sample_rows + 16) / count) for lang, count in counts)
        )
        sample_fraction = map_from_arrays(lit(list(labels)), lit(list(fractions)))[
            col("lang")
        ]
        prefiltered = valid_texts.filter(
            xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction
        )
        sample_rank = row_number().over(
            Window.partitionBy("lang").orderBy(xxhash64("doc_id"), "text")
        )
        sample = prefiltered.withColumn("draw", sample_rank).filter(
            col("draw") <= sample_rows
        )

        def build_automaton(rows: pa.Table) -> pa.Table:
            automaton = SuffixAutomaton(
                _sample_text_bytes(rows.sort_by("draw")["text"], training_bytes)
            )
            return pa.table(
                {"lang": rows["lang"][:1], "automaton": [pickle.dumps(automaton)]}
            )

        ship_library(labelled_docs.sparkSession)
        pickled_automata = (
            sample.groupBy("lang")
            .applyInArrow(build_automaton, "lang string, automaton binary")
            .collect()
        )
        return cls(
            {
                lang: pickle.loads(automaton)
                for lang, automaton in sorted(pickled_automata)
            }
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full ``text``.

        The score is the predicted language's probability multiplied by the fraction of the text's bytes that occur
        in that language's training text, so unseen scripts score low. Ties go to the first label in code point order.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
        Duplicate rows each get a prediction. Runtime is linear in text length, rows with a null id are dropped,
        other columns are ignored, and empty input returns no rows.
        """
        predictions = select_texts(docs).withColumn(
            "prediction", self.prediction(docs.sparkSession)
        )
        return predictions.select("doc_id", "prediction.*")

    def prediction(self, spark: SparkSession, column: str = "text") -> Column:
        """Return the result of :meth:`predict` as a struct column, so rows can be filtered as they are read."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            batches = split_batches_by_size(
                [pa.record_batch({"text": texts, "has_letter": has_letter})], "text"
            )
            return pa.concat_batches(
                list(map(broadcast_model.value._classify, batches))
            ).to_struct_array()

        text = coalesce(col(column).cast("string"), lit(""))
        return classify(text, contains_letter(text))

    def _classify(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        label_indices = np.full(len(batch), len(self.automata))
        scores = np.zeros(len(batch))
        valid_indices = np.flatnonzero(batch["has_letter"])
        if self.automata and len(valid_indices):
            label_indices[valid_indices], scores[valid_indices] = self._compare(
                batch["text"].take(valid_indices)
            )
        labels = pa.array([*self.automata, UNDETERMINED]).take(label_indices)
        return pa.record_batch({"lang_pred": labels, "score": scores})

    def _compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stream, starts = _concat_normalized_texts(texts)
        automata = list(self.automata.values())

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, starts, dtype=np.int32)

        # A longer training text produces longer matches by chance, and its offsets take more bits to encode.
        bits_per_phrase = (
            np.log2([automaton.specimen_length for automaton in automata])
            + _PHRASE_BITS
        )
        phrase_counts = np.stack(
            [count_per_text(automaton.phrase_starts(stream)) for automaton in automata],
            axis=1,
        )
        phrase_counts = phrase_counts * (bits_per_phrase / bits_per_phrase.max())
        label_indices = phrase_counts.argmin(axis=1)
        probability = 1 / np.exp(
            phrase_counts.min(axis=1, keepdims=True) - phrase_counts
        ).sum(axis=1)

        is_letter = (stream != ord(" ")) & (stream != END_OF_TEXT)
        seen_byte_lookup = np.concatenate(
            [np.isin(np.arange(256), automaton.seen_bytes) for automaton in automata]
        )
        lookup_offsets = np.repeat(
            (label_indices << 8).astype(np.uint16), np.diff(starts, append=len(stream))
        )
        return label_indices, probability * count_per_text(
            seen_byte_lookup[lookup_offsets | stream] & is_letter
        ) / count_per_text(is_letter)


def contains_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script, which is required to identify its language."""
    return rlike(text, lit(r"\p{L}"))


def _concat_normalized_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts as lowercase words delimited by single spaces. Return the bytes and each text's start offset."""
    delimited = pc.binary_join_element_wise(
        b"", normalize_letters(texts), bytes([END_OF_TEXT]), b" "
    )
    data, _ = from_blobs(delimited, np.uint8)
    is_space = data == ord(" ")
    stream = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    return stream, np.append(0, np.flatnonzero(stream == END_OF_TEXT)[:-1] + 1)


def _sample_text_bytes(texts: pa.ChunkedArray, size: int) -> bytes:
    """Sample up to ``size`` bytes evenly across the texts, redistributing the unused quota of short texts."""
    stream, starts = _concat_normalized_texts(texts)
    lengths = np.diff(starts, append=len(stream)) - 1
    sorted_lengths = np.sort(lengths)
    quota = (
        (size - np.cumsum(sorted_lengths) + sorted_lengths)
        // np.arange(len(lengths), 0, -1)
    ).max()
    return stream[concat_ranges(starts, np.minimum(lengths, max(quota, 1)))].tobytes()
