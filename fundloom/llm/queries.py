"""Queries that run each corpus operator with production settings on a directory of ``NAME.parquet`` tables."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, sha2, size

from fundloom.llm.arrays import from_blobs
from fundloom.llm.digest_index import DigestIndex
from fundloom.llm.identifiers import PII_KINDS
from fundloom.llm.language import LanguageModel
from fundloom.llm.line_dedup import remove_repeated_lines
from fundloom.llm.main_text import extract_main_text
from fundloom.llm.mixing import MixtureSpec, round_robin_weights
from fundloom.llm.ngram_join import jaccard_components
from fundloom.llm.packing import pack_documents
from fundloom.llm.personal_data import find_personal_data, format_spans
from fundloom.llm.token_files import TokenDataset
from fundloom.llm.tokens import Vocabulary, compute_checksums
from fundloom.llm.vector_search import VectorIndex, quantize
from fundloom.session import new_scratch_dir

SEQUENCE_CAPACITY = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return _vocabulary(tokenizer_dir, "byte_bpe_50k.json", end_id=2)


def training_mix() -> MixtureSpec:
    """Return a mixture with round-robin source weights 5, 2, 1.

    The budget is 150% of the corpus word count, and each source is capped at two epochs.
    """
    return MixtureSpec(round_robin_weights([5, 2, 1]), share=1.5, max_epochs=2)


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (4-word shingles, Jaccard threshold 0.85)."""
    return jaccard_components(
        read_table(spark, folder, "documents"), width=4, similarity=0.85
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    return extract_main_text(read_table(spark, folder, "pages"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the labels and flagging the rest as held out."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions_df = LanguageModel.fit(docs_df.filter(~is_held_out)).predict(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Add documents to a new digest index and report which one is kept per distinct text, ignoring whitespace."""
    return DigestIndex.scratch(spark).add(read_table(spark, folder, "documents"))


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    vocabulary = load_packing_vocabulary(tokenizer_dir)
    packed_df = pack_documents(
        read_table(spark, folder, "documents"), vocabulary, SEQUENCE_CAPACITY
    )
    return with_checksum(packed_df, vocabulary).drop("ids")


def with_checksum(packed_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks so that a data loader can verify the token ids it reads."""
    dtype = vocabulary.dtype

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return compute_checksums(*from_blobs(ids, dtype))

    crc = checksum("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", crc, "sequence_id", "offset", "ids"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have a word-level similarity of at least 0.8 with an earlier line."""
    return remove_repeated_lines(read_table(spark, folder, "documents"), similarity=0.8)


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, quantized in steps of 1/1024."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return VectorIndex.build(vectors_df).search(
        vectors_df.filter(col("vec_id") % 100 == 0), k=10
    )


def token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write Arrow token files, then read back each document's offset, token count and checksum."""
    vocabulary = _vocabulary(tokenizer_dir, "word_bpe_49k.json", end_id=1)
    dataset = TokenDataset(spark, new_scratch_dir(spark))
    return dataset.write(read_table(spark, folder, "documents"), vocabulary).audit()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, along with its source's target."""
    return training_mix().plan(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's format-validated PII counts, a digest of those spans, and all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _vocabulary(tokenizer_dir: str | None, filename: str, end_id: int) -> Vocabulary:
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename),
        end_id,
        by_word=True,
    )
