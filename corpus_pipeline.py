"""Five-stage pipeline from raw documents to packed training sequences, checkpointed to Parquet between stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. In every stage, texts are never truncated, rows with a null id are dropped,
extra input columns never collide with internal ones, and empty input produces empty output.
Both dedup stages collapse rows with identical id and text; other rows sharing an id are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundloom.llm import queries
from fundloom.llm.digest_index import DigestIndex
from fundloom.llm.frames import filter_documents
from fundloom.llm.language import LanguageModel, contains_letter
from fundloom.llm.ngram_join import jaccard_components
from fundloom.llm.packing import pack_documents
from fundloom.session import new_scratch_dir
from fundloom.sources.files import HadoopDirectory

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus's labeled languages.

    Drops texts that are null, contain no letters or score below ``MIN_LANGUAGE_SCORE``. Documents do not need
    a label, and ``lang`` is left unchanged. Duplicate rows are kept or dropped together.
    If the corpus has no labels, there is no basis for rejecting a language, so every text with a letter is kept.
    """
    model = LanguageModel.fit(docs)
    should_keep = (
        model.prediction(spark)["score"] >= MIN_LANGUAGE_SCORE
        if model.automata
        else contains_letter("text")
    )
    return docs.filter(col("doc_id").isNotNull() & should_keep)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return filter_documents(docs, DigestIndex.scratch(spark).add(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component (Jaccard >= 0.8, 5-word shingles). Texts without words never match."""
    components = jaccard_components(docs, width=5, similarity=0.8)
    return filter_documents(docs, components.filter("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target.

    A null source is its own group, a null text counts as zero words, and duplicate rows are sampled together.
    """
    return queries.training_mix().apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids`` and its position in a sequence.

    A document sampled twice is packed twice. A null or empty text yields only the end-of-text token.
    """
    vocabulary = queries.load_packing_vocabulary()
    return queries.with_checksum(
        pack_documents(docs, vocabulary, queries.SEQUENCE_CAPACITY), vocabulary
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written under its stage name in ``output``, which defaults to a new directory in the session's
    shared scratch space. Pass the ``output`` of an interrupted run to resume after its last completed stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = HadoopDirectory(spark, output or new_scratch_dir(spark))
    for name, stage in STAGES:
        if not output_dir.has(f"{name}.json"):
            attempt_path = f"{name}/{output_dir.fresh_name()}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_dir.path}/{attempt_path}"
            )
            output_dir.publish_json(f"{name}.json", {"result": attempt_path})
        docs = spark.read.parquet(
            f"{output_dir.path}/{output_dir.read_json(f'{name}.json')['result']}"
        )
    return docs
