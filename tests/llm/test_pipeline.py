import random

import pytest

import corpus_pipeline
from tests.llm.builders import with_conflicting_columns
from tests.llm.test_language import generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ids(df):
    return sorted(row.doc_id for row in df.collect())


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 20 clean documents plus documents that the pipeline must filter out (IDs 100 and above)."""
    rng = random.Random(7)
    clean_rows = [
        (doc_id, generate_text(rng, lang, 20_000 if doc_id == 9 else 150), lang)
        for doc_id, lang in enumerate(["ka", "ol"] * 10)
    ]
    clean_rows[4] = (*clean_rows[4][:2], None)
    unknown_lang_rows = [
        (100, None, "ka"),
        (101, "", "ka"),
        (102, "12 34", "ka"),
        (103, "日本語の文章", None),
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "ka"),
        (201, clean_rows[1][1].replace(" ", "", 3), "ol"),
        (300, clean_rows[2][1] + " ka", "ka"),
    ]
    rows = [
        *clean_rows,
        clean_rows[3],
        *unknown_lang_rows,
        *duplicate_rows,
        (None, "kato", "ka"),
    ]
    return spark.createDataFrame(
        [(*row, ["a", "b", None][(row[0] or 0) % 3], None) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def test_each_stage_outputs_expected_documents(spark, corpus):
    docs_df = with_conflicting_columns(
        corpus, "score", "kept", "component_id", "copies", "size", "length"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = spark.createDataFrame(
            stage(spark, docs_df, "").toArrow()
        )

    packed_df = results.pop("best_fit_packing")
    assert all(
        df.columns[:5] == corpus.columns and len(df.columns) == 14
        for df in results.values()
    )
    assert ids(results["language_id"]) == sorted([*range(20), 3, 200, 201, 300])
    assert ids(results["exact_dedup"]) == [*range(20), 300]
    assert ids(results["ngram_jaccard_join"]) == list(range(20))
    assert ids(results["source_mix"].filter("source = 'b'")) == sorted(
        [*range(1, 20, 3)] * 2
    )
    assert ids(packed_df.filter("piece = 0")) == ids(results["source_mix"])


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(0, None), (1, ""), (2, " "), (3, "twice"), (3, "twice"), (None, "no id")]
    return spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    )


@pytest.mark.parametrize(
    "stage, kept", [(0, [3, 3]), (1, [2, 3]), (2, [0, 1, 2, 3]), (4, [0, 1, 2, 3, 3])]
)
def test_stage_handles_edge_case_rows(spark, odd_rows, stage, kept):
    assert ids(corpus_pipeline.STAGES[stage][1](spark, odd_rows, "")) == kept


def test_language_id_keeps_clean_documents_in_unlabelled_corpus(spark, corpus):
    unlabelled_df = corpus.selectExpr(
        "doc_id", "text", "string(NULL) AS lang", "source", "n_chars"
    )
    assert ids(corpus_pipeline.identify_language(spark, unlabelled_df, "")) == sorted(
        [*range(20), 3, 103, 200, 201, 300]
    )


def test_source_mix_includes_full_epoch_of_edge_case_rows(spark, odd_rows):
    mixed_ids = ids(corpus_pipeline.mix_sources(spark, odd_rows, ""))
    assert set(mixed_ids) == {0, 1, 2, 3} and mixed_ids.count(3) in (2, 4)


def test_pipeline_handles_empty_input(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def patch_stages(first, second):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first), ("second", second)]
        )

    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    patch_stages(lambda _, df, __: df.filter("doc_id < 3"), lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    patch_stages(lambda *_: 1 / 0, lambda _, df, __: df.filter("doc_id > 0"))
    assert ids(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))) == [
        1,
        2,
    ]
