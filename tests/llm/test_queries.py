"""Tests for the built-in corpus queries, run against the sample tables."""

import html
import re
import zlib

import numpy as np
import pytest

from fundloom.llm import queries, statements
from fundloom.llm.__main__ import main
from tests.comparison import assert_matches_sql
from tests.llm.builders import documents, reference_token_ids, load_tokenizer_pair

REFERENCE_SQL = {
    queries.exact_dedup: statements.EXACT_DEDUP_SQL,
    queries.ngram_jaccard_join: statements.NGRAM_COMPONENTS_SQL,
    queries.exact_top_k: statements.TOP_PRODUCTS_SQL,
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {
        row.doc_id: row
        for row in queries.read_table(spark, folder, "documents").collect()
    }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)


def test_language_id_accuracy_on_held_out_documents(spark, folder, docs):
    predictions = queries.language_id(spark, folder).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert np.mean([row.lang_pred == docs[row.doc_id].lang for row in held_out]) > 0.98


def test_main_text_matches_article_element(spark, folder):
    def extract_article_text(page_html):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, folder, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in queries.html_main_text(spark, folder).collect()
    } == expected


def test_packed_chunk_checksums_match_reference_tokens(spark, folder, docs):
    _, tokenizer = load_tokenizer_pair("byte_bpe_50k.json", 2)
    token_ids = {
        doc_id: np.array(reference_token_ids(tokenizer, row.text, 2), "<u4")
        for doc_id, row in docs.items()
    }
    chunks = queries.best_fit_packing(spark, folder).collect()
    assert sum(row.length for row in chunks) == sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )


def test_cli_writes_personal_data_report(spark, tmp_path):
    # The email addresses and numbers are synthetic.
    texts = ["4111 1111 1111 1111 or é a@b.example, c@d.example", "999.1.1.1"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "personal_data",
            "--inputs",
            str(tmp_path),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    first, second = (
        spark.read.parquet(str(tmp_path / "report")).orderBy("doc_id").collect()
    )
    assert (
        first[:5] == (0, 2, 0, 1, 0)
        and first.spans == "email:25:36,email:38:49,card:0:19"
    )
    assert (
        second[:5] == (1, 0, 0, 0, 0)
        and second.spans == ""
        and second.base_sha256.startswith("e3b0c442")
    )
