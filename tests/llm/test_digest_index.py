import hashlib

from fundloom.llm.digest_index import DigestIndex
from tests.llm.builders import (
    documents,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)


def collect_dedup_results(df):
    return sorted(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in df.collect()
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    long_text = "long " * 300_000
    texts = [
        "ab",
        "a b",
        "a\tb",
        None,
        "",
        " \n\x0b\x0c\r",
        "a b",
        "AB",
        long_text,
        long_text + "er",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "keep_id", "kept", "text_sha256", "best", "length"
    )
    result_df = DigestIndex.scratch(spark).add(docs_df)
    assert collect_dedup_results(result_df) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 5, 3, False),
        (4, 5, 3, False),
        (5, 5, 3, True),
        *((doc_id, doc_id, 1, True) for doc_id in range(6, 10)),
    ]
    assert (
        result_df.filter("doc_id = 2").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_keeps_one_duplicate_row_and_drops_null_ids(spark):
    result_df = DigestIndex.scratch(spark).add(
        make_documents_df(spark, [(4, "x"), (4, "x"), (None, "x "), (4, "y")])
    )
    assert collect_dedup_results(result_df) == [
        (4, 4, 1, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
    ]


def test_reopened_index_retains_previous_batches_and_add_is_idempotent(spark, tmp_path):
    original_index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    original_index.add(make_documents_df(spark, [(10, "old"), (11, "other")]))
    spark.sql(f"DROP TABLE {original_index.table_name}")

    index = DigestIndex(spark.newSession(), str(tmp_path / "index"), buckets=99)
    batch_df = make_documents_df(index.spark, [(1, "o l d"), (2, "new"), (3, "new")])
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert index.buckets == 3
    assert collect_dedup_results(index.add(batch_df)) == expected
    assert collect_dedup_results(index.add(batch_df)) == expected
    assert sorted(row.keep_id for row in index.entries().collect()) == [2, 10, 11]

    plan = get_executed_plan(
        index.unseen(batch_df.withColumnRenamed("text", "text_sha256"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_supports_alternating_writes_from_two_sessions(spark, tmp_path):
    indexes = [
        DigestIndex(session, str(tmp_path), buckets=2)
        for session in (spark, spark.newSession())
    ]
    for doc_id, (index, text) in enumerate(zip([*indexes, indexes[0]], "abb")):
        result_df = index.add(make_documents_df(index.spark, [(doc_id, text)]))
    assert collect_dedup_results(result_df) == [(2, 1, 1, False)]


def test_handles_empty_batch(spark):
    assert DigestIndex.scratch(spark).add(documents(spark, [])).count() == 0
