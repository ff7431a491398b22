import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from fundloom.llm.token_files import TokenDataset
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    reference_token_ids,
    load_tokenizer_pair,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def pair():
    return load_tokenizer_pair("word_bpe_49k.json", 1)


@pytest.fixture(scope="module")
def written(spark, pair, tmp_path_factory):
    """Return a multi-file dataset and the expected (doc_id, token_ids) pairs, sorted by document ID."""
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(rng, rng.randrange(60))) for _ in range(100)),
    ]
    rows = [
        *zip(rng.sample(range(-500, 500, 2), len(texts)), texts),
        (1, "very" + " " * 5_000_000 + "long"),
    ]
    rows += [(901, "twice"), (901, "twice"), (901, "shared id")]
    dataset = TokenDataset(
        spark, str(tmp_path_factory.mktemp("tokens") / "with space%20")
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "no id")]), "start", "file", "n_tokens"
    )
    dataset.write(docs_df, pair[0], sequence_length=16, tokens_per_file=500)
    return dataset, [
        (doc_id, reference_token_ids(pair[1], text, 1)) for doc_id, text in sorted(rows)
    ]


def test_audit_finds_all_documents_in_id_order(written):
    dataset, encoded_docs = written
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(encoded_docs, offsets)
    ]
    assert [
        tuple(row) for row in dataset.audit().orderBy("start").collect()
    ] == expected


def test_sequences_are_fixed_length_and_reads_are_zero_copy(written):
    dataset, encoded_docs = written
    manifest_entries = dataset.manifest().orderBy("first_token").collect()
    assert len(manifest_entries) > 1

    actual_tokens = []
    for entry in manifest_entries:
        allocated_before = pa.total_allocated_bytes()
        token_file = dataset.open(entry.file)
        sequences = [token_file[idx] for idx in range(entry.n_sequences)]
        assert pa.total_allocated_bytes() <= allocated_before
        assert token_file.table.schema.field("input_ids").type == pa.list_(
            pa.uint16(), 16
        )
        assert all(mask.true_count == 16 for _, mask in sequences[:-1])
        actual_tokens += [
            token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
        ]
    assert actual_tokens == [token for _, ids in encoded_docs for token in ids]


def test_orphan_files_are_ignored_and_overwrite_is_rejected(spark, pair, tmp_path):
    (tmp_path / "tokens-0-lost.arrows").write_bytes(b"cut off")
    dataset = TokenDataset(spark, str(tmp_path)).write(
        documents(spark, ["a b"]), pair[0]
    )
    assert [row.n_tokens for row in dataset.audit().collect()] == [3]
    with pytest.raises(FileExistsError):
        dataset.write(documents(spark, ["c"]), pair[0])


def test_empty_input_writes_empty_dataset(spark, pair, tmp_path):
    assert (
        TokenDataset(spark, str(tmp_path))
        .write(documents(spark, []), pair[0])
        .audit()
        .count()
        == 0
    )
