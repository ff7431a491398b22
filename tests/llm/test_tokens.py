import random

import pyarrow as pa
import pytest

from fundloom.llm import tokens
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    load_tokenizer_pair,
    words,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def assert_matches_tokenizer(vocabulary, tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_token_ids(tokenizer, text, vocabulary.end_id) for text in texts
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_match_full_text_tokenization(file, by_word):
    rng = random.Random(1)
    fragments = [*"ab Z9's.,!\n\t\r\x1c\x85\xa0 ᠎　́éèßΣ中", "  ", "'ll", " the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]
    assert_matches_tokenizer(
        *load_tokenizer_pair(file, 2, by_word), [*EDGE_CASE_TEXTS[1:], *random_texts]
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    rng = random.Random(2)
    tokenizer_pair = load_tokenizer_pair(TOKENIZER_FILES[0], 7)
    for _ in range(5):
        assert_matches_tokenizer(
            *tokenizer_pair, [" ".join(words(rng, 300, vocabulary=600))]
        )


def test_encodes_empty_batch_and_empty_strings():
    tokenizer_pair = load_tokenizer_pair(TOKENIZER_FILES[1], 1)
    assert_matches_tokenizer(*tokenizer_pair, [])
    assert_matches_tokenizer(*tokenizer_pair, ["", ""])


def test_large_end_id_widens_dtype():
    vocabulary, tokenizer = load_tokenizer_pair(TOKENIZER_FILES[0], 70_000)
    assert vocabulary.dtype.itemsize == 4
    assert_matches_tokenizer(vocabulary, tokenizer, ["some words"])
