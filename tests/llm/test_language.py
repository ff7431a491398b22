import random

import numpy as np
import pytest

from fundloom.llm import language
from fundloom.llm.language import LanguageModel
from fundloom.llm.suffix_automaton import END_OF_TEXT, SuffixAutomaton
from tests.llm.builders import documents, make_documents_df, with_conflicting_columns

# Synthetic languages with nearly identical alphabets.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "se"],
    "ol": ["ok", "at", "im", "urs", "el"],
    "rare": ["stu", "kre", "mla"],
}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )


def reference_phrase_starts(training_text, text):
    starts, pos = [], 0
    while pos < len(text):
        end = pos + 1
        while end < len(text) and text[pos : end + 1] in training_text:
            end += 1
        starts += [pos] * (text[pos] != END_OF_TEXT)
        pos = end
    return starts


@pytest.mark.parametrize("seed", range(5))
def test_phrase_starts_equal_greedy_longest_match_parse(seed):
    rng = random.Random(seed)
    training_text = bytes(rng.choices(b"abc", k=rng.randrange(1, 3000)))
    texts = [
        bytes(rng.choices(b"abcz", [9, 9, 9, 1], k=7000)),
        b"a" * 9001,
        training_text * 3,
        b"",
        b"abc" * 3000,
    ]
    stream = bytes([END_OF_TEXT]).join(texts)
    start_mask = SuffixAutomaton(training_text).phrase_starts(
        np.frombuffer(stream, np.uint8)
    )
    assert np.flatnonzero(start_mask).tolist() == reference_phrase_starts(
        training_text, stream
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, lang, 80), lang)
        for lang in ["ka"] * 300 + ["ol"] * 30 + ["rare"]
    ]
    rows += [(None, "ka"), ("123", "digits"), ("unlabelled", None), ("k", "tiny")]
    return LanguageModel.fit(
        with_conflicting_columns(make_labelled_df(spark, rows), "draw", "score")
    )


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    rng = random.Random(2)
    labels = list(SYLLABLES) * 60
    texts = [
        generate_text(rng, lang, 200_000 if i == 0 else rng.randint(4, 60)).title()
        for i, lang in enumerate(labels)
    ]
    predictions = model.predict(documents(spark, texts)).orderBy("doc_id").collect()
    assert list(model.automata) == ["ka", "ol", "rare", "tiny"]
    assert [row.lang_pred for row in predictions] == labels
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_handles_non_alphabetic_text_unseen_scripts_and_edge_case_rows(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 — ½"),
        (3, "日本語の文章"),
        (4, "kato mi"),
        (4, "kato mi"),
        (None, "ka"),
    ]
    predictions = (
        model.predict(
            with_conflicting_columns(
                make_documents_df(spark, rows), "lang_pred", "has_letter"
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row) for row in predictions[:3]] == [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert predictions[3].lang_pred in model.automata and predictions[3].score == 0
    assert [row.lang_pred for row in predictions[4:]] == ["ka", "ka"]
    assert model.predict(documents(spark, [])).count() == 0


def test_breaks_ties_by_label_sort_order(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("same text", "b"), ("same text", "a")])
    )
    assert tuple(tied_model.predict(documents(spark, ["same"])).first()) == (
        0,
        "a",
        0.5,
    )


def test_fit_accepts_empty_training_set_and_rejects_too_many_labels(spark, monkeypatch):
    assert (
        LanguageModel.fit(make_labelled_df(spark, []))
        .predict(documents(spark, ["words"]))
        .first()
        .lang_pred
        == "und"
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="2 labels"):
        LanguageModel.fit(make_labelled_df(spark, [("x", "a"), ("y", "b")]))
