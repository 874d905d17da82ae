"""Tests for language identification on held-out text and rejection of ambiguous text."""

import random

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, generate_text
from tillwatch.llm.language import identify_language, train_dictionaries

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text((lang, n), 80, lang), lang) for lang in SYLLABLES for n in range(100)
]


@pytest.fixture(scope="module")
def dictionaries(table):
    invalid_rows = [(None, "ka"), ("", "xx"), ("123", "xx"), ("no label", None)]
    return train_dictionaries(
        table(TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA, ["draw"]),
        dictionary_bytes=8192,
    )


@pytest.fixture
def verdicts(table):
    def classify(texts, dictionaries):
        classified_df = identify_language(
            table(enumerate(texts), DOCUMENTS_SCHEMA, ["language"]), dictionaries
        )
        return [row.language for row in classified_df.orderBy("doc_id").collect()]

    return classify


def test_dictionaries_are_bounded_and_ignore_duplicates_and_row_order(
    table, dictionaries
):
    assert (
        set(dictionaries) == set(SYLLABLES)
        and max(map(len, dictionaries.values())) <= 8192
    )
    duplicated_df = table(
        TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 500, LABELLED_SCHEMA
    )
    assert train_dictionaries(duplicated_df, dictionary_bytes=8192) == dictionaries


def test_identifies_language_of_held_out_texts(verdicts, dictionaries):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (12, 40, 300, 30_000)]
    texts = [generate_text("new", n_words, lang).upper() for lang, n_words in cases]
    for (lang, _), prediction in zip(cases, verdicts(texts, dictionaries), strict=True):
        assert (prediction.lang, prediction.rejected) == (
            lang,
            False,
        ) and 0 < prediction.margin < 1


def test_prediction_uses_full_text(verdicts, dictionaries):
    text = f"{generate_text(1, 2000, 'ka')} {generate_text(2, 9000, 'zo')}"
    assert [prediction.lang for prediction in verdicts([text, text], dictionaries)] == [
        "zo",
        "zo",
    ]


def test_noise_is_rejected_and_text_without_letters_is_undetermined(
    verdicts, dictionaries
):
    texts = [random.Random(0).randbytes(900).hex(), None, "", "12 ½ ²!"]
    noise_prediction, *no_letter_predictions = verdicts(texts, dictionaries)
    assert noise_prediction.rejected and noise_prediction.lang in SYLLABLES
    assert set(map(tuple, no_letter_predictions)) == {("und", 0.0, True)}


def test_handles_ties_single_language_and_no_languages(verdicts, dictionaries):
    texts = [generate_text("new", 50)]
    dictionary = dictionaries["ka"]
    assert tuple(*verdicts(texts, {"b": dictionary, "a": dictionary})) == (
        "a",
        0.0,
        True,
    )
    assert not verdicts(texts, {"ka": dictionary})[0].rejected
    assert tuple(*verdicts(texts, {})) == ("und", 0.0, True)


def test_empty_input(table, verdicts, dictionaries):
    assert (
        train_dictionaries(table([], LABELLED_SCHEMA)) == {}
        and verdicts([], dictionaries) == []
    )
