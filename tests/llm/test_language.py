"""Test language identification accuracy on held-out texts in synthetic languages."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from tests.comparing import collect_records
from tests.llm.corpus import (
    SYLLABLES,
    preserves_conflicting_columns,
    table,
    text,
    collect_tuples,
    with_clashes,
)
from tickledger.llm import language
from tickledger.llm.language import UNDETERMINED, fit_language_model, identify_language

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {
    "pp": ascii_lowercase,
    "qq": ascii_lowercase[::-1],
    "zz": [chr(0x4E00 + i) for i in range(3000)],
}


def generate_text(seed, count, alphabet):
    # Synthetic words with Zipf-distributed letters: earlier letters in the alphabet are more common.
    weights = [1 / rank for rank in range(1, len(alphabet) + 1)]
    letters = "".join(random.Random(seed).choices(alphabet, weights, k=6 * count))
    return " ".join(letters[i : i + 6] for i in range(0, len(letters), 6))


@pytest.fixture(scope="module")
def model(spread):
    rows = [(text(i, 5 + i, lang), lang) for i in range(60) for lang in SYLLABLES]
    rows += [rows[0]] * 100 + [(None, "dd"), ("1 2 3", "dd"), (text(0, 9), None)]
    return fit_language_model(
        with_clashes(table(spread, LABELLED_SCHEMA, rows)), 50, landmarks=30
    )


@pytest.fixture(scope="module")
def rich_model(spark):
    rows = [
        (generate_text(i, 150, alphabet), lang)
        for i in range(30)
        for lang, alphabet in ALPHABETS.items()
    ]
    return fit_language_model(table(spark, LABELLED_SCHEMA, rows), landmarks=30)


def test_identifies_long_texts_when_model_includes_large_alphabet(spark, rich_model):
    rows = [
        (generate_text(99, 100_000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    predictions_df = identify_language(table(spark, LABELLED_SCHEMA, rows), rich_model)
    assert sorted(collect_tuples(predictions_df, "lang", "lang_pred")) == [
        (lang, lang) for lang in ALPHABETS
    ]


def test_long_texts_in_known_languages_meet_threshold(spark, rich_model):
    rows = [
        (generate_text(99, 100_000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (generate_text(99, 100_000, "αβγδεζηθικλμ"), "unknown"),
        (None, "none"),
        ("1 2", "none"),
    ]
    filtered_df = table(spark, LABELLED_SCHEMA, rows).where(
        language.meets_language_threshold(rich_model, 0.3)
    )
    assert sorted(collect_tuples(filtered_df, "lang")) == [
        (lang,) for lang in ALPHABETS
    ]


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [(text(1000 + i, 8, lang), lang) for i in range(40) for lang in SYLLABLES]
    rows += [(text(7, 30, "cc").upper(), "cc"), (text(8, 100_000, "bb"), "bb"), rows[0]]
    rows += [("1 " * 100_000 + text(9, 20), "aa")]
    actual = collect_records(
        identify_language(
            with_clashes(table(spark, LABELLED_SCHEMA, rows), "score"), model
        )
    )
    assert model.languages == tuple(SYLLABLES) and len(actual) == len(rows)
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in actual
    )
    assert preserves_conflicting_columns(actual)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    rows = [
        (content, None) for content in (None, "", " 12 ?! 🙂 \u0301", "漢字漢字文書")
    ]
    actual = collect_tuples(
        identify_language(table(spark, LABELLED_SCHEMA, rows), model),
        "lang_pred",
        "score",
    )
    assert actual.count((UNDETERMINED, 0.0)) == 3
    assert max(score for _, score in actual) < 0.3


def test_kernel_equals_normalized_ngram_overlap():
    def get_ngrams(content):
        padded = f"   {content}   "
        return {
            padded[i : i + size]
            for i in range(len(content) + 3)
            for size in (1, 2, 3, 4)
        }

    texts = [text(1, 4), text(2, 3), text(3, 3, "bb")]
    texts += [
        generate_text(4, count, alphabet)
        for alphabet in ALPHABETS.values()
        for count in (9, 20_000)
    ]
    hashes, _ = language._extract_ngrams([content.encode() for content in texts])
    actual = language._compute_kernel(hashes, language._build_landmarks(hashes))
    ngram_sets = list(map(get_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(actual, expected, rtol=0, atol=1e-12)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = table(spark, LABELLED_SCHEMA)
    predictions_df = identify_language(
        table(spark, LABELLED_SCHEMA, [("abc", None)]), fit_language_model(empty_df)
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [(UNDETERMINED, 0.0)]
    assert collect_records(identify_language(empty_df, model)) == []
