"""Cross-parsing matches the phrase counts of a naive search and identifies the language of unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockreach.llm import language
from blockreach.llm.kernels import cross_parsing
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_original_rows,
)


def reference_phrases(text, sample):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@pytest.fixture(scope="module")
def training():
    rng = random.Random(2)
    sizes = {"aa": 150, "bb": 6, "cc": 30}
    return [
        (n, generate_text(rng, 60, lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def references(spark, training):
    return language.learn_languages(documents(spark, training))


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=80), min_size=1, max_size=5),
)
def test_phrase_counts_equal_greedy_longest_match_parsing(sample, texts):
    reference = cross_parsing.LanguageReference(
        "x", **cross_parsing.build_automata(pa.array([sample]))[0].as_py()
    )
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    sizes = np.array([len(text) for text in texts])
    actual = cross_parsing.count_phrases(data, sizes, [reference])
    assert actual.tolist() == [[reference_phrases(text, sample) for text in texts]]


def test_phrases_are_not_split_in_long_texts():
    rng = random.Random(4)
    sample = generate_text(rng, 1_600)
    texts = [
        sample[:9_000],
        generate_text(rng, 2_000),
        sample[5:4_200] + sample,
        "ka" * 5_000,
        "",
        sample[:2_049],
    ]
    reference = cross_parsing.LanguageReference(
        "x", **cross_parsing.build_automata(pa.array([sample]))[0].as_py()
    )
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    sizes = np.array([len(text) for text in texts])
    actual = cross_parsing.count_phrases(data, sizes, [reference])
    assert (
        actual.tolist() == [[reference_phrases(text, sample) for text in texts]]
        and actual[0, 0] == 1
    )


def test_texts_tied_between_language_aliases_are_kept(spark, references):
    rng = random.Random(5)
    aliased_references = [*references, references[0]._replace(lang="aa-GB")]
    rows = [(n, generate_text(rng, 5 + n), "aa", "web") for n in range(30)]
    docs = documents(spark, [*rows, (99, "ελληνικά γράμματα μόνο", "aa", "web")])
    assert collect_original_rows(
        language.drop_unidentified(docs, aliased_references)
    ) == sort_rows(rows)
    tied = language.identify_languages(docs, aliased_references).filter("doc_id < 99")
    assert tied.select("lang_pred", "score").distinct().collect() == [("aa", 0.0)]


def test_empty_input_has_no_predictions_and_too_many_languages_are_rejected(
    spark, training, references
):
    assert language.identify_languages(documents(spark, []), references).collect() == []
    with pytest.raises(ValueError, match="max_languages"):
        language.learn_languages(documents(spark, training), max_languages=2)


def test_identifies_unseen_texts_despite_imbalanced_training_data(spark, references):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, 4 + n, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    # The first 3,000 words are in another language and must not determine the prediction.
    rows.append(
        (99, f"{generate_text(rng, 3_000)} {generate_text(rng, 9_000, 'bb')}", "bb")
    )
    predictions = language.identify_languages(
        documents(spark, [row[:2] for row in rows]), references
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        doc_id: lang for doc_id, _, lang in rows
    }
    assert all(0 < row.score < 1 for row in predictions)


def test_edge_case_rows_get_one_prediction_each(spark, references):
    predictions = language.identify_languages(
        documents(spark, make_edge_case_rows()), references
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert sort_rows(undetermined) == sort_rows(
        (doc_id, 0.0) for doc_id in (9000, 9001, 9002, 9003, None)
    )


def test_drops_texts_without_letters_or_in_unknown_scripts(spark, references):
    rows = [*make_edge_case_rows(), (1, "ελληνικά γράμματα μόνο", "aa", "web")]
    expected = [
        row for row in rows if row[0] not in (1, 9001, 9002, 9003, 9008) and row[1]
    ]
    assert collect_original_rows(
        language.drop_unidentified(documents(spark, rows), references)
    ) == sort_rows(expected)


def test_model_is_independent_of_ids_row_order_and_duplicates(
    spark, training, references
):
    perturbed_rows = [(7, text, lang) for _, text, lang, *_ in reversed(training)] * 2
    assert language.learn_languages(documents(spark, perturbed_rows)) == references


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    assert language.learn_languages(documents(spark, [])) == []
    docs = documents(spark, [(1, "kara", None, None), (2, "7", None, None)])
    assert sort_rows(language.identify_languages(docs, []).collect()) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_original_rows(language.drop_unidentified(docs, [])) == [
        (1, "kara", None, None)
    ]
