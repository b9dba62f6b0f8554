"""Tests for language identification: held-out accuracy and unusable texts and labels."""

import zlib

import numpy as np
import pytest

from spokewise.llm.languages import (
    fit_languages,
    filter_by_language_score,
    with_language,
)
from spokewise.llm.queries import language_predictions
from tests.compare import collect_records, values
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)

LABELLED_DOCUMENTS = [
    make_document(seed, generate_text(seed, 30, language), language)
    for seed, language in enumerate(list(SYLLABLES) * 60 + ["de"] * 600)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_corpus_df(spark, LABELLED_DOCUMENTS), rows_per_language=50
    )


def test_distinguishes_languages_within_same_family(spark, model):
    languages_by_family = {
        family: classifier.classes for family, classifier in model.within.items()
    }
    assert languages_by_family == {
        "germanic": ["de", "nl"],
        "romance": ["es", "pt"],
        "slavic": ["ru"],
        "zh": ["zh"],
    }
    languages = list(SYLLABLES) * 50
    texts = [
        generate_text(9_000 + n, 15, language).upper()
        for n, language in enumerate(languages)
    ]
    predictions = collect_by_doc_id(
        with_language(make_corpus_df(spark, make_documents(texts)), model), "lang_pred"
    )
    assert np.mean(np.array(predictions) == languages) >= 0.98


def test_prediction_uses_entire_long_text(model):
    assert (
        model.predict(generate_text(1, 60_000, "es") + generate_text(2, 400_000, "nl"))[
            0
        ]
        == "nl"
    )


def test_training_ignores_row_order_duplicates_and_unusable_rows(spark, model):
    unusable_rows = [
        make_document(None, None, "de"),
        make_document(1, "42", "xx"),
        make_document(2, "words", None),
    ]
    df = make_corpus_df(
        spark,
        [*LABELLED_DOCUMENTS[::-1], *LABELLED_DOCUMENTS[:1] * 500, *unusable_rows],
    ).repartition(5)
    retrained_model = fit_languages(df, rows_per_language=50)
    assert np.array_equal(retrained_model.families.weights, model.families.weights)


def test_filters_out_texts_without_letters_or_in_unknown_script(spark, model):
    df = make_corpus_df(
        spark,
        make_documents([None, "", " 12 + 3 € 🚲", "ᚠᚢᚦᚨᚱ" * 99, generate_text(7)]),
    )
    predictions = values(with_language(df, model), "doc_id", "lang_pred", "score")
    assert predictions[:3] == [(0, "und", 0.0), (1, "und", 0.0), (2, "und", 0.0)]
    assert predictions[3][1] in SYLLABLES
    assert values(filter_by_language_score(df, model), "doc_id") == [(4,)]


@pytest.mark.parametrize("label, expected", [("de", ("de", 1.0)), (None, ("und", 0.0))])
def test_training_on_zero_or_one_language_gives_constant_prediction(
    spark, label, expected
):
    df = make_corpus_df(
        spark, [make_document(1, "words", label), make_document(2, "123", label)]
    )
    model = fit_languages(df)
    assert model.predict("other") == expected
    assert values(filter_by_language_score(df, model), "doc_id") == [(1,)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = collect_records(
        language_predictions(spark, sample_dir).orderBy("doc_id")
    )
    pairs = list(zip(predictions, read_stored_rows(sample_dir), strict=True))
    is_correct = [
        pred["lang_pred"] == row["lang"] for pred, row in pairs if pred["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
    assert all(0 <= pred["score"] <= 1 for pred in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(-20, 20)]
    rows = [
        make_document(
            doc_id,
            generate_text(doc_id, 30, "ru" if is_held_out else "de"),
            "ru" if is_held_out else "de",
        )
        for doc_id, is_held_out in enumerate(held_out, start=-20)
    ]
    result_df = language_predictions(spark, write_corpus(tmp_path, rows))
    assert collect_by_doc_id(result_df, "held_out") == held_out and set(
        collect_by_doc_id(result_df, "lang_pred")
    ) == {"de"}
