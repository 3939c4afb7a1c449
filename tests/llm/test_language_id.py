import random

import numpy as np
import pytest

from rxreach.llm import language_id, queries
from rxreach.llm.language_id import (
    LanguageSettings,
    drop_unidentified,
    identify_languages,
    ngram_counts,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def make_labelled_rows(count, seed, wrong=0.0):
    rng = random.Random(seed)
    languages = list(SYLLABLES)
    true_languages = rng.choices(languages, k=count)
    return [
        (
            doc_id,
            generate_text(rng, 2, lang),
            rng.choice(languages) if rng.random() < wrong else lang,
        )
        for doc_id, lang in enumerate(true_languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, make_labelled_rows(240, seed=1) + make_edge_case_rows())
    )


def test_identifies_unseen_texts_regardless_of_input_labels(spark, model):
    rows = make_labelled_rows(100, seed=2)
    predictions_df = identify_languages(
        documents(spark, [(doc_id, text, "xx") for doc_id, text, _ in rows]), model
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in rows],
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(get_id_text_pairs(make_edge_case_rows())) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ) == [(doc_id, 0) for doc_id in range(1000, 1004)]
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.dtypes == docs_df.dtypes
    assert_same_rows(
        identified_df.select("doc_id"),
        [row[:1] for row in predictions if row.score >= 0.5],
    )


def test_scores_are_calibrated_with_noisy_labels(spark):
    noisy_model = train_language_model(
        documents(spark, make_labelled_rows(1800, seed=3, wrong=0.3))
    )
    rows = make_labelled_rows(800, seed=4, wrong=0.3)
    predictions = sorted(
        identify_languages(documents(spark, rows), noisy_model).collect()
    )
    accuracy = np.mean(
        [
            row.lang_pred == lang
            for row, (_, _, lang) in zip(predictions, rows, strict=True)
        ]
    )
    assert (
        accuracy > 0.7
        and abs(np.mean([row.score for row in predictions]) - accuracy) < 0.07
    )


def test_stronger_l1_penalty_produces_sparser_weights(spark, model):
    sparse_model = train_language_model(
        documents(spark, make_labelled_rows(240, seed=1)), LanguageSettings(l1=0.3)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_text(random.Random(5), 30, "fr")
    unchunked_counts = ngram_counts(text, LanguageSettings())
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 50)
    np.testing.assert_array_equal(
        ngram_counts(text, LanguageSettings()), unchunked_counts
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "Some words")]), empty_model),
        [(1, "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_document_languages_query_meets_held_out_accuracy(
    spark, corpus_dir, delivered_rows
):
    labels_by_id = {doc_id: lang for doc_id, _, lang, _ in delivered_rows}
    held_out_rows = [
        row
        for row in queries.document_languages(spark, corpus_dir).collect()
        if row.held_out
    ]
    assert (
        len(held_out_rows) > 40
        and np.mean(
            [row.lang_pred == labels_by_id[row.doc_id] for row in held_out_rows]
        )
        >= 0.95
    )
