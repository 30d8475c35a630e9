"""Test language identification accuracy on held-out texts."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from redletter.llm import queries
from redletter.llm.language import (
    identify_language,
    make_codewords,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    load_fixture_rows,
    assign_doc_ids,
    with_clashing_columns,
)
from tests.support import create_df, get_test_data_dir

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
N_LANGUAGES = 9


def generate_text(rng, language, n_words=40):
    """Generate text in a synthetic language whose syllable set is seeded by ``language``."""
    syllables = random.Random(language).sample(
        [c + v for c in "ktmnsrlж" for v in "aeioé"], 14
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    languages = [n % N_LANGUAGES for n in range(180)] + [0] * 400
    rows = [
        (n, generate_text(rng, language), f"l{language}")
        for n, language in enumerate(languages)
    ]
    rows += [
        (None, generate_text(rng, 1), "l1"),
        (-1, None, "ghost"),
        (-2, "no label", None),
        rows[0],
    ]
    return train_language_model(
        create_df(spark, rows, LABELLED_SCHEMA), texts_per_language=50
    )


def predict_languages(spark, model, texts):
    docs_df = with_clashing_columns(docs_frame(spark, assign_doc_ids(texts)))
    predictions_by_text = {
        row.text: row for row in identify_language(docs_df, model).collect()
    }
    return [predictions_by_text[text] for text in texts]


@pytest.mark.parametrize("n_languages", [2, 4, 5, 6, 30, 256])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codewords = make_codewords(n_languages)
    distances = (codewords[:, None] != codewords[None]).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_identifies_unseen_texts_despite_inverted_classifiers(spark, model):
    rng = random.Random(8)
    texts = [generate_text(rng, n % N_LANGUAGES) for n in range(90)]
    sign_flips = np.where(np.arange(len(model.weights)) < 3, -1, 1)[:, None]
    for model_variant in (model, replace(model, weights=model.weights * sign_flips)):
        predictions = [
            row.lang_pred for row in predict_languages(spark, model_variant, texts)
        ]
        assert predictions == [f"l{n % N_LANGUAGES}" for n in range(90)]


def test_prediction_uses_full_text_and_flags_low_confidence(spark, model):
    rng = random.Random(9)
    mixed_text = f"{generate_text(rng, 2, 5000)} {generate_text(rng, 3, 300_000)}"
    mixed_row, unknown_row = predict_languages(spark, model, [mixed_text, "z"])
    assert (mixed_row.lang_pred, mixed_row.ambiguous, unknown_row.ambiguous) == (
        "l3",
        False,
        True,
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 ... ½ 😀"]
    for text, row in zip(texts, predict_languages(spark, model, texts)):
        assert (row.lang_pred in model.languages) == any(map(str.isalpha, text or ""))
        assert (row.lang_pred == "und") == (row.score == 0) and 0 <= row.score <= 1
    assert "ghost" not in model.languages


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "abc", "xx")], ("xx", 1))]
)
def test_model_handles_zero_or_one_training_language(spark, rows, expected):
    (row,) = predict_languages(
        spark, train_language_model(create_df(spark, rows, LABELLED_SCHEMA)), ["text"]
    )
    assert (row.lang_pred, row.score) == expected


def test_language_id_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_fixture_rows("documents", "sf0.01")
    }
    predictions = queries.language_id(spark, get_test_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
