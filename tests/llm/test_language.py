"""Tests for language identification."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.byte_network import ByteNetwork
from tallyhouse.llm.language import fit_language_model
from tallyhouse.operators.frames import create_dataframe
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)

# Transliterate the synthetic language into Greek letters to get a second language.
TO_GREEK = str.maketrans("kalomirentushvpd", "καλομιρεντυσηβπδ")


def fit_model(spark, rows):
    train_df = with_conflicting_columns(
        create_dataframe(spark, rows, "text string, lang string")
    )
    return fit_language_model(train_df, steps=60)


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.predict(col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample, "documents")}
    rows = jobs.identify_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    rows = [(generate_text(40, n), "aa") for n in range(20)]
    rows += [(generate_text(40, n).translate(TO_GREEK), "bb") for n in range(20)]
    rows += [rows[0], (None, "cc"), ("123", "cc"), ("unlabelled", None)]
    mostly_greek = generate_text(2000, 1) + generate_text(90_000, 2).translate(TO_GREEK)
    texts = [generate_text(9, 99).upper(), mostly_greek, "日", None, "", " 12 ², 😀"]
    uppercase, long, unseen, *no_letters = predict_languages(
        spark, fit_model(spark, rows), texts
    )
    assert (uppercase[0], long[0]) == ("aa", "bb")
    assert unseen[0] in ("aa", "bb") and 0.5 <= unseen[1] <= 1
    assert no_letters == [("und", 0)] * 3


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0)), ([("word", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, guess):
    assert predict_languages(spark, fit_model(spark, rows), ["text"]) == [guess]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.random(3, rng))
    )
    windows = rng.integers(256, size=(20, 6))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[labels, np.arange(6)]).mean()

    for param, gradient in zip(network, network.gradients(windows, labels)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:5]:
            base_loss = compute_loss()
            param.flat[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )
