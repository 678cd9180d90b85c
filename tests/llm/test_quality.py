"""Tests for the quality classifier."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.quality import dual_coordinate_descent, fit_quality_model
from tallyhouse.operators.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def scores(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def repeat_words(text):
    return " ".join(word for word in text.split() for _ in range(9))


def test_predicts_held_out_labels(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in jobs.score_quality(spark, sample).collect()
    }
    assert rows_by_id.keys() == {row["doc_id"] for row in stored(sample, "documents")}
    for row in rows_by_id.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in stored(sample, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_trains_on_and_scores_edge_case_rows(spark):
    rows = [
        (n, generate_text(60, n) if n % 2 else repeat_words(generate_text(9, n)))
        for n in range(60)
    ]
    rows += [(None, "no id"), rows[1], *enumerate(EDGE_CASE_TEXTS, 100)]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (None, 1),
        (100, 0),
        (101, None),
        (102, 7),
    ]
    documents_df = make_documents_df(spark, rows)
    model = fit_quality_model(
        documents_df,
        with_conflicting_columns(create_dataframe(spark, labels, LABELS_SCHEMA)),
    )
    texts = [
        generate_text(200_000, 99),
        repeat_words("wholly unseen words"),
        *EDGE_CASE_TEXTS,
    ]
    long_score, repetitive_score, *edge_scores = scores(spark, model, texts)
    assert repetitive_score < 0.5 < long_score
    assert (
        all(0 <= score <= 1 for score in edge_scores)
        and edge_scores[0] == edge_scores[1] == edge_scores[2]
    )


def test_all_texts_pass_without_training_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, model, ["some text", None]) == [0.5, 0.5]


@pytest.mark.parametrize("cost, weight", [(100, 1.0), (0.1, 0.2)])
def test_dual_coordinate_descent_finds_soft_margin_optimum(cost, weight):
    rows = [(np.array([0]), np.array([x])) for x in (1.0, 9.0, -1.0, -9.0)]
    weights, bias = dual_coordinate_descent(rows, np.array([1.0, 1, -1, -1]), 1, cost)
    assert (weights[0], bias) == pytest.approx((weight, 0), abs=0.05)
