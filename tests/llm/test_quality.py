import random

import numpy as np
import pytest

from seamark.llm import queries
from seamark.llm.quality import drop_low_quality, score_quality, train_quality_model
from seamark.llm.weak_labels import estimate_accuracies, fit_logistic, sigmoid
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import to_dicts, to_sorted_tuples


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.7, 0.3])
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts, 0.7) == pytest.approx(
        accuracies, abs=0.015
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(200, 3))
    weights = np.array([2.0, -1.0, 0.5])
    assert fit_logistic(
        features, sigmoid(features @ weights), np.ones(200), 1e-6
    ) == pytest.approx(weights, abs=0.02)


def test_predictions_agree_with_unseen_manual_labels(ordinary):
    true_labels = {row["doc_id"]: row["quality"] for row in ordinary.rows("labels")}
    predictions = {
        row["doc_id"]: row["keep"]
        for row in to_dicts(ordinary.run(queries.quality_scores))
    }
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in true_labels
                    if true_labels[doc_id] == label
                ]
            )
            >= min_recall
        )


def test_model_trained_on_bounded_sample_classifies_new_documents(spark):
    def create_corpus_df(seed):
        rng = random.Random(seed)
        # The last three transforms produce synthetic low-quality text.
        transforms = [
            str,
            str,
            str,
            str.upper,
            lambda text: text.replace(" ", " $$ "),
            lambda text: text[:6] + " spam" * 80,
        ]
        return create_documents_df(
            spark,
            [
                (doc_id, transforms[doc_id % 6](generate_text(rng, 80)))
                for doc_id in range(600)
            ],
        )

    model = train_quality_model(
        create_corpus_df(0).repartition(5), training_documents=200
    )
    retained_ids = [
        doc_id
        for doc_id, _ in to_sorted_tuples(drop_low_quality(create_corpus_df(1), model))
    ]
    assert retained_ids == [doc_id for doc_id in range(600) if doc_id % 6 < 3]
    assert train_quality_model(
        create_corpus_df(0), training_documents=200
    ).weights == pytest.approx(model.weights)


def test_classifies_short_texts(spark):
    rng = random.Random(2)
    high_quality = [generate_text(rng, 80) for _ in range(200)]
    high_quality += [
        generate_text(rng, 1 + i % 9, 10**4).capitalize().rstrip(".,") + "."
        for i in range(90)
    ]
    # Synthetic low-quality text: symbols, encoded blobs, minified code and a single repeated word.
    low_quality = [generate_text(rng, 5).replace(" ", "*** $$$ ") for _ in range(10)]
    low_quality += [
        "".join(rng.choices("ABCDEFabcdef0123+/", k=2000)) for _ in range(10)
    ]
    low_quality += [
        f"var a{i}=function(b){{return b*{i}+c[b]}};a{i}(1);" * 2 for i in range(10)
    ]
    low_quality += [f"{word} " * 8 for word in ("spam", "buy", "click", "free", "win")]
    docs = create_documents_df(spark, enumerate(high_quality + low_quality))
    rows = to_dicts(score_quality(docs, train_quality_model(docs)))
    for column in ("weak_label", "quality"):
        assert sorted(row["text"] for row in rows if row[column] < 0.5) == sorted(
            low_quality
        )


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark):
    docs = with_clashing_columns(create_documents_df(spark, make_edge_case_documents()))
    rows = to_dicts(score_quality(docs, train_quality_model(docs)))
    assert_clashing_columns_preserved(rows)
    assert len(rows) == len(make_edge_case_documents())
    assert all(
        0 < row["quality"] <= 1 if (row["text"] or "").strip() else row["quality"] == 0
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert to_dicts(score_quality(docs, train_quality_model(docs))) == []
