"""Tests that training converges to the same optimum as Newton's method and Spark ML."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from starsift.errors import TrainingError
from starsift.functions import lbfgs
from starsift.operators import training
from tests import plain
from tests.builders import (
    STOP_WORDS,
    make_dataframe,
    generate_labelled_reviews,
    make_stored_row,
)


def problem(rows, penalty=1.0) -> tuple[list[str], plain.SoftmaxRegression]:
    vocabulary, feature_matrix = plain.features(
        [row["review_text"] for row in rows], STOP_WORDS
    )
    return vocabulary, plain.SoftmaxRegression(
        feature_matrix, [row["sentiment"] for row in rows], penalty
    )


def test_training_converges_within_tolerance_for_each_penalty(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    rows = generate_labelled_reviews(1_000)
    models = training.train_per_penalty(
        make_dataframe(spark, "review_predictions", rows).repartition(3),
        STOP_WORDS,
        [0.1, 1.0, 10.0],
    )
    for penalty, model in models.items():
        vocabulary, reference = problem(rows, penalty)
        assert model.vocabulary.terms.to_pylist() == vocabulary
        assert reference.objective(model.parameters) <= reference.minimum() * (
            1 + training.TOLERANCE
        )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            [
                row
                for row in generate_labelled_reviews(200)
                if row["sentiment"] != "Neutral"
            ],
            id="two labels",
        ),
        pytest.param(
            [
                *generate_labelled_reviews(200),
                generate_labelled_reviews(2)[1] | {"sentiment": "Mixed"},
            ],
            id="a fourth label with one review",
        ),
        pytest.param(
            [
                row | {"review_text": "same words"}
                for row in generate_labelled_reviews(40)
            ],
            id="texts that tell nothing",
        ),
    ],
)
def test_training_converges_on_edge_case_datasets(spark, rows):
    model = training.train(
        make_dataframe(spark, "review_predictions", rows).repartition(4, "sentiment"),
        STOP_WORDS,
    )
    _, reference = problem(rows)
    assert model.labels == tuple(sorted({row["sentiment"] for row in rows}))
    assert reference.objective(model.parameters) <= reference.minimum() * (
        1 + training.TOLERANCE
    )


def test_tree_aggregation_matches_single_partition_model(spark, monkeypatch):
    reviews_df = make_dataframe(
        spark, "review_predictions", generate_labelled_reviews(100)
    )
    single_partition_model = training.train(reviews_df.coalesce(1), STOP_WORDS)
    monkeypatch.setattr(training, "PARTIAL_SUMS_PER_TASK", 2)
    tree_aggregated_model = training.train(reviews_df.repartition(8), STOP_WORDS)
    np.testing.assert_allclose(
        tree_aggregated_model.parameters, single_partition_model.parameters, atol=1e-8
    )


def test_lbfgs_converges_with_loose_bound_and_warns_at_max_iterations(
    monkeypatch, caplog
):
    curvatures = np.geomspace(1e-2, 1e2, 200)

    def quadratic_objective(point):
        return 1 + np.sum(curvatures * point**2) / 2, curvatures * point

    def compute_final_loss() -> float:
        return quadratic_objective(
            lbfgs.minimise(
                quadratic_objective,
                np.ones(200),
                np.ones(200),
                np.full(200, 1e-30),
                tolerance=1e-3,
            )
        )[0]

    assert compute_final_loss() <= 1.001 and not caplog.messages
    monkeypatch.setattr(lbfgs, "MAX_ITERATIONS", 3)
    assert compute_final_loss() > 1.001 and "still improving" in caplog.text


def test_coefficients_match_spark_ml_at_tight_tolerance(spark):
    rows = generate_labelled_reviews(200)
    _, reference = problem(rows)
    examples = [
        (float(one_hot_label.argmax()), float(weight), Vectors.dense(features[:-1]))
        for one_hot_label, weight, features in zip(
            reference.truth, reference.weights, reference.matrix
        )
    ]
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / len(rows),
        standardization=False,
        weightCol="weight",
        maxIter=1_000,
    )
    expected = estimator.fit(
        spark.createDataFrame(examples, ["label", "weight", "features"]).coalesce(1)
    )

    reviews_df = make_dataframe(spark, "review_predictions", rows).coalesce(1)
    model = training.train_per_penalty(reviews_df, STOP_WORDS, [1.0], tolerance=1e-9)[
        1.0
    ]
    np.testing.assert_allclose(
        model.parameters[:, :-1], expected.coefficientMatrix.toArray(), atol=2e-3
    )
    np.testing.assert_allclose(
        model.parameters[:, -1], expected.interceptVector.toArray(), atol=2e-3
    )


@pytest.mark.parametrize(
    ("labelled_texts", "message"),
    [
        ([], "two sentiments"),
        ([("Positive", "great"), ("Positive", "great")], "two sentiments"),
        ([("Positive", "great"), ("Negative", "poor")], "occurs in two reviews"),
    ],
)
def test_insufficient_data_raises_training_error(spark, labelled_texts, message):
    rows = [
        make_stored_row("id", sentiment=label, review_title=None, review_text=text)
        for label, text in labelled_texts
    ]
    with pytest.raises(TrainingError, match=message):
        training.train(make_dataframe(spark, "review_predictions", rows), STOP_WORDS)
