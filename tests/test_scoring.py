"""Tests for model persistence and scoring."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.errors import InputError
from starsift.operators.scoring import JoinedModel, SentimentModel
from starsift.operators.tfidf import Vocabulary
from starsift.plans import predictions
from starsift.sources.models import load_model, save_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.tables import read_table
from tests.builders import SAVED_MODEL, make_submission, write_model, write_tables
from tests.compare import assert_same_rows


def test_scoring_deduplicates_submissions_and_quarantines_blanks(spark, tmp_path):
    texts = ["POOR!", "never heard words", " \N{NO-BREAK SPACE}\n", None]
    rows = [
        make_submission(submission_id, text) for submission_id, text in enumerate(texts)
    ]
    data_dir = write_tables(write_model(tmp_path / "data"), incoming_reviews=rows * 2)

    negative_row, out_of_vocab_row = sorted(
        predictions.score_new_reviews(spark, data_dir, tmp_path / "out").collect()
    )
    assert negative_row == (
        0,
        "Negative",
        pytest.approx(1 / (1 + math.exp(-0.9 - 3.8) + math.exp(-2.9 - 3.8))),
    )
    assert out_of_vocab_row == (1, "Neutral", pytest.approx(1 / (2 + math.exp(-0.3))))
    quarantined = pq.read_table(tmp_path / "out/quarantine/blank_submissions")
    assert sorted(quarantined["submission_id"].to_pylist()) == [2, 3]


def test_model_without_intercepts_predicts_first_label_on_tie(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        saved_model=SAVED_MODEL[1:],
        stop_words=[],
        incoming_reviews=[make_submission(1, "hm")],
    )
    assert predictions.score_new_reviews(spark, data_dir).collect() == [
        (1, "Negative", pytest.approx(1 / 3))
    ]


def test_large_model_join_scoring_matches_broadcast_scoring(spark, awkward_dir):
    broadcast_model = load_model(spark, awkward_dir)
    joined_model = load_model(spark, awkward_dir, max_shared_terms=2)
    assert isinstance(broadcast_model, SentimentModel) and isinstance(
        joined_model, JoinedModel
    )
    submissions_df = read_table(spark, awkward_dir, "incoming_reviews")
    assert_same_rows(
        joined_model.score(submissions_df, "review_text"),
        broadcast_model.score(submissions_df, "review_text"),
    )


def test_saved_model_round_trips_and_overwrites_previous_model(
    spark, awkward_dir, tmp_path
):
    save_model(spark, load_model(spark, awkward_dir), tmp_path)
    vocabulary = Vocabulary(
        pa.array(["good", "not good"]), np.array([1.1, 2.2]), ["not", "the"]
    )
    model = SentimentModel(
        vocabulary,
        ("Mixed feelings", "Positive"),
        np.random.default_rng(1).normal(size=(2, 3)),
    )
    save_model(spark, model, tmp_path)

    loaded = load_model(spark, tmp_path)
    assert (loaded.labels, loaded.vocabulary.stop_words) == (
        model.labels,
        vocabulary.stop_words,
    )
    assert loaded.vocabulary.terms == vocabulary.terms
    assert np.array_equal(loaded.vocabulary.idf, vocabulary.idf) and np.array_equal(
        loaded.parameters, model.parameters
    )


@pytest.mark.parametrize("failing", ["saved_model.parquet", "stop_words.parquet"])
def test_failed_save_preserves_previous_model(
    spark, awkward_dir, tmp_path, monkeypatch, failing
):
    previous_model = load_model(spark, awkward_dir)
    original_write = OutputFolder.table
    save_model(spark, previous_model, tmp_path)

    def write_or_fail(folder, name, df):
        if name == failing:
            raise OSError("The disk is full.")
        return original_write(folder, name, df)

    monkeypatch.setattr(OutputFolder, "table", write_or_fail)
    new_model = SentimentModel(
        Vocabulary(pa.array(["new"]), np.ones(1), ["other"]),
        previous_model.labels,
        np.ones((3, 2)),
    )
    with pytest.raises(OSError):
        save_model(spark, new_model, tmp_path)
    loaded_vocabulary = load_model(spark, tmp_path).vocabulary
    assert (loaded_vocabulary.terms, loaded_vocabulary.stop_words) == (
        previous_model.vocabulary.terms,
        previous_model.vocabulary.stop_words,
    )


@pytest.mark.parametrize(
    "pieces", [{}, {"saved_model": SAVED_MODEL}, {"stop_words": []}]
)
def test_load_model_raises_on_missing_artifacts(spark, tmp_path, pieces):
    with pytest.raises(InputError, match="missing or incomplete"):
        load_model(spark, write_tables(tmp_path, **pieces))
