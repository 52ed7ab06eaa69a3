"""Tests for the training jobs: exact split sizes, holdout metrics, and output files consistent with both."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsift.errors import TrainingError
from starsift.operators.splitting import training_quotas
from starsift.plans import (
    export_runs,
    export_runs_sql,
    exports_sql,
    modelling,
    text_sql,
)
from starsift.schema import LABELLED_REVIEW_SCHEMA, LABELS
from starsift.sources.models import load_model
from starsift.sources.store import read_store
from tests import plain
from tests.builders import (
    NOON,
    STOP_WORDS,
    to_export_rows,
    to_csv_text,
    generate_labelled_reviews,
    make_raw_row,
    read_csv,
    make_submission,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows, run_sql


def macro_recall(rows) -> float:
    confusion = Counter((row["sentiment"], row["predicted_sentiment"]) for row in rows)
    return sum(
        confusion[label, label]
        / sum(confusion[label, predicted] for predicted in LABELS)
        for label in LABELS
    ) / len(LABELS)


def write_small_tables(data_dir, **tables) -> str:
    return write_tables(
        data_dir, stop_words=[{"word": word} for word in STOP_WORDS], **tables
    )


@pytest.fixture(scope="module")
def model_run(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("model_run")
    (metrics,) = export_runs.export_to_model_run(
        spark, sample_dir, output_dir
    ).collect()
    return metrics, output_dir


def test_model_run_holds_out_20_percent_per_label(model_run, sample_dir):
    metrics, output_dir = model_run
    label_counts = Counter(
        run_sql(exports_sql.CLEAN_REVIEWS, sample_dir)["sentiment"].to_pylist()
    )
    assert (metrics.train_rows + metrics.test_rows, metrics.test_rows) == (
        label_counts.total(),
        math.ceil(label_counts.total() / 5),
    )
    holdout_counts = Counter(
        row["sentiment"] for row in read_csv(output_dir / "test_predictions")
    )
    assert holdout_counts == label_counts - Counter(training_quotas(label_counts))
    assert (
        Counter(row["sentiment"] for row in read_csv(output_dir / "predictions"))
        == label_counts
    )


def test_model_run_metrics_match_written_predictions(model_run):
    metrics, output_dir = model_run
    holdout_rows = read_csv(output_dir / "test_predictions")
    metrics_json = json.loads((output_dir / "metrics.json").read_text())
    assert 0.6 < metrics.recall_macro == pytest.approx(macro_recall(holdout_rows))
    assert metrics.asDict().items() <= metrics_json.items()
    confusion = Counter(
        (row["sentiment"], row["predicted_sentiment"]) for row in holdout_rows
    )
    assert metrics_json["confusion_matrix"] == [
        [confusion[actual, predicted] for predicted in LABELS] for actual in LABELS
    ]
    assert list(metrics_json["classification_report"]) == [
        *LABELS,
        "macro avg",
        "weighted avg",
    ]


def test_model_run_writes_model_and_all_reports(spark, model_run):
    metrics, output_dir = model_run
    assert (
        len(load_model(spark, output_dir / "model").vocabulary)
        == metrics.vectorizer_features
    )
    assert Counter(
        row["sentiment"] for row in read_csv(output_dir / "top_terms")
    ) == dict.fromkeys(LABELS, 20)
    assert (
        "model_text"
        in read_csv(output_dir / "test_predictions")[0].keys()
        - read_csv(output_dir / "predictions")[0].keys()
    )
    assert all(
        read_csv(output_dir / name)
        for name in ("category_summary", "brand_summary", "monthly_sentiment")
    )
    assert [bool(read_csv(chart)) for chart in (output_dir / "charts").iterdir()] == [
        True
    ] * 6
    counts = json.loads((output_dir / "sentiment_distribution.json").read_text())
    assert sum(counts.values()) == metrics.train_rows + metrics.test_rows


def test_holdout_confusion_matrix_matches_model_run(spark, sample_dir, model_run):
    metrics_json = json.loads((model_run[1] / "metrics.json").read_text())
    rows = export_runs.holdout_confusion(spark, sample_dir).collect()
    assert [row.sentiment for row in rows] == list(LABELS)
    for row, expected in zip(rows, metrics_json["confusion_matrix"]):
        assert row.support == sum(expected)
        # Floating-point summation order can shift the fit slightly and flip predictions near a decision boundary.
        assert [
            row.predicted_negative,
            row.predicted_neutral,
            row.predicted_positive,
        ] == pytest.approx(expected, abs=2)


def test_store_run_upserts_reviews_and_is_safe_to_rerun(spark, sample_dir, tmp_path):
    store_df = export_runs.export_to_store_run(spark, sample_dir, tmp_path)
    upserted_sql = f"""
        SELECT * REPLACE (rating::DECIMAL(2, 1) AS rating),
               if(review_id IN (SELECT review_id FROM review_predictions), 'updated', 'inserted') AS load_action
        FROM ({exports_sql.CLEAN_REVIEWS})
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY brand DESC, category DESC) = 1"""
    unchanged_sql = f"SELECT * EXCLUDE (created_at) FROM review_predictions ANTI JOIN ({upserted_sql}) USING (review_id)"
    upserted_df = store_df.filter("load_action != 'kept'")
    assert_same_rows(
        upserted_df.select(*LABELLED_REVIEW_SCHEMA, "load_action"),
        run_sql(upserted_sql, sample_dir),
    )
    assert_same_rows(
        store_df.filter("load_action = 'kept'").drop("load_action"),
        run_sql(unchanged_sql, sample_dir),
    )
    assert macro_recall(upserted_df.collect()) > 0.6

    def read_creation_times() -> dict:
        return dict(
            collect_rows(
                read_store(spark, tmp_path / "store").select("review_id", "created_at")
            )
        )

    creation_times = read_creation_times()
    assert (
        set(
            collect_rows(
                run_sql(
                    "SELECT review_id, created_at FROM review_predictions", sample_dir
                )
            )
        )
        < creation_times.items()
    )
    assert None not in creation_times.values()
    assert (
        export_runs.export_to_store_run(spark, sample_dir, tmp_path)
        .filter("load_action = 'inserted'")
        .isEmpty()
    )
    assert read_creation_times() == creation_times


def test_single_invalid_review_rolls_back_entire_load(spark, tmp_path):
    export_rows = [
        *to_export_rows(generate_labelled_reviews(60)),
        make_raw_row(name="n" * 501),
    ]
    data_dir = write_small_tables(
        tmp_path / "data",
        review_export=export_rows,
        review_predictions=generate_labelled_reviews(3),
    )
    store_df = export_runs.export_to_store_run(spark, data_dir, tmp_path / "out")
    assert [row.load_action for row in store_df.collect()] == ["kept"] * 3
    report = json.loads((tmp_path / "out/store_load.json").read_text())
    assert (report["status"], report["bad_rows"], report["processed_rows"]) == (
        "rolled_back",
        1,
        0,
    )
    assert pq.read_table(tmp_path / "out/quarantine/refused_rows")[
        "broken_rules"
    ].to_pylist() == [["product_length"]]


def make_export_file_rows(*contents: str) -> list[dict]:
    return [
        {"file_id": file_id, "file_name": "f.csv", "content": content}
        for file_id, content in enumerate(contents)
    ]


def test_insights_run_reports_on_committed_store(spark, sample_dir, tmp_path):
    findings_df = export_runs.files_to_insights_run(spark, sample_dir, tmp_path)
    assert_same_rows(
        findings_df, run_sql(export_runs_sql.FINDINGS_AFTER_LOADING_FILES, sample_dir)
    )
    assert (tmp_path / "report/business_insights.md").exists() and (
        tmp_path / "metrics.json"
    ).exists()


def test_insights_run_inserts_nothing_on_rerun_or_rejected_load(spark, tmp_path):
    content = to_csv_text(
        to_export_rows(
            [row for row in generate_labelled_reviews(60) if row["review_text"]]
        )
        + [make_raw_row(), make_raw_row(brand="B")]
    )
    data_dir = write_tables(
        tmp_path / "data",
        export_files=make_export_file_rows(content, content, ""),
        review_predictions=generate_labelled_reviews(3),
    )

    def run_and_get_counts() -> list[int]:
        counts = dict(
            export_runs.files_to_insights_run(spark, data_dir, tmp_path)
            .select("finding", "item_count")
            .collect()
        )
        return [counts[name] for name in ("processed", "inserted", "updated", "total")]

    row_count = (
        sum(bool(row["review_text"]) for row in generate_labelled_reviews(60)) + 2
    )
    assert run_and_get_counts() == [row_count, row_count - 1, 0, row_count + 2]
    assert run_and_get_counts() == [row_count, 0, row_count - 1, row_count + 2]
    write_tables(
        data_dir,
        export_files=[
            make_export_file_rows(to_csv_text([make_raw_row(name="n" * 501)]))[0]
            | {"file_id": 9}
        ],
    )
    assert run_and_get_counts() == [0, 0, 0, row_count + 2]


def test_model_run_raises_when_label_has_one_review(spark, tmp_path):
    reviews = [
        row for row in generate_labelled_reviews(60) if row["sentiment"] != "Neutral"
    ]
    data_dir = write_small_tables(
        tmp_path,
        review_export=[*to_export_rows(reviews), make_raw_row(reviews_rating="3")],
    )
    with pytest.raises(TrainingError, match="1 usable Neutral"):
        export_runs.export_to_model_run(spark, data_dir)


def test_fitted_coefficients_minimise_objective(spark, tmp_path):
    rows = generate_labelled_reviews(300)
    data_dir = write_small_tables(tmp_path, review_predictions=rows)
    coefficients = {
        (row.sentiment, row.term): row.coefficient
        for row in modelling.fit_classifier(spark, data_dir).collect()
    }

    vocabulary, feature_matrix = plain.features(
        [row["review_text"] for row in rows], STOP_WORDS
    )
    reference_model = plain.SoftmaxRegression(
        feature_matrix, [row["sentiment"] for row in rows]
    )
    parameters = [
        [coefficients.pop((label, term)) for term in [*vocabulary, "(intercept)"]]
        for label in LABELS
    ]
    assert not coefficients
    assert (
        reference_model.objective(np.array(parameters))
        <= 1.001 * reference_model.minimum()
    )


def test_top_terms_are_ranked_and_overrepresented_in_their_label(
    spark, sample_dir, tmp_path
):
    rows = modelling.model_top_terms(spark, sample_dir, tmp_path).collect()
    overrepresented_sql = f"""
        SELECT sentiment || ': ' || term FROM (
            SELECT sentiment, term, count(*) AS own, sum(count(*)) OVER (PARTITION BY term) AS anywhere, size, total
            FROM (SELECT *, count(*) OVER (PARTITION BY sentiment) AS size, count(*) OVER () AS total
                  FROM review_predictions)
            JOIN ({text_sql.REVIEW_TERMS}) USING (review_id) GROUP BY sentiment, term, size, total)
        WHERE own / size > (anywhere - own) / (total - size)"""
    overrepresented_terms = set(run_sql(overrepresented_sql, sample_dir)[0].to_pylist())
    for label in LABELS:
        label_rows = [row for row in rows if row.sentiment == label]
        assert [
            row.term_rank
            for row in sorted(label_rows, key=lambda row: -row.coefficient)
        ] == list(range(1, 21))
        assert sum(row.term_label in overrepresented_terms for row in label_rows) >= 15
    ranked_rows = sorted(rows, key=lambda row: -row.coefficient)
    assert [row.in_chart for row in ranked_rows] == [True] * 30 + [False] * 30
    assert [row["term_label"] for row in read_csv(tmp_path / "top_terms")] == [
        row.term_label for row in rows
    ]


def test_holdout_texts_and_stored_predictions_do_not_leak_into_training(
    spark, tmp_path
):
    def train_and_score(run_name: str, reviews: list[dict]) -> list:
        data_dir = write_small_tables(tmp_path / run_name, review_predictions=reviews)
        return modelling.train_and_score_reviews(
            spark, data_dir, tmp_path / "out"
        ).collect()

    first_run = train_and_score("first", generate_labelled_reviews(600))
    holdout_ids = {row.review_id for row in first_run if row.split_name == "test"}
    assert (
        len(first_run) == 600
        and macro_recall(row for row in first_run if row.review_id in holdout_ids) > 0.6
    )
    assert {
        row["review_id"] for row in read_csv(tmp_path / "out/test_predictions")
    } == holdout_ids

    overrides = {"review_text": "poor broken okay great", "predicted_sentiment": None}
    second_run = train_and_score(
        "second",
        [
            row | overrides if row["review_id"] in holdout_ids else row
            for row in generate_labelled_reviews(600)
        ],
    )
    assert {row for row in second_run if row.split_name == "train"} == {
        row for row in first_run if row.split_name == "train"
    }


def test_reloaded_model_predictions_match_trained_model(spark, tmp_path):
    texts = [
        "Great, I love it",
        "Broken and awful",
        "okay, average",
        "unheard of",
        " ",
        None,
    ]
    submissions = [
        make_submission(submission_id, text) for submission_id, text in enumerate(texts)
    ] * 2
    data_dir = write_small_tables(
        tmp_path,
        review_predictions=generate_labelled_reviews(300),
        incoming_reviews=submissions,
    )
    rows = sorted(modelling.train_save_reload_score(spark, data_dir).collect())
    assert [row.submission_id for row in rows] == [0, 1, 2, 3]
    assert [row.predicted_sentiment for row in rows[:3]] == [
        "Positive",
        "Negative",
        "Neutral",
    ]
    assert all(
        row.trained_sentiment == row.predicted_sentiment in LABELS for row in rows
    )


def test_time_holdout_evaluates_latest_six_months_and_trains_on_earlier_months(
    spark, sample_dir
):
    dates = (
        pq.read_table(Path(sample_dir) / "review_predictions.parquet")["review_date"]
        .drop_null()
        .to_pylist()
    )
    monthly_counts = sorted(Counter(f"{day:%Y-%m}" for day in dates).items())
    rows = modelling.time_holdout_evaluation(spark, sample_dir).collect()
    assert [(row.review_month, row.test_rows) for row in rows] == monthly_counts[-6:]
    assert {row.train_rows for row in rows} == {
        sum(count for _, count in monthly_counts[:-6])
    }
    assert sum(row.recall_macro for row in rows) / 6 > 0.55


@pytest.mark.parametrize("review_date", [NOON.date(), None])
def test_time_holdout_is_empty_without_earlier_reviews(spark, tmp_path, review_date):
    data_dir = write_small_tables(
        tmp_path,
        review_predictions=[
            row | {"review_date": review_date} for row in generate_labelled_reviews(50)
        ],
    )
    assert modelling.time_holdout_evaluation(spark, data_dir).collect() == []


def test_regularisation_shrinks_coefficients_and_search_selects_best_f1(
    spark, sample_dir
):
    rows = modelling.regularisation_search(spark, sample_dir).collect()
    assert [row.penalty_factor for row in rows] == [0.1, 1, 10]
    assert (
        rows[0].coefficient_norm > rows[1].coefficient_norm > rows[2].coefficient_norm
    )
    assert {row.test_rows for row in rows} == {
        math.ceil((rows[0].train_rows + rows[0].test_rows) / 5)
    }
    (best,) = [row for row in rows if row.is_best]
    assert (
        best.f1_macro == max(row.f1_macro for row in rows) and best.recall_macro > 0.6
    )
