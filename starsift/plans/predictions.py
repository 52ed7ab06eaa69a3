"""Jobs that run batch inference with the saved model and evaluate the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import evaluation, products, scoring
from starsift.schema import (
    MIN_REVIEWS,
    SCORED_REVIEW_SCHEMA,
    STORED_REVIEW_SCHEMA,
    SUBMISSION_SCHEMA,
)
from starsift.sources.models import load_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.parquet import read_parquet
from starsift.sources.tables import read_table, read_stored_reviews, table_path
from starsift.workspace import run_in_parallel, materialize


def predict_submissions(
    spark: SparkSession, model_dir: str, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write a predicted label and probability for each submission at ``source``, quarantining blank submissions."""
    output = OutputFolder(spark, output_dir)
    model = load_model(spark, model_dir)
    submissions = read_parquet(
        spark,
        source,
        {name: SUBMISSION_SCHEMA[name] for name in ("submission_id", "review_text")},
    )
    scored = scoring.score_submissions(
        submissions, model, "predicted_sentiment", "probability"
    )
    predictions, _ = run_in_parallel(
        spark,
        lambda: output.table("predictions", scored),
        lambda: output.table(
            "quarantine/blank_submissions",
            scoring.blank_submissions(submissions).distinct(),
        ),
    )
    return predictions


def score_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the sentiment of new reviews with the saved model, without retraining."""
    return predict_submissions(
        spark, data_dir, table_path(data_dir, "incoming_reviews"), output_dir
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily vocabulary coverage of new reviews, to indicate when to retrain."""
    return scoring.daily_coverage(
        read_table(spark, data_dir, "incoming_reviews"), load_model(spark, data_dir)
    )


def new_review_product_sentiment(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compare the predicted sentiment of each product's new, unrated reviews with its historical rated reviews."""
    submissions = read_table(spark, data_dir, "incoming_reviews")
    scored = scoring.score_submissions(
        submissions, load_model(spark, data_dir), "product", "predicted_sentiment"
    )
    return products.compare_predicted_to_historical(
        scored, read_stored_reviews(spark, data_dir), min_reviews
    )


def rating_text_conflicts(
    spark: SparkSession,
    data_dir: str,
    min_probability: float = scoring.CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Find stored reviews where a high-confidence sentiment prediction contradicts the star rating."""
    return scoring.find_rating_conflicts(
        read_stored_reviews(spark, data_dir),
        load_model(spark, data_dir),
        min_probability,
    )


def prediction_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy and class-imbalance-aware metrics for the stored predictions, and write them as JSON."""
    counts = materialize(
        evaluation.compute_confusion_counts(read_stored_reviews(spark, data_dir))
    )
    OutputFolder(spark, output_dir).json(
        "metrics.json", evaluation.build_metrics_dict(counts)
    )
    return evaluation.with_metrics(counts).select(
        "evaluated_rows", "skipped_rows", *evaluation.OVERALL_METRICS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support for the stored predictions, with their averages."""
    return evaluation.build_classification_report(
        evaluation.compute_confusion_counts(read_stored_reviews(spark, data_dir))
    )


def confusion_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix over all stored reviews, including those used for training."""
    return evaluation.confusion_matrix(
        evaluation.compute_confusion_counts(read_stored_reviews(spark, data_dir))
    )


def segment_model_quality(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Evaluate the stored predictions by month, category, brand and product to find underperforming segments."""
    return evaluation.evaluate_segments(
        read_stored_reviews(spark, data_dir), min_reviews
    )


def predictions_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scored reviews as CSV, preserving free text, and return the rows read back from the files."""
    output = OutputFolder(spark, output_dir)
    schema = {name: STORED_REVIEW_SCHEMA[name] for name in SCORED_REVIEW_SCHEMA}
    output.csv("predictions", read_stored_reviews(spark, data_dir).select(*schema))
    return output.read_csv("predictions", schema)
