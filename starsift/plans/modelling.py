"""Jobs that train and evaluate the sentiment model on the review store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from starsift.errors import TrainingError
from starsift.functions.calendar import format_year_month, month_start
from starsift.functions.rows import explode_rows
from starsift.functions.text import TITLE_AND_TEXT, is_blank
from starsift.operators import evaluation, scoring, splitting, terms, training
from starsift.operators.splitting import DEFAULT_SEED
from starsift.schema import SCORED_REVIEW_SCHEMA
from starsift.sources.models import load_model, save_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.parquet import empty_dataframe
from starsift.sources.tables import read_table, stop_words, read_stored_reviews
from starsift.workspace import write_with_metrics

TEST_MONTHS = 6
PENALTY_FACTORS = (0.1, 1.0, 10.0)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign reviews to a deterministic 80/20 train/test split, stratified by sentiment."""
    reviews = read_stored_reviews(spark, data_dir)
    split = splitting.stratified_split(reviews, seed=seed)
    return reviews.select("review_id", "sentiment", split.name.alias("split_name"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights so that the majority positive class does not dominate training."""
    return training.class_weights(read_stored_reviews(spark, data_dir))


def fit_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all stored reviews, save the model, and return its coefficient for each sentiment and term."""
    model = training.train(
        read_stored_reviews(spark, data_dir), stop_words(spark, data_dir)
    )
    return scoring.unpivot_coefficients(
        save_model(spark, model, OutputFolder(spark, output_dir).path("model")),
        model.labels,
    )


def model_top_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model and write its highest-weighted terms for each sentiment."""
    output = OutputFolder(spark, output_dir)
    top_terms = scoring.top_terms(fit_classifier(spark, data_dir, output.root))
    output.csv("top_terms", top_terms)
    return top_terms


def score_split(
    reviews: DataFrame,
    split: splitting.Split,
    model: scoring.Model,
    output: OutputFolder,
    **totals: Column,
) -> tuple[DataFrame, dict]:
    """Score all reviews once and write them to ``scored_reviews`` with their train/test assignment.

    Returns the table and the ``totals`` aggregates computed over it.
    """
    scored = model.score(reviews, TITLE_AND_TEXT).select(
        *SCORED_REVIEW_SCHEMA, split.name.alias("split_name")
    )
    return write_with_metrics(partial(output.table, "scored_reviews"), scored, **totals)


def build_prediction_exports(
    scored: DataFrame, stop_word_list: list[str]
) -> dict[str, DataFrame]:
    """Build the CSV exports for ``score_split``: all predictions, and test predictions with the model's input text."""
    test_df = terms.with_model_text(
        scored.filter(col("split_name") == splitting.TEST), stop_word_list
    )
    return {
        "predictions": scored,
        "test_predictions": test_df.select(*SCORED_REVIEW_SCHEMA, "model_text"),
    }


def train_and_score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on 80% of the stored reviews, score all of them and write the predictions as CSV."""
    output = OutputFolder(spark, output_dir)
    reviews = read_stored_reviews(spark, data_dir)
    stop_word_list = stop_words(spark, data_dir)
    split = splitting.stratified_split(reviews, seed=seed)
    scored, _ = score_split(
        reviews,
        split,
        training.train(reviews.filter(split.is_training), stop_word_list),
        output,
    )
    output.csv_set(build_prediction_exports(scored, stop_word_list))
    return scored.select("review_id", "sentiment", "split_name", "predicted_sentiment")


def train_save_reload_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then score new reviews with the original and reloaded models for comparison."""
    output = OutputFolder(spark, output_dir)
    trained_model = training.train(
        read_stored_reviews(spark, data_dir), stop_words(spark, data_dir)
    )
    save_model(spark, trained_model, output.path("model"))
    reloaded_model = load_model(spark, output.path("model"))

    submissions = read_table(spark, data_dir, "incoming_reviews")
    output.table(
        "quarantine/blank_submissions",
        scoring.blank_submissions(submissions).distinct(),
    )
    scored = trained_model.score(
        submissions.filter(~is_blank("review_text")), "review_text"
    )
    scored = scored.withColumnRenamed("predicted_sentiment", "trained_sentiment")
    return scoring.score_submissions(
        scored, reloaded_model, "trained_sentiment", "predicted_sentiment"
    )


def time_holdout_evaluation(
    spark: SparkSession, data_dir: str, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Train on older reviews and evaluate on each of the latest months to measure performance over time.

    Returns an empty DataFrame if no model can be trained on the older reviews.
    """
    schema = {"review_month": "string", "train_rows": "bigint", "test_rows": "bigint"}
    schema |= dict.fromkeys(evaluation.OVERALL_METRICS, "double")
    reviews = read_stored_reviews(spark, data_dir).filter(
        col("review_date").isNotNull()
    )
    monthly_counts = reviews.groupBy(month_start("review_date").alias("month")).count()
    prior_row_count = F.sum("count").over(Window.orderBy("month")) - col("count")
    holdout_months = (
        monthly_counts.select("month", prior_row_count)
        .orderBy(desc("month"))
        .take(test_months)
    )
    if not holdout_months:
        return empty_dataframe(spark, schema)
    first_test_month, train_rows = holdout_months[-1]
    is_training = col("review_date") < first_test_month
    try:
        model = training.train(reviews.filter(is_training), stop_words(spark, data_dir))
    except TrainingError:
        return empty_dataframe(spark, schema)

    scored = model.score(reviews.filter(~is_training), TITLE_AND_TEXT)
    counts = evaluation.compute_confusion_counts(
        scored, format_year_month("review_date").alias("review_month")
    )
    split_sizes = {
        "train_rows": lit(train_rows).cast("bigint"),
        "test_rows": col("all_rows"),
    }
    return (
        evaluation.with_metrics(counts)
        .withColumns(split_sizes)
        .select(*schema)
        .orderBy("review_month")
    )


def regularisation_search(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[float] = PENALTY_FACTORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare regularisation strengths on one train/test split, and flag the one with the best macro F1."""
    reviews = read_stored_reviews(spark, data_dir)
    split = splitting.stratified_split(reviews, seed=seed)
    models = training.train_per_penalty(
        reviews.filter(split.is_training), stop_words(spark, data_dir), factors
    )

    labels = scoring.predict_with_models(list(models.values()), spark, TITLE_AND_TEXT)
    model_results = [
        {
            "penalty_factor": lit(float(factor)),
            "coefficient_norm": lit(model.coefficient_norm),
            "predicted_sentiment": f"labels[{index}]",
        }
        for index, (factor, model) in enumerate(models.items())
    ]
    predictions = (
        reviews.filter(~split.is_training)
        .withColumn("labels", labels)
        .select("sentiment", explode_rows(*model_results))
    )

    metrics = evaluation.with_metrics(
        evaluation.compute_confusion_counts(
            predictions, "penalty_factor", "coefficient_norm"
        )
    )
    return metrics.selectExpr(
        "penalty_factor",
        f"bigint({sum(split.train_sizes.values())}) AS train_rows",
        "all_rows AS test_rows",
        *evaluation.OVERALL_METRICS,
        "coefficient_norm",
        "row_number() OVER (ORDER BY f1_macro DESC, penalty_factor DESC) = 1 AS is_best",
    ).orderBy("penalty_factor")
