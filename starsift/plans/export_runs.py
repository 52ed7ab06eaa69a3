"""End-to-end pipeline: turn a raw export into a model, scored reviews, metrics and reports, and load the store."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from starsift.errors import TrainingError
from starsift.functions.rows import explode_rows
from starsift.functions.text import TITLE_AND_TEXT
from starsift.operators import (
    cleaning,
    evaluation,
    rollups,
    scoring,
    splitting,
    store_rules,
    training,
    upserts,
)
from starsift.operators.splitting import DEFAULT_SEED
from starsift.plans import exports
from starsift.plans.loads import open_working_store
from starsift.plans.modelling import build_prediction_exports, score_split
from starsift.plans.reports import analyse_store
from starsift.schema import (
    LABELLED_REVIEW_SCHEMA,
    LABELS,
    MIN_REVIEWS,
    SCORED_REVIEW_SCHEMA,
)
from starsift.sources import tables
from starsift.sources.models import save_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.store import ReviewStore
from starsift.workspace import run_in_parallel, materialize

MIN_ROWS_PER_LABEL = 2
COUNTED_ACTIONS = ("inserted", "updated")

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportRunResult:
    """Result of a run: one row of test-set metrics and, if a store was given, the load report and upsert counts."""

    metrics: DataFrame
    store_report: dict | None
    load_actions: dict[str, int] | None


def _clean_split_train(
    export: DataFrame,
    columns: Iterable[str],
    stop_words: list[str],
    output: OutputFolder,
    seed: int,
) -> tuple[DataFrame, splitting.Split, scoring.SentimentModel]:
    reviews = output.table(
        "cleaned_reviews", cleaning.clean(export, [*columns, "row_key"])
    )
    split = splitting.stratified_split(reviews, "row_key", seed)
    for label in LABELS:
        count = split.train_sizes.get(label, 0) + split.test_sizes.get(label, 0)
        if count < MIN_ROWS_PER_LABEL:
            raise TrainingError(
                f"The export has {count} usable {label} reviews; each label needs {MIN_ROWS_PER_LABEL}."
            )
    return (
        reviews,
        split,
        training.train(
            reviews.filter(split.is_training), stop_words, label_sizes=split.train_sizes
        ),
    )


def _write_reports(
    scored: DataFrame, weights: DataFrame, stop_words: list[str], output: OutputFolder
) -> None:
    """Write predictions, top terms, summaries and chart data."""

    def write_predictions() -> None:
        output.csv_set(build_prediction_exports(scored, stop_words))

    def write_model_reports() -> None:
        terms = scoring.top_terms(weights)
        chart_terms = (
            terms.filter("in_chart")
            .select("term_label", "coefficient")
            .orderBy(desc("coefficient"))
        )
        matrix = evaluation.confusion_matrix(
            evaluation.compute_confusion_counts(scored)
        )
        output.csv_set(
            {
                "top_terms": terms,
                "charts/top_terms": chart_terms,
                "charts/confusion_matrix": matrix,
            }
        )

    def write_review_reports() -> None:
        counts = exports.summary_counts(scored)
        charts = {
            "charts/sentiment_distribution": rollups.label_overview(counts),
            "charts/rating_by_sentiment": rollups.rating_crosstab(counts),
            "charts/sentiment_by_category": rollups.top_groups_by_count(
                counts, "category", exports.LARGEST_CATEGORIES
            ),
            "charts/sentiment_over_time": rollups.monthly_label_counts(counts),
        }
        run_in_parallel(
            output.spark,
            lambda: output.csv_set(charts),
            lambda: exports.write_summaries(counts, output),
        )

    run_in_parallel(
        output.spark, write_predictions, write_review_reports, write_model_reports
    )


def _upsert_scored_reviews(
    scored: DataFrame,
    store: ReviewStore,
    output: OutputFolder,
    rows: int,
    bad_rows: int,
) -> tuple[dict, dict[str, int]]:
    """Upsert all scored reviews, or none if any is invalid. Returns a load report and ``COUNTED_ACTIONS`` counts."""
    output.table(
        "quarantine/refused_rows",
        store_rules.refused(scored if bad_rows else scored.limit(0)),
    )
    if bad_rows:
        _logger.error(
            "Nothing was stored: %d rows break the store's rules, see %s",
            bad_rows,
            output.path("quarantine"),
        )
        store.ensure_written()
        action_counts = dict.fromkeys(COUNTED_ACTIONS, 0)
    else:
        action = upserts.load_action(since=store.version.number)
        action_counts = upserts.upsert_reviews(
            store, scored, **{name: action == name for name in COUNTED_ACTIONS}
        )
    report = {
        "status": upserts.ROLLED_BACK if bad_rows else upserts.COMMITTED,
        "input_rows": rows,
        "bad_rows": bad_rows,
        "processed_rows": 0 if bad_rows else rows,
    }
    output.json("store_load.json", report)
    return report, action_counts


def run_export(
    spark: SparkSession,
    export: DataFrame | str,
    stop_words: list[str],
    output_dir: str | None = None,
    store: ReviewStore | None = None,
    reports: bool = True,
    seed: int = DEFAULT_SEED,
) -> ExportRunResult:
    """Clean an export, train on 80% of it, score every review and evaluate the model on the held-out 20%.

    ``export`` is a raw DataFrame, or the path of a Parquet table, a CSV file or a directory of CSV files. The model,
    metrics and scored reviews are always saved; CSV reports are written unless ``reports`` is False. If ``store`` is
    given, the scored reviews are upserted into it.
    """
    output = OutputFolder(spark, output_dir)
    raw = (
        export
        if isinstance(export, DataFrame)
        else exports.read_export(spark, export, output)
    )
    reviews, split, model = _clean_split_train(
        raw, LABELLED_REVIEW_SCHEMA, stop_words, output, seed
    )
    validation = (
        {
            "rows": F.count("*"),
            "bad_rows": F.count(when(store_rules.violates_any_rule(), 1)),
        }
        if store
        else {}
    )
    (scored, row_counts), saved_model = run_in_parallel(
        spark,
        lambda: score_split(reviews, split, model, output, **validation),
        lambda: save_model(spark, model, output.path("model")),
    )

    def evaluate_model() -> DataFrame:
        sizes = {
            "train_rows": sum(split.train_sizes.values()),
            "test_rows": sum(split.test_sizes.values()),
            "vectorizer_features": len(model.vocabulary),
        }
        counts = materialize(
            evaluation.compute_confusion_counts(
                scored.filter(col("split_name") == splitting.TEST)
            )
        )
        output.json("metrics.json", sizes | evaluation.build_metrics_dict(counts))
        size_columns = [
            lit(size).cast("bigint").alias(name) for name, size in sizes.items()
        ]
        return evaluation.with_metrics(counts).select(
            *size_columns, *evaluation.OVERALL_METRICS
        )

    def store_reviews() -> tuple[dict | None, dict | None]:
        return (
            _upsert_scored_reviews(scored, store, output, **row_counts)
            if store
            else (None, None)
        )

    def write_reports() -> None:
        if reports:
            _write_reports(
                scored,
                scoring.unpivot_coefficients(saved_model, model.labels),
                stop_words,
                output,
            )

    metrics, (store_report, load_actions), _ = run_in_parallel(
        spark, evaluate_model, store_reviews, write_reports
    )
    return ExportRunResult(metrics, store_report, load_actions)


def export_to_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Turn the raw export into a saved model, scored reviews and reports, and return the test-set metrics."""
    export = tables.table_path(data_dir, tables.CURRENT_EXPORT)
    return run_export(
        spark, export, tables.stop_words(spark, data_dir), output_dir, seed=seed
    ).metrics


def export_to_store_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the raw export and atomically upsert its scored reviews into a copy of the store.

    Returns that store's rows, with a ``load_action`` column showing whether each was inserted, updated or kept.
    """
    output = OutputFolder(spark, output_dir)
    store = open_working_store(data_dir, output)
    export = tables.table_path(data_dir, tables.CURRENT_EXPORT)
    action = upserts.load_action(since=store.version.number).alias("load_action")
    run_export(
        spark,
        export,
        tables.stop_words(spark, data_dir),
        output.root,
        store,
        reports=False,
        seed=seed,
    )
    return store.read().select(*SCORED_REVIEW_SCHEMA, action)


def run_to_insights(
    export: DataFrame | str,
    store: ReviewStore,
    stop_words: list[str] | None = None,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Load a store with ``run_export``, then build the business report from its committed state.

    Returns the report's findings plus three load counts: rows 'processed', and ids 'inserted' and 'updated'.
    """
    spark = store.spark
    output = OutputFolder(store.spark, output_dir)
    stop_words = tables.standard_stop_words() if stop_words is None else stop_words
    result = run_export(
        spark, export, stop_words, output.root, store, reports=False, seed=seed
    )
    counts = {"processed": result.store_report["processed_rows"]} | result.load_actions
    rows = [
        {"finding": lit(name), "item_count": lit(count).cast("bigint")}
        for name, count in counts.items()
    ]
    load_findings = spark.range(1, numPartitions=1).select(explode_rows(*rows))
    findings = analyse_store(
        spark, store.path, stop_words, output.path("report"), min_reviews
    )
    return findings.unionByName(load_findings, allowMissingColumns=True)


def files_to_insights_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Ingest the CSV exports, train a model, update a copy of the store and build its business report."""
    output = OutputFolder(spark, output_dir)
    store = open_working_store(data_dir, output)
    raw = exports.ingest_export_files(spark, data_dir, output.root)
    return run_to_insights(
        raw, store, tables.stop_words(spark, data_dir), output.root, seed
    )


def holdout_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a model on the export and return its test-set confusion matrix with per-label metrics."""
    export = tables.read_current_export(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    columns = ("review_title", "review_text", "sentiment")
    reviews, split, model = _clean_split_train(
        export, columns, tables.stop_words(spark, data_dir), output, seed
    )
    test_predictions = model.score(reviews.filter(~split.is_training), TITLE_AND_TEXT)
    return evaluation.build_label_table(
        evaluation.compute_confusion_counts(test_predictions)
    )
