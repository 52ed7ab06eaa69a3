"""Evaluate predictions against the rating-based labels.

All metrics derive from a single aggregation, ``compute_confusion_counts``. Division by zero returns 0, and labels that
never occur are still included in the macro averages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from starsift.functions.calendar import format_year_month, month_start
from starsift.functions.measures import percentage, share
from starsift.functions.rows import explode_rows, explode_segments
from starsift.schema import LABELS, MIN_REVIEWS, NEGATIVE

OVERALL_METRICS = (
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "f1_weighted",
)
LABEL_METRICS = ("precision_score", "recall_score", "f1_score")
PREDICTED_COUNT_COLUMNS = tuple(f"predicted_{label.lower()}" for label in LABELS)


def _confusion_column_name(actual: str, predicted: str) -> str:
    return f"{actual}_as_{predicted}"


def _support_sql(label: str) -> str:
    return " + ".join(_confusion_column_name(label, predicted) for predicted in LABELS)


def _predicted_count_sql(label: str) -> str:
    return " + ".join(_confusion_column_name(actual, label) for actual in LABELS)


def compute_confusion_counts(
    predictions: DataFrame, *group_keys: Column | str
) -> DataFrame:
    """Return ``all_rows`` and a count for each (true, predicted) label pair, per group."""
    count_exprs = [
        expr(
            f"count_if(sentiment = '{actual}' AND predicted_sentiment = '{predicted}') AS {_confusion_column_name(actual, predicted)}"
        )
        for actual in LABELS
        for predicted in LABELS
    ]
    return predictions.groupBy(*group_keys).agg(
        expr("count(*) AS all_rows"), *count_exprs
    )


def _with_label_metrics(counts: DataFrame) -> DataFrame:
    """Add ``evaluated_rows`` and each label's ``LABEL_METRICS``, in columns such as ``Negative_f1_score``."""
    columns = {"evaluated_rows": expr(" + ".join(map(_support_sql, LABELS)))}
    for label in LABELS:
        true_pos = _confusion_column_name(label, label)
        columns[f"{label}_precision_score"] = share(
            true_pos, _predicted_count_sql(label)
        )
        columns[f"{label}_recall_score"] = share(true_pos, _support_sql(label))
        columns[f"{label}_f1_score"] = share(
            f"2 * {true_pos}", f"{_support_sql(label)} + {_predicted_count_sql(label)}"
        )
    return counts.withColumns(columns)


def _macro_average(score: str) -> Column:
    return share(" + ".join(f"{label}_{score}" for label in LABELS), str(len(LABELS)))


def _weighted_average(score: str) -> Column:
    return share(
        " + ".join(f"{label}_{score} * ({_support_sql(label)})" for label in LABELS),
        "evaluated_rows",
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``evaluated_rows``, ``skipped_rows`` and the five ``OVERALL_METRICS`` to confusion counts."""
    return _with_label_metrics(counts).withColumns(
        {
            "skipped_rows": expr("all_rows - evaluated_rows"),
            "accuracy": share(
                " + ".join(_confusion_column_name(label, label) for label in LABELS),
                "evaluated_rows",
            ),
            "precision_macro": _macro_average("precision_score"),
            "recall_macro": _macro_average("recall_score"),
            "f1_macro": _macro_average("f1_score"),
            "f1_weighted": _weighted_average("f1_score"),
        }
    )


def build_label_table(counts: DataFrame) -> DataFrame:
    """Return one row per true label with its support, prediction counts and ``LABEL_METRICS``."""
    rows = [
        {"sentiment": lit(label), "support": _support_sql(label)}
        | {
            name: _confusion_column_name(label, predicted)
            for name, predicted in zip(PREDICTED_COUNT_COLUMNS, LABELS)
        }
        | {metric: f"{label}_{metric}" for metric in LABEL_METRICS}
        for label in LABELS
    ]
    return _with_label_metrics(counts).select(explode_rows(*rows))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Return the confusion matrix, with one row per true label and one column per predicted label."""
    return build_label_table(counts).select("sentiment", *PREDICTED_COUNT_COLUMNS)


def _explode_report_rows() -> Column:
    rows = [
        {
            "report_row": lit(label),
            **{m: f"{label}_{m}" for m in LABEL_METRICS},
            "support": _support_sql(label),
        }
        for label in LABELS
    ]
    rows += [
        {
            "report_row": lit(name),
            **{m: average_fn(m) for m in LABEL_METRICS},
            "support": "evaluated_rows",
        }
        for name, average_fn in (
            ("macro avg", _macro_average),
            ("weighted avg", _weighted_average),
        )
    ]
    return explode_rows(*rows)


def build_classification_report(counts: DataFrame) -> DataFrame:
    """Return the ``LABEL_METRICS`` and support for each label, followed by their macro and weighted averages."""
    return _with_label_metrics(counts).select(_explode_report_rows())


def build_metrics_dict(counts: DataFrame) -> dict:
    """Build a JSON-serialisable dict of metrics, classification report and confusion matrix from one row of counts."""
    report = with_metrics(counts).select("*", _explode_report_rows()).collect()
    totals = report[0]
    return {
        **{
            name: totals[name]
            for name in ("evaluated_rows", "skipped_rows", *OVERALL_METRICS)
        },
        "classification_report": {
            row.report_row: {n: row[n] for n in (*LABEL_METRICS, "support")}
            for row in report
        },
        "labels": list(LABELS),
        "confusion_matrix": [
            [totals[_confusion_column_name(actual, predicted)] for predicted in LABELS]
            for actual in LABELS
        ],
    }


def evaluate_segments(
    predictions: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compute metrics and the true and predicted negative percentages per month, category, brand and product.

    Segments with fewer than ``min_reviews`` evaluated rows are excluded.
    """
    group_keys = ("product", "brand", "category", "review_date")
    counts = compute_confusion_counts(
        predictions.withColumn("review_date", month_start("review_date")), *group_keys
    )
    segments = explode_segments(
        month=format_year_month("review_date"),
        category="category",
        brand="brand",
        product="product",
    )
    segment_counts = (
        counts.select("*", segments)
        .groupBy("dimension", "segment")
        .agg(
            *[
                expr(f"sum({name}) AS {name}")
                for name in counts.columns
                if name not in group_keys
            ]
        )
    )
    negative_percentages = {
        "negative_percentage": percentage(_support_sql(NEGATIVE), "evaluated_rows"),
        "predicted_negative_percentage": percentage(
            _predicted_count_sql(NEGATIVE), "evaluated_rows"
        ),
    }
    return (
        with_metrics(segment_counts)
        .filter(f"evaluated_rows >= {min_reviews:d}")
        .withColumns(negative_percentages)
        .selectExpr(
            "dimension",
            "segment",
            "evaluated_rows",
            *OVERALL_METRICS,
            *negative_percentages,
        )
    )
