"""Sentiment prediction with a TF-IDF vocabulary and a linear classifier.

A model table has one row per term, with its ``idf`` and one weight column per label; the ``(intercept)`` row holds the
intercepts. Scoring adds the ``SCORE_SCHEMA`` columns to the reviews.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from starsift.functions.calendar import to_utc_date
from starsift.functions.rows import explode_rows, compute_once
from starsift.functions.term_batches import find_terms
from starsift.functions.text import TITLE_AND_TEXT, is_blank, lowercase_and_strip_urls
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import row_number, top_n_per_group
from starsift.operators.terms import terms_per_review
from starsift.operators.tfidf import Vocabulary
from starsift.schema import LABELS, NEGATIVE, POSITIVE, to_ddl
from starsift.workspace import materialize

INTERCEPT = "(intercept)"
SCORE_SCHEMA = {
    "predicted_sentiment": "string",
    "probability": "double",
    "term_occurrences": "bigint",
    "known_occurrences": "bigint",
}

TOP_TERMS_PER_LABEL = 20
CHARTED_TERMS = 30
CONFIDENCE_THRESHOLD = 0.9

_STRING_LIST_TYPE = pa.list_(pa.string())


def weight_columns(labels: Sequence[str]) -> list[str]:
    """Return the name of each label's weight column in the model table."""
    return [
        f"weight_{label.lower() if label in LABELS else index}"
        for index, label in enumerate(labels)
    ]


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A model small enough to broadcast. ``parameters`` has one row per label, with the intercept last."""

    vocabulary: Vocabulary
    labels: tuple[str, ...]
    parameters: np.ndarray

    @property
    def coefficient_norm(self) -> float:
        """The L2 norm of all coefficients, excluding intercepts."""
        return float(np.linalg.norm(self.parameters[:, :-1]))

    def score(self, reviews: DataFrame, text_expr: str) -> DataFrame:
        """Score each row without a shuffle. Ties resolve to the earlier label."""
        spark, labels = reviews.sparkSession, self.labels
        vocabulary_bc = self.vocabulary.share(spark)
        weights_bc = spark.sparkContext.broadcast(self.parameters)

        @arrow_udf(to_ddl(SCORE_SCHEMA))
        def predict(texts: pa.Array) -> pa.Array:
            terms, idf, stop_words = vocabulary_bc.value
            occurrences = find_terms(texts, stop_words)
            in_vocabulary = occurrences.within(terms)
            scores = in_vocabulary.scores(idf, weights_bc.value, len(texts))
            columns = [
                pa.array(labels).take(scores.argmax(axis=0)),
                1 / np.exp(scores - scores.max(axis=0)).sum(axis=0),
                np.bincount(occurrences.rows, minlength=len(texts)),
                np.bincount(in_vocabulary.rows, minlength=len(texts)),
            ]
            return pa.StructArray.from_arrays(columns, list(SCORE_SCHEMA))

        scored = reviews.withColumn(
            "scores", predict(lowercase_and_strip_urls(text_expr))
        )
        return scored.drop(*SCORE_SCHEMA).select("*", "scores.*").drop("scores")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per term, plus the intercept row."""
        columns = {
            "term": pa.concat_arrays(
                [self.vocabulary.terms.cast(pa.string()), pa.array([INTERCEPT])]
            ),
            "idf": np.append(self.vocabulary.idf, 1.0),
        }
        return spark.createDataFrame(
            pa.table(columns | dict(zip(weight_columns(self.labels), self.parameters)))
        )


@dataclass(frozen=True, eq=False)
class JoinedModel:
    """A model too large to broadcast, applied by joining its table to the review terms."""

    table: DataFrame
    labels: tuple[str, ...]
    stop_words: list[str]

    def score(self, reviews: DataFrame, text_expr: str) -> DataFrame:
        """Score each row like ``SentimentModel.score``, deduplicating texts so that each is scored once."""
        weight_cols = weight_columns(self.labels)
        intercepts = self.table.filter(col("term") == INTERCEPT).select(
            weight_cols
        ).first() or [0.0] * len(weight_cols)
        keyed = reviews.selectExpr(
            "*", f"sha2(coalesce({text_expr}, ''), 256) AS text_key"
        )
        distinct_texts = keyed.selectExpr(
            "text_key AS review_id", f"{text_expr} AS text"
        ).distinct()

        terms = materialize(terms_per_review(distinct_texts, "text", self.stop_words))
        tfidf = (1 + log("occurrences")) * col("idf")
        text_scores = (
            lookup_join(terms, self.table, "term", "left")
            .groupBy(col("review_id").alias("text_key"))
            .agg(
                F.sum("occurrences").alias("term_occurrences"),
                F.sum(when(col("idf").isNotNull(), col("occurrences"))).alias(
                    "known_occurrences"
                ),
                *[
                    try_divide(F.sum(tfidf * col(w)), sqrt(F.sum(tfidf * tfidf))).alias(
                        w
                    )
                    for w in weight_cols
                ],
            )
        )
        joined = lookup_join(
            keyed.drop(*SCORE_SCHEMA), materialize(text_scores), "text_key", "left"
        ).fillna(0, text_scores.columns[1:])

        scores = [
            col(weight_col) + intercept
            for weight_col, intercept in zip(weight_cols, intercepts)
        ]
        max_score = greatest(*scores)
        predictions = {
            "predicted_sentiment": coalesce(
                *[when(s == max_score, label) for s, label in zip(scores, self.labels)]
            ),
            "probability": 1 / sum(exp(score - max_score) for score in scores),
        }
        return joined.withColumns(predictions).select(
            *reviews.drop(*SCORE_SCHEMA).columns, *SCORE_SCHEMA
        )


Model = SentimentModel | JoinedModel


def predict_with_models(
    models: Sequence[SentimentModel], spark: SparkSession, text_expr: str
) -> Column:
    """Return an array of predicted labels, one per model, tokenising only once. The models must share a vocabulary."""
    vocabulary_bc = models[0].vocabulary.share(spark)
    labels = models[0].labels
    weights_bc = spark.sparkContext.broadcast(
        np.concatenate([model.parameters for model in models])
    )

    @arrow_udf("array<string>")
    def predict(texts: pa.Array) -> pa.Array:
        terms, idf, stop_words = vocabulary_bc.value
        scores = (
            find_terms(texts, stop_words)
            .within(terms)
            .scores(idf, weights_bc.value, len(texts))
        )
        label_ids = scores.reshape(-1, len(labels), len(texts)).argmax(axis=1)
        return pa.FixedSizeListArray.from_arrays(
            pa.array(labels).take(label_ids.T.ravel()), len(label_ids)
        ).cast(_STRING_LIST_TYPE)

    return predict(lowercase_and_strip_urls(text_expr))


def unpivot_coefficients(model_table: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Unpivot a model table to one row per ``sentiment`` and ``term``."""
    rows = [
        {"sentiment": lit(label), "coefficient": col(w)}
        for label, w in zip(labels, weight_columns(labels))
    ]
    return model_table.select("term", explode_rows(*rows)).select(
        "sentiment", "term", "coefficient"
    )


def top_terms(coefficients: DataFrame, limit: int = TOP_TERMS_PER_LABEL) -> DataFrame:
    """Return each label's highest-coefficient terms from the output of ``unpivot_coefficients``.

    ``in_chart`` flags the top ``CHARTED_TERMS`` of these across all labels.
    """
    terms = coefficients.filter(col("term") != INTERCEPT)
    ranked = top_n_per_group(
        terms, ["sentiment"], ["coefficient DESC", "term"], limit, "term_rank"
    )
    overall_rank = row_number([], ["coefficient DESC", "term_label"])
    return (
        ranked.select("sentiment", "term_rank", "term", "coefficient")
        .withColumn("term_label", concat_ws(": ", "sentiment", "term"))
        .withColumn("in_chart", overall_rank <= CHARTED_TERMS)
        .orderBy("sentiment", "term_rank")
    )


def blank_submissions(submissions: DataFrame) -> DataFrame:
    """Return the submissions whose ``review_text`` is blank."""
    return submissions.filter(is_blank("review_text"))


def score_submissions(submissions: DataFrame, model: Model, *columns: str) -> DataFrame:
    """Score non-blank submissions and return one row per ``submission_id`` with the given columns.

    Duplicate deliveries are dropped after scoring to avoid shuffling the texts.
    """
    scored = model.score(submissions.filter(~is_blank("review_text")), "review_text")
    return scored.select("submission_id", *columns).dropDuplicates(["submission_id"])


def daily_coverage(submissions: DataFrame, model: Model) -> DataFrame:
    """Compute the fraction of term occurrences that are in the model's vocabulary, per UTC day received."""
    scored = score_submissions(
        submissions, model, "received_at", "term_occurrences", "known_occurrences"
    )
    return scored.groupBy(to_utc_date("received_at").alias("received_day")).agg(
        count("*").alias("review_count"),
        F.sum("term_occurrences").alias("term_occurrences"),
        F.sum("known_occurrences").alias("known_occurrences"),
        try_divide(F.sum("known_occurrences"), F.sum("term_occurrences")).alias(
            "coverage"
        ),
        count_if(col("known_occurrences") == 0).alias("blind_reviews"),
    )


def find_rating_conflicts(
    reviews: DataFrame, model: Model, min_probability: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return reviews for which the model confidently predicts the opposite polarity to the star rating."""
    polar_labels = (NEGATIVE, POSITIVE)
    scored = model.score(
        reviews.filter(col("sentiment").isin(*polar_labels)), TITLE_AND_TEXT
    )
    prediction_cols = compute_once(
        model_sentiment="predicted_sentiment", probability="probability"
    )
    is_opposite = col("model_sentiment").isin(*polar_labels) & (
        col("model_sentiment") != col("sentiment")
    )
    predictions = scored.select(
        "review_id", "product", "rating", "sentiment", prediction_cols
    )
    return predictions.filter(is_opposite & (col("probability") >= min_probability))
