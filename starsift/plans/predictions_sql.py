"""DuckDB reference queries for the jobs in ``predictions``, run against views named after the input tables."""

from starsift.plans.analytics_sql import SEGMENTED_REVIEWS
from starsift.plans.text_sql import DOCUMENT_TERMS, NOT_WHITE_SPACE, STORED_DOCUMENTS

_LABEL_SCORES = ", ".join(
    f"""coalesce((SELECT weight_{label} FROM saved_model WHERE term = '(intercept)'), 0)
        + coalesce(sum(raw * weight_{label}) / nullif(sqrt(sum(raw * raw)), 0), 0) AS {label}"""
    for label in ("negative", "neutral", "positive")
)

# Requires a relation named documents with review_id and body columns.
DOCUMENT_SCORES = f"""
SELECT review_id, term_occurrences, known_occurrences, greatest(negative, neutral, positive) AS best,
       CASE best WHEN negative THEN 'Negative' WHEN neutral THEN 'Neutral' ELSE 'Positive' END AS model_sentiment,
       1 / (exp(negative - best) + exp(neutral - best) + exp(positive - best)) AS probability
FROM (SELECT review_id, coalesce(sum(occurrences), 0) AS term_occurrences,
             coalesce(sum(occurrences) FILTER (idf IS NOT NULL), 0) AS known_occurrences, {_LABEL_SCORES}
      FROM (SELECT *, (1 + ln(occurrences)) * idf AS raw
            FROM documents LEFT JOIN ({DOCUMENT_TERMS}) USING (review_id) LEFT JOIN saved_model USING (term))
      GROUP BY review_id)
"""

SCORED_SUBMISSIONS = f"""
WITH documents AS (
    SELECT DISTINCT *, submission_id AS review_id, review_text AS body FROM incoming_reviews
    WHERE regexp_matches(review_text, '{NOT_WHITE_SPACE}'))
SELECT *, model_sentiment AS predicted_sentiment FROM documents JOIN ({DOCUMENT_SCORES}) USING (review_id)
"""

RESCORED_REVIEWS = f"""
WITH documents AS ({STORED_DOCUMENTS}) SELECT * FROM review_predictions JOIN ({DOCUMENT_SCORES}) USING (review_id)
"""

SCORE_NEW_REVIEWS = f"SELECT submission_id, predicted_sentiment, probability FROM ({SCORED_SUBMISSIONS})"

VOCABULARY_COVERAGE = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS review_count,
       sum(term_occurrences)::BIGINT AS term_occurrences, sum(known_occurrences)::BIGINT AS known_occurrences,
       sum(known_occurrences) / nullif(sum(term_occurrences), 0) AS coverage,
       count(*) FILTER (known_occurrences = 0) AS blind_reviews
FROM ({SCORED_SUBMISSIONS}) GROUP BY 1
"""

NEW_REVIEW_PRODUCT_SENTIMENT = f"""
SELECT product, new_count, new_negative_count, 100 * new_negative_count / new_count AS new_negative_percentage,
       coalesce(size, 0) AS stored_count,
       CASE WHEN size >= 30 THEN 100 * negatives / size END AS stored_negative_percentage
FROM (SELECT product, count(*) AS new_count, count(*) FILTER (predicted_sentiment = 'Negative') AS new_negative_count
      FROM ({SCORED_SUBMISSIONS}) WHERE product IS NOT NULL GROUP BY product)
LEFT JOIN (SELECT product, count(*) AS size, count(*) FILTER (sentiment = 'Negative') AS negatives
           FROM review_predictions GROUP BY product) USING (product)
"""

RATING_TEXT_CONFLICTS = f"""
SELECT review_id, product, rating, sentiment, model_sentiment, probability FROM ({RESCORED_REVIEWS})
WHERE probability >= 0.9 AND list_sort([sentiment, model_sentiment]) = ['Negative', 'Positive']
"""

_LABELS = "['Negative', 'Neutral', 'Positive']"

# One row per segment and label. The 'all' segment is present even when no rows can be evaluated.
_SCORES_PER_LABEL = f"""
SELECT dimension, segment, label, count(*) FILTER (sentiment = label) AS support,
       count(*) FILTER (predicted_sentiment = label) AS predicted,
       count(*) FILTER (sentiment = label AND predicted_sentiment = label) AS correct,
       correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f
FROM (SELECT *, unnest({_LABELS}) AS label
      FROM (SELECT dimension, segment, sentiment, predicted_sentiment FROM ({SEGMENTED_REVIEWS})
            WHERE list_contains({_LABELS}, sentiment) AND list_contains({_LABELS}, predicted_sentiment)
            UNION ALL SELECT 'all', NULL, NULL, NULL))
GROUP BY 1, 2, 3
"""

_SCORES_PER_SEGMENT = f"""
SELECT dimension, segment, sum(support)::BIGINT AS evaluated_rows,
       sum(correct) / greatest(evaluated_rows, 1) AS accuracy, avg(p) AS precision_macro, avg(r) AS recall_macro,
       avg(f) AS f1_macro, sum(f * support) / greatest(evaluated_rows, 1) AS f1_weighted,
       100 * sum(support) FILTER (label = 'Negative') / greatest(evaluated_rows, 1) AS negative_percentage,
       100 * sum(predicted) FILTER (label = 'Negative') / greatest(evaluated_rows, 1) AS predicted_negative_percentage
FROM ({_SCORES_PER_LABEL}) GROUP BY 1, 2
"""

PREDICTION_METRICS = f"""
SELECT evaluated_rows, (SELECT count(*) FROM review_predictions) - evaluated_rows AS skipped_rows,
       accuracy, precision_macro, recall_macro, f1_macro, f1_weighted
FROM ({_SCORES_PER_SEGMENT}) WHERE dimension = 'all'
"""

SEGMENT_MODEL_QUALITY = f"SELECT * FROM ({_SCORES_PER_SEGMENT}) WHERE dimension <> 'all' AND evaluated_rows >= 30"

CLASS_REPORT = f"""
WITH labels AS (
    SELECT *, support / greatest(sum(support) OVER (), 1) AS weight FROM ({_SCORES_PER_LABEL}) WHERE dimension = 'all')
SELECT label AS report_row, p AS precision_score, r AS recall_score, f AS f1_score, support FROM labels
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM labels
UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT FROM labels
"""

CONFUSION_ALL = f"""
SELECT sentiment, count(*) FILTER (predicted_sentiment = 'Negative') AS predicted_negative,
       count(*) FILTER (predicted_sentiment = 'Neutral') AS predicted_neutral,
       count(*) FILTER (predicted_sentiment = 'Positive') AS predicted_positive
FROM (SELECT unnest({_LABELS}) AS sentiment) LEFT JOIN review_predictions USING (sentiment) GROUP BY sentiment
"""

PREDICTIONS_CSV_EXPORT = """
SELECT nullif(COLUMNS(['review_id', 'product', 'brand', 'category']), ''), review_date, rating,
       nullif(COLUMNS(['review_title', 'review_text', 'sentiment', 'predicted_sentiment']), '')
FROM review_predictions
"""
