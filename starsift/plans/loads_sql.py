"""DuckDB SQL equivalents of the jobs in ``loads``, run against views named after the input tables."""

from starsift.plans.analytics_sql import COUNTS
from starsift.plans.exports_sql import CLEAN_REVIEWS, REVIEW_COLUMNS
from starsift.plans.predictions_sql import DOCUMENT_SCORES, RESCORED_REVIEWS
from starsift.plans.text_sql import TITLE_AND_TEXT

WITHIN_STORE_LIMITS = """length(product) <= 500 AND length(brand) <= 100 AND length(category) <= 200
    AND strlen(review_title) <= 65535 AND strlen(review_text) <= 65535"""

_RULE_VIOLATIONS = """MAP {
    'review_id_null': review_id IS NULL, 'product_null': product IS NULL, 'rating_null': rating IS NULL,
    'review_text_null': review_text IS NULL, 'sentiment_null': sentiment IS NULL,
    'review_id_length': length(review_id) > 64, 'product_length': length(product) > 500,
    'brand_length': length(brand) > 100, 'category_length': length(category) > 200,
    'review_title_length': strlen(review_title) > 65535, 'review_text_length': strlen(review_text) > 65535,
    'rating_range': isnan(rating) OR abs(rating) >= 9.95,
    'sentiment_domain': sentiment NOT IN ('Negative', 'Neutral', 'Positive'),
    'predicted_sentiment_domain': predicted_sentiment NOT IN ('Negative', 'Neutral', 'Positive')}"""

CHECKED_BATCH_ROWS = f"SELECT *, list_contains(map_values({_RULE_VIOLATIONS}), true) AS is_bad FROM prediction_batches"

# A placeholder row with a null batch_id ensures every rule is listed even with no batches. It is not counted.
STORE_RULE_CHECK = f"""
SELECT rule.key AS rule_name, count(batch_id) FILTER (rule.value) AS row_count,
       count(DISTINCT batch_id) FILTER (rule.value) AS batch_count
FROM (SELECT batch_id, unnest(map_entries(map_concat({_RULE_VIOLATIONS}, MAP {{'duplicate_key': is_repeat}}))) AS rule
      FROM (SELECT *, count(review_id) OVER (PARTITION BY batch_id, review_id ORDER BY row_seq) > 1 AS is_repeat
            FROM (FROM prediction_batches UNION ALL BY NAME SELECT NULL AS batch_id)))
GROUP BY 1
"""

# Requires a relation named audited.
_AUDIT = f"""
SELECT rule.key AS rule_name, count(is_stored) FILTER (rule.value) AS row_count
FROM (SELECT is_stored, unnest(map_entries(map_concat({_RULE_VIOLATIONS}, MAP {{'duplicate_key': is_repeat}}))) AS rule
      FROM (SELECT *, true AS is_stored,
                   review_id IS NOT NULL AND row_number() OVER (PARTITION BY review_id) > 1 AS is_repeat
            FROM audited UNION ALL BY NAME SELECT NULL AS is_stored))
GROUP BY 1
"""

STORE_AUDIT = f"WITH audited AS (FROM review_predictions) {_AUDIT}"

IMPORTED_STORE_AUDIT = f"WITH audited AS (FROM imported_store) {_AUDIT}"

_COMMITTED_ROWS = f"SELECT * FROM ({CHECKED_BATCH_ROWS}) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY batch_id)"

# Requires a relation named writes containing the batch rows to upsert.
STORE_AFTER_WRITES = f"""
SELECT * REPLACE (rating::VARCHAR::DECIMAL(2, 1) AS rating)
FROM (SELECT {REVIEW_COLUMNS}, predicted_sentiment,
             CASE WHEN is_stored THEN created_at
                  ELSE first(sent_at) OVER (PARTITION BY review_id ORDER BY batch_id, row_seq) END AS created_at
      FROM writes LEFT JOIN (SELECT review_id, created_at, true AS is_stored FROM review_predictions) USING (review_id)
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY batch_id DESC, row_seq DESC) = 1)
UNION ALL
SELECT * FROM review_predictions ANTI JOIN writes USING (review_id)
"""

UPSERT_PREDICTIONS = f"WITH writes AS ({_COMMITTED_ROWS}) {STORE_AFTER_WRITES}"

STORE_CHANGE_LOG = f"""
WITH loaded AS ({UPSERT_PREDICTIONS})
SELECT review_id, 'before' AS change_type, * EXCLUDE (review_id) FROM (FROM review_predictions EXCEPT FROM loaded)
UNION ALL
SELECT review_id, if(review_id IN (SELECT review_id FROM review_predictions), 'after', 'inserted'),
       * EXCLUDE (review_id)
FROM (FROM loaded EXCEPT FROM review_predictions)
"""

UPSERT_RESUME = f"""
SELECT * REPLACE (coalesce(times_written, 0) AS times_written)
FROM ({UPSERT_PREDICTIONS})
LEFT JOIN (SELECT review_id, count(DISTINCT batch_id) AS times_written, max(batch_id) AS last_batch_id
           FROM ({_COMMITTED_ROWS}) GROUP BY review_id) USING (review_id)
"""

UPSERT_BATCH_LOG = f"""
WITH writes AS (
    SELECT row_seq, batch_id = min(batch_id) OVER (PARTITION BY review_id)
                    AND review_id NOT IN (SELECT review_id FROM review_predictions) AS inserts
    FROM ({_COMMITTED_ROWS}))
SELECT batch_id, CASE WHEN bool_or(is_bad) THEN 'rolled_back' ELSE 'committed' END AS batch_status,
       count(*) AS input_rows, count(*) FILTER (is_bad) AS bad_rows, count(inserts) AS processed_rows,
       count(DISTINCT review_id) FILTER (inserts) AS inserted_keys,
       count(DISTINCT review_id) FILTER (NOT inserts) AS updated_keys
FROM ({CHECKED_BATCH_ROWS}) LEFT JOIN writes USING (row_seq) GROUP BY batch_id
"""

ROLLUP_MAINTENANCE = f"""
SELECT product, brand, category, {COUNTS},
       count(*) FILTER (predicted_sentiment = 'Negative') AS predicted_negative_count, avg(rating) AS average_rating
FROM ({UPSERT_PREDICTIONS}) GROUP BY product, brand, category
"""

_DEDUPLICATE_BY_ID = "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY brand DESC, category DESC) = 1"

INCREMENTAL_STORE_LOAD = f"""
WITH documents AS (
    SELECT * REPLACE (rating::DECIMAL(2, 1) AS rating), {TITLE_AND_TEXT} AS body
    FROM ({CLEAN_REVIEWS}) ANTI JOIN review_predictions USING (review_id) WHERE {WITHIN_STORE_LIMITS} {_DEDUPLICATE_BY_ID})
SELECT {REVIEW_COLUMNS}, model_sentiment AS predicted_sentiment
FROM documents JOIN ({DOCUMENT_SCORES}) USING (review_id)
"""

RESCORE_STORE = f"""
SELECT review_id, r.predicted_sentiment AS previous_sentiment, model_sentiment AS predicted_sentiment,
       r.predicted_sentiment IS DISTINCT FROM model_sentiment AS is_changed
FROM ({RESCORED_REVIEWS}) r
"""

_CONTENT = "row(product, brand, category, review_date, rating::DOUBLE, review_title, review_text, sentiment)"

STORE_RECONCILIATION = f"""
WITH cleaned AS ({CLEAN_REVIEWS}),
outcomes AS (
    SELECT coalesce(e.product, s.product) AS product,
           CASE WHEN s.product IS NULL THEN 'not_stored' WHEN e.product IS NULL THEN 'store_only'
                WHEN e.content IS NOT DISTINCT FROM s.content THEN 'equal' ELSE 'different' END AS outcome
    FROM (SELECT review_id, product, {_CONTENT} AS content FROM cleaned {_DEDUPLICATE_BY_ID}) e
    FULL JOIN (SELECT review_id, product, {_CONTENT} AS content FROM review_predictions) s USING (review_id)
    UNION ALL SELECT product, 'exported' FROM cleaned)
SELECT product, count(*) FILTER (outcome = 'exported') AS export_rows,
       count(*) FILTER (outcome = 'not_stored') AS not_stored, count(*) FILTER (outcome = 'equal') AS stored_equal,
       count(*) FILTER (outcome = 'different') AS stored_different,
       count(*) FILTER (outcome = 'store_only') AS store_only
FROM outcomes GROUP BY product
"""
