"""Expected results of the ``intake`` jobs, as DuckDB SQL over views named after the input tables."""

from starsift.plans.exports_sql import (
    CLEAN_REVIEWS,
    INGEST_EXPORT_FILES,
    VALID_ROWS,
    REVIEW_COLUMNS,
)
from starsift.plans.loads_sql import (
    CHECKED_BATCH_ROWS,
    WITHIN_STORE_LIMITS,
    STORE_AFTER_WRITES,
)
from starsift.plans.predictions_sql import DOCUMENT_SCORES
from starsift.plans.text_sql import TITLE_AND_TEXT

STREAM_CLEAN_REVIEWS = CLEAN_REVIEWS

STREAM_FILES_TO_STORE = f"""
WITH raw_rows AS (SELECT file_id AS source, * FROM ({INGEST_EXPORT_FILES})),
documents AS (
    SELECT * REPLACE (rating::DECIMAL(2, 1) AS rating), {TITLE_AND_TEXT} AS body FROM ({VALID_ROWS}) WHERE {WITHIN_STORE_LIMITS}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_id DESC, brand DESC, category DESC) = 1)
SELECT {REVIEW_COLUMNS}, model_sentiment AS predicted_sentiment, file_id
FROM documents JOIN ({DOCUMENT_SCORES}) USING (review_id)
UNION ALL
SELECT {REVIEW_COLUMNS}, predicted_sentiment, NULL FROM review_predictions ANTI JOIN documents USING (review_id)
"""

STREAM_UPSERT_PREDICTIONS = f"WITH writes AS (FROM ({CHECKED_BATCH_ROWS}) WHERE NOT is_bad) {STORE_AFTER_WRITES}"
