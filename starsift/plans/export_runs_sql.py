"""DuckDB reference queries for the ``export_runs`` results that do not depend on a trained model."""

from starsift.plans.exports_sql import CLEAN_EXPORT_FILES, REVIEW_COLUMNS
from starsift.plans.loads_sql import WITHIN_STORE_LIMITS
from starsift.plans.reports_sql import BUSINESS_INSIGHTS_REPORT

# Expected result of files_to_insights_run, assuming the files contain enough data to train a model.
FINDINGS_AFTER_LOADING_FILES = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_EXPORT_FILES}),
processed AS (
    SELECT *, review_id IN (SELECT review_id FROM review_predictions) AS was_stored FROM cleaned
    QUALIFY bool_and({WITHIN_STORE_LIMITS}) OVER ()),
loaded AS MATERIALIZED (
    SELECT {REVIEW_COLUMNS} FROM processed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY brand DESC, category DESC) = 1
    UNION ALL SELECT {REVIEW_COLUMNS} FROM review_predictions ANTI JOIN processed USING (review_id))
FROM (WITH review_predictions AS (FROM loaded) FROM ({BUSINESS_INSIGHTS_REPORT}))
UNION ALL SELECT 'processed', NULL, count(*), NULL FROM processed
UNION ALL SELECT 'inserted', NULL, count(DISTINCT review_id), NULL FROM processed WHERE NOT was_stored
UNION ALL SELECT 'updated', NULL, count(DISTINCT review_id), NULL FROM processed WHERE was_stored
"""
