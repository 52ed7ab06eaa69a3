"""Expected results of the ``live_reports`` jobs, as DuckDB SQL over views named after the input tables."""

from starsift.plans.analytics_sql import COUNTS, MONTH, PERCENTAGES
from starsift.plans.reports_sql import DASHBOARD_REFRESH, RECENT_REVIEWS
from starsift.plans.text_sql import NEGATIVE_TERMS
from starsift.streaming.intake_sql import STREAM_UPSERT_PREDICTIONS

STREAM_MONTHLY_ROLLUP = f"""
SELECT category, {MONTH} AS review_month, {COUNTS}, {PERCENTAGES}, review_count >= 30 AS is_reportable
FROM review_predictions GROUP BY 1, 2
"""

STREAM_RECENT_REVIEWS = f"SELECT product, sentiment, recency_rank, review_id, review_date FROM ({RECENT_REVIEWS})"

STREAM_NEGATIVE_TERMS = NEGATIVE_TERMS

STREAM_LOADS_TO_DASHBOARD = f"""
WITH loaded AS MATERIALIZED ({STREAM_UPSERT_PREDICTIONS})
FROM (WITH review_predictions AS (FROM loaded) FROM ({DASHBOARD_REFRESH}))
"""
