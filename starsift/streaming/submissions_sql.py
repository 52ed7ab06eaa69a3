"""Expected results of the ``submissions`` jobs, as DuckDB SQL over views named after the input tables."""

from starsift.plans.analytics_sql import COUNTS
from starsift.plans.predictions_sql import SCORED_SUBMISSIONS

STREAM_SCORE_REVIEWS = f"""
SELECT submission_id, received_at, product, predicted_sentiment, probability FROM ({SCORED_SUBMISSIONS})
"""

STREAM_DAILY_PRODUCT_SENTIMENT = f"""
SELECT product, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day, {COUNTS}
FROM (SELECT *, predicted_sentiment AS sentiment FROM ({SCORED_SUBMISSIONS}))
WHERE epoch_us(submitted_at) >= epoch_us(received_at) - 86400000000
GROUP BY 1, 2
"""
