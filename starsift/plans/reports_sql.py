"""DuckDB reference queries for the jobs in ``reports``, run against views named after the input tables."""

from starsift.plans.analytics_sql import (
    BRAND_ROLLUP,
    CATEGORY_ROLLUP,
    COUNTS,
    MONTHLY_ROLLUP,
    PERCENTAGES,
    PRODUCT_ROLLUP,
    SEGMENT_ENDPOINT_TREND,
)
from starsift.plans.text_sql import (
    NEGATIVE_TERMS,
    NOT_WHITE_SPACE,
    PRODUCT_NEGATIVE_TERMS,
)

_ROLLUPS = f"""
WITH totals AS (SELECT {COUNTS}, 100 / greatest(count(*), 1) AS per_review FROM review_predictions),
groups AS (
    SELECT 'category' AS panel, category AS caption, * FROM ({CATEGORY_ROLLUP})
    UNION ALL BY NAME SELECT 'brand' AS panel, brand AS caption, * FROM ({BRAND_ROLLUP})
    UNION ALL BY NAME SELECT 'product' AS panel, product AS caption, * FROM ({PRODUCT_ROLLUP})),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY panel ORDER BY negative_percentage DESC,
                              product, brand NULLS FIRST, category NULLS FIRST)::INT AS worst,
           row_number() OVER (PARTITION BY panel ORDER BY positive_percentage DESC,
                              product, brand NULLS FIRST, category NULLS FIRST)::INT AS best
    FROM groups),
months AS ({MONTHLY_ROLLUP}),
terms AS ({NEGATIVE_TERMS})
"""

BUSINESS_INSIGHTS_REPORT = f"""{_ROLLUPS}
SELECT 'total' AS finding, NULL AS subject, review_count AS item_count, NULL::DOUBLE AS percentage FROM totals
UNION ALL SELECT 'negative', NULL, negative_count, negative_count * per_review FROM totals
UNION ALL SELECT 'neutral', NULL, neutral_count, neutral_count * per_review FROM totals
UNION ALL SELECT 'positive', NULL, positive_count, positive_count * per_review FROM totals
UNION ALL SELECT 'worst_' || panel, caption, review_count, negative_percentage FROM ranked WHERE worst = 1
UNION ALL SELECT 'best_' || panel, caption, review_count, positive_percentage FROM ranked
          WHERE best = 1 AND panel <> 'brand'
UNION ALL SELECT 'first_month', review_month, review_count, negative_percentage FROM months
          WHERE review_month = (SELECT min(review_month) FROM months)
UNION ALL SELECT 'last_month', review_month, review_count, negative_percentage FROM months
          WHERE review_month = (SELECT max(review_month) FROM months)
UNION ALL SELECT 'trend', direction, NULL, change_points FROM ({SEGMENT_ENDPOINT_TREND}) WHERE dimension = 'all'
UNION ALL SELECT 'term_' || term_rank, term, occurrences, NULL FROM terms WHERE term_rank <= 10
"""

_PANEL_VALUES = (
    "review_count, negative_percentage, neutral_percentage, positive_percentage"
)

DASHBOARD_REFRESH = f"""{_ROLLUPS}
SELECT 'overall' AS panel, 1 AS place, NULL AS caption, review_count AS item_count,
       negative_count * per_review AS negative_percentage, neutral_count * per_review AS neutral_percentage,
       positive_count * per_review AS positive_percentage FROM totals
UNION ALL SELECT panel, worst, caption, {_PANEL_VALUES} FROM ranked
          WHERE panel = 'brand' OR worst <= CASE panel WHEN 'category' THEN 12 ELSE 1 END
UNION ALL SELECT 'month', row_number() OVER (ORDER BY review_month NULLS FIRST)::INT, review_month, {_PANEL_VALUES}
          FROM months
UNION ALL SELECT 'term', term_rank, term, occurrences, NULL, NULL, NULL FROM terms WHERE term_rank <= 15
"""

DASHBOARD_CAPTIONS = f"""{_ROLLUPS}
SELECT panel, printf('%s has the largest negative share: %.2f%%.',
                     coalesce(nullif(caption, ''), '(not given)'), negative_percentage) AS caption
FROM ranked WHERE worst = 1
"""

PRODUCT_DIRECTORY = f"""
WITH pairs AS (
    SELECT product, brand, category,
           row_number() OVER (PARTITION BY product, brand ORDER BY category NULLS FIRST) = 1 AS new_brand,
           row_number() OVER (PARTITION BY product, category ORDER BY brand NULLS FIRST) = 1 AS new_category
    FROM review_predictions GROUP BY product, brand, category)
SELECT product,
       coalesce(string_agg(brand, '; ' ORDER BY brand)
                FILTER (new_brand AND regexp_matches(brand, '{NOT_WHITE_SPACE}')),
                'Not available in database') AS brands,
       coalesce(string_agg(category, '; ' ORDER BY brand NULLS FIRST, category)
                FILTER (new_category AND regexp_matches(category, '{NOT_WHITE_SPACE}')),
                'Not available in database') AS categories
FROM pairs GROUP BY product ORDER BY product
"""

RECENT_REVIEWS = """
SELECT product, sentiment,
       row_number() OVER (PARTITION BY product, sentiment ORDER BY review_date DESC NULLS LAST, review_id)::INT
           AS recency_rank,
       review_id, coalesce(nullif(review_title, ''), 'Untitled review') AS review_title,
       coalesce(nullif(review_text, ''), '(No review text)') AS review_text, rating, review_date
FROM review_predictions WHERE sentiment IN ('Negative', 'Neutral', 'Positive') QUALIFY recency_rank <= 3
"""

PRODUCT_LIST = "SELECT DISTINCT product FROM review_predictions ORDER BY 1"

NEGATIVE_REVIEWS = "SELECT review_id, product, review_text FROM review_predictions WHERE sentiment = 'Negative'"

_MOST_REVIEWED = "(SELECT product FROM review_predictions GROUP BY product ORDER BY count(*) DESC, product LIMIT 1)"

PRODUCT_NEGATIVE_REVIEWS = f"{NEGATIVE_REVIEWS} AND product = {_MOST_REVIEWED}"

LIVE_PRODUCT_PAGE = f"""
WITH totals AS (
    SELECT product, brands, categories, {COUNTS} FROM review_predictions JOIN ({PRODUCT_DIRECTORY}) USING (product)
    WHERE product = {_MOST_REVIEWED} GROUP BY 1, 2, 3)
SELECT 'product' AS section, 1 AS place, product AS caption, review_count AS item_count FROM totals
UNION ALL BY NAME
SELECT unnest(['brands', 'categories', 'insight']) AS section, 1 AS place,
       unnest([brands, categories, format('This product has {{:,}} reviews. {{:.2f}}% of its reviews are negative.',
                                          review_count, negative_count / review_count * 100)]) AS caption
FROM totals
UNION ALL BY NAME
SELECT 'sentiment' AS section, place, caption, item_count, item_count / review_count * 100 AS percentage
FROM (SELECT review_count, unnest([1, 2, 3]) AS place, unnest(['Negative', 'Neutral', 'Positive']) AS caption,
             unnest([negative_count, neutral_count, positive_count]) AS item_count FROM totals)
UNION ALL BY NAME
SELECT 'term' AS section, term_rank AS place, term AS caption, occurrences AS item_count
FROM ({PRODUCT_NEGATIVE_TERMS}) WHERE product = {_MOST_REVIEWED}
UNION ALL BY NAME
SELECT 'recent_' || lower(sentiment) AS section, recency_rank AS place, review_title AS caption,
       review_id, review_text, rating, review_date
FROM ({RECENT_REVIEWS}) WHERE product = {_MOST_REVIEWED}
"""

PRODUCT_PAGES = f"""
SELECT * REPLACE (coalesce(top_terms, '') AS top_terms, coalesce(recent_review_ids, '') AS recent_review_ids)
FROM ({PRODUCT_DIRECTORY})
JOIN (SELECT product, {COUNTS}, {PERCENTAGES}, negative_count < 3 AS few_negatives
      FROM review_predictions GROUP BY product) USING (product)
LEFT JOIN (SELECT product, string_agg(term, ', ' ORDER BY term_rank) AS top_terms
           FROM ({PRODUCT_NEGATIVE_TERMS}) GROUP BY product) USING (product)
LEFT JOIN (SELECT product, string_agg(review_id, ',' ORDER BY sentiment, recency_rank) AS recent_review_ids
           FROM ({RECENT_REVIEWS}) GROUP BY product) USING (product)
"""
