"""DuckDB reference queries for the jobs in ``analytics``, run against views named after the input tables."""

LABEL_COUNTS = """
    count(*) FILTER (sentiment = 'Negative') AS negative_count,
    count(*) FILTER (sentiment = 'Neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'Positive') AS positive_count"""
COUNTS = f"count(*) AS review_count, {LABEL_COUNTS}"
PERCENTAGES = """
    100 * negative_count / review_count AS negative_percentage,
    100 * neutral_count / review_count AS neutral_percentage,
    100 * positive_count / review_count AS positive_percentage"""
MONTH = "strftime(review_date, '%Y-%m')"

_ROUNDED_RATING = """
    sign(sum(rating)) * (((200 * abs(sum(rating)))::BIGINT + count(*)) // (2 * count(*))) / 100 AS average_rating"""

SENTIMENT_SHARE = """
SELECT sentiment, review_count, ((20000 * review_count + total) // (2 * total)) / 100 AS percentage
FROM (SELECT sentiment, count(*) AS review_count, sum(count(*)) OVER () AS total FROM review_predictions GROUP BY 1)
"""

SENTIMENT_OVERVIEW = """
SELECT sentiment, count(review_id) AS review_count,
       100 * count(review_id) / greatest((SELECT count(*) FROM review_predictions), 1) AS percentage
FROM (VALUES ('Negative'), ('Neutral'), ('Positive')) AS l (sentiment) LEFT JOIN review_predictions USING (sentiment)
GROUP BY sentiment
"""

STORE_QUERY = """
SELECT product, sentiment, count(*) AS review_count, 100 * count(*) / total AS percentage
FROM review_predictions JOIN (SELECT product, count(*) AS total FROM review_predictions GROUP BY 1) USING (product)
WHERE total >= 30 GROUP BY product, sentiment, total
"""

CATEGORY_ROLLUP = f"""
SELECT category, {COUNTS}, {_ROUNDED_RATING}, {PERCENTAGES}
FROM review_predictions GROUP BY category HAVING count(*) >= 30
ORDER BY negative_percentage DESC, category NULLS FIRST
"""

BRAND_ROLLUP = f"""
SELECT brand, {COUNTS}, {_ROUNDED_RATING}, {PERCENTAGES}
FROM review_predictions GROUP BY brand HAVING count(*) >= 30
ORDER BY negative_percentage DESC, brand NULLS FIRST
"""

BRAND_ROLLUP_FOLDED = f"""
SELECT first(brand ORDER BY uses DESC, brand) AS brand, count(DISTINCT brand) AS spelling_count,
       {COUNTS}, {_ROUNDED_RATING}, {PERCENTAGES}
FROM (SELECT *, count(*) OVER (PARTITION BY brand) AS uses, lower(strip_accents(brand)) AS folded
      FROM review_predictions)
GROUP BY folded HAVING count(*) >= 30
"""

FOLDED_ROLLUPS = f"""
WITH spelled AS (
    SELECT 'category' AS dimension, NULL AS product, NULL AS brand, category, sentiment, rating FROM review_predictions
    UNION ALL SELECT 'product', product, brand, category, sentiment, rating FROM review_predictions)
SELECT dimension, shown.product, shown.brand, shown.category, * EXCLUDE (dimension, shown)
FROM (SELECT dimension, {COUNTS}, {_ROUNDED_RATING}, {PERCENTAGES},
             first(struct_pack(product, brand, category) ORDER BY uses DESC, product, brand, category) AS shown
      FROM (SELECT *, count(*) OVER (PARTITION BY dimension, product, brand, category) AS uses FROM spelled)
      GROUP BY dimension, lower(strip_accents(product)), lower(strip_accents(brand)), lower(strip_accents(category))
      HAVING count(*) >= 30)
ORDER BY dimension, negative_percentage DESC, 2, 3 NULLS FIRST, 4 NULLS FIRST
"""

PRODUCT_ROLLUP = f"""
SELECT product, brand, category, {COUNTS}, {_ROUNDED_RATING}, {PERCENTAGES}
FROM review_predictions GROUP BY product, brand, category HAVING count(*) >= 30
ORDER BY negative_percentage DESC, product, brand NULLS FIRST, category NULLS FIRST
"""

MONTHLY_ROLLUP = f"""
SELECT {MONTH} AS review_month, {COUNTS}, {PERCENTAGES}
FROM review_predictions GROUP BY 1 HAVING count(*) >= 30 ORDER BY 1 NULLS FIRST
"""

CATEGORY_SENTIMENT_COUNTS = """
SELECT category, sentiment, count(*) AS review_count
FROM review_predictions GROUP BY ALL ORDER BY category NULLS FIRST, sentiment
"""

CATEGORY_AVERAGE_RATING = f"""
SELECT category, review_count, average_rating FROM ({CATEGORY_ROLLUP}) ORDER BY average_rating, category NULLS FIRST
"""

YEAR_MONTH_SENTIMENT = """
SELECT year(review_date)::INT AS review_year, month(review_date)::INT AS review_month, sentiment,
       count(*) AS review_count
FROM review_predictions GROUP BY ALL ORDER BY 1 NULLS FIRST, 2, 3
"""

BRAND_NEGATIVE_PERCENTAGE = f"""
SELECT brand, review_count, ((20000 * negative_count + review_count) // (2 * review_count)) / 100 AS negative_percentage
FROM ({BRAND_ROLLUP}) ORDER BY 3 DESC, brand NULLS FIRST
"""

PRODUCT_CATEGORY_COUNTS = """
SELECT product, category, count(*) AS review_count
FROM review_predictions GROUP BY ALL ORDER BY review_count DESC, product, category NULLS FIRST
"""

SEGMENTED_REVIEWS = f"""
SELECT 'all' AS dimension, NULL::VARCHAR AS segment, * FROM review_predictions
UNION ALL SELECT 'category', category, * FROM review_predictions
UNION ALL SELECT 'brand', brand, * FROM review_predictions
UNION ALL SELECT 'product', product, * FROM review_predictions
UNION ALL SELECT 'month', {MONTH}, * FROM review_predictions
"""

SEGMENT_MONTH_TREND = f"""
SELECT *, lag(review_month) OVER history AS previous_month,
       negative_percentage - lag(negative_percentage) OVER history AS change_points
FROM (SELECT dimension, segment, {MONTH} AS review_month, count(*) AS review_count,
             count(*) FILTER (sentiment = 'Negative') AS negative_count,
             100 * negative_count / review_count AS negative_percentage
      FROM ({SEGMENTED_REVIEWS}) WHERE dimension <> 'month' AND review_date IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) >= 30)
WINDOW history AS (PARTITION BY dimension, segment ORDER BY review_month)
"""

SEGMENT_ENDPOINT_TREND = f"""
SELECT dimension, segment, min(review_month) AS first_month, max(review_month) AS last_month,
       first(negative_percentage ORDER BY review_month) AS first_percentage,
       last(negative_percentage ORDER BY review_month) AS last_percentage,
       last_percentage - first_percentage AS change_points,
       CASE sign(last_percentage - first_percentage)
           WHEN 1 THEN 'increased' WHEN -1 THEN 'decreased' ELSE 'was unchanged' END AS direction
FROM ({SEGMENT_MONTH_TREND}) GROUP BY 1, 2
"""
