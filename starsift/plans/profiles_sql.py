"""DuckDB reference queries for the exact jobs in ``profiles``, run against views named after the input tables."""

from starsift.plans.exports_sql import CLEANED_EXPORT, REVIEW_DAY

_RAW_PROFILE_AGGREGATES = f"""
    count(*) AS row_count, count(DISTINCT nullif(name, '')) AS product_count,
    count(*) FILTER (coalesce(name, '') = '') AS missing_names,
    count(*) FILTER (coalesce(reviews_rating, '') = '') AS missing_ratings,
    count(*) FILTER (coalesce(reviews_date, '') = '') AS missing_dates,
    count(*) FILTER (coalesce(reviews_text, '') = '') AS missing_texts,
    count(*) FILTER (reviews_date <> '' AND review_day IS NULL) AS invalid_dates,
    min(review_day) AS first_date, max(review_day) AS last_date,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_rows)) AS duplicate_rows,
    count(*) - count(DISTINCT [name, reviews_text, reviews_title, reviews_rating, reviews_date]) AS duplicate_reviews
FROM (SELECT *, {REVIEW_DAY} AS review_day FROM raw_rows)"""

EXPORT_PROFILE_REPORT = f"""
(WITH raw_rows AS (FROM review_export) SELECT 'review_export' AS export_name, {_RAW_PROFILE_AGGREGATES})
UNION ALL
(WITH raw_rows AS (FROM legacy_export) SELECT 'legacy_export' AS export_name, {_RAW_PROFILE_AGGREGATES})
"""

PROFILE_COLUMNS = """
SELECT column_name, count(*) FILTER (cell = '') AS missing_count,
       100 * missing_count / greatest(count(cell), 1) AS missing_percentage,
       count(DISTINCT nullif(cell, '')) AS distinct_count, coalesce(max(length(cell)), 0)::INT AS max_length
FROM (DESCRIBE review_export)
LEFT JOIN (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM review_export) ON COLUMNS(*) INTO NAME column_name VALUE cell)
USING (column_name)
GROUP BY column_name
"""

_DUPLICATE_AGGREGATES = """
    count(*) AS repeated_groups, coalesce(sum(size), 0)::BIGINT AS rows_in_groups,
    rows_in_groups - repeated_groups AS extra_rows"""
_GROUP_SIZES = "SELECT count(*) AS size FROM review_export WHERE reviews_text <> '' GROUP BY reviews_text"

PROFILE_REPEATED_TEXT = f"""
SELECT 'text' AS grouped_by, {_DUPLICATE_AGGREGATES} FROM ({_GROUP_SIZES}) WHERE size > 1
UNION ALL
SELECT 'product_rating_text', {_DUPLICATE_AGGREGATES} FROM ({_GROUP_SIZES}, name, reviews_rating) WHERE size > 1
"""

REPEATED_TEXTS = """
SELECT reviews_text, count(*) AS row_count, count(DISTINCT nullif(name, '')) AS product_count,
       count(DISTINCT nullif(reviews_rating, '')) AS rating_count,
       count(DISTINCT nullif(reviews_username, '')) AS user_count
FROM review_export WHERE reviews_text <> '' GROUP BY reviews_text HAVING count(*) > 1
"""

OPTIONAL_METADATA_BY_SENTIMENT = f"""
SELECT sentiment, count(*) AS review_count,
       count(recommend) AS recommend_known, avg(recommend) AS recommend_share,
       count(purchase) AS purchase_known, avg(purchase) AS purchase_share,
       count(helpful) AS helpful_known, avg(helpful) AS average_helpful
FROM (SELECT sentiment,
             CASE lower(trim(reviews_do_recommend, ' ')) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS recommend,
             CASE lower(trim(reviews_did_purchase, ' ')) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS purchase,
             try_cast(regexp_extract(reviews_num_helpful, '^ *([0-9]{{1,9}}) *$', 1) AS BIGINT) AS helpful
      FROM ({CLEANED_EXPORT}))
GROUP BY sentiment
"""
