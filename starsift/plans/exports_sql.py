"""DuckDB SQL equivalents of the jobs in ``exports``, run against views named after the input tables."""

from starsift.plans.analytics_sql import COUNTS, LABEL_COUNTS, MONTH
from starsift.schema import EXPORT_HEADERS, LABELLED_REVIEW_SCHEMA

REVIEW_COLUMNS = ", ".join(LABELLED_REVIEW_SCHEMA)
_USED_COLUMNS = ", ".join(EXPORT_HEADERS)

_ISO_PARTS = r"(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d:\d\d)(?:\.\d+)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?"
REVIEW_DAY = f"""[
    CASE WHEN p.day >= '0001' THEN CAST(
        try_cast(p.day || ' ' || coalesce(nullif(p.time, ''), '00:00:00') AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(p.sign || p.hours AS INT) * 60 + try_cast(p.sign || p.minutes AS INT), 0))
    AS DATE) END
    FOR p IN [regexp_extract(trim(reviews_date, ' '), '^{_ISO_PARTS}$', ['day', 'time', 'sign', 'hours', 'minutes'])]
][1]"""

# The next two queries require a relation named raw_rows with _USED_COLUMNS and a source column.
_CHECKED_ROWS = f"""
SELECT *,
       CASE WHEN rating <= 2 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment,
       sha256(concat_ws('||', id, product, review_title, review_text, rating, review_date)) AS review_id,
       CASE WHEN review_text = '' THEN 'empty_text'
            WHEN rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
            WHEN review_date IS NULL THEN 'bad_date'
            WHEN product = '' THEN 'empty_product'
            WHEN row_number() OVER (PARTITION BY source, {_USED_COLUMNS}) > 1 THEN 'duplicate'
            ELSE 'kept' END AS outcome
FROM (SELECT * REPLACE (trim(coalesce(brand, ''), ' ') AS brand),
             trim(coalesce(name, ''), ' ') AS product,
             trim(coalesce(primary_categories, ''), ' ') AS category,
             trim(coalesce(reviews_title, ''), ' ') AS review_title,
             trim(coalesce(reviews_text, ''), ' ') AS review_text,
             try_cast(regexp_extract(reviews_rating, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS rating,
             {REVIEW_DAY} AS review_date
      FROM raw_rows)
"""
VALID_ROWS = f"SELECT * FROM ({_CHECKED_ROWS}) WHERE outcome = 'kept'"

_CURRENT_EXPORT = "SELECT 'review_export' AS source, * FROM review_export"
_COMBINED_EXPORTS = f"{_CURRENT_EXPORT} UNION ALL BY NAME SELECT 'legacy_export' AS source, * FROM legacy_export"
CLEANED_EXPORT = f"WITH raw_rows AS ({_CURRENT_EXPORT}) {VALID_ROWS}"
_CLEANED_COMBINED_EXPORTS = f"WITH raw_rows AS ({_COMBINED_EXPORTS}) {VALID_ROWS}"

CLEAN_REVIEWS = f"SELECT {REVIEW_COLUMNS} FROM ({CLEANED_EXPORT})"

# Tokenize each file into fields with their trailing comma or newline. An unclosed quote consumes the rest of the file.
_CSV_RECORDS = r"""
WITH pieces AS (
    SELECT file_id, unnest(list) AS piece, generate_subscripts(list, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                     '"(?:[^"]|"")*$|(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS list FROM export_files)),
fields AS (
    SELECT file_id, place, regexp_full_match(piece, '"(?:[^"]|"")*') AS is_open,
           regexp_replace(piece, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (piece[-1] = chr(10)) OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM pieces)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) AS record_no, bool_or(is_open) AS is_open,
       list(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END ORDER BY place) AS cells
FROM fields GROUP BY file_id, line HAVING count(*) > 1 OR max(field) <> ''
"""

_SORTED_HEADERS = sorted(EXPORT_HEADERS.values())
_CHECKED_RECORDS = f"""
WITH records AS ({_CSV_RECORDS}),
files AS (
    SELECT f.file_id, file_name, cells AS header,
           [len([cell FOR cell IN cells IF cell = used]) FOR used IN {_SORTED_HEADERS}] AS mentions,
           CASE WHEN cells IS NULL THEN 'empty'
                WHEN list_distinct(mentions) = [1] AND NOT is_open THEN 'accepted' ELSE 'bad_header' END AS file_status
    FROM export_files f LEFT JOIN records r ON r.file_id = f.file_id AND record_no = 1)
SELECT f.*, cells, len(cells) = len(header) AND NOT is_open AS is_good
FROM files f LEFT JOIN records r ON r.file_id = f.file_id AND record_no > 1 AND file_status = 'accepted'
"""

_CELLS_BY_HEADER = ", ".join(
    f"nullif(cells[list_position(header, '{header}')], '') AS {name}"
    for name, header in EXPORT_HEADERS.items()
)
INGEST_EXPORT_FILES = (
    f"SELECT file_id, {_CELLS_BY_HEADER} FROM ({_CHECKED_RECORDS}) WHERE is_good"
)

EXPORT_FILE_AUDIT = f"""
SELECT file_id, file_name, file_status,
       CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(
           [used FOR used IN {_SORTED_HEADERS} IF NOT list_contains(header, used)], ','), '') END AS missing_columns,
       count(*) FILTER (is_good) AS good_records, count(*) FILTER (NOT is_good) AS malformed_records
FROM ({_CHECKED_RECORDS}) GROUP BY file_id, file_name, file_status, header
"""

CLEAN_EXPORT_FILES = f"""
WITH raw_rows AS (SELECT 'files' AS source, * FROM ({INGEST_EXPORT_FILES})) SELECT {REVIEW_COLUMNS} FROM ({VALID_ROWS})
"""

CLEANING_FUNNEL = f"""
WITH raw_rows AS ({_COMBINED_EXPORTS})
SELECT export_name, o.outcome, count(source) AS row_count,
       100 * count(source) / greatest(sum(count(source)) OVER (PARTITION BY export_name), 1) AS percentage
FROM (SELECT export_name,
             unnest(['empty_text', 'bad_rating', 'bad_date', 'empty_product', 'duplicate', 'kept']) AS outcome
      FROM (VALUES ('review_export'), ('legacy_export')) AS e (export_name)) o
LEFT JOIN ({_CHECKED_ROWS}) r ON source = export_name AND r.outcome = o.outcome
GROUP BY 1, 2
"""

REVIEW_KEY_COLLISIONS = f"""
SELECT review_id, count(*) AS row_count, count(DISTINCT brand) AS brand_count,
       count(DISTINCT category) AS category_count, brand_count > 1 OR category_count > 1 AS conflicting
FROM ({CLEAN_REVIEWS}) GROUP BY review_id HAVING count(*) > 1
"""

REVIEW_LEVEL_DEDUP = f"""
SELECT *, count(*) OVER same_review AS copies FROM ({CLEAN_REVIEWS})
WINDOW same_review AS (PARTITION BY product, review_title, review_text, rating, review_date)
QUALIFY row_number() OVER (same_review ORDER BY review_id, brand DESC, category DESC) = 1
"""

EXPORT_OVERLAP = f"""
SELECT product, count(*) FILTER (sources = ['review_export']) AS only_current,
       count(*) FILTER (sources = ['legacy_export']) AS only_legacy,
       count(*) FILTER (len(sources) = 2) AS in_both, in_both / count(*) AS overlap_share
FROM (SELECT product, list(DISTINCT source) AS sources FROM ({_CLEANED_COMBINED_EXPORTS}) GROUP BY product, review_id)
GROUP BY product
"""

MERGE_EXPORTS = f"""
WITH cleaned AS (SELECT *, source = 'review_export' AS is_current FROM ({_CLEANED_COMBINED_EXPORTS})),
usual AS (
    SELECT product, category AS usual_category FROM cleaned WHERE is_current AND category <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, category) = 1),
chosen AS (
    SELECT *, count(DISTINCT source) OVER (PARTITION BY review_id) AS sources FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY is_current DESC, brand DESC, category DESC) = 1)
SELECT review_id, product, brand, CASE WHEN is_current THEN category ELSE coalesce(usual_category, '') END AS category,
       review_date, rating, review_title, review_text, sentiment,
       CASE WHEN sources = 2 THEN 'both' WHEN is_current THEN 'current' ELSE 'legacy' END AS found_in
FROM chosen LEFT JOIN usual USING (product)
"""

RATING_SENTIMENT_CROSSTAB = f"""
SELECT stars::INT AS rating, count(review_id) AS review_count, {LABEL_COUNTS},
       100 * count(review_id) / greatest(sum(count(review_id)) OVER (), 1) AS percentage
FROM range(1, 6) AS s (stars) LEFT JOIN ({CLEAN_REVIEWS}) r ON r.rating = stars GROUP BY stars
"""

CATEGORY_CROSSTAB_TOP12 = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS volume_rank, category, {COUNTS}
FROM ({CLEAN_REVIEWS}) GROUP BY category ORDER BY 1 LIMIT 12
"""

MONTHLY_SENTIMENT_PIVOT = (
    f"SELECT {MONTH} AS review_month, {LABEL_COUNTS} FROM ({CLEAN_REVIEWS}) GROUP BY 1"
)

DETAILED_CATEGORY_ROLLUP = f"""
SELECT detailed_category, {COUNTS}, avg(rating) AS average_rating,
       100 * negative_count / review_count AS negative_percentage
FROM (SELECT *, unnest(list_distinct([trim(piece, ' ') FOR piece IN split(categories, ',')])) AS detailed_category
      FROM ({CLEANED_EXPORT}))
WHERE detailed_category <> '' GROUP BY 1 HAVING count(*) >= 30
"""

EXPORT_SUMMARY_REPORTS = f"""
SELECT dimension, segment, count(*) AS review_count, avg(rating) AS average_rating,
       count(*) FILTER (sentiment = 'Negative') AS negative_count, negative_count / review_count AS negative_share
FROM (SELECT *, unnest(['category', 'brand']) AS dimension, unnest([category, brand]) AS segment FROM ({CLEAN_REVIEWS}))
GROUP BY 1, 2 HAVING count(*) >= 30
"""
