"""DuckDB reference queries for the jobs in ``text``, run against views named after the input tables."""

from starsift.plans.analytics_sql import SEGMENTED_REVIEWS

NOT_WHITE_SPACE = r"[^\t-\r\x{85}\p{Z}]"

# The next two queries require a relation named documents with review_id and body columns.
_WORDS = rf"""
SELECT review_id, words, [word FOR word IN words IF NOT list_contains(removable, word)] AS kept
FROM (SELECT review_id,
             regexp_extract_all(regexp_replace(lower(replace(body, chr(304), 'i' || chr(775))),
                                               '(https?://|www\.){NOT_WHITE_SPACE}+', ' ', 'g'), '[a-z0-9]+') AS words,
             (SELECT coalesce(list(word), []) FROM stop_words
              WHERE word NOT IN ('no', 'not', 'nor', 'never', 'none', 'neither', 'cannot')) AS removable
      FROM documents)
"""
DOCUMENT_TERMS = f"""
SELECT review_id, term, count(*) AS occurrences
FROM (SELECT review_id, unnest(long || [long[i] || ' ' || long[i + 1] FOR i IN range(1, len(long))]) AS term
      FROM (SELECT review_id, [word FOR word IN kept IF length(word) > 1] AS long FROM ({_WORDS})))
GROUP BY ALL
"""

TITLE_AND_TEXT = "coalesce(review_title, '') || ' ' || review_text"
STORED_DOCUMENTS = f"SELECT review_id, {TITLE_AND_TEXT} AS body FROM review_predictions"

MODEL_TEXT = f"""
WITH documents AS ({STORED_DOCUMENTS})
SELECT review_id, coalesce(array_to_string(words, ' '), '') AS clean_text,
       coalesce(array_to_string(kept, ' '), '') AS model_text
FROM ({_WORDS})
"""

REVIEW_TERMS = f"""
WITH documents AS ({STORED_DOCUMENTS})
SELECT review_id, term, len(split(term, ' '))::INT AS word_count, occurrences FROM ({DOCUMENT_TERMS})
"""

COMPLAINT_TERMS = f"""
WITH documents AS (SELECT review_id, review_text AS body FROM review_predictions WHERE sentiment = 'Negative')
{DOCUMENT_TERMS}
"""

_RANKED_COMPLAINT_TERMS = f"""
SELECT *, row_number() OVER (PARTITION BY dimension, segment ORDER BY occurrences DESC, term)::INT AS term_rank
FROM (SELECT dimension, segment, segment_rows, negative_count, term,
             sum(occurrences)::BIGINT AS occurrences, count(*) AS review_count
      FROM (SELECT dimension, segment, review_id, count(*) OVER whole AS segment_rows,
                   count(*) FILTER (sentiment = 'Negative') OVER whole AS negative_count,
                   count(*) FILTER (sentiment = 'Negative' AND review_text <> '') OVER whole AS texts
            FROM ({SEGMENTED_REVIEWS}) WINDOW whole AS (PARTITION BY dimension, segment))
      JOIN ({COMPLAINT_TERMS}) USING (review_id)
      GROUP BY 1, 2, 3, 4, 5, texts HAVING count(*) >= 2 OR texts = 1)
"""

NEGATIVE_TERMS = f"""
SELECT term_rank, term, occurrences, review_count
FROM ({_RANKED_COMPLAINT_TERMS}) WHERE dimension = 'all' AND term_rank <= 25
"""

PRODUCT_NEGATIVE_TERMS = f"""
SELECT segment AS product, term_rank, term, occurrences, review_count, negative_count
FROM ({_RANKED_COMPLAINT_TERMS}) WHERE dimension = 'product' AND term_rank <= 15
"""

SEGMENT_NEGATIVE_TERMS = f"""
SELECT dimension, segment, term_rank, term, occurrences, review_count
FROM ({_RANKED_COMPLAINT_TERMS})
WHERE dimension IN ('category', 'brand', 'month') AND segment_rows >= 30 AND term_rank <= 15
"""

TFIDF_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS feature_index, occurrences, review_count,
       ln((1 + (SELECT count(*) FROM review_predictions)) / (1 + review_count)) + 1 AS idf
FROM (SELECT term, sum(occurrences)::BIGINT AS occurrences, count(*) AS review_count
      FROM ({REVIEW_TERMS}) GROUP BY term HAVING count(*) >= 2 ORDER BY 2 DESC, term LIMIT 20000)
"""

TFIDF_WEIGHTS = f"""
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM (SELECT review_id, term, (1 + ln(t.occurrences)) * idf AS raw
      FROM ({REVIEW_TERMS}) t JOIN ({TFIDF_VOCABULARY}) USING (term))
"""
