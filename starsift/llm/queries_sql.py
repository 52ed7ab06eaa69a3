"""DuckDB equivalents of the ``queries`` that can be expressed in SQL. Each reads a view named ``documents``."""

# Each 100-byte window is encoded as 200 hex digits. A removed span ends where there is a gap before the next
# duplicate window.
REPEATED_BYTES_SQL = """
WITH spelled AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes FROM documents),
pieces AS (
    SELECT doc_id, unnest([{'first': first, 'piece': digits[2 * first + 1 : 2 * first + 398]}
                           FOR first IN range(0, n_bytes - 99, 100)], recursive := true)
    FROM spelled),
repeats AS (
    SELECT doc_id, first + step AS start FROM (SELECT *, unnest(range(length(piece) // 2 - 99)) AS step FROM pieces)
    QUALIFY row_number() OVER (PARTITION BY md5_number(substr(piece, 2 * step + 1, 200)) ORDER BY doc_id, start) > 1),
gaps AS (
    SELECT doc_id, max(start) + 100 AS tail, count(*) FILTER (reached IS NULL OR reached < start) AS n_spans,
           list([coalesce(reached, 0), start] ORDER BY start) FILTER (coalesce(reached, 0) < start) AS stretches
    FROM (SELECT *, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS reached FROM repeats) GROUP BY doc_id)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(kept) AS kept_sha256
FROM (SELECT *, list_append(stretches, [coalesce(tail, 0), n_bytes]) AS parts,
             unhex(array_to_string([digits[2 * part[1] + 1 : 2 * part[2]] FOR part IN parts], '')) AS kept
      FROM spelled LEFT JOIN gaps USING (doc_id))
"""

REPEATED_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest([array_to_string(words[start : start + 19], ' ') FOR start IN range(1, len(words) - 18)]) AS sequence
    FROM split),
repeats AS (
    SELECT *, count(sequence) OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
