"""DuckDB reference queries that define the expected output of the corpus jobs."""

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALISED_TEXT_SQL = _LOWER_SQL.format("coalesce(text, '')")
_LINE_KEY_SQL = _LOWER_SQL.format(
    r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')"
)

EXACT_COPIES_SQL = f"""
WITH normalised AS (SELECT doc_id, {_NORMALISED_TEXT_SQL} AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

REPEATED_LINES_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
), keyed AS (
    SELECT *, {_LINE_KEY_SQL} AS key FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 3
), judged AS (
    SELECT keyed.*, repeated.key IS NOT NULL AND doc_id IS DISTINCT FROM owner AS dropped
    FROM keyed LEFT JOIN repeated ON keyed.key = repeated.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_NORMALISED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item,
           regexp_extract_all({_NORMALISED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item, least(len(words), 10) AS width,
           unnest(list_transform(range(1, greatest(len(words) - 9, 1) + 1),
                                 lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM items WHERE len(words) > 0
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
), runs AS (
    SELECT row_no, start, list(word) OVER ahead AS following FROM numbered
    WINDOW ahead AS (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), phrases AS (
    SELECT row_no, width, start, array_to_string(following[1:width], ' ') AS phrase
    FROM runs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT row_no, item, unnest(range(start, start + width)) AS word_no
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id
"""
