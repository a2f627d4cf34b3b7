"""DuckDB SQL equivalents of the `queries` results, or subsets of their columns, that do not use a trained model."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, text, dense_rank() OVER (ORDER BY source) AS site_no,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT row_no, site_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM numbered)
),
boilerplate AS (SELECT content FROM lines WHERE content <> '' GROUP BY 1 HAVING count(DISTINCT site_no) >= 3),
rest AS (
    SELECT row_no, string_agg(line, chr(10) ORDER BY line_no) AS rest, count(*) AS n_kept
    FROM lines ANTI JOIN boilerplate USING (content) GROUP BY 1
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text, len(lines) AS n_lines,
       len(lines) - coalesce(n_kept, 0) AS n_removed
FROM numbered LEFT JOIN rest USING (row_no)
"""

QUALITY_STATISTICS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT row_no, start, string_agg(word, ' ') OVER five AS phrase
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW five AS (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

_LOWER_ASCII_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

URL_RULE_MATCHES = f"""
WITH parsed AS (
    SELECT page_id, regexp_extract({_LOWER_ASCII_SQL.format("url")}, '://([^/?#]*)', 1) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT *, (
    SELECT max_by(domain || prefix, length(domain || prefix)) FROM rules
    WHERE (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
) AS rule
FROM parsed
"""

LICENSE_PHRASES = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWER_ASCII_SQL.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT row_no, start, CASE
        WHEN word = 'cc' AND lead(word) OVER line = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER line = 'public' AND lead(word, 2) OVER line = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER line = 'rights' AND lead(word, 2) OVER line = 'reserved' THEN 'reserved'
    END AS found
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM split)
    WINDOW line AS (PARTITION BY row_no ORDER BY start)
    QUALIFY found IS NOT NULL
),
totals AS (
    SELECT row_no, count(*) AS n, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT found, ',' ORDER BY found) AS listed
    FROM places GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(listed, '') AS base_labels
FROM split LEFT JOIN totals USING (row_no)
"""
