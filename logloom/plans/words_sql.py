"""DuckDB SQL for the text queries. The enriched sentences omit the processing timestamp."""

from logloom.functions.text import STOP_WORDS
from logloom.plans.sql_parts import RECORDS, integer, parsed_records, string


def _split_on_whitespace(text_expr: str) -> str:
    return rf"regexp_extract_all({text_expr}, '[^\pZ\t-\r\x1c-\x1f\x85]+')"


def _words(text_expr: str) -> str:
    normalized = f"""regexp_replace(lower({text_expr}), '[.,!?;:"''()-]', '', 'g')"""
    return f"list_filter({_split_on_whitespace(normalized)}, lambda piece: NOT list_contains({STOP_WORDS}, piece))"


def _tokens(relation: str, text_column: str) -> str:
    return f"""(
        SELECT * EXCLUDE (words), generate_subscripts(words, 1)::INT AS word_position, unnest(words) AS word
        FROM (SELECT * EXCLUDE ({text_column}), {_words(text_column)} AS words FROM {relation})
    )"""


_SENTENCES = f"""(
    SELECT partition_no, record_offset, record_value, date_trunc('hour', record_ts) AS hour_start,
           row_number() OVER (ORDER BY record_ts, partition_no, record_offset) AS sentence_no
    FROM {RECORDS} WHERE topic = 'sentences' AND record_value IS NOT NULL
)"""

_WORD_OCCURRENCES = f"""(
    SELECT *, row_number() OVER (ORDER BY sentence_no, word_position) AS seen FROM {_tokens(_SENTENCES, "record_value")}
)"""

WORD_TOKENS = f"SELECT doc_id, word_position, word FROM {_tokens('documents', 'text')}"

TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, min(seen)))::INT AS word_rank, word, count(*) AS word_count,
       repeat('█', least(count(*), 30)) AS bar
FROM {_WORD_OCCURRENCES} GROUP BY word QUALIFY word_rank <= 10
"""

RUNNING_WORD_COUNTS = f"""
SELECT partition_no, record_offset, word_position, word,
       count(*) OVER (PARTITION BY word ORDER BY seen) AS running_count
FROM {_WORD_OCCURRENCES}
"""

# A word with count n can be on the leaderboard only while fewer than ten words have a count greater than n.
_LEADERBOARD_CTES = f"""
sentences AS {_SENTENCES},
counts AS (
    SELECT word, sentence_no AS since, row_number() OVER in_order AS n, min(seen) OVER in_order AS first_seen,
           lead(sentence_no, 1, (SELECT count(*) + 1 FROM sentences)) OVER in_order AS until
    FROM {_WORD_OCCURRENCES} WINDOW in_order AS (PARTITION BY word ORDER BY seen)
),
outgrown AS (SELECT n - 1 AS n, min(since, 10)[10] AS too_low_from FROM counts GROUP BY counts.n),
boards AS (
    SELECT sentence_no, word, n, row_number() OVER (PARTITION BY sentence_no ORDER BY n DESC, first_seen) AS place
    FROM (
        SELECT *, unnest(range(since, least(until, too_low_from))) AS sentence_no
        FROM counts LEFT JOIN outgrown USING (n)
    )
    QUALIFY place <= 10
)
"""

TOP_WORDS_AFTER_EACH_SENTENCE = f"""
WITH {_LEADERBOARD_CTES}
SELECT partition_no, record_offset, coalesce(string_agg(word || '=' || n, ', ' ORDER BY place), '') AS top_words
FROM sentences LEFT JOIN boards USING (sentence_no) GROUP BY ALL
"""

HOURLY_TOP_WORDS = f"""
WITH {_LEADERBOARD_CTES}
SELECT hour_start, place::INT AS word_rank, word, n AS word_count
FROM (SELECT hour_start, max(sentence_no) AS sentence_no FROM sentences GROUP BY ALL) JOIN boards USING (sentence_no)
"""

ENRICHED_SENTENCE_FIELDS = f"""
SELECT partition_no, record_offset, record_value AS original, upper(replace(record_value, 'ß', 'SS')) AS upper,
       len({_split_on_whitespace("record_value")})::INT AS word_count, length(record_value)::INT AS char_count
FROM {_SENTENCES}
"""

WORD_COUNT_STREAM = (
    f"SELECT word, count(*) AS word_count FROM {_WORD_OCCURRENCES} GROUP BY word"
)

_TOP_FIVE_SUMMARY = f"""
    array_to_string(list_transform(
        json_extract(doc, '$.top_words[*]')[1:5],
        lambda entry: {string("word", "entry")} || '=' || {integer("count", "entry")}
    ), ', ')
"""

MONITOR_OUTPUT_TOPICS_STREAM = f"""
SELECT topic, partition_no, record_offset, 'transform' AS kind, left(coalesce({string("original")}, ''), 60) AS preview,
       {integer("word_count")} AS word_count, {integer("char_count")} AS char_count,
       left(coalesce({string("processed_at")}, ''), 19) AS processed_at, NULL AS top_five
FROM {parsed_records("enriched-output")} WHERE doc IS NOT NULL
UNION ALL
SELECT topic, partition_no, record_offset, 'word-count', left(coalesce({string("sentence")}, ''), 55),
       NULL, NULL, NULL, coalesce({_TOP_FIVE_SUMMARY}, '')
FROM {parsed_records("snapshot-output")} WHERE doc IS NOT NULL
"""

SENTENCES_END_TO_END = f"""
WITH lines AS (FROM text_lines WHERE feed = 'sentences' AND line_text IS NOT NULL)
SELECT 'transform' AS kind, left(line_text, 60) AS preview, len({_split_on_whitespace("line_text")}) AS word_count,
       length(line_text) AS char_count
FROM lines
UNION ALL (
    SELECT 'word-count', word, count(*), NULL FROM {_tokens("lines", "line_text")}
    GROUP BY word ORDER BY count(*) DESC, min([line_id, word_position]) LIMIT 5
)
"""

STATE_HISTORY_STREAM = f"""
WITH arrived AS (
    SELECT word, 1 + (received_at >= '2025-03-10')::INT + (received_at >= '2025-03-13')::INT AS first_run
    FROM {_tokens("text_lines WHERE feed = 'sentences'", "line_text")}
)
SELECT run_no::INT AS run_no, word, count(*) AS word_count, count(*) FILTER (first_run < run_no) AS previous_count
FROM (SELECT *, unnest(range(first_run, 4)) AS run_no FROM arrived) GROUP BY ALL
"""
