"""DuckDB reference SQL for the text, tag and socket-line jobs."""

# Words of each corpus line: split at every single space, trailing empty
# tokens dropped; the empty line gives one empty word.
_WORDS = """
w_split AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS w
  FROM (SELECT DISTINCT * FROM text_lines)
),
words AS (
  SELECT file_name, line_no, CAST(i AS INTEGER) AS pos, w[i] AS word
  FROM (SELECT *, unnest(generate_series(1, len(w))) AS i FROM w_split)
)"""

WORD_COUNT_SQL = f"WITH {_WORDS} SELECT word, count(*) AS count FROM words GROUP BY word"
TOKENIZE_WORDS_SQL = f"WITH {_WORDS} SELECT * FROM words"
GREP_COUNT_SQL = "SELECT 'spark' AS term, count(*) AS lines FROM text_lines WHERE contains(value, 'spark')"
GREP_LINES_SQL = "SELECT file_name, line_no, value FROM text_lines WHERE contains(value, 'spark')"
CLEAN_TEXT_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(value, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '') AS trimmed
  FROM text_lines
)
SELECT file_name, line_no, trimmed, CAST(length(trimmed) AS INTEGER) AS length,
       substring(trimmed, 1, 2) AS head, substring(trimmed, 3) AS tail
FROM t"""

# Valid tag lines: a JSON object whose host is a string and index a 64-bit
# integer when present and not null.
_TAGS = """
tags AS (
  SELECT line_id, json_text,
         json_extract_string(json_text, '$.host') AS host,
         TRY_CAST(json_extract_string(json_text, '$.index') AS BIGINT) AS index
  FROM tag_lines
  WHERE json_valid(json_text) AND NOT regexp_matches(json_text, ',[ \\t\\r\\n]*[}\\]]')
    AND json_type(CASE WHEN json_valid(json_text) THEN json_text END) = 'OBJECT'
    AND coalesce(json_type(json_text, '$.host'), 'NULL') IN ('NULL', 'VARCHAR')
    AND (coalesce(json_type(json_text, '$.index'), 'NULL') IN ('NULL', 'BIGINT')
         OR (json_type(json_text, '$.index') = 'UBIGINT'
             AND TRY_CAST(json_extract_string(json_text, '$.index') AS BIGINT) IS NOT NULL))
),
tokens AS (
  SELECT line_id, CAST(i AS INTEGER) AS pos, host, index, string_split(host, '#')[i] AS res
  FROM (SELECT *, unnest(generate_series(1, len(string_split(host, '#')))) AS i
        FROM tags WHERE host IS NOT NULL)
)"""

READ_TAGS_SQL = f"WITH {_TAGS} SELECT line_id, host, index FROM tags"
TAGS_DROP_SOURCE_SQL = f"WITH {_TAGS} SELECT line_id, pos, index, res FROM tokens"
TAGS_KEEP_SOURCE_SQL = f"WITH {_TAGS} SELECT line_id, pos, host, index, res FROM tokens"
TAGS_TOKENS_ONLY_SQL = f"WITH {_TAGS} SELECT res FROM tokens"
QUARANTINE_TAGS_SQL = f"""WITH {_TAGS}
SELECT line_id, json_text FROM tag_lines WHERE line_id NOT IN (SELECT line_id FROM tags)"""

_TICK5 = "to_timestamp((epoch_us(arrival_ts) // 5000000 + 1) * 5)"

PEEK_WIDTH_SQL = f"""
WITH t AS (SELECT {_TICK5} AS tick, arrival_ts, line FROM socket_lines),
firsts AS (SELECT tick, min(arrival_ts) AS first_ts FROM t GROUP BY tick)
SELECT f.tick, min(t.line) AS line,
       CAST(len(string_split(min(t.line), ',')) AS INTEGER) AS n_fields
FROM firsts f JOIN t ON t.tick = f.tick AND t.arrival_ts = f.first_ts
GROUP BY f.tick"""

QUARANTINE_LINES_SQL = "SELECT arrival_ts, line FROM socket_lines WHERE len(string_split(line, ',')) < 3"

INGEST_LINES_SQL = f"""
SELECT arrival_ts, {_TICK5} AS tick, string_split(line, ',')[1] AS c0,
       string_split(line, ',')[2] AS c1, string_split(line, ',')[3] AS c2
FROM socket_lines WHERE len(string_split(line, ',')) >= 3"""

SOCKET_TOKEN_COUNTS_SQL = f"""
WITH s AS (
  SELECT {_TICK5} AS tick,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS toks
  FROM socket_lines
)
SELECT tick, token, count(*) AS count FROM (SELECT tick, unnest(toks) AS token FROM s)
GROUP BY tick, token"""

STAMP_LINES_SQL = """
SELECT arrival_ts, line, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d %H:%M:%S.%g') AS stamp,
       strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day
FROM socket_lines"""

SEARCH_INDEX_SQL = """
WITH words AS (
  SELECT file_name, line_no, lower(unnest(regexp_extract_all(value, '[\\p{L}\\p{M}\\p{N}]+'))) AS word FROM text_lines
),
hits AS (
  SELECT word, file_name, count(*) AS hits, min(line_no) AS first_line FROM words GROUP BY word, file_name
)
SELECT *, hits * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM hits"""

SQL = {
    "search_index": SEARCH_INDEX_SQL,
    "grep_lines": GREP_LINES_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "read_tags": READ_TAGS_SQL,
    "tags_drop_source": TAGS_DROP_SOURCE_SQL,
    "tags_tokens_only": TAGS_TOKENS_ONLY_SQL,
    "quarantine_tags": QUARANTINE_TAGS_SQL,
    "quarantine_lines": QUARANTINE_LINES_SQL,
    "stamp_lines": STAMP_LINES_SQL,
}
