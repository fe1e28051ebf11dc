"""DuckDB reference queries for the first run of the jobs in :mod:`learntrail.plans.ingestion`."""

from learntrail.plans.shared_sql import (
    LOG_COLUMNS,
    MERGED_LOG_CTES,
    DIFFICULTY_AND_POPULARITY,
    window_slots_cte,
)


def _fields(table: str, file_column: str) -> str:
    return f"""
split_lines AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: trim(field, ' ' || chr(13))) AS cells FROM {table}
),
body AS (
    SELECT b.*, h.cells AS header
    FROM split_lines b JOIN split_lines h ON h.{file_column} = b.{file_column} AND h.line_no = 1
    WHERE b.line_no > 1 AND len(b.cells) = len(h.cells)
)"""


def _text_field_sql(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _integer_field_sql(name: str, data_type: str, pattern: str = "-?[0-9]+") -> str:
    return f"if(regexp_full_match({_text_field_sql(name)}, '{pattern}'), TRY_CAST({_text_field_sql(name)} AS {data_type}), NULL)"


_LOG_INTEGER_TYPES = {
    "row_id": "BIGINT",
    "timestamp": "BIGINT",
    "user_id": "BIGINT",
    "content_id": "BIGINT",
    "content_type_id": "INT",
    "task_container_id": "BIGINT",
    "user_answer": "INT",
    "answered_correctly": "INT",
}

VALID_EXPORT_LINES = rf"""
WITH {_fields("export_lines", "file_id")},
typed AS (
    SELECT file_id, line_no,
        {", ".join(f"{_integer_field_sql(name, data_type)} AS {name}" for name, data_type in _LOG_INTEGER_TYPES.items())},
        {_text_field_sql("prior_question_elapsed_time")} AS elapsed, {_text_field_sql("prior_question_had_explanation")} AS explained
    FROM body
)
SELECT * EXCLUDE (elapsed, explained), TRY_CAST(elapsed AS DOUBLE) AS prior_question_elapsed_time,
    lower(nullif(explained, '')) = 'true' AS prior_question_had_explanation
FROM typed
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _LOG_INTEGER_TYPES)}
    AND regexp_full_match(elapsed, '([0-9]+(\.[0-9]+)?)?')
    AND regexp_full_match(explained, '([tT][rR][uU][eE]|[fF][aA][lL][sS][eE])?')
"""

UPSERTED_CATALOGS = f"""
WITH {_fields("catalog_lines", "file_name")},
released AS (
    SELECT 0 AS content_type_id, {_integer_field_sql("question_id", "BIGINT", "[0-9]+")} AS content_id,
        {_integer_field_sql("part", "INT", "[0-9]+")} AS part, {_integer_field_sql("bundle_id", "BIGINT", "[0-9]+")} AS bundle_id,
        {_integer_field_sql("correct_answer", "INT", "[0-9]+")} AS correct_answer, nullif({_text_field_sql("tags")}, '') AS tags,
        NULL::INT AS tag, NULL::VARCHAR AS type_of, line_no
    FROM body
    WHERE file_name = 'questions.csv' AND list_contains(header, 'tags')
        AND bundle_id IS NOT NULL AND correct_answer IS NOT NULL
    UNION ALL
    SELECT 1, {_integer_field_sql("lecture_id", "BIGINT", "[0-9]+")}, {_integer_field_sql("part", "INT", "[0-9]+")}, NULL, NULL, NULL,
        {_integer_field_sql("tag", "INT", "[0-9]+")} AS tag, {_text_field_sql("type_of")} AS type_of, line_no
    FROM body WHERE file_name = 'lectures.csv' AND tag IS NOT NULL AND type_of <> ''
),
versions AS (
    SELECT * FROM released WHERE content_id IS NOT NULL AND part IS NOT NULL
    UNION ALL SELECT 0, question_id, part, bundle_id, correct_answer, tags, NULL, NULL, 0 FROM questions
    UNION ALL SELECT 1, lecture_id, part, NULL, NULL, NULL, tag, type_of, 0 FROM lectures
)
SELECT * EXCLUDE (line_no),
    CASE WHEN line_no = 0 THEN 'kept' WHEN min(line_no) OVER same = 0 THEN 'updated' ELSE 'inserted' END AS action
FROM versions
WINDOW same AS (PARTITION BY content_type_id, content_id)
QUALIFY line_no = max(line_no) OVER same
"""

MERGED_LOG = f"""
WITH {MERGED_LOG_CTES},
different AS (SELECT * FROM merged EXCEPT SELECT {LOG_COLUMNS} FROM interactions)
SELECT *, CASE WHEN row_id NOT IN (SELECT row_id FROM interactions) THEN 'inserted'
               WHEN row_id IN (SELECT row_id FROM different) THEN 'updated' ELSE 'kept' END AS action
FROM merged
"""

_COUNTS = "SELECT content_id, count(*) AS attempts, sum(answered_correctly)::BIGINT AS correct"

REFRESHED_QUESTION_STATS = f"""
WITH {MERGED_LOG_CTES},
new_counts AS ({_COUNTS} FROM merged WHERE content_type_id = 0 GROUP BY ALL),
old_counts(content_id, old_attempts, old_correct) AS (
    {_COUNTS} FROM interactions WHERE content_type_id = 0 GROUP BY ALL
)
SELECT content_id, attempts, correct, {DIFFICULTY_AND_POPULARITY},
    attempts - coalesce(old_attempts, 0) AS attempts_change, correct - coalesce(old_correct, 0) AS correct_change
FROM new_counts LEFT JOIN old_counts USING (content_id)
"""


def _windows_sql(log_table: str) -> str:
    return f"""
{log_table}_ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, row_id) - 1 AS idx,
        count(*) OVER (PARTITION BY user_id) AS n, NULL AS m
    FROM {log_table} WHERE content_type_id = 0
),
{window_slots_cte(source=f"{log_table}_ordered", name=f"{log_table}_slots")},
{log_table}_windows AS (
    SELECT user_id, window_start, list(row_id ORDER BY pos) AS row_ids, list(answered_correctly ORDER BY pos) AS target,
        list((row_id, timestamp, content_id, answered_correctly, prior_question_elapsed_time) ORDER BY pos) AS content
    FROM {log_table}_slots GROUP BY ALL
)"""


CHANGED_WINDOWS = f"""
WITH {MERGED_LOG_CTES}, {_windows_sql("interactions")}, {_windows_sql("merged")}
SELECT user_id, window_start,
    CASE WHEN o.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'removed' ELSE 'changed' END AS action,
    coalesce(n.row_ids, []) AS row_ids, coalesce(n.target, []) AS target
FROM interactions_windows o FULL JOIN merged_windows n USING (user_id, window_start)
WHERE o.content IS DISTINCT FROM n.content
"""
