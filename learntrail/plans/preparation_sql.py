"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.preparation`."""

from learntrail.plans.shared_sql import BUNDLE_FEATURES_CTES, PARTS, STATS, TAG_LISTS

_PASSTHROUGH_COLUMNS = """user_answer, answered_correctly, prior_question_elapsed_time, prior_question_had_explanation,
    time_lag, question_elapsed_time, question_had_explanation"""

ANSWER_TABLE = f"""
WITH {BUNDLE_FEATURES_CTES}, {PARTS}
SELECT row_id, user_id, timestamp, task_container_id, content_id + 2 AS input_id, part + 1 AS category_id, {_PASSTHROUGH_COLUMNS}
FROM featured LEFT JOIN parts USING (content_id) WHERE content_type_id = 0
"""

COMPACT_LOG = f"""
WITH {BUNDLE_FEATURES_CTES},
content AS (
    SELECT *, (row_number() OVER (ORDER BY content_type_id, content_id) - 1)::INT AS encoded_content_id
    FROM (SELECT 0 AS content_type_id, question_id AS content_id FROM questions
          UNION ALL SELECT 1, lecture_id FROM lectures)
)
SELECT row_id, user_id, timestamp, encoded_content_id, {_PASSTHROUGH_COLUMNS}
FROM featured LEFT JOIN content USING (content_type_id, content_id)
"""

ENCODED_QUESTIONS = f"""
WITH {STATS}, {TAG_LISTS}
SELECT question_id,
    (dense_rank() OVER (ORDER BY question_id) - 1)::INT AS encoded_question_id,
    (dense_rank() OVER (ORDER BY bundle_id) - 1)::INT AS encoded_bundle_id,
    correct_answer, part,
    list_resize([]::INT[], max(len(tag_list)) OVER () - len(tag_list), 0)
        || list_transform(tag_list, lambda tag: tag + 1) AS tag_ids,
    coalesce(difficulty, 0) AS difficulty, coalesce(popularity, 0) AS popularity
FROM questions JOIN tag_lists USING (question_id) LEFT JOIN stats ON content_id = question_id
"""

ENCODED_LECTURES = """
SELECT lecture_id, (dense_rank() OVER (ORDER BY lecture_id) - 1)::INT AS encoded_lecture_id, part,
    (dense_rank() OVER (ORDER BY tag) - 1)::INT AS encoded_tag,
    (dense_rank() OVER (ORDER BY type_of) - 1)::INT AS encoded_type
FROM lectures
"""

BUNDLE_TABLE = """
SELECT user_id, timestamp, task_container_id, row_id AS first_row_id, content_type_id,
    prior_question_elapsed_time, prior_question_had_explanation,
    count(*) OVER bundle AS n_rows,
    count(*) FILTER (content_type_id = 0) OVER bundle AS answers,
    count(*) FILTER (content_type_id = 0 AND answered_correctly = 1) OVER bundle AS correct
FROM interactions
WINDOW bundle AS (PARTITION BY user_id, timestamp, task_container_id)
QUALIFY row_id = min(row_id) OVER bundle
"""

BUNDLE_TIME_LAGS = f"WITH {BUNDLE_FEATURES_CTES} SELECT * EXCLUDE (n_rows) FROM bundles"

BUNDLE_FEEDBACK = f"WITH {BUNDLE_FEATURES_CTES} SELECT * FROM feedback"
