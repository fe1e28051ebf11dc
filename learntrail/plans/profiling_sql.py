"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`learntrail.plans.profiling`."""

from learntrail.plans.shared_sql import ANSWERS, BUNDLE_FEATURES_CTES

NUMERIC_PROFILE = f"""
WITH {BUNDLE_FEATURES_CTES},
prepared AS (
    SELECT row_id, timestamp, user_id, content_id + 2 AS content_id, content_type_id, task_container_id, user_answer,
        answered_correctly, prior_question_elapsed_time, time_lag, question_id + 2 AS question_id, part + 1 AS part
    FROM featured LEFT JOIN questions ON question_id = content_id WHERE content_type_id = 0
    UNION ALL BY NAME SELECT NULL AS row_id
),
cells AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM prepared) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM cells GROUP BY ALL
"""

CATEGORICAL_PROFILE = f"""
WITH {BUNDLE_FEATURES_CTES},
prepared AS (
    SELECT prior_question_had_explanation, question_had_explanation, question_elapsed_time
    FROM featured WHERE content_type_id = 0
    UNION ALL SELECT NULL, NULL, NULL
),
counts AS (
    SELECT column_name, value, count(value) AS times
    FROM (SELECT COLUMNS(*)::DOUBLE FROM prepared) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(times)::BIGINT AS n, count(value) AS n_distinct,
    first(value ORDER BY times DESC, value) AS top_value, nullif(max(times), 0) AS top_count
FROM counts GROUP BY ALL
"""

CODE_VALUES = f"""
WITH {ANSWERS},
coded AS (SELECT content_type_id, user_answer, answered_correctly, prior_question_had_explanation FROM answers)
SELECT column_name, coalesce(cell, 'null') AS value, count(*) AS n
FROM (SELECT COLUMNS(*)::VARCHAR FROM coded) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
"""

LOG_QUALITY = f"""
WITH {ANSWERS},
hits AS (
    SELECT 'unknown_question' AS check_name, row_id, user_id
    FROM answers WHERE content_id NOT IN (SELECT question_id FROM questions)
    UNION ALL
    SELECT 'unknown_lecture', row_id, user_id
    FROM interactions WHERE content_type_id = 1 AND content_id NOT IN (SELECT lecture_id FROM lectures)
    UNION ALL
    SELECT 'label_mismatch', row_id, user_id
    FROM answers JOIN questions ON question_id = content_id WHERE (label = 1) <> (user_answer = correct_answer)
    UNION ALL
    SELECT 'double_submission', row_id, user_id FROM interactions
    QUALIFY row_id > min(row_id) OVER (
        PARTITION BY timestamp, user_id, content_id, content_type_id, task_container_id, user_answer,
            answered_correctly, prior_question_elapsed_time, prior_question_had_explanation)
    UNION ALL
    SELECT 'late_row', row_id, user_id FROM interactions
    QUALIFY timestamp < max(timestamp) OVER (PARTITION BY user_id ORDER BY row_id)
    UNION ALL
    SELECT 'bundle_conflict', row_id, user_id FROM answers
    WINDOW bundle AS (PARTITION BY user_id, timestamp, task_container_id ORDER BY row_id)
    QUALIFY prior_question_elapsed_time IS DISTINCT FROM first_value(prior_question_elapsed_time) OVER bundle
        OR prior_question_had_explanation IS DISTINCT FROM first_value(prior_question_had_explanation) OVER bundle
    UNION ALL
    SELECT 'missing_elapsed', row_id, user_id FROM answers
    QUALIFY prior_question_elapsed_time IS NULL AND timestamp > min(timestamp) OVER (PARTITION BY user_id)
),
checks AS (
    SELECT unnest(['unknown_question', 'unknown_lecture', 'label_mismatch', 'double_submission', 'late_row',
                   'bundle_conflict', 'missing_elapsed']) AS check_name
)
SELECT check_name, count(row_id) AS n_rows, count(DISTINCT user_id) AS n_users, min(row_id) AS first_row_id
FROM checks LEFT JOIN hits USING (check_name) GROUP BY ALL
"""
