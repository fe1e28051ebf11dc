"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.features`."""

from learntrail.plans.shared_sql import (
    ELAPSED_BUCKET,
    LAG_BUCKET,
    LOOKBACK,
    MERGED_LOG_CTES,
    ORDERED,
    PARTS,
    SPLIT,
    window_slots_cte,
)

_TIME_FEATURES = f"""ln(1 + m) AS log_lag, {LAG_BUCKET} AS lag_bucket, least(seconds, 300) AS elapsed_seconds,
    {ELAPSED_BUCKET} AS elapsed_bucket"""
_Z_SCORES = """(x - (SELECT avg(x) FROM train)) / sqrt((SELECT var_pop(x) FROM train) + 0.00001) AS lag_z,
    (y - (SELECT avg(y) FROM train)) / sqrt((SELECT var_pop(y) FROM train) + 0.00001) AS elapsed_z"""

ANSWER_FEATURES = f"""
WITH {ORDERED}, {PARTS}, {LOOKBACK},
histories AS (
    SELECT target AS row_id, count(*) AS size, arg_max(label, idx) AS latest, avg(label) AS mean
    FROM lookback WHERE timestamp < target_time GROUP BY target
)
SELECT row_id, user_id, label, content_id + 2 AS input_id, coalesce(part + 1, 0) AS category_id, {_TIME_FEATURES},
    coalesce(size, 0)::INT AS history_size, coalesce(latest::DOUBLE, 0.5) AS last_label,
    coalesce(mean, 0.5) AS mean_label
FROM ordered LEFT JOIN parts USING (content_id) LEFT JOIN histories USING (row_id)
"""

WINDOW_TIME_FEATURES = f"""
WITH {ORDERED}, {window_slots_cte()}
SELECT user_id, window_start, pos, row_id, m AS lag_minutes, {_TIME_FEATURES},
    (dense_rank() OVER (PARTITION BY user_id, window_start ORDER BY timestamp) - 1)::INT AS position_id
FROM slots
"""

STANDARDIZED_TIME_FEATURES = f"""
WITH {ORDERED}, {SPLIT},
raw AS (SELECT row_id, split, ln(1 + m) AS x, least(seconds, 300) AS y FROM ordered JOIN assigned USING (row_id)),
train AS (SELECT * FROM raw WHERE split = 'train')
SELECT row_id, split, {_Z_SCORES} FROM raw
"""

SCALED_DELIVERED_ANSWERS = f"""
WITH {ORDERED}, {SPLIT}, {MERGED_LOG_CTES},
train AS (
    SELECT ln(1 + m) AS x, least(seconds, 300) AS y FROM ordered JOIN assigned USING (row_id) WHERE split = 'train'
),
raw AS (
    SELECT row_id, user_id, least(coalesce(prior_question_elapsed_time, 0) / 1000, 300) AS y,
        ln(1 + least(coalesce(timestamp - max(timestamp) OVER (
            PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) / 60000, 1440)) AS x
    FROM merged WHERE content_type_id = 0
)
SELECT row_id, user_id, {_Z_SCORES} FROM raw SEMI JOIN winners USING (row_id)
"""
