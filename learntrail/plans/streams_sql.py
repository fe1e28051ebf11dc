"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.streams`, as of their final micro-batch."""

from learntrail.plans.scoring_sql import ANSWER_SCORES
from learntrail.plans.shared_sql import (
    ANSWERS,
    BUNDLE_FEATURES_CTES,
    LOG_COLUMNS,
    LOG_LOSS,
    ORDERED,
    PARTS,
)

LATEST_LOG_VERSIONS = f"""
SELECT {LOG_COLUMNS}, delivery_id, count(*) OVER same AS versions
FROM (SELECT DISTINCT * FROM interaction_feed)
WINDOW same AS (PARTITION BY row_id) QUALIFY delivery_id = max(delivery_id) OVER same
"""

BUNDLE_FEATURES = f"WITH {BUNDLE_FEATURES_CTES} SELECT * FROM bundle_features"

USER_CONTEXTS = f"""
WITH {ORDERED}, {PARTS}
SELECT user_id, count(*) AS answers, sum(label)::BIGINT AS correct,
    list(content_id + 2 ORDER BY idx) FILTER (idx >= n - 99) AS input_ids,
    list(coalesce(part + 1, 0) ORDER BY idx) FILTER (idx >= n - 99) AS category_ids,
    list(timestamp ORDER BY idx) FILTER (idx >= n - 99) AS timestamp,
    list(seconds ORDER BY idx) FILTER (idx >= n - 99) AS elapsed_time,
    list(label ORDER BY idx) FILTER (idx >= n - 99) AS answered_correctly
FROM ordered LEFT JOIN parts USING (content_id) GROUP BY user_id
"""

ALL_ANSWER_SCORES = (
    f"WITH {ANSWER_SCORES} SELECT row_id, user_id, probability FROM scores"
)

HOURLY_ACTIVITY = """
WITH content AS (
    SELECT 0 AS content_type_id, question_id AS content_id, part FROM questions
    UNION ALL SELECT 1, lecture_id, part FROM lectures
)
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start, coalesce(part, 0) AS part,
    count(*) AS messages, count(*) FILTER (content_type_id = 0) AS answers,
    count(*) FILTER (content_type_id = 0 AND answered_correctly = 1) AS correct, count(DISTINCT user_id) AS learners,
    count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS late
FROM (SELECT DISTINCT * FROM interaction_feed) LEFT JOIN content USING (content_type_id, content_id)
GROUP BY ALL
"""

STUDY_SESSIONS = """
WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, row_id) AS gap FROM interactions
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY timestamp) AS session_no FROM gaps
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) FILTER (content_type_id = 0) AS answers,
    count(*) FILTER (content_type_id = 0 AND answered_correctly = 1) AS correct,
    count(*) FILTER (content_type_id <> 0) AS lecture_views
FROM numbered GROUP BY user_id, session_no
"""

DAILY_MODEL_QUALITY = f"""
WITH {ANSWERS},
matched AS (
    SELECT s.*, if(probability IS NOT NULL, a.label, NULL) AS label
    FROM (SELECT DISTINCT * FROM served_scores) s LEFT JOIN answers a USING (row_id)
)
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS scores,
    count(*) - count(probability) AS timeouts, count(label) AS labelled, avg(label) AS accuracy,
    avg(probability) FILTER (label IS NOT NULL) AS mean_probability,
    avg({LOG_LOSS}) FILTER (label IS NOT NULL) AS log_loss
FROM matched GROUP BY ALL
"""
