"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.content`."""

from learntrail.plans.shared_sql import (
    ANSWERS,
    BUNDLE_FEATURES_CTES,
    ELAPSED_BUCKET,
    LAG_BUCKET,
    ORDERED,
    SPLIT,
    STATS,
    TAG_LISTS,
)

QUESTION_STATS = f"WITH {STATS} SELECT * FROM stats"

HARDEST_QUESTIONS = f"""
WITH {STATS}
SELECT part, (row_number() OVER (PARTITION BY part ORDER BY difficulty DESC, attempts DESC, question_id))::INT AS place,
    question_id, attempts, difficulty, popularity
FROM stats JOIN questions ON question_id = content_id WHERE attempts >= 10 QUALIFY place <= 10
"""

TAG_DIFFICULTY = f"""
WITH {ANSWERS}, {TAG_LISTS},
totals AS (
    SELECT tag, count(DISTINCT content_id) AS n_questions,
        (SELECT count(*) FROM lectures WHERE lectures.tag = question_tags.tag) AS n_lectures,
        count(row_id) AS attempts, coalesce(sum(label), 0)::BIGINT AS correct, count(DISTINCT user_id) AS learners
    FROM question_tags LEFT JOIN answers USING (content_id) GROUP BY tag
)
SELECT *, sqrt(1 - correct / nullif(attempts, 0)) AS difficulty FROM totals
"""

SOLVE_TIMES = f"""
WITH {BUNDLE_FEATURES_CTES},
solved AS (SELECT *, question_elapsed_time / 1000 AS seconds FROM featured WHERE content_type_id = 0)
SELECT content_id, count(*) AS attempts, count(seconds) AS timed,
    quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds,
    avg(seconds) FILTER (answered_correctly = 1) AS right_seconds,
    avg(seconds) FILTER (answered_correctly = 0) AS wrong_seconds,
    avg(question_had_explanation::INT) AS explained_share
FROM solved GROUP BY ALL
"""

OPTION_ANALYSIS = f"""
WITH {ANSWERS},
outside AS (
    SELECT *, (sum(label) OVER learner - sum(label) OVER own)
        / nullif(count(*) OVER learner - count(*) OVER own, 0) AS accuracy
    FROM answers WINDOW learner AS (PARTITION BY user_id), own AS (PARTITION BY user_id, content_id)
)
SELECT content_id, user_answer, count(*) AS picks, picks / sum(picks) OVER (PARTITION BY content_id) AS share,
    user_answer = correct_answer AS is_key, avg(accuracy) AS chooser_accuracy
FROM outside LEFT JOIN questions ON question_id = content_id GROUP BY content_id, user_answer, correct_answer
"""

RUNNING_DIFFICULTY = f"""
WITH {ANSWERS}, {SPLIT}
SELECT row_id, content_id, count(*) OVER earlier AS attempts_before,
    coalesce(sum(label) OVER earlier, 0)::BIGINT AS correct_before,
    sqrt(1 - correct_before / nullif(attempts_before, 0)) AS difficulty
FROM answers JOIN timed USING (row_id)
WINDOW earlier AS (
    PARTITION BY content_id ORDER BY virtual_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""

SIMILAR_QUESTIONS = f"""
WITH {ANSWERS},
results AS (
    SELECT user_id, content_id, label FROM answers
    QUALIFY row_number() OVER (PARTITION BY user_id, content_id ORDER BY timestamp, row_id) = 1
),
compared AS (
    SELECT a.content_id, b.content_id AS other_id, count(*) AS learners, round(corr(a.label, b.label), 9) AS correlation
    FROM results a JOIN results b USING (user_id) WHERE a.content_id <> b.content_id
    GROUP BY ALL HAVING count(*) >= 20 AND min(a.label) < max(a.label) AND min(b.label) < max(b.label)
)
SELECT content_id, (row_number() OVER (PARTITION BY content_id ORDER BY correlation DESC, other_id))::INT AS place,
    other_id, learners, correlation
FROM compared QUALIFY place <= 10
"""

ACCURACY_BY_TIME = f"""
WITH {ORDERED},
eased AS (SELECT *, avg(label) OVER (PARTITION BY content_id) AS ease FROM ordered),
cells AS (
    SELECT label, ease, unnest(['lag', 'elapsed']) AS feature, unnest([{LAG_BUCKET}, {ELAPSED_BUCKET}]) AS bucket
    FROM eased
)
SELECT feature, bucket, count(*) AS attempts, avg(label) AS accuracy, avg(ease) AS expected FROM cells GROUP BY ALL
"""

REPEAT_ATTEMPTS = f"""
WITH {ANSWERS},
tries AS (SELECT * FROM answers QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id, content_id, timestamp)),
repeats AS (
    SELECT user_id, label, row_number() OVER again AS nth, lag(label) OVER again AS previous_correct,
        (timestamp - lag(timestamp) OVER again) / 3600000 AS waited
    FROM tries WINDOW again AS (PARTITION BY user_id, content_id ORDER BY timestamp) QUALIFY nth > 1
)
SELECT least(nth, 5)::INT AS attempt_no, previous_correct,
    list_max(list_filter([0, 1, 24, 168, 720], lambda step: step <= waited)) AS gap_hours,
    count(*) AS attempts, count(DISTINCT user_id) AS learners, avg(label) AS accuracy
FROM repeats GROUP BY ALL
"""

LECTURE_EFFECT = f"""
WITH {ANSWERS}, {TAG_LISTS},
viewed AS (
    SELECT user_id, tag, timestamp FROM interactions JOIN lectures ON lecture_id = content_id WHERE content_type_id = 1
),
tried AS (
    SELECT t.tag, a.row_id, a.label, min(a.timestamp - v.timestamp) / 3600000 AS waited
    FROM answers a JOIN question_tags t USING (content_id)
    LEFT JOIN viewed v ON v.user_id = a.user_id AND v.tag = t.tag AND v.timestamp < a.timestamp
    GROUP BY ALL
)
SELECT tag, waited IS NOT NULL AS watched, count(*) AS attempts, avg(label) AS accuracy, avg(waited) AS mean_hours_since
FROM tried GROUP BY ALL
"""
