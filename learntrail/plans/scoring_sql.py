"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.scoring`."""

from learntrail.plans.shared_sql import (
    DISTANCE_BUCKET,
    LOOKBACK,
    ORDERED,
    SPLIT,
    additive_logit_sql,
    window_slots_cte,
)

ANSWER_SCORES = f"""{ORDERED}, {LOOKBACK},
last_slots AS (
    SELECT target AS row_id, user_id, arg_max(content_id, idx) AS content_id, arg_max(lookback.label, idx) AS label,
        coalesce(arg_max(lookback.label, idx) FILTER (timestamp < target_time) + 2, 1) AS response,
        least(coalesce(target_time - max(timestamp) FILTER (timestamp < target_time), 0) / 60000, 1440) AS m,
        arg_min(lookback.seconds, idx) FILTER (timestamp = target_time) AS seconds
    FROM lookback GROUP BY target, target_time, user_id
),
scores AS (SELECT row_id, user_id, label, 1 / (1 + exp(-logit)) AS probability FROM ({additive_logit_sql("last_slots")}))"""

HOLDOUT_SCORES = f"""
WITH {ANSWER_SCORES}, {SPLIT}
SELECT * FROM scores WHERE row_id IN (SELECT row_id FROM assigned WHERE split = 'valid')
"""

RECENCY_SCORES = f"""
WITH {ORDERED}, {LOOKBACK}, {SPLIT},
earlier AS (
    SELECT target, lookback.label, lookback.content_id,
        row_number() OVER (PARTITION BY target ORDER BY idx DESC) - 1 AS later
    FROM lookback JOIN assigned ON assigned.row_id = target WHERE split = 'valid' AND timestamp < target_time
),
histories AS (
    SELECT target AS row_id, count(*) AS size,
        sum((earlier.label - 0.5) * list_dot_product(q.embedding, k.embedding) * pow(0.9, later)) / sqrt(32) AS pull
    FROM earlier JOIN answers ON answers.row_id = target
    LEFT JOIN question_weights q ON q.question_id = answers.content_id
    LEFT JOIN question_weights k ON k.question_id = earlier.content_id
    GROUP BY target
)
SELECT row_id, user_id, label, is_epoch_valid, coalesce(size, 0)::INT AS history_size,
    1 / (1 + exp(-coalesce(bias, 0) - coalesce(pull, 0))) AS probability
FROM answers JOIN assigned USING (row_id) LEFT JOIN histories USING (row_id)
LEFT JOIN question_weights ON question_id = content_id WHERE split = 'valid'
"""

WINDOW_LOGITS = f"""
WITH {ORDERED}, {window_slots_cte()},
inputs AS (
    SELECT *, coalesce(lag(label) OVER (PARTITION BY user_id, window_start ORDER BY pos) + 2, 1) AS response FROM slots
)
SELECT user_id, window_start, count(*)::INT AS n_answers,
    list_resize(list(round(logit, 9) ORDER BY pos), 100, 0) AS logits
FROM ({additive_logit_sql("inputs")}) GROUP BY ALL
"""

ATTENTION_SCORES = f"""
WITH {ORDERED}, {LOOKBACK},
described AS (
    SELECT row_id, content_id, dense_rank() OVER (PARTITION BY user_id ORDER BY timestamp) AS step FROM answers
),
compared AS (
    SELECT target, label, q.step - k.step AS d, (target_time - timestamp) / 60000 AS g,
        coalesce(list_dot_product(qw.embedding, kw.embedding), 0) AS likeness
    FROM lookback JOIN described q ON q.row_id = target JOIN described k ON k.row_id = lookback.row_id
    LEFT JOIN question_weights qw ON qw.question_id = q.content_id
    LEFT JOIN question_weights kw ON kw.question_id = k.content_id
    WHERE timestamp < target_time
),
weighted AS (
    SELECT target, label, exp(likeness / (sqrt(32) + 2.5 - 2.5 / (g + 1)) + coalesce(weight, 0)) AS share
    FROM compared LEFT JOIN (SELECT * FROM feature_weights WHERE feature = 'distance') ON code = {DISTANCE_BUCKET}
),
recalled AS (
    SELECT target AS row_id, count(*) AS keys, sum(share * label) / sum(share) AS mean FROM weighted GROUP BY ALL
)
SELECT row_id, coalesce(keys, 0)::INT AS n_keys, coalesce(mean, 0.5) AS recall,
    1 / (1 + exp(-(coalesce(bias, 0) + 2 * recall - 1))) AS probability
FROM answers LEFT JOIN recalled USING (row_id) LEFT JOIN question_weights ON question_id = content_id
"""

LAST_STEP_PROBABILITIES = """
SELECT DISTINCT row_id, model_name, epoch_no, list_sum(loss_mask)::INT AS n_real, logits[n_real]::DOUBLE AS logit,
    exp(least(logit, 0)) / (1 + exp(-abs(logit))) AS probability
FROM logit_dumps
"""
