"""Common table expressions (CTEs) and SQL expressions shared by the DuckDB reference queries."""

ANSWERS = """
answers AS (
    SELECT *, answered_correctly AS label, coalesce(prior_question_elapsed_time, 0) / 1000 AS seconds
    FROM interactions WHERE content_type_id = 0
)"""

PARTS = """
parts AS (SELECT question_id AS content_id, part FROM questions)"""

TAG_LISTS = r"""
tag_lists AS (
    SELECT question_id, list_transform(
        list_filter(regexp_split_to_array(coalesce(tags, ''), '[ \t\n\r\f\x0B]+'),
                    lambda token: regexp_full_match(token, '[0-9]{1,9}')),
        lambda token: token::INT) AS tag_list
    FROM questions
),
question_tags AS (SELECT DISTINCT question_id AS content_id, unnest(tag_list) AS tag FROM tag_lists)"""

DIFFICULTY_AND_POPULARITY = "sqrt(1 - correct / attempts) AS difficulty, pow(attempts / max(attempts) OVER (), 0.25) AS popularity"

STATS = f"""{ANSWERS},
counts AS (SELECT content_id, count(*) AS attempts, sum(label)::BIGINT AS correct FROM answers GROUP BY ALL),
stats AS (SELECT *, {DIFFICULTY_AND_POPULARITY} FROM counts)"""

# Answers indexed chronologically per user. Column m is the time lag in minutes, computed over the user's full history.
ORDERED = f"""{ANSWERS},
ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY timestamp, row_id) - 1 AS idx,
        count(*) OVER (PARTITION BY user_id) AS n,
        least(coalesce(timestamp - max(timestamp) OVER (
            PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) / 60000, 1440) AS m
    FROM answers
)"""

# Self-join that pairs each answer with itself and up to 99 preceding answers from the same user.
LOOKBACK = """
lookback AS (
    SELECT a.row_id AS target, a.timestamp AS target_time, b.*
    FROM (SELECT row_id, user_id, timestamp, unnest(range(greatest(idx - 99, 0), idx + 1)) AS idx FROM ordered) a
    JOIN ordered b USING (user_id, idx)
)"""

SPLIT = """
spans AS (
    SELECT user_id, count(*) AS answers, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
        max(max(timestamp)) OVER () AS global_last,
        ('0x' || substr(md5('1029:' || user_id), 1, 8))::BIGINT / 4294967296::DOUBLE
            * (global_last - last_timestamp) AS virtual_start
    FROM answers GROUP BY user_id
),
timed AS (
    SELECT row_id, timestamp + virtual_start AS virtual_time,
        row_number() OVER (ORDER BY timestamp + virtual_start DESC) AS lateness
    FROM answers JOIN spans USING (user_id)
),
sizes AS (
    SELECT count(*) AS total, least(2500000, count(*) // 10) AS v, least(1000000, count(*) // 25) AS e FROM answers
),
cut_times AS (
    SELECT *, (SELECT virtual_time FROM timed WHERE lateness = (SELECT v + 1 FROM sizes)) AS valid_after,
        (SELECT virtual_time FROM timed WHERE lateness = (SELECT v - e FROM sizes)) AS epoch_before
    FROM timed
),
assigned AS (
    SELECT row_id, virtual_time, if(virtual_time > valid_after, 'valid', 'train') AS split,
        virtual_time > valid_after AND virtual_time < epoch_before AS is_epoch_valid
    FROM cut_times
)"""

BUNDLE_FEATURES_CTES = """
bundles AS (
    SELECT user_id, timestamp, task_container_id, count(*) AS n_rows,
        coalesce(timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, min(row_id)), 0) AS time_lag
    FROM interactions GROUP BY user_id, timestamp, task_container_id
),
first_answers AS (
    SELECT * FROM interactions WHERE content_type_id = 0
    QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id, timestamp, task_container_id)
),
feedback AS (
    SELECT user_id, timestamp, task_container_id,
        lead(prior_question_elapsed_time) OVER in_order AS question_elapsed_time,
        lead(prior_question_had_explanation) OVER in_order AS question_had_explanation
    FROM first_answers WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, row_id)
),
bundle_features AS (SELECT * FROM bundles LEFT JOIN feedback USING (user_id, timestamp, task_container_id)),
featured AS (SELECT * FROM interactions JOIN bundle_features USING (user_id, timestamp, task_container_id))"""

LOG_COLUMNS = """row_id, timestamp, user_id, content_id, content_type_id, task_container_id, user_answer,
    answered_correctly, prior_question_elapsed_time, prior_question_had_explanation"""

MERGED_LOG_CTES = f"""
winners AS (
    SELECT {LOG_COLUMNS} FROM interaction_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivery_id DESC) = 1
),
merged AS (SELECT * FROM winners UNION ALL SELECT {LOG_COLUMNS} FROM interactions ANTI JOIN winners USING (row_id))"""

LAG_BUCKET = "if(m < 6, floor(m), floor((m - 1) / 10) + 6)::INT"
ELAPSED_BUCKET = "least(floor(seconds) + 1, 300)::INT"
DISTANCE_BUCKET = "if(d < 16, d, least(31, 16 + floor(16 * ln(greatest(d, 16) / 16) / ln(6.25) + 1e-9)))::INT"
CLAMPED_PROBABILITY = "least(greatest(probability, 0.0000001), 0.9999999)"
LOG_LOSS = f"-ln(if(label = 1, {CLAMPED_PROBABILITY}, 1 - {CLAMPED_PROBABILITY}))"


def window_slots_cte(
    stride: int = 100, source: str = "ordered", name: str = "slots"
) -> str:
    """Build CTEs with one row per position in each window of up to 100 answers, recomputing lag ``m`` per window."""
    return f"""
{name}_starts AS (
    SELECT DISTINCT user_id, least(unnest(range(0, n, {stride})), greatest(n - 100, 0)) AS window_start
    FROM {source} WHERE idx = 0
),
{name} AS (
    SELECT * REPLACE (
        least(coalesce(timestamp - max(timestamp) OVER (
            PARTITION BY user_id, window_start ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) / 60000, 1440) AS m), (idx - window_start)::INT AS pos
    FROM (SELECT *, unnest(range(window_start, window_start + 100)) AS idx FROM {name}_starts)
    JOIN {source} USING (user_id, idx)
)"""


def auc(source: str, group_keys: str, score_col: str = "probability") -> str:
    """Build a query for the answer count, correct count and rank-sum (Mann-Whitney) AUC of each group."""
    return f"""
    SELECT {group_keys}, count(*) AS answers, sum(label)::BIGINT AS correct,
        (sum(mid_rank * label) - correct * (correct + 1) / 2) / nullif(correct * (answers - correct), 0) AS auc
    FROM (
        SELECT {group_keys}, label, rank() OVER (PARTITION BY {group_keys} ORDER BY {score_col})
            + (count(*) OVER (PARTITION BY {group_keys}, {score_col}) - 1) / 2 AS mid_rank
        FROM {source}
    )
    GROUP BY {group_keys}"""


def additive_logit_sql(source: str) -> str:
    """Build a query that adds the pretrained additive model's logit to each row of ``source``.

    ``source`` must have the columns ``content_id``, ``response``, ``m`` and ``seconds``.
    """
    return f"""
    SELECT s.*, coalesce(bias, 0) + coalesce(c.weight, 0) + coalesce(r.weight, 0) + coalesce(l.weight, 0)
        + coalesce(e.weight, 0) AS logit
    FROM {source} s
    LEFT JOIN questions q ON q.question_id = s.content_id
    LEFT JOIN question_weights w ON w.question_id = s.content_id
    LEFT JOIN feature_weights c ON c.feature = 'category' AND c.code = q.part + 1
    LEFT JOIN feature_weights r ON r.feature = 'response' AND r.code = response
    LEFT JOIN feature_weights l ON l.feature = 'lag' AND l.code = {LAG_BUCKET}
    LEFT JOIN feature_weights e ON e.feature = 'elapsed' AND e.code = {ELAPSED_BUCKET}"""
