"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.learners` that have exact results."""

from learntrail.plans.shared_sql import ANSWERS, ORDERED, TAG_LISTS

TAG_MASTERY = f"""
WITH {ANSWERS}, {TAG_LISTS}
SELECT user_id, tag, count(*) AS attempts, sum(label)::BIGINT AS correct,
    list_reduce(list(label::DOUBLE ORDER BY timestamp, row_id), lambda p, y: 0.05 + (0.99 - 0.05) * if(
        y = 1, 0.9 * p / (0.9 * p + 0.25 * (1 - p)), 0.1 * p / (0.1 * p + 0.75 * (1 - p))), 0.3::DOUBLE) AS mastery
FROM answers JOIN question_tags USING (content_id) GROUP BY user_id, tag
"""

RECOMMENDATIONS = f"""
WITH {ORDERED},
skills AS (
    SELECT user_id, ln((sum(label) + 1) / (sum(1 - label) + 1)) AS skill FROM ordered WHERE idx >= n - 100 GROUP BY ALL
),
offered AS (SELECT question_id, bias FROM questions JOIN question_weights USING (question_id)),
chances AS (
    SELECT user_id, question_id, 1 / (1 + exp(-(skill + bias))) AS probability
    FROM (SELECT *, unnest((SELECT list(offered) FROM offered), recursive := true) FROM skills)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY abs(probability - 0.7), question_id))::INT AS place,
    question_id, probability
FROM chances ANTI JOIN (SELECT user_id, content_id AS question_id FROM answers) USING (user_id, question_id)
QUALIFY place <= 5
"""
